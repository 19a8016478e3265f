"""File-system helpers over Hadoop's FileSystem API (works on HDFS, S3, local).

Tables written per micro-batch go into ``<table>/batch_id=<n>`` and are
overwritten as a whole, so running a batch again replaces its rows instead
of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or marker) in one go."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace micro-batch ``batch_id`` of a batch-partitioned table."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All micro-batches of a table (with the ``batch_id`` column), or None if none exist."""
    if not any(d.startswith("batch_id=") for d in list_dirs(spark, table)):
        return None
    return spark.read.option("basePath", table).parquet(f"{table}/batch_id=*")


def last_batch(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """The newest micro-batch of a table, or the newest one before ``below``; None if there is none."""
    found = [int(d.removeprefix("batch_id=")) for d in list_dirs(spark, table) if d.startswith("batch_id=")]
    return max((n for n in found if below is None or n < below), default=None)
