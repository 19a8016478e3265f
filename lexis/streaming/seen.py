"""Index of the lines that an ingest stream has committed, in folders by ranges of line ids.

Line ids grow with delivery, so a micro-batch touches the newest range and
those of its replays, and only their folders are listed and read.  The ranges
take turns in a set number of folders, so ids in any order work too; they
merely touch more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.sources import store

#: Ids in a range are equal but for their lowest bits; folders that the ranges share.
RANGE_BITS, FOLDERS = 16, 4096
SCHEMA = "line_id bigint, received_at timestamp, range int, batch_id bigint"


def id_range() -> Column:
    """The folder of a line."""
    return F.coalesce(F.pmod(F.shiftright("line_id", RANGE_BITS), F.lit(FOLDERS)), F.lit(0)).cast("int").alias("range")


def committed_near(spark: SparkSession, table: str, lines: DataFrame, before: int) -> DataFrame | None:
    """(line_id, known_at) of earlier micro-batches in the ranges of ``lines``; None if there are none."""
    touched = {f"range={r.range}" for r in lines.select(id_range()).distinct().collect()}
    held = [f"{table}/{d}" for d in store.list_dirs(spark, table) if d in touched]
    if not held:
        return None
    index = spark.read.schema(SCHEMA).option("basePath", table).parquet(*held)
    return index.where(F.col("batch_id") < before).groupBy("line_id").agg(F.min("received_at").alias("known_at"))


def commit(index: DataFrame, table: str, batch_id: int) -> None:
    """Add (line_id, received_at) of a micro-batch, replacing what an earlier attempt at it left."""
    index.select("line_id", "received_at", id_range(), F.lit(batch_id).alias("batch_id")).repartition("range") \
        .write.partitionBy("range", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
