"""Helpers of the corpus operators: scratch tables, row ranks, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.session import broadcast_small, new_run_dir


class Scratch:
    """Intermediate tables of one run, kept in the cluster's shared folder.

    A saved table is computed once, cuts the lineage and outlives lost
    executors.  ``drop`` deletes tables that this object wrote, as soon as
    nothing reads them any more.
    """

    #: Where new objects put themselves down, inside ``noted``.
    notes: list[Scratch] | None = None

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.paths = spark, new_run_dir(spark, name), {}
        if Scratch.notes is not None:
            Scratch.notes.append(self)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{len(self.paths)}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths[name])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def noted() -> Iterator[list[Scratch]]:
    """A list of the scratch tables that operators open inside; their results read them later, when they run."""
    Scratch.notes, before = [], Scratch.notes
    try:
        yield Scratch.notes
    finally:
        Scratch.notes = before


def release(opened: list[Scratch], reader: DataFrame | None = None) -> None:
    """Delete all tables of ``opened``, but for folders that ``reader`` still reads."""
    files = reader.inputFiles() if reader is not None else []
    for scratch in opened:
        if not any(scratch.folder in f for f in files):
            scratch.drop(*scratch.paths)
    opened.clear()


def add_rank(scratch: Scratch, df: DataFrame, group: list[str], order: list[str], name: str = "ranked") -> DataFrame:
    """Add ``rank``: each row's position from 0 within its group, in the given order.

    Rows are dealt out by ranges of (group, order), so a group of any size
    spreads over many tasks; only one count for each group and range meets in
    a window.  Nulls form a group of their own.  Rows that tie in every named
    column get different ranks in no set order.
    """
    keys = [*group, *order]
    placed = scratch.save(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), name)
    # The id holds the partition number above its lowest 33 bits.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(*group, "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *(F.col(c).alias(f"_g{i}") for i, c in enumerate(group)), F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    runs = broadcast_small(scratch.save(runs, f"{name}-runs"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)))
    return (placed.join(runs, (F.col("_part") == F.col("_p")) & same)
            .select(*df.columns, (F.col("_at") + F.col("_shift")).alias("rank")))


def connected(scratch: Scratch, edges: DataFrame, name: str = "roots") -> DataFrame:
    """Smallest id reachable from every node that has an edge.

    ``edges`` has long columns a and b; returns (node, root), where a root
    itself may be left out.  Alternates two steps until nothing changes: each
    node hands its larger neighbours, then its smaller ones, to the smallest
    id near it.  Every chain shrinks by a constant factor a round, and a node
    with very many neighbours is only ever a join key, which adaptive
    execution splits.
    """
    def handed(pairs: DataFrame, both: bool) -> DataFrame:
        near = pairs.union(pairs.select("b", "a")).toDF("a", "b") if both else pairs
        least = near.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        found = near.join(least, near.a == least.u)
        if both:
            out = found.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            out = found.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        return out.where("a <> b").distinct()

    now = scratch.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}0")
    mark, turn = None, 0
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark, turn = tuple(found), turn + 1
        now = scratch.save(handed(handed(now, True), False), f"{name}{turn}")
        scratch.drop(f"{name}{turn - 1}")
