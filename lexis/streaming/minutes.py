"""Live counts of predicted labels for each minute of arrival, corrected by late records.

Every micro-batch writes down by how much it changes each minute's counts.  A
minute is published once the stream has passed its end by a set delay, and
again, whole, whenever a later record changes it, so readers replace its rows
and never add to them.  All tables have one part for each micro-batch, which a
repeated batch replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.sources import store

CHANGES, PUBLISHED, CLOCK = "minute_changes", "minute_counts", "clock"


def _minute(time: str) -> Column:
    return F.date_trunc("minute", time).alias("window_start")


def _latest(spark: SparkSession, root: str, before: int | None = None) -> dt.datetime | None:
    """The latest arrival of all micro-batches, or of those before one."""
    clock = spark.read.parquet(f"{root}/{CLOCK}")
    return (clock if before is None else clock.where(F.col("batch_id") < before)).agg(F.max("latest")).first()[0]


class MinuteCounts:
    """Handler that counts the predictions that an earlier handler wrote.

    ``predictions`` names its table: line_id, received_at, prediction.  A minute is
    published when a record arrives ``delay`` after its end.
    """

    def __init__(self, predictions: str, delay: dt.timedelta = dt.timedelta(minutes=10)):
        self.predictions, self.delay = predictions, delay

    def __call__(self, spark: SparkSession, new: DataFrame, batch_id: int, root: str) -> None:
        store.write_batch(new.agg(F.max("received_at").alias("latest")), f"{root}/{CLOCK}", batch_id)
        store.write_batch(self.changes(spark, batch_id, root), f"{root}/{CHANGES}", batch_id)
        now, before = _latest(spark, root), _latest(spark, root, batch_id)
        changes = spark.read.parquet(f"{root}/{CHANGES}")
        touched = F.max(F.col("batch_id") == batch_id).alias("touched")
        due = changes.groupBy("window_start").agg(touched).where(self.passed(now) & (F.col("touched") | ~self.passed(before)))
        counts = changes.join(due, "window_start", "left_semi").groupBy("window_start", "prediction").agg(F.sum("records").alias("records"))
        store.write_batch(counts, f"{root}/{PUBLISHED}", batch_id)

    def passed(self, latest: dt.datetime | None) -> Column:
        """Whether a minute may be published when the latest arrival is this one."""
        if latest is None:
            return F.lit(False)
        return F.col("window_start") <= F.lit(latest - self.delay - dt.timedelta(minutes=1))

    def changes(self, spark: SparkSession, batch_id: int, root: str) -> DataFrame:
        """(window_start, prediction, records) to add; negative where an earlier delivery moves a line to another minute."""
        own = spark.read.parquet(f"{root}/{self.predictions}/batch_id={batch_id}")
        rows = own.select(_minute("received_at"), "prediction", F.lit(1).alias("records"))
        moved = store.read_batches(spark, f"{root}/moved")
        moved = None if moved is None else moved.where(F.col("batch_id") == batch_id).drop("batch_id")
        if moved is not None and not moved.isEmpty():
            known = spark.read.parquet(f"{root}/{self.predictions}").where(F.col("batch_id") < batch_id).select("line_id", "prediction")
            for time, sign in (("received_at", 1), ("known_at", -1)):
                rows = rows.union(known.join(moved, "line_id").select(_minute(time), "prediction", F.lit(sign)))
        return rows.groupBy("window_start", "prediction").agg(F.sum("records").alias("records"))

    def counts(self, spark: SparkSession, root: str, open_too: bool = True) -> DataFrame:
        """(window_start, prediction, records) as last published, and of the minutes that are still open."""
        published = spark.read.parquet(f"{root}/{PUBLISHED}")
        last = published.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
        found = published.join(last, ["window_start", "batch_id"], "left_semi").select("window_start", "prediction", "records")
        if open_too:
            waiting = spark.read.parquet(f"{root}/{CHANGES}").where(~self.passed(_latest(spark, root)))
            found = found.union(waiting.groupBy("window_start", "prediction").agg(F.sum("records")))
        return found.where("records > 0")
