"""How well a continually learning text classifier does, day by day.

Each day's records are predicted from all records of earlier days, then learned.
Naive Bayes needs only counts for that.  They are kept by day, so a record that
arrives late corrects exactly the days after its own.  A micro-batch that brings
records of the latest day alone predicts those records and no others.

Every table has one part for each micro-batch, which a repeated batch replaces:

* ``learned``: by how much a batch changes each day's counts;
* ``learned_sums``: these changes added up, written now and then;
* ``day_predictions``: all days' counts of (label, prediction) after the batch;
* ``day_quality``: the figures that follow from them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.functions import text as tx
from lexis.operators import metrics, naive_bayes
from lexis.operators.features import term_counts
from lexis.session import broadcast_small, materialize
from lexis.sources import store
from lexis.streaming.ingest import read_records

LEARNED, SUMS, PREDICTIONS, QUALITY = "learned", "learned_sums", "day_predictions", "day_quality"
QUALITY_SCHEMA = "day date, trained_on bigint, records bigint, accuracy double, weighted_f1 double"
#: Stands for the record itself among its words, so that records are counted like words.
RECORD = ""
#: Micro-batches from one table of sums to the next.
MERGE_EVERY = 20


def sum_before(counts: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``asked`` (day, keys) with n: the sum of ``counts`` (day, keys, n) over all days before."""
    rows = counts.select("day", *keys, "n", F.lit(False).alias("asked")).union(asked.select("day", *keys, F.lit(0), F.lit(True)))
    earlier = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("asked").drop("asked")


def models_by_day(counts: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(model, classes) of Naive Bayes for each day, learned from the days before it.

    ``counts`` has (day, label, term, n), ``asked`` the (day, term) to have
    probabilities for.  Words that no earlier day has are left out, and so are
    days without earlier records.
    """
    is_record = F.col("term") == RECORD
    labels = broadcast_small(counts.select("label").distinct())
    days = asked.select("day").distinct()
    by_label = counts.groupBy("day", "label").agg(F.sum(F.when(is_record, F.col("n")).otherwise(0)).alias("docs"),
                                                  F.sum(F.when(is_record, 0).otherwise(F.col("n"))).alias("words"))
    docs, words = (sum_before(by_label.withColumnRenamed(c, "n"), days.crossJoin(labels), ["label"]).withColumnRenamed("n", c) for c in ("docs", "words"))
    first_seen = counts.where(~is_record).groupBy("term").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("n"))
    vocabulary = sum_before(first_seen, days, []).withColumnRenamed("n", "v")
    trained = docs.where("docs > 0").join(words, ["day", "label"]).join(vocabulary, "day")
    classes = trained.select("day", "label", "words", "v", F.col("label").alias("tie"),
                             F.log(F.col("docs") / F.sum("docs").over(Window.partitionBy("day"))).alias("log_prior"))

    asked = asked.where(~is_record)
    seen = counts.join(asked.select("term").distinct(), "term", "left_semi")
    known = sum_before(seen, asked.crossJoin(labels), ["term", "label"]) \
        .withColumn("total", F.sum("n").over(Window.partitionBy("term", "day"))).where("total > 0")
    model = known.join(classes, ["day", "label"]).select("day", "label", "term", F.log((F.col("n") + 1) / (F.col("words") + F.col("v"))).alias("log_prob"))
    return model, classes


class DailyQuality:
    """Handler that predicts each day's records from earlier days and learns from them.

    ``examples`` turns decoded records into (rid, line_id, received_at, label,
    text), where neither label nor text is null.
    """

    def __init__(self, examples: Callable[[DataFrame], DataFrame]):
        self.examples = examples

    def by_day(self, records: DataFrame, time: str = "received_at") -> DataFrame:
        return self.examples(records).select(F.to_date(time).alias("day"), "rid", "line_id", "label", "text")

    def __call__(self, spark: SparkSession, new: DataFrame, batch_id: int, root: str) -> None:
        added = self.by_day(new)
        moved = self.moved(spark, batch_id, root)
        changes = added.select("day", "label", "text", F.lit(1).alias("n"))
        first_moved = None
        if moved is not None:
            changes = changes.unionByName(moved)
            first_moved = moved.agg(F.min("day")).first()[0]
        terms = F.explode(F.concat(F.array(F.lit(RECORD)), tx.words("text"))).alias("term")
        changes = changes.select("day", "label", terms, "n").groupBy("day", "label", "term").agg(F.sum("n").alias("n")).where("n != 0")
        store.write_batch(changes, f"{root}/{LEARNED}", batch_id)
        first_new = added.agg(F.min("day")).first()[0]
        # From this day on, what was learned before has changed.
        redo = min(day for day in (first_new and first_new + dt.timedelta(days=1), first_moved, dt.date.max) if day)
        self.predict(spark, added, redo, batch_id, root)
        store.write_batch(day_quality(spark.read.parquet(f"{root}/{PREDICTIONS}/batch_id={batch_id}")), f"{root}/{QUALITY}", batch_id)

    def moved(self, spark: SparkSession, batch_id: int, root: str) -> DataFrame | None:
        """Known records that an earlier delivery puts on another day: n is 1 for the new day and -1 for the old one."""
        moved = store.read_batches(spark, f"{root}/moved")
        if moved is None:
            return None
        moved = moved.where((F.col("batch_id") == batch_id) & (F.to_date("received_at") != F.to_date("known_at")))
        if moved.isEmpty():
            return None
        known = self.by_day(spark.read.parquet(f"{root}/records").where(F.col("batch_id") < batch_id)).drop("day")
        days = F.explode(F.array(*(F.struct(F.to_date(time).alias("day"), F.lit(n).alias("n")) for time, n in (("received_at", 1), ("known_at", -1)))))
        return known.join(moved.select("line_id", days.alias("to")), "line_id").select("to.day", "label", "text", "to.n")

    def learned(self, spark: SparkSession, batch_id: int, root: str) -> DataFrame:
        """(day, label, term, n) after a micro-batch, adding up at most ``MERGE_EVERY`` batches."""
        last = store.last_batch(spark, f"{root}/{SUMS}", batch_id)
        changes = spark.read.parquet(f"{root}/{LEARNED}")
        if last is None:
            parts = changes.drop("batch_id")
        else:
            parts = changes.where(F.col("batch_id") > last).drop("batch_id").unionByName(spark.read.parquet(f"{root}/{SUMS}/batch_id={last}"))
        sums = parts.groupBy("day", "label", "term").agg(F.sum("n").alias("n")).where("n > 0")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            store.write_batch(sums, f"{root}/{SUMS}", batch_id)
            return spark.read.parquet(f"{root}/{SUMS}/batch_id={batch_id}")
        return sums

    def predict(self, spark: SparkSession, added: DataFrame, redo: dt.date, batch_id: int, root: str) -> None:
        """Predict the new records before day ``redo`` and all records from then on."""
        again = self.by_day(read_records(spark, root, since=redo).where(F.col("batch_id") <= batch_id)).where(F.col("day") >= redo)
        due = added.where(F.col("day") < redo).unionByName(again).persist()
        try:
            terms = F.explode(F.concat(F.array(F.lit(RECORD)), F.array_distinct(tx.words("text")))).alias("term")
            # Both tables are needed in several places of the models, and would be built from the texts for each of them.
            asked = materialize(due.select("day", terms).distinct(), "asked")
            model, classes = models_by_day(materialize(self.learned(spark, batch_id, root), "learned"), asked)
            counted = term_counts(due, "rid", tx.words("text"), ["day"]).withColumnRenamed("count", "value")
            predicted = naive_bayes.predict(counted, due, model, classes, "rid", keys=["day"])
            pairs = metrics.confusion(due.join(predicted, ["day", "rid"], "left"), keys=["day"])
            last = store.last_batch(spark, f"{root}/{PREDICTIONS}", batch_id)
            if last is not None:
                pairs = pairs.unionByName(spark.read.parquet(f"{root}/{PREDICTIONS}/batch_id={last}").where(F.col("day") < redo))
            store.write_batch(pairs.groupBy("day", "label", "prediction").agg(F.sum("rows").alias("rows")).coalesce(1), f"{root}/{PREDICTIONS}", batch_id)
        finally:
            due.unpersist()


def day_quality(pairs: DataFrame) -> DataFrame:
    """Figures of each day but the first, from its counts of (label, prediction)."""
    records = F.sum("support")
    days = metrics.per_class(pairs, ["day"]).groupBy("day").agg(
        records.alias("records"), (F.sum("correct") / records).alias("accuracy"), (F.sum(F.col("f1") * F.col("support")) / records).alias("weighted_f1"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    return days.withColumn("trained_on", F.sum("records").over(earlier)).where("trained_on > 0") \
        .select("day", "trained_on", "records", "accuracy", "weighted_f1")


def read_quality(spark: SparkSession, root: str) -> DataFrame:
    """(day, trained_on, records, accuracy, weighted_f1) after the last micro-batch."""
    last = store.last_batch(spark, f"{root}/{QUALITY}")
    if last is None:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return spark.read.parquet(f"{root}/{QUALITY}/batch_id={last}")
