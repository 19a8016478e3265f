"""Scoring of a live feed of bare text lines, each exactly once.

The lines carry no ids, times or topics, so equal lines all count.  What tells
them apart is their place in the source: Spark's checkpoint ties each
micro-batch to a stretch of the source, and a batch that runs again reads the
same stretch and replaces all that its first attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexis.operators import metrics
from lexis.sources import envelopes as env
from lexis.sources import store

#: Seconds between two looks at a stream that is about to stop.
LOOK = 0.2


def run_to_end(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait until the stream ends by itself, or stop it after ``timeout`` seconds.

    A micro-batch that runs when the time is up is finished first.  One that
    starts after it may be cut off; the next run repeats it.
    """
    def finished() -> int | None:
        progress = query.lastProgress
        return progress["batchId"] if progress else None

    try:
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout):
            last = finished()
            while query.isActive and query.status["isTriggerActive"] and finished() == last:
                query.awaitTermination(LOOK)
    finally:
        if query.isActive:
            query.stop()


def score_lines(lines: DataFrame, root: str, predict: Callable[[DataFrame], DataFrame],
                interval: str | None = "1 second", timeout: float | None = None) -> None:
    """Decode and score a stream of text lines.

    ``lines`` is any streaming frame with a string column ``value``: text files,
    a socket, the values of a message queue.  ``predict`` gets (rid, label, text)
    of a micro-batch's records and returns (rid, prediction).  The stream looks
    for new lines every ``interval`` and runs for ever or ``timeout`` seconds;
    with ``interval`` None it handles what is there and ends.  A later run with
    the same ``root`` goes on where this one stopped.

    Tables under ``root``, one part for each micro-batch: ``lines`` as they
    came, ``rejects`` with a reason, ``records``, ``predictions`` (label,
    prediction) and ``metrics``, the classification report of labelled records.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            store.write_batch(df, f"{root}/{name}", batch_id)
            return spark.read.schema(df.schema).parquet(f"{root}/{name}/batch_id={batch_id}")

        # Stored first: a source need not deliver its lines twice, and their numbers hold from here on.
        numbered = stored(batch.select(F.monotonically_increasing_id().alias("line_id"), F.lit(None).cast("string").alias("topic"),
                                       F.current_timestamp().alias("received_at"), "value"), "lines")
        decoded = env.with_reason(numbered).persist()  # both tables below come from it
        try:
            stored(env.rejects(decoded).drop("topic"), "rejects")
            rid = F.concat_ws(":", "line_id", "position").alias("rid")
            records = stored(env.sentiment_rows(env.records(decoded)).select(rid, "label", "text"), "records")
        finally:
            decoded.unpersist()
        found = stored(records.select("rid", "label").join(predict(records), "rid").select("label", "prediction"), "predictions")
        stored(metrics.classification_report(found.where("label is not null")), "metrics")

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/_checkpoint")
    run_to_end(writer.trigger(processingTime=interval).start() if interval else writer.trigger(availableNow=True).start(), timeout)
    spark = lines.sparkSession
    if not store.exists(spark, f"{root}/metrics"):
        handle(spark.createDataFrame([], "value string"), -1)  # nothing came yet: empty tables with their columns


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """(label, prediction, records) over all that was scored under ``root``; a null label is a value of its own."""
    return spark.read.parquet(f"{root}/predictions").groupBy("label", "prediction").agg(F.count("*").alias("records"))
