"""Exactly-once ingest of the envelope stream with Structured Streaming.

The stream is read with a fixed schema and handled in ``foreachBatch``:

1. lines repeated inside the micro-batch keep their earliest delivery;
2. lines already committed by an earlier micro-batch are dropped (join with
   the index of committed lines near them); where such a replay was received
   earlier than the line before it, its time is noted, and readers of the
   tables see it;
3. decoded records and rejected lines are written to the partition of this
   micro-batch, replacing whatever an interrupted earlier attempt left;
4. downstream handlers run on the new records;
5. the line index of the batch is written last, as its commit record.

Spark's checkpoint records which micro-batches finished, so a restart
re-runs at most the last one, and step 3 makes that re-run harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.session import broadcast_small
from lexis.sources import envelopes as env
from lexis.sources import store
from lexis.streaming import seen
from lexis.streaming.feed import run_to_end

Handler = Callable[[SparkSession, DataFrame, int, str], None]

#: Size of the files in a micro-batch; a larger file is one of its own.
BATCH_BYTES = 128 << 20


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to stop a micro-batch half-way."""


class EnvelopeIngest:
    """The foreachBatch body of the ingest stream; ``root`` holds its tables."""

    def __init__(self, root: str, handlers: Sequence[Handler] = (), fail_batch: int | None = None):
        self.root = root
        self.handlers = list(handlers)
        self.fail_batch = fail_batch

    @property
    def records_table(self) -> str:
        return f"{self.root}/records"

    @property
    def rejects_table(self) -> str:
        return f"{self.root}/rejects"

    @property
    def lines_table(self) -> str:
        return f"{self.root}/lines"

    @property
    def moved_table(self) -> str:
        return f"{self.root}/moved"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.handle(batch, batch_id)

    def handle(self, batch: DataFrame, batch_id: int, empty: bool = False) -> None:
        """Write the tables of a micro-batch; one without lines is skipped unless ``empty``."""
        spark = batch.sparkSession
        # The source is read and its lines are decoded once, for all that follows.
        arrived = lines = env.with_reason(env.unique_lines(batch)).persist()
        again = moved = None
        try:
            earlier = seen.committed_near(spark, self.lines_table, lines, batch_id)
            if not empty and lines.isEmpty():
                return
            if earlier is not None:
                again = lines.select("line_id", "received_at").join(earlier, "line_id").persist()
                lines = lines.join(broadcast_small(again.select("line_id")), "line_id", "left_anti")
                moved = again.where(F.col("received_at") < F.col("known_at"))
            store.write_batch(env.records(lines), self.records_table, batch_id)
            store.write_batch(env.rejects(lines), self.rejects_table, batch_id)
            index = lines.select("line_id", "received_at")
            if moved is not None:
                store.write_batch(moved, self.moved_table, batch_id)
                index = index.unionByName(spark.read.parquet(f"{self.moved_table}/batch_id={batch_id}").drop("known_at"))
            if self.fail_batch == batch_id:
                self.fail_batch = None
                raise InjectedFailure(f"stopped inside micro-batch {batch_id}")
            new_records = spark.read.parquet(f"{self.records_table}/batch_id={batch_id}")
            for handler in self.handlers:
                handler(spark, new_records, batch_id, self.root)
            seen.commit(index, self.lines_table, batch_id)
        finally:
            for held in (arrived, again):
                if held is not None:
                    held.unpersist()


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source can watch.

    A folder is watched as it is; a single Parquet file is turned into a
    one-file glob in its folder, since the stream source lists folders.
    """
    if store.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return source


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The envelope lines of a file or folder as a stream with a fixed schema.

    A micro-batch takes waiting files up to ``BATCH_BYTES``, so a backlog of small
    files costs no more than a few large ones, or up to ``files_per_trigger`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(env.LINE_SCHEMA).option(*limit).parquet(stream_path(spark, source))


def run_ingest(spark: SparkSession, source: str | DataFrame, root: str, handlers: Sequence[Handler] = (),
               fail_batch: int | None = None, interval: str | None = None, timeout: float | None = None,
               files_per_trigger: int = 1) -> None:
    """Run the ingest stream until the available input is consumed.

    ``source`` is a Parquet file or folder, or any streaming DataFrame with
    the columns of ``LINE_SCHEMA``, such as ``line_stream`` for micro-batches by size.  With ``interval`` the stream triggers at
    that processing-time interval and runs until ``timeout`` seconds;
    otherwise it processes everything available and stops.  Restarting with
    the same ``root`` resumes from the checkpoint.  A stream that brought no
    lines yet is handled as one empty batch, so that all tables exist.
    """
    body = EnvelopeIngest(root, handlers, fail_batch)
    lines = source if isinstance(source, DataFrame) else line_stream(spark, source, files_per_trigger)
    writer = lines.writeStream.foreachBatch(body).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    run_to_end(writer.start(), timeout if interval else None)
    if not store.exists(spark, body.records_table):
        body.handle(spark.createDataFrame([], env.LINE_SCHEMA), -1, empty=True)


def _at_earliest_delivery(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """``rows`` with received_at moved back where a later micro-batch held an earlier delivery."""
    moved = store.read_batches(spark, f"{root}/moved")
    if moved is None:
        return rows
    first = moved.groupBy("line_id").agg(F.min("received_at").alias("_first"))
    return rows.join(first, "line_id", "left").withColumn("received_at", F.least("received_at", "_first")).select(*rows.columns)


def read_records(spark: SparkSession, root: str, since: dt.date | None = None, batches: Sequence[int] | None = None) -> DataFrame:
    """All decoded records of an ingest root, or those that the named micro-batches brought.

    ``since`` leaves out files and records that only hold arrivals before that
    day; a record that an earlier delivery moves before it may remain.
    """
    table = f"{root}/records"
    paths = [table] if batches is None else [f"{table}/batch_id={n}" for n in batches]
    records = spark.read.option("basePath", table).parquet(*paths)
    if since is not None:
        records = records.where(F.col("received_at") >= F.lit(since).cast("timestamp"))
    return _at_earliest_delivery(spark, root, records)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All lines of an ingest root that are not envelopes."""
    return _at_earliest_delivery(spark, root, spark.read.parquet(f"{root}/rejects"))
