"""Place documents on shards through a permutation-filled lookup table.

Every shard ranks the slots of a table of prime size by an order of its own.
The shards take turns, each claiming the first free slot of its order, until
the table is full.  All shards get an equal number of slots, and adding or
removing one moves few slots of the others.  A key then finds its shard by one
look into the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.session import new_run_dir
from lexis.sources.tables import table

#: A prime; at least a hundred slots for each shard keep the shares within one per cent.
SLOTS = 65_537
#: Shards that the documents table is placed on.
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """Owner of each slot.  ``slots`` must be a prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("needs distinct shards, at most as many as slots")
    owner: list[str | None] = [None] * slots
    turns = []
    for shard in sorted(shards):
        digest = hashlib.sha256(shard.encode()).digest()
        turns.append([shard, int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    free = slots
    while free:
        for turn in turns[:free]:
            shard, at, skip = turn
            while owner[at] is not None:
                at = (at + skip) % slots
            owner[at], turn[1] = shard, (at + skip) % slots
            free -= 1
    return owner


def place(docs: DataFrame, shards: Sequence[str], key: Column, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` by a hash of ``key``; columns of these names are replaced.

    The table has ``slots`` rows whatever the data, so it is broadcast, and no
    document moves.  Equal keys share a shard; a null key counts as a value.
    """
    owners = docs.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, slots))), "slot long, shard string")
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)))
    return placed.join(F.broadcast(owners), "slot")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder of Parquet files per shard.

    Rows are dealt out by ranges of shard and slot, so a task writes to few
    shards, and a shard with many rows is written by many tasks.
    """
    (placed.repartitionByRange("shard", "slot").write.option("maxRecordsPerFile", rows_per_file).option("compression", "zstd")
     .partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to the folders of their shards and return where each one lies.

    Documents go by their id, those without an id by their text.
    """
    docs = table(spark, data_dir, "documents")
    path = new_run_dir(spark, "shards")
    write_shards(place(docs, SHARDS, F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.col("doc_id"))), path)
    return spark.read.parquet(path).select("doc_id", "slot", "shard")
