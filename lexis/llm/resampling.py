"""Choose documents that resemble a target text set, by importance resampling.

Texts are bags of runs of one to three words, hashed into buckets.  A bucket
gains as much as it is more frequent in the target than in the documents.  A
document's weight is the sum of the gains of its runs, and adding Gumbel noise
to the weights makes the highest ones a draw without replacement.

Within a task, equal runs of words are counted once: an open-addressed table
in NumPy gives every different run a slot with its bucket and its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexis.llm.common import Scratch, add_rank
from lexis.llm.words import find_words, slices
from lexis.sources.tables import table

#: Buckets of word runs, and the words in the longest run.
BUCKETS, LONGEST = 10_000, 3
#: Bytes of text whose runs share a table.
BATCH = 1 << 20
#: Documents with fewer words are not drawn; share of the others that is; seed of the noise.
LEAST_WORDS, PERCENT, SEED = 20, 5, 42


class RunTable:
    """Slots of the different slices ``data[begin:end]``, found by xxhash64 and checked byte by byte.

    ``slot`` is each slice's slot; ``bucket`` and ``count`` belong to slots.
    """

    def __init__(self, data: bytes, begin: np.ndarray, end: np.ndarray, buckets: int, digest=xxh64_intdigest):
        padded = data + bytes(8)
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))  # the eight bytes from each place on
        self.begin, self.size = begin, end - begin
        keys = np.fromiter((digest(data[b:e]) for b, e in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))
        room = 1 << max(4, (2 * len(begin)).bit_length())
        owner = np.full(room, -1)
        self.slot = (keys & np.uint64(room - 1)).astype(np.int64)
        left = np.arange(len(begin))
        while len(left):
            at = self.slot[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]
            other = owner[at]
            found = keys[other] == keys[left]
            found[found] = self.equal(left[found], other[found])
            left = left[~found]
            self.slot[left] = (self.slot[left] + 1) & (room - 1)
        self.count = np.bincount(self.slot, minlength=room)
        self.bucket = np.zeros(room, np.uint16)
        used = np.flatnonzero(owner >= 0)
        firsts = owner[used]
        self.bucket[used] = [crc32(data[b:e]) % buckets for b, e in zip(begin[firsts].tolist(), end[firsts].tolist())]

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the slices ``a`` hold the same bytes as the slices ``b``."""
        same = self.size[a] == self.size[b]
        left = np.flatnonzero(same & (a != b))
        done = 0
        while len(left):
            x, y = a[left], b[left]
            beyond = np.maximum(8 - (self.size[x] - done), 0).astype(np.uint64) * np.uint64(8)
            differs = ((self.eights[self.begin[x] + done] ^ self.eights[self.begin[y] + done]) << beyond) != 0
            same[left[differs]] = False
            done += 8
            left = left[~differs & (self.size[x] > done)]
        return same


def hash_runs(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, runs, totals) for documents (doc_id, text).

    ``runs`` holds the bucket of every run of words as little-endian unsigned
    16-bit numbers.  Each task adds a row without ``runs`` whose ``totals`` are
    the counts of all buckets in its documents.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        names = ["doc_id", "n_words", "n_features", "runs", "totals"]
        for b in slices(batches, "text", BATCH):
            data, begin, end, text = find_words(b.column("text"))
            n_words = np.bincount(text, minlength=b.num_rows)
            starts, ends, owner = [], [], []
            for more in range(LONGEST):
                n = max(0, len(text) - more)
                inside = np.flatnonzero(text[:n] == text[more:])
                starts.append(begin[inside])
                ends.append(end[inside + more])
                owner.append(text[inside])
            owners = np.concatenate(owner)
            found = RunTable(data, np.concatenate(starts), np.concatenate(ends), buckets)
            totals += np.bincount(found.bucket, found.count, buckets).astype(np.int64)
            runs = found.bucket[found.slot][np.argsort(owners, kind="stable")].astype("<u2").tobytes()
            n_features = np.bincount(owners, minlength=b.num_rows)
            to = np.cumsum(n_features) * 2
            yield pa.record_batch([
                b.column("doc_id"), pa.array(n_words), pa.array(n_features),
                pa.array([runs[e - 2 * n:e] for e, n in zip(to.tolist(), n_features.tolist())], pa.binary()), pa.nulls(b.num_rows, pa.list_(pa.int64()))], names)
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                               pa.array([totals], pa.list_(pa.int64()))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, n_words long, n_features long, runs binary, totals array<long>")


def bucket_gains(hashed: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed frequencies in the target and in the documents."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("totals is not null").select(F.posexplode("totals").alias("bucket", "n")).groupBy("bucket").agg(F.sum("n").alias(name))

    both = counts(hashed, "s").join(counts(target, "t"), "bucket", "full").fillna(0)
    sums = both.agg(F.sum("s").alias("all_s"), F.sum("t").alias("all_t"))
    ratio = ((F.col("t") + 1) * (F.col("all_s") + buckets)).cast("double") / ((F.col("s") + 1) * (F.col("all_t") + buckets)).cast("double")
    gains = both.crossJoin(F.broadcast(sums)).select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect()  # one row a bucket
    return [gain for _, gain in sorted(gains)] or [0] * buckets


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank); ``rank`` is null for documents that are not drawn.

    ``docs`` has doc_id and text, ``target`` text.  Null and empty texts weigh
    nothing and are not drawn, as are all with fewer than ``least_words``
    words.  Rows that repeat a doc_id are separate documents with equal noise.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    hashed = scratch.save(hash_runs(docs), "runs")
    aims = scratch.save(hash_runs(target.select(F.lit(None).cast("long").alias("doc_id"), "text")), "target")
    gains = np.array(bucket_gains(hashed, aims), np.int64)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            weight = [int(gains[np.frombuffer(r.as_buffer(), "<u2")].sum()) for r in b.column("runs")]
            yield pa.record_batch([*b.columns[:3], pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    weights = hashed.where("runs is not null").select("doc_id", "n_words", "n_features", "runs").mapInArrow(
        weighed, "doc_id long, n_words long, n_features long, weight long")
    drawn_from = F.col("n_words") >= least_words
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = weights.select("*", (F.col("weight") + noise).alias("score"), (~drawn_from).alias("_out"), (-F.col("weight") - noise).alias("_low"))
    placed = add_rank(scratch, scored, ["_out"], ["_low", "doc_id"])
    number = placed.agg(F.floor(F.count_if(~F.col("_out")) * percent / 100).alias("_drawn"))
    return placed.crossJoin(F.broadcast(number)).select(  # one row
        "doc_id", "n_words", "n_features", "weight", "score",
        F.when(~F.col("_out") & (F.col("rank") < F.col("_drawn")), F.col("rank") + 1).alias("rank"))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document against the benchmark texts, and the places of those that are drawn."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("n_words")
