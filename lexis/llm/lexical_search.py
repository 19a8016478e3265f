"""Exact ranked word search by reading lists of postings in order of impact.

Documents are indexed in segments.  Within a segment every query word has a
list of the documents that hold it, those it speaks for most first.  A query
reads its lists side by side, a block at a time.  The part of a document's
score that was read is its lower bound; adding what each unread list can still
give makes the upper bound.  Reading ends when no other document can reach the
best ones and the scores of these are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.common import Scratch
from lexis.llm.words import find_words, slices
from lexis.sources.tables import table

#: Bytes of text in a segment, documents that a query returns, and queries that share an index.
SEGMENT, TOP, QUERIES = 1 << 24, 10, 10_000
#: Postings of each list in the first block; blocks double.
BLOCK = 64

SEGMENT_ROW = "doc_ids array<long>, sizes array<long>, words array<int>, held array<long>, docs binary, counts binary"


def index_segments(docs: DataFrame, words: list[bytes], most: int = SEGMENT) -> DataFrame:
    """One row a segment: its documents with their numbers of words, and postings of the given words.

    ``words`` are numbers in the given list, each in ``held`` documents;
    ``docs`` (places in ``doc_ids``) and ``counts`` hold the postings of one
    word after the other as 32-bit numbers.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(words)}.get
        for b in slices(batches, "text", most):
            sizes, pairs = [], []
            at = 0
            for part in slices([b], "text", 1 << 20):
                data, begin, end, text = find_words(part.column("text"))
                sizes.append(np.bincount(text, minlength=part.num_rows))
                which = np.fromiter((number(w, -1) for w in data.split()), np.int64, len(text))
                known = which >= 0
                pairs.append(np.stack(np.unique((which[known] << 32) | (text[known] + at), return_counts=True)))
                at += part.num_rows
            keys, counts = np.concatenate(pairs, 1)
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], counts[order]
            found, held = np.unique(keys >> 32, return_counts=True)
            yield pa.record_batch([
                pa.array([b.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                pa.array([found], pa.list_(pa.int32())), pa.array([held], pa.list_(pa.int64())),
                pa.array([(keys & 0xFFFFFFFF).astype("<u4").tobytes()], pa.binary()), pa.array([counts.astype("<u4").tobytes()], pa.binary())],
                ["doc_ids", "sizes", "words", "held", "docs", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(indexed, SEGMENT_ROW)


def read_best(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, top: int, floor: int = 1, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the ``top`` documents of at least ``floor``, from lists (places, falling impacts).

    Highest first, ties by ``doc_ids``.  Only documents that can still be
    among them are kept between blocks.
    """
    lower = np.zeros(len(doc_ids), np.int64)
    seen = np.zeros((len(lists), len(doc_ids)), bool)
    alive, met = np.ones(len(doc_ids), bool), np.zeros(len(doc_ids), bool)
    begin = 0
    while True:
        ahead = np.zeros(len(lists), np.int64)  # the most that the unread part of each list can give
        for i, (places, impacts) in enumerate(lists):
            now = places[begin:begin + block]
            lower[now] += impacts[begin:begin + block]
            seen[i, now] = met[now] = True
            if begin + block < len(places):
                ahead[i] = impacts[begin + block]
        begin, block = begin + block, block * 2
        near = np.flatnonzero(alive & met)
        upper = lower[near] + ahead.sum() - ahead @ seen[:, near]
        least = floor
        if len(near) >= top:
            least = max(floor, int(np.partition(lower[near], len(near) - top)[len(near) - top]))
        possible = upper >= least
        alive[near[~possible]] = False
        near, upper = near[possible], upper[possible]
        # A document that no list has shown yet can reach the sum of what lies ahead.
        if ahead.sum() < least and (upper == lower[near]).all():
            best = near[np.lexsort((doc_ids[near], -lower[near]))[:top]]
            return best, lower[best]


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents of each query (item_id, text), with scores above 0.

    A word counts once in a query.  Null and empty texts match nothing, a
    query without known words has no rows.  Documents that repeat are ranked
    each; those without doc_id come first among equals.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "search")
    results, waiting = [], []
    rows = queries.select("item_id", F.col("text").cast("binary")).toLocalIterator()
    while waiting := [r for r, _ in zip(rows, range(QUERIES))]:
        results.append(scratch.save(_search_block(scratch, docs, waiting, top, len(results)), f"best{len(results)}"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def _search_block(scratch: Scratch, docs: DataFrame, queries: list, top: int, turn: int) -> DataFrame:
    asked = [(r.item_id, sorted(set(find_words(pa.array([r.text], pa.binary()))[0].split()))) for r in queries]
    words = sorted({w for _, ws in asked for w in ws})
    number = {w: i for i, w in enumerate(words)}
    wanted = [(item, [number[w] for w in ws]) for item, ws in asked]
    segments = scratch.save(index_segments(docs, words), f"segments{turn}")

    totals = segments.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0).alias("n"), F.coalesce(F.sum("n"), F.lit(0)).alias("l")).first()
    held = segments.select(F.explode(F.arrays_zip("words", "held")).alias("w")).groupBy("w.words").agg(F.sum("w.held").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * totals.n + 2) / (2 * F.col("df") + 1))).alias("weight")
    weights = dict(held.select("words", weight).collect())  # one row for each word of the queries

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for item, _ in enumerate(wanted)}
        for b in batches:
            for row in range(b.num_rows):
                ids = b.column("doc_ids")[row].values
                missing = ids.is_null().to_numpy(zero_copy_only=False)
                ids = np.where(missing, np.iinfo(np.int64).min, ids.fill_null(0).to_numpy())
                sizes = b.column("sizes")[row].values.to_numpy()
                rest = 100 - 90 + 90 * sizes * totals.n // max(totals.l, 1)
                ends = np.cumsum(b.column("held")[row].values.to_numpy())
                places, counts = (np.frombuffer(b.column(c)[row].as_buffer(), "<u4").astype(np.int64) for c in ("docs", "counts"))
                impacts = 1_000_000_000 * counts // (1000 * counts + 8 * rest[places])
                lists = {}
                for word, begin, end in zip(b.column("words")[row].values.to_pylist(), np.r_[0, ends[:-1]], ends):
                    order = np.argsort(-impacts[begin:end], kind="stable")
                    lists[word] = places[begin:end][order], weights[word] * impacts[begin:end][order]
                for item, (_, terms) in enumerate(wanted):
                    held_ids, held_scores, held_missing = best[item]
                    floor = max(1, int(held_scores[-1])) if len(held_scores) == top else 1
                    found, scores = read_best([lists[t] for t in terms if t in lists], ids, top, floor)
                    all_ids, all_scores = np.r_[held_ids, ids[found]], np.r_[held_scores, scores]
                    order = np.lexsort((all_ids, -all_scores))[:top]
                    best[item] = all_ids[order], all_scores[order], np.r_[held_missing, missing[found]][order]
        for item, (ids, scores, missing) in best.items():
            yield pa.record_batch([pa.array([wanted[item][0]] * len(ids), pa.int64()), pa.array(ids, mask=missing), pa.array(scores)], ["item_id", "doc_id", "score"])

    found = segments.mapInArrow(answered, "item_id long, doc_id long, score long")
    # Two steps, so that a query's candidates from very many tasks do not meet in one.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item_id"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", place).where(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
