"""Exact top-k search by inner product, dimension block by dimension block.

Vectors lie in blocks, one row of memory per dimension.  Scores grow by a few
dimensions at a time.  What the remaining dimensions can still add is at most
the product of the two vectors' remaining lengths, so candidates that cannot
reach the k-th best score any more are left out of the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.common import Scratch
from lexis.sources.tables import table

#: Vectors of a block of candidates and of queries, and dimensions that are added in one step.
CANDIDATES, QUERIES, STEP = 4096, 512, 16


def in_blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Pack (vec_id, embedding) into rows of up to ``most`` vectors: ids, size and values by dimension.

    Values are floor(256 * component).  Rows are packed where they lie.
    Shorter vectors are filled up with zeros.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                b = batch.slice(start, most)
                rows = [np.asarray(v.values.to_numpy(zero_copy_only=False), float) for v in b.column("embedding")]
                x = np.zeros((max(map(len, rows)), len(rows)))
                for i, v in enumerate(rows):
                    x[:len(v), i] = np.floor(256 * v)
                if not x.size or np.abs(x).max() < 1 << 24:  # exact in single precision
                    x = x.astype(np.float32)
                ids = b.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.record_batch([pa.array([ids.tobytes()], pa.binary()), pa.array([len(x)], pa.int32()), pa.array([x.tobytes()], pa.binary())], ["ids", "size", "x"])

    return vectors.select("vec_id", "embedding").mapInArrow(packed, "ids binary, size int, x binary")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def search_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's position, candidates' ids, scores) of each query's k best in one block.

    ``q`` and ``c`` hold a row per dimension.  ``floor`` has k-th best scores
    of earlier blocks, which this block must reach, and is raised here.
    """
    order = np.argsort(-(q * q).sum(1))
    q, c = q[order], c[order]

    def rest(x: np.ndarray) -> np.ndarray:
        """Length of each vector in the dimensions from each step on, a little too long."""
        tail = np.cumsum((x * x)[::-1], axis=0)[::-1]
        return np.sqrt(np.vstack([tail[::STEP], np.zeros(x.shape[1])])) * (1 + 1e-9) + 1e-6

    q_rest, c_rest = rest(q), rest(c)
    start = q[:STEP].T @ c[:STEP]
    for i in range(len(q_ids)):
        alive = np.flatnonzero(c_ids != q_ids[i])
        score = start[i][alive]
        if len(alive) > k:
            # The best so far, scored in full, show what the others must reach.
            lead = alive[np.argpartition(score, -k)[-k:]]
            floor[i] = max(floor[i], (q[:, i] @ c[:, lead]).min())
        for step in range(1, len(q_rest)):
            use = score + q_rest[step, i] * c_rest[step][alive] >= floor[i]
            alive, score = alive[use], score[use]
            d = slice(step * STEP, (step + 1) * STEP)
            if not len(alive) or d.start >= len(q):
                break
            score = score + q[d, i] @ c[d][:, alive]
        at = best(c_ids[alive], score, k)
        if len(at) == k:
            floor[i] = max(floor[i], score[at[-1]])
        yield i, c_ids[alive[at]], score[at]


def top_k(scratch: Scratch, queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best candidates with another id.

    Both inputs have (vec_id, embedding).  Vectors that are null or hold a
    null or non-finite component take no part.  Ties go to the smaller vec_id.
    Every block of queries meets every block of candidates once; a block pair
    returns at most k rows per query.
    """
    finite = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    asked = scratch.save(in_blocks(queries.where(finite).repartition(F.pmod("vec_id", F.lit(1 << 10))), QUERIES), "queries").toDF("q_ids", "q_size", "q")
    held = scratch.save(in_blocks(candidates.where(finite), CANDIDATES), "candidates")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                q_ids, c_ids = np.frombuffer(r["q_ids"], np.int64), np.frombuffer(r["ids"], np.int64)
                size = max(r["q_size"], r["size"], 1)
                q, c = (np.zeros((size, n)) for n in (len(q_ids), len(c_ids)))
                for x, raw, rows in ((q, r["q"], r["q_size"]), (c, r["x"], r["size"])):
                    x[:rows] = np.frombuffer(raw, np.float32 if len(raw) == 4 * rows * x.shape[1] else np.float64).reshape(rows, -1) if rows else 0
                floor = floors.setdefault(r["q_ids"], np.full(len(q_ids), -np.inf))
                found = list(search_block(q_ids, q, c_ids, c, k, floor))
                yield pa.record_batch([
                    pa.array(np.repeat(q_ids, [len(f[1]) for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                    pa.array(np.concatenate([f[2] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    pairs = held.crossJoin(asked).mapInArrow(searched, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k(Scratch(spark, "topk"), vectors.where("vec_id % 50 = 0"), vectors)
