"""Document quality: Naive Bayes features under a linear hinge-loss model.

Text is described by which byte trigrams it holds, and by whether words are
often followed by themselves.  Each indicator is scaled by the log ratio of
its smoothed frequency in good and in poor texts, and a linear model with
hinge loss is fitted on the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexis.sources.tables import table

HASHED = 1 << 18
#: Shares of doubled words ("the the") that have an indicator each.
DOUBLED = (0.02, 0.05, 0.2)
BUCKETS = HASHED + len(DOUBLED)
#: Labelled rows that a fit uses at most; a larger set is sampled by a hash of the id.
MAX_EXAMPLES = 16_000


def indicators(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Sorted indicators that hold for a text; ``seen`` is an all-false work array."""
    b = np.frombuffer(f"  {text or ''}  ".encode(), np.uint8).astype(np.uint32)
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    seen[(code * np.uint32(2654435761)) >> np.uint32(14)] = True
    words = (text or "").split()
    doubled = sum(map(eq, words, words[1:]))
    for i, share in enumerate(DOUBLED):
        seen[HASHED + i] = doubled > share * len(words)
    found = np.flatnonzero(seen)
    seen[found] = False
    return found.astype(np.int32)


def descend(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, cost: float, epochs: int, seed: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, one dual variable at a time.

    A row is ratio[i] / sqrt(number of its indicators) at each indicator i, and 1
    at the bias.  The rarer class weighs as much in total as the other one.
    """
    w, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(y))
    values = [ratio[f] / np.sqrt(len(f)) for f in rows]
    square = np.array([v @ v + 1 for v in values])
    limit = np.where(y > 0, cost * len(y) / (2 * max(1, (y > 0).sum())), cost * len(y) / (2 * max(1, (y < 0).sum())))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(y)):
            f, v = rows[i], values[i]
            new = min(max(alpha[i] - (y[i] * (w[f] @ v + bias) - 1) / square[i], 0.0), limit[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[f] += step * v
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return w, bias


def fit_rows(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7) -> dict:
    """Model of (sparse rows, 0/1 labels): indicator weights, bias and the score's slope and centre.

    The weights returned include the log ratios.  Slope and centre turn a
    margin into a probability; they are fitted on margins of every fifth row
    by a model that has not seen it.
    """
    y = np.where(labels > 0, 1.0, -1.0)

    def fitted(use: np.ndarray) -> tuple[np.ndarray, float]:
        counts = {s: np.ones(BUCKETS) for s in (1.0, -1.0)}
        for i in use:
            counts[y[i]][rows[i]] += 1
        ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
        w, bias = descend([rows[i] for i in use], y[use], ratio, cost, epochs, seed)
        return w * ratio, bias

    every = np.arange(len(y))
    apart = every[every % 5 == 0]
    w, bias = fitted(every[every % 5 != 0])
    m = np.array([w[rows[i]].sum() / np.sqrt(len(rows[i])) for i in apart]) + bias
    slope, centre = 1.0, 0.0
    target = np.where(y[apart] > 0, ((y[apart] > 0).sum() + 1) / ((y[apart] > 0).sum() + 2), 1 / ((y[apart] < 0).sum() + 2))
    for _ in range(100):  # Newton steps of a logistic fit with two unknowns
        p = 1 / (1 + np.exp(-np.clip(slope * m + centre, -30, 30)))
        g, h = p - target, p * (1 - p) + 1e-9
        a = np.array([[h @ (m * m) + 1e-3, h @ m], [h @ m, h.sum() + 1e-3]])
        step = np.linalg.solve(a, [g @ m + 1e-3 * (slope - 1), g.sum()])
        slope, centre = slope - step[0], centre - step[1]
        if abs(step).max() < 1e-6:
            break
    w, bias = fitted(every)
    return {"w": w.astype(np.float32), "bias": bias, "slope": max(slope, 1e-3), "centre": centre}


def fit_quality(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict:
    """Fit on ``examples`` (text, label 0 or 1), at most ``max_examples`` rows of them.

    The rows are turned into indicator sets where they lie; one task fits the
    bounded sample and returns one array of weights.  Without a row of each
    label every text scores the share of label 1 (0.5 without any row).
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, bool)
        for b in batches:
            found = [indicators(t, seen).tobytes() for t in b.column("text").to_pylist()]
            yield pa.record_batch([pa.array(found, pa.binary()), b.column("label").cast(pa.int32())], ["f", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for b in batches:
            rows += [np.frombuffer(x, np.int32) for x in b.column("f").to_pylist()]
            labels += b.column("label").to_pylist()
        labels = np.array(labels[:max_examples], int)
        if len(set(labels.tolist())) < 2:
            p = (labels.sum() + 1) / (len(labels) + 2)
            m = {"w": np.zeros(BUCKETS, np.float32), "bias": 0.0, "slope": 1.0, "centre": float(np.log(p / (1 - p)))}
        else:
            m = fit_rows(rows[:max_examples], labels)
        yield pa.record_batch([pa.array([m["w"].tobytes()], pa.binary())] + [pa.array([float(m[k])]) for k in ("bias", "slope", "centre")],
                              ["w", "bias", "slope", "centre"])

    sets = examples.select("text", "label").mapInArrow(described, "f binary, label int")
    # Rows meet in a set order, so that the fit does not depend on how they arrive.
    one = sets.repartition(1).sortWithinPartitions(F.xxhash64("f"), "label").mapInArrow(fit, "w binary, bias double, slope double, centre double").first()
    if one is None:  # no example at all
        return {"w": np.zeros(BUCKETS, np.float32).tobytes(), "bias": 0.0, "slope": 1.0, "centre": 0.0}
    return one.asDict() | {"w": bytes(one.w)}


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) for the whole ``text`` of each row.

    A null text scores as an empty one.  Other columns pass unread; a column
    named score is replaced.
    """
    rest = [c for c in docs.columns if c != "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, seen = np.frombuffer(model["w"], np.float32), np.zeros(BUCKETS, bool)
        for b in batches:
            m = np.empty(b.num_rows)
            for i, t in enumerate(b.column("text")):
                f = indicators(t.as_py(), seen)
                m[i] = w[f].sum(dtype=float) / np.sqrt(len(f))
            z = model["slope"] * (m + model["bias"]) + model["centre"]
            yield pa.record_batch([*(b.column(c) for c in rest), pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], [*rest, "score"])

    kept = docs.select(*rest)
    return kept.mapInArrow(scored, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no fit learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """(text, label) of a bounded sample of labelled documents that are not held out.

    The sample is the ids with the smallest hashes, so it is the same in every
    run.  Its size is bounded, so it is broadcast and the texts stay in place.
    """
    ids = (labels.where(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(F.max("quality").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")


#: Documents that score less are poor.  Low, because a good text is costlier to lose than a poor one to keep.
CUT = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels teach the model on four fifths of the ids only."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(labelled_texts(docs, table(spark, data_dir, "labels")))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score at least ``CUT``, with their columns as they were."""
    model = fit_quality(labelled_texts(docs, labels))
    own = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]
    scored = score_quality(docs.select(*own, "text"), model).where(F.col("score") >= CUT)
    return scored.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))
