"""Near-duplicate vectors by learned binary codes and multi-index hashing.

Iterative quantisation learns a rotation after which the signs of a vector's
coordinates keep its neighbourhood, with each bit set for half of the vectors.
The code is cut into parts, and each part is the key of a hash table.  Vectors
that meet in a table are compared by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.common import Scratch, connected
from lexis.session import broadcast_small
from lexis.sources.tables import table

SIMILAR = 0.93
#: Vectors that the rotation is learned from at most, taken by hash.  All are indexed.
SAMPLE = 20_000
#: Bits of a code at most, and of the part that keys a table at least.  Shorter
#: keys find more of the pairs just above the limit and compare more vectors.
BITS, KEY_BITS = 64, 12
#: A vector also visits the keys that differ in one of its least certain bits of a part.
VISITS = 4
#: Vectors of one key that are compared in one go; more are split over tasks.
TOGETHER = 512


def learn_codes(x: np.ndarray, rounds: int = 50, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Projection (dimensions by bits) and thresholds of the codes for rows like ``x``."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    mean = x.mean(0)
    _, _, axes = np.linalg.svd((x - mean).T @ (x - mean))
    axes = axes[:BITS].T
    v = (x - mean) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(v.shape[1],) * 2))
    for _ in range(rounds):
        u, _, w = np.linalg.svd(np.sign(v @ turn).T @ v)
        turn = (u @ w).T
    return axes @ turn, np.median(x @ axes @ turn, axis=0)


def parts(bits: int) -> list[np.ndarray]:
    """Bit positions of each table's key."""
    return np.array_split(np.arange(bits), max(1, bits // KEY_BITS))


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1 in double precision; missing last components are 0."""
    x = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        x[i, :len(v)] = v.values.to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def entries(vectors: DataFrame, size: int, axes: np.ndarray, middle: np.ndarray) -> DataFrame:
    """One row per table and key under which a vector (node, label, copies, vector) can be found."""
    tables = parts(len(middle))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.uint64(1)
        for b in batches:
            if not b.num_rows:
                continue
            x = unit(b.column("vector"), size)
            far = x @ axes - middle
            powers = one << np.arange(len(middle), dtype=np.uint64)
            code = ((far > 0) * powers).sum(1, dtype=np.uint64)
            visits = np.zeros(len(x), np.uint64)
            flips = []
            for bits in tables:
                unsure = bits[np.abs(far[:, bits]).argsort(1)[:, :VISITS]]
                flips.append(powers[unsure])
                visits |= flips[-1].sum(1, dtype=np.uint64)
            for t, bits in enumerate(tables):
                mask = powers[bits].sum(dtype=np.uint64)
                for i in range(-1, flips[t].shape[1]):
                    key = (code if i < 0 else code ^ flips[t][:, i]) & mask
                    yield pa.record_batch(
                        [b.column("label"), pa.array(np.full(len(x), t, np.int32)), pa.array(key.view(np.int64)), pa.array(np.full(len(x), i >= 0)),
                         b.column("node"), b.column("copies"), pa.array(code.view(np.int64)), pa.array(visits.view(np.int64)), b.column("vector")],
                        ["label", "part", "key", "visiting", "node", "copies", "code", "visits", "vector"])

    return vectors.select("node", "label", "copies", "vector").mapInArrow(
        keyed, f"label long, part int, key long, visiting boolean, node long, copies long, code long, visits long, vector {vectors.schema['vector'].dataType.simpleString()}")


def link_groups(rows: dict[str, np.ndarray], x: np.ndarray, tables: list[np.ndarray], similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked row pairs within equal (group), each found in one table and key only.

    Row i is compared with row i + 1, i + 2 and so on while the group lasts,
    for all groups at once.
    """
    masks = [np.bitwise_or.reduce(np.uint64(1) << bits.astype(np.uint64)) for bits in tables]
    group, code, visits, part = (rows[k] for k in ("group", "code", "visits", "part"))
    ends = np.searchsorted(group, group, "right")
    left, found = np.arange(len(group)), []
    for step in range(1, len(group)):
        left = left[left + step < ends[left]]
        if not len(left):
            break
        a, b = left, left + step
        # Of a key that is split over tasks, two blocks meet here, or one with itself.
        use = (rows["split"][a] == 0) | (rows["block"][a] != rows["block"][b])
        # A pair counts where one visits the other's own key, or both are at their own.
        differ = code[a] ^ code[b]
        shown = visits[a] | visits[b]
        for t, mask in enumerate(masks):
            here = differ & mask
            n = np.bitwise_count(here)
            use &= ~((n == 0) | ((n == 1) & (here & shown != 0))) | (part[a] <= t)
        own = np.select([part[a] == t for t in range(len(masks))], [differ & m for m in masks], np.uint64(0))
        va, vb = rows["visiting"][a], rows["visiting"][b]
        both = (own & visits[a] != 0) & (own & visits[b] != 0)
        first = np.where(rows["node"][a] < rows["node"][b], va, vb)  # if each visits the other, the smaller one's visit counts
        use &= np.where(own == 0, ~va & ~vb, (np.bitwise_count(own) == 1) & (va != vb) & (~both | first))
        a, b = a[use], b[use]
        near = np.einsum("ij,ij->i", x[a], x[b]) >= similar
        found.append((a[near], b[near]))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(c) for c in zip(*found))


def linked(rows: DataFrame, size: int, bits: int, similar: float) -> DataFrame:
    """(node, links, root) from rows that are sorted by group: links found, and a node to hang on."""
    tables = parts(bits)

    def solve(t: pa.Table) -> pa.RecordBatch:
        r = {c: t.column(c).to_numpy() for c in t.column_names if c != "vector"}
        r |= {c: r[c].astype(np.int64).view(np.uint64) for c in ("code", "visits")}
        r["group"] = np.unique(np.rec.fromarrays([r[c] for c in ("label", "part", "key", "low", "high")]), return_inverse=True)[1]
        order = np.argsort(r["group"], kind="stable")
        r = {c: v[order] for c, v in r.items()}
        a, b = link_groups(r, unit(t.column("vector").combine_chunks(), size)[order], tables, similar)
        links, root = np.zeros(len(order), np.int64), np.arange(len(order))
        np.add.at(links, a, r["copies"][b])
        np.add.at(links, b, r["copies"][a])
        while True:
            least = np.minimum(root[a], root[b])
            if (root[a] == least).all() and (root[b] == least).all():
                break
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
        hit = links > 0
        return pa.record_batch([pa.array(r["node"][hit]), pa.array(links[hit]), pa.array(r["node"][root[hit]])], ["node", "links", "root"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Whole groups only: what follows the last change of group waits for more rows.
        waiting: list[pa.RecordBatch] = []
        held = 0
        for b in batches:
            waiting.append(b)
            held += b.num_rows
            if held < 40_000:
                continue
            t = pa.Table.from_batches(waiting)
            last = np.ones(t.num_rows, bool)
            for c in ("label", "part", "key", "low", "high"):
                v = t.column(c).to_numpy()
                last &= v == v[-1]
            cut = t.num_rows - int(last[::-1].argmin() if not last.all() else t.num_rows)
            if cut:
                yield solve(t.slice(0, cut))
            waiting = t.slice(cut).to_batches()
            held = t.num_rows - cut
        if held:
            yield solve(pa.Table.from_batches(waiting))

    return rows.mapInArrow(solved, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and their cosine is at
    least ``similar``.  Vectors without a label, of zeros, or with a null or
    non-finite component have no links.  A shorter vector counts as if filled
    up with zeros.  Equal vectors are compared once and counted as often as
    they occur, and pairs are counted where they meet, never listed.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    nodes = scratch.save(vectors.where(good).groupBy("label", F.col("embedding").alias("vector"))
                         .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("label", F.col("label").cast("long")), "nodes")
    size = nodes.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    axes, middle = learn_codes(unit(sample, size))
    rows = entries(nodes, size, axes, middle)
    key = ["label", "part", "key"]
    many = broadcast_small(scratch.save(rows.groupBy(*key).count().where(F.col("count") > TOGETHER), "many"))
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / TOGETHER).cast("int")
    rows = (rows.join(many, key, "left").withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .withColumn("split", (F.col("low") != F.col("high")).cast("int")).drop("_other", "count"))
    group = [*key, "low", "high"]
    found = scratch.save(linked(rows.repartition(*group).sortWithinPartitions(*group), size, len(middle), similar), "links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(scratch, found.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "component")
    known = nodes.join(counts, "node", "left").join(roots, "node", "left").select(
        F.col("label").alias("_label"), "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    return (vectors.join(known, (F.col("label").cast("long") == F.col("_label")) & (F.col("embedding") == F.col("vector")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
