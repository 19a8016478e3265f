"""Near-duplicate texts by weighted MinHash over TF-IDF word shingles.

A text is a multiset of shingles (five words in a row); common shingles weigh
less.  Improved consistent weighted sampling draws samples that two texts
share with the probability of their weighted Jaccard similarity.  Texts that
share a band of samples are compared in full, and links join into groups.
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

WORDS, SIMILAR = 5, 0.8
#: Samples per text: 12 bands of 4 find a pair at similarity 0.8 with probability 0.998.
BANDS, ROWS = 12, 4
#: Texts of a band's largest group that the band's other texts are compared with.
GUIDES = 8
#: Features kept with each early feature, to tell a pair's first shared feature from later ones.
RECENT = 4
#: Shingles in more than this share of the texts count as common.
COMMON = 0.01
#: Counters of text frequency.  Each is too high by about (shingles per text) / COUNTERS of the texts.
COUNTERS = 1 << 18
#: Rows in the table of random numbers behind the samples.
DRAWS = 1 << 14

BASE = 0x100000001B3


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hashes the words and shingles of a text without a Python object for each."""

    def __init__(self) -> None:
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        letters = np.frombuffer(b"0123456789_abcdefghijklmnopqrstuvwxyz", np.uint8)
        self.inside = np.arange(256) >= 128  # parts of characters outside ASCII count as letters
        self.inside[letters] = True
        self.up = self.down = np.ones(0, np.uint64)

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """BASE to the powers 0 to n - 1, and their inverses, modulo 2 ** 64."""
        if len(self.up) < n:
            size = max(2 * n, 1 << 16)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size, f, np.uint64)]) for f in (BASE, pow(BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    def words(self, text: str) -> np.ndarray:
        """A hash for each lower-cased word, wherever in a text it stands."""
        b = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
        inside = self.inside[b]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = self.powers(len(b))
        total = np.r_[np.uint64(0), np.cumsum(self.values[b] * up)]
        return mixed((total[ends] - total[starts]) * down[starts])

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """A hash for each run of WORDS words; a shorter text is one shingle."""
        n = min(WORDS, len(words))
        if not n:
            return words
        up, _ = self.powers(WORDS)
        return mixed(sum(words[i:len(words) - n + 1 + i] * up[i] for i in range(n)))

    def key(self, words: np.ndarray) -> int:
        """One number for the whole sequence of words."""
        up, _ = self.powers(len(words) + 1)
        return int(mixed(np.array([np.sum(words * up[1:]) + np.uint64(len(words))])).view(np.int64)[0])


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)) % np.uint64(COUNTERS)


def common_weights(scratch: Scratch, docs: DataFrame) -> np.ndarray:
    """Weight of the shingles behind each counter, 63 for rare ones, from all texts.

    Every task counts into an array of fixed size, and only counters of common
    shingles reach the driver: at most (shingles per text) / COMMON, whatever
    the number of texts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, n, total = Shingler(), np.zeros(COUNTERS, np.int64), 0
        for b in batches:
            for t in b.column(0).to_pylist():
                n[np.unique(counter(made.shingles(made.words(t)))).astype(np.int64)] += 1
                total += 1
        at = np.flatnonzero(n)
        yield pa.record_batch([pa.array(np.r_[-1, at]), pa.array(np.r_[total, n[at]])], ["counter", "n"])

    sums = scratch.save(docs.where("text is not null").select("text").mapInArrow(counted, "counter long, n long")
                        .groupBy("counter").agg(F.sum("n").alias("n")), "frequencies")
    total = sums.where("counter = -1").agg(F.sum("n")).first()[0] or 0
    weights = np.full(COUNTERS, 63, np.uint32)
    for r in sums.where((F.col("counter") >= 0) & (F.col("n") > COMMON * total)).collect():
        weights[r.counter] = round(63 * np.log(r.n / total) / np.log(COMMON))
    return weights


def features(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sorted features of a text: one for each time that a shingle occurs.

    The upper 26 bits tell shingle and occurrence, the lower 6 its weight: 1 +
    bits / 63.  So the multiset turns into a set, and a shingle weighs its
    frequency in the text times its inverse frequency in all texts.
    """
    s = np.sort(shingles)
    first = np.r_[True, s[1:] != s[:-1]]
    at = np.arange(len(s))
    again = at - np.maximum.accumulate(np.where(first, at, 0))
    code = mixed(s + again.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    return np.unique((code.astype(np.uint32) & np.uint32(0xFFFFFFC0)) | weights[counter(s).astype(np.int64)])


def weight(found: np.ndarray) -> np.ndarray:
    return 1 + (found & np.uint32(63)) / np.float32(63)


class Sampler:
    """Improved consistent weighted sampling of weighted features."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        size = (DRAWS, BANDS * ROWS)
        self.r = draw.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, size)).astype(np.float32)
        self.beta = draw.random(size, np.float32)
        # Most features are rare and weigh 2, so their draws are worked out once.
        self.rare = self.draws(np.arange(DRAWS), np.full(DRAWS, 2, np.float32))

    def draws(self, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each feature and sample: how late it comes (the first is taken), and its level."""
        r, beta = self.r[at], self.beta[at]
        t = np.floor(np.log(weights)[:, None] / r + beta)
        return self.log_c[at] - r * (t - beta + 1), t

    def bands(self, found: np.ndarray) -> np.ndarray:
        """A hash for each band of samples of a set of features."""
        least = np.full(BANDS * ROWS, np.inf, np.float32)
        sample = np.zeros(BANDS * ROWS, np.uint64)
        every = np.arange(BANDS * ROWS)
        for i in range(0, len(found), 4096):  # bounds the memory for long texts
            part = found[i:i + 4096]
            at = (part >> np.uint32(6)) % np.uint32(DRAWS)
            late = self.rare[0][at]
            common = np.flatnonzero((part & np.uint32(63)) != 63)
            own = self.draws(at[common], weight(part[common]))
            late[common] = own[0]
            best = late.argmin(0)
            level = self.rare[1][at[best], every]
            if len(common):
                place = np.searchsorted(common, best).clip(max=len(common) - 1)
                level = np.where(common[place] == best, own[1][place, every], level)
            late = late[best, every]
            new = late < least
            least = np.where(new, late, least)
            sample = np.where(new, mixed((part[best].astype(np.uint64) << np.uint64(20)) + level.astype(np.int64).view(np.uint64)), sample)
        rows = sample.reshape(BANDS, ROWS) * (2 * np.arange(ROWS, dtype=np.uint64) + np.uint64(1))
        return mixed(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def signed_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, key, bands, features) for each row; only doc_id for a text without words."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, sampler = Shingler(), Sampler()
        for b in batches:
            keys, bands, sets = [], [], []
            for t in b.column("text").to_pylist():
                words = made.words(t or "")
                found = features(made.shingles(words), weights) if len(words) else None
                keys.append(None if found is None else made.key(words))
                bands.append(None if found is None else sampler.bands(found))
                sets.append(None if found is None else found.tobytes())
            yield pa.record_batch([b.column("doc_id"), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                                  ["doc_id", "key", "bands", "features"])

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, key long, bands array<long>, features binary")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sets of features."""
    every = np.concatenate([a, b])
    every.sort()
    shared = weight(every[1:][every[1:] == every[:-1]]).sum(dtype=float)
    return shared / (weight(every).sum(dtype=float) - shared)


def feature_sets(signed: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, features) once for each of the ``keys``."""
    return signed.select("key", "features").join(broadcast_small(keys.toDF("key")), "key", "left_semi").groupBy("key").agg(F.max("features").alias("features"))


def compare(scratch: Scratch, signed: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Add ``similar`` to pairs (a, b) of keys, from the texts' whole feature sets."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)) for x, y in zip(b.column("fa"), b.column("fb"))]
            yield pa.record_batch([b.column("a"), b.column("b"), pa.array(found, pa.float64())], ["a", "b", "similar"])

    pairs = scratch.save(pairs, f"{name}-pairs")
    sets = scratch.save(feature_sets(signed, pairs.select("a").union(pairs.select("b")).distinct()), f"{name}-sets")
    both = pairs.join(sets.toDF("a", "fa"), "a").join(sets.toDF("b", "fb"), "b")
    out = scratch.save(both.select("a", "b", "fa", "fb").mapInArrow(compared, "a long, b long, similar double"), name)
    scratch.drop(f"{name}-sets", f"{name}-pairs")
    return out


def rarest(sets: DataFrame, similar: float) -> DataFrame:
    """(key, part, feature, before, total, recent): the rarest features of each text, as far as a link needs.

    Take the features of two texts in one order, rare ones first.  If the
    texts are at least ``similar``, a feature that they share comes before
    either has spent 1 - similar of its weight.  ``before`` is the weight spent
    and ``recent`` holds the last few features before this one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, part, raw in zip(b.column("key"), b.column("part"), b.column("features")):
                f = np.frombuffer(raw.as_buffer(), np.uint32)
                f = f[np.lexsort((f, 63 - (f & np.uint32(63))))]
                w = weight(f).astype(float)
                before = np.cumsum(w) - w
                n = int(np.searchsorted(before, (1 - similar) * w.sum() + 1e-6, "right"))
                last = np.lib.stride_tricks.sliding_window_view(np.r_[np.full(RECENT, -1), f], RECENT)[:n]
                real = last >= 0
                recent = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(real.sum(1))], pa.int32()), pa.array(last[real].astype(np.uint32).view(np.int32)))
                yield pa.record_batch([
                    pa.array([key.as_py()] * n, pa.int64()), pa.array([part.as_py()] * n, pa.int64()), pa.array(f[:n].astype(np.int64)),
                    pa.array(before[:n]), pa.array(np.full(n, w.sum())), recent], ["key", "part", "feature", "before", "total", "recent"])

    return sets.select("key", "part", "features").mapInArrow(cut, "key long, part long, feature long, before double, total double, recent array<int>")


def parts_of(members: DataFrame, led: DataFrame) -> DataFrame:
    """(band, key, part): the texts of each band with the group that each belongs to so far."""
    return members.join(broadcast_small(led), F.col("key") == F.col("node"), "left").select("band", "key", F.coalesce("root", "key").alias("part"))


def guide_pairs(parts: DataFrame) -> DataFrame:
    """Pairs (a, b): each text outside its band's largest group, with up to GUIDES texts of that group.

    A group's texts are dealt into GUIDES slots and each slot gives one, so no
    task holds a whole group.
    """
    slots = parts.groupBy("band", "part", F.pmod(F.xxhash64("key", "band"), F.lit(GUIDES)).alias("slot")).agg(F.min("key").alias("guide"), F.count("*").alias("n"))
    sizes = slots.groupBy("band", "part").agg(F.sum("n").alias("n"))
    largest = sizes.groupBy("band").agg(F.max(F.struct("n", "part"))["part"].alias("part"), F.count("*").alias("parts")).where("parts > 1")
    guides = slots.join(largest, ["band", "part"]).select("band", F.col("part").alias("largest"), "guide")
    return parts.join(guides, "band").where("part <> largest").select(F.greatest("key", "guide").alias("a"), F.least("key", "guide").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, group_id, kept) for every row of ``docs`` (doc_id, text).

    Texts of equal words are one text.  Texts that share a band are linked if
    they are at least ``similar``, and all that hang together form a group,
    named after its smallest doc_id, which is kept.  Null texts and texts
    without words are groups of their own.  Rows without a doc_id stay, and
    rows that repeat a kept doc_id all stay.

    A band's texts are first compared with the most central one only, which is
    enough for most copies, then with a few texts of the band's largest group.
    Where a band still has texts of different groups, those
    that can be linked are found by their rarest features: texts that share
    one early enough are compared too.  So the work for a large group of
    copies follows its size, not its square, and no link within a band is lost.
    """
    scratch = Scratch(docs.sparkSession, "near")
    signed = scratch.save(signed_texts(docs, common_weights(scratch, docs)), "signed")
    entries = signed.where("key is not null").select("key", F.explode("bands").alias("band")).distinct()
    several = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared_bands = scratch.save(entries.join(several, "band"), "bands")
    # The text that meets the most others is nearest to the middle of its group, so it leads.
    central = shared_bands.groupBy("key").agg(F.sum("n").alias("met"))
    leaders = shared_bands.select("band", "key").join(central, "key").groupBy("band").agg(F.max(F.struct("met", "key"))["key"].alias("leader"))
    members = scratch.save(shared_bands.select("band", "key").join(leaders, "band"), "members")
    first = compare(scratch, signed, members.where("key <> leader").select(F.col("key").alias("a"), F.col("leader").alias("b")).distinct(), "first")
    links = first.where(F.col("similar") >= similar).select("a", "b")

    led = connected(scratch, links, "led")
    guided = compare(scratch, signed, guide_pairs(scratch.save(parts_of(members, led), "parts")), "guided")
    led = connected(scratch, led.union(guided.where(F.col("similar") >= similar).select("a", "b")).toDF("a", "b"), "guided-led")
    parts = parts_of(members, led)
    mixed_bands = parts.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p <> q").select("band")
    open_texts = scratch.save(parts.join(mixed_bands, "band", "left_semi").select("key", "part").distinct(), "open")
    early = scratch.save(rarest(feature_sets(signed, open_texts.select("key")).join(open_texts, "key"), similar), "early")
    a, b = early.toDF("a", "part_a", "feature", "before_a", "total_a", "recent_a"), early.toDF("b", "part_b", "feature", "before_b", "total_b", "recent_b")
    shared = F.least(F.col("total_a") - F.col("before_a"), F.col("total_b") - F.col("before_b"))  # at most
    # A pair is needed once, at its first shared feature, so one with a shared feature just before is passed over.
    likely = a.join(b, (a.feature == b.feature) & (F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b"))
                    & (shared >= (similar - 1e-6) * (F.col("total_a") + F.col("total_b") - shared)) & ~F.arrays_overlap("recent_a", "recent_b"))
    second = compare(scratch, signed, likely.select("a", "b").distinct(), "second")
    # A text hangs on its part already, so a link only has to join the two parts.
    joined = (second.where(F.col("similar") >= similar).join(open_texts.toDF("a", "part_a"), "a").join(open_texts.toDF("b", "part_b"), "b")
              .select(F.greatest("part_a", "part_b").alias("a"), F.least("part_a", "part_b").alias("b")).distinct())
    roots = connected(scratch, led.union(joined).toDF("a", "b"), "roots")

    grouped = scratch.save(signed.select("doc_id", "key").join(broadcast_small(roots), F.col("key") == F.col("node"), "left")
                           .select("doc_id", F.coalesce("root", "key").alias("group")), "grouped")
    scratch.drop("signed", "bands", "members", "parts", "open", "early")
    names = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (grouped.join(broadcast_small(scratch.save(names, "names")), "group", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without the near-duplicates of others, with their columns as they were."""
    gone = near_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return docs.join(broadcast_small(gone), "doc_id", "left_anti").select(*docs.columns)
