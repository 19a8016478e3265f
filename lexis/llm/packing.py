"""Pack token sequences of a set length by cutting-stock column generation.

Documents are cut into pieces of at most one sequence.  How many pieces there
are of each length decides which patterns (mixtures of lengths in a sequence)
fill sequences best: a linear program weighs the patterns, and a knapsack by
dynamic programming finds the pattern that would improve it most, until none
does.  The rounded patterns are then filled with the ranked pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.llm.common import Scratch, add_rank
from lexis.llm.words import slices
from lexis.sources.tables import table

#: Tokens in a sequence, and the step to which lengths are rounded up for the patterns.
SEQUENCE, STEP = 2048, 8
#: Bytes of text that are encoded at a time.
BATCH = 1 << 20
#: Follows each document.
END = 1

Pattern = tuple[dict[int, int], int]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(seen)]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteEncoder:
    """Encodes texts by a byte-level BPE file of the tokenizers library.

    Most texts go through tiktoken, which gives the same ids in a seventh of
    the time; its pattern matcher gives up on very long white space, so such
    texts go through the file's own library.  Strings of special tokens in a
    text become these tokens.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_characters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.path, self.own = path, None
        self.number = "<u2" if max([*ranks.values(), *special.values(), END]) < 1 << 16 else "<u4"
        self.fast = tiktoken.Encoding(
            "byte-bpe", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            if self.own is None:
                from tokenizers import Tokenizer

                self.own = Tokenizer.from_file(self.path)
            return self.own.encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, tokenizer: str, most: int = SEQUENCE) -> DataFrame:
    """Pieces (doc_id, start, length, doc_tokens, ids_crc32, ids) of at most ``most`` tokens, in whole texts.

    ``ids`` holds little-endian unsigned numbers, of 16 bits if all ids of the
    vocabulary fit and of 32 bits otherwise; the checksum is that of 32-bit
    numbers.  A null text is empty: only its end token is left.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer)
        for b in slices(batches, "text", BATCH):
            rows: list[tuple] = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                ids = np.array([*encoder.encode(text or ""), END], "<u4")
                for s in range(0, len(ids), most):
                    piece = ids[s:s + most]
                    rows.append((doc_id, s, len(piece), len(ids), crc32(piece.tobytes()), piece.astype(encoder.number).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.binary()])], ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes that fits into ``room``, by dynamic programming."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, "right")
        value[r] = value[r - 1]
        if fits:
            options = value[r - sizes[:fits]] + worth[:fits]
            i = int(options.argmax())
            if options[i] > value[r] + 1e-12:
                value[r], taken[r] = options[i], i
    counts, r = np.zeros(len(sizes)), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            counts[taken[r]] += 1
            r -= sizes[taken[r]]
    return value[room], counts


def solve_patterns(need: dict[int, int], room: int, close: float = 5e-4) -> list[Pattern]:
    """Patterns ({size: pieces}, sequences) that hold exactly the ``need``ed pieces of each size.

    The simplex method keeps one pattern per size in its basis.  It stops when
    the best new pattern shows that the optimum is within ``close``.
    Fractions are rounded down, and the pieces left over are placed largest
    first; both depend on the number of sizes, not of pieces.
    """
    sizes = np.array(sorted(need))
    if not len(sizes):
        return []
    count = np.array([need[s] for s in sizes], float)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    while True:
        times = np.maximum(inverse @ count, 0)
        value, column = best_pattern(sizes, inverse.sum(0), room)
        if value <= 1 + close:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, times / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot

    whole = np.floor(times + 1e-9)
    while (basis @ whole > count + 0.5).any():  # a rounding error of the inverse
        whole[np.argmax(whole)] -= 1
    found = [({int(sizes[i]): int(n) for i, n in enumerate(basis[:, p]) if n}, int(whole[p])) for p in range(len(sizes)) if whole[p]]
    left = (count - basis @ whole).round().astype(int)
    while left.any():
        free, pattern = room, {}
        for i in range(len(sizes) - 1, -1, -1):
            n = min(left[i], free // sizes[i])
            if n:
                pattern[int(sizes[i])] = int(n)
                left[i] -= n
                free -= n * sizes[i]
        found.append((pattern, 1))
    return found


def lay_out(scratch: Scratch, pieces: DataFrame, room: int = SEQUENCE, step: int = STEP) -> DataFrame:
    """(piece, sequence_id, offset) for pieces (piece, length), each in one sequence.

    Pieces are ranked within their rounded length, and each pattern takes the
    next ranks.  Only the number of pieces of each length and the patterns
    pass through the driver, at most ``room / step`` lengths.
    """
    sized = pieces.select("piece", "length", F.ceil(F.col("length") / step).cast("int").alias("size"))
    ranked = scratch.save(add_rank(scratch, sized, ["size"], ["piece"]), "places")
    patterns = solve_patterns({r.size: r["count"] for r in ranked.groupBy("size").count().collect()}, room // step)

    # For each size: first rank, pieces a sequence, first sequence and first place in it, of each pattern.
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern, times in patterns:
        place = 0
        for size, n in pattern.items():
            runs.setdefault(size, []).append((used.get(size, 0), n, sequence, place))
            used[size] = used.get(size, 0) + n * times
            place += n
        sequence += times
    starts = {size: np.array(r).T for size, r in runs.items()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, ranks = b.column("size").to_numpy(), b.column("rank").to_numpy()
            out, place = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                first, n, begin, slot = starts[int(size)][:, np.searchsorted(starts[int(size)][0], ranks[at], "right") - 1]
                out[at], place[at] = begin + (ranks[at] - first) // n, slot + (ranks[at] - first) % n
            yield pa.record_batch([b.column("piece"), b.column("length"), pa.array(out), pa.array(place)], ["piece", "length", "sequence_id", "place"])

    spread = ranked.select("piece", "length", "size", "rank").mapInArrow(placed, "piece long, length long, sequence_id long, place long")
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return spread.select("piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(scratch: Scratch, pieces: DataFrame) -> DataFrame:
    """The rows of ``cut_documents`` with sequence_id and offset.

    The pieces are stored once; their ids move a single time, to where each
    piece lies.  Documents that repeat are packed each time.
    """
    pieces = scratch.save(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    return pieces.join(lay_out(scratch, pieces), "piece").drop("piece")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(Scratch(spark, "packing"), pieces.drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Packed pieces with their token ids (see ``cut_documents``)."""
    pieces = cut_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(Scratch(docs.sparkSession, "packing"), pieces).select(
        "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids")
