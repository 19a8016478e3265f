"""Token ids in compact files: canonical Huffman codes of limited length.

Frequent ids get short codes, by their counts over all documents.  Documents
lie in ascending order of doc_id in blocks that decode on their own.  A block
keeps the bit offset of every 256th id, so a table-driven decoder reads all of
these stretches side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lexis.llm.common import Scratch
from lexis.llm.packing import END, tokenizer_file
from lexis.llm.words import slices
from lexis.session import broadcast_small
from lexis.sources.tables import table

#: Longest code in bits; the decoder's table has 2 ** LONGEST rows.
LONGEST = 18
#: Ids between two bit offsets, and ids after which a block is full.
STRETCH, BLOCK = 256, 1 << 18
#: Bytes of text that are encoded at a time, and different cuts that a task remembers.
BATCH, REMEMBERED = 1 << 20, 1 << 19


class TextEncoder:
    """Encodes texts by a tokenizer that lower-cases words and drops white space.

    No token reaches across white space, nor from an ASCII word to the stop or
    comma behind it.  So texts are cut there, and each different cut is encoded
    once and remembered.
    """

    CUTS = re.compile(r"[a-z]+(?=[ \n\t\r.,:;?!])|[^ \n\t\r]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; a null text has none."""
        cuts = []
        for text in texts:
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            # Special tokens are told apart by case.
            cuts.append(self.CUTS.findall((data if b"<|" in data else data.lower()).decode()))
        new = list({cut for some in cuts for cut in some} - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list({cut for some in cuts for cut in some})
        self.known.update(zip(new, (tuple(e.ids) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [np.fromiter(chain.from_iterable(map(self.known.__getitem__, some)), "<u4") for some in cuts]


def tokenise(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) with the end token; ids are little-endian unsigned 32-bit numbers."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        for b in slices(batches, "text", BATCH):
            rows = [np.r_[ids, np.uint32(END)].astype("<u4").tobytes() for ids in encoder.encode(b.column("text"))]
            yield pa.record_batch([b.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary")


def count_ids(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs; bounded by the vocabulary."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(0, np.int64)
        for b in batches:
            for x in b.column(0):
                found = np.bincount(np.frombuffer(x.as_buffer(), "<u4"))
                if len(found) > len(n):
                    n = np.r_[n, np.zeros(2 * len(found) - len(n), np.int64)]
                n[:len(found)] += found
        at = np.flatnonzero(n)
        yield pa.record_batch([pa.array(at), pa.array(n[at])], ["id", "n"])

    sums = tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r.id: r.n for r in sums.collect()}


def code_lengths(counts: dict[int, int], longest: int = LONGEST) -> dict[int, int]:
    """Bits of each id's code: the shortest total with no code above ``longest``.

    Package-merge: ids are paired by weight ``longest`` times over, and an id
    gets a bit for each time that it is in the cheapest 2n - 2 packages.
    """
    ids = np.array(sorted(counts, key=lambda i: (counts[i], i)), np.int64)
    if len(ids) > 1 << longest:
        raise ValueError(f"{len(ids)} ids need codes of more than {longest} bits")
    if len(ids) < 2:
        return {int(i): 1 for i in ids}
    weights = np.array([counts[i] for i in ids], float)
    merged, levels = weights, []
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        every = np.r_[weights, pairs]
        order = np.argsort(every, kind="stable")
        levels.append(order < len(ids))
        merged = every[order]
    bits, take = np.zeros(len(ids), int), 2 * len(ids) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())  # ids come in order of weight, so these are the n lightest
        bits[:n] += 1
        take = 2 * (take - n)
    bits[:take] += 1
    return {int(i): int(n) for i, n in zip(ids, bits)}


class Codebook:
    """Canonical codes: by length, then id, counting upwards."""

    def __init__(self, lengths: dict[int, int]):
        ids = sorted(lengths, key=lambda i: (lengths[i], i))
        self.bits = np.zeros(max(ids, default=0) + 1, np.uint64)
        self.codes = np.zeros(len(self.bits), np.uint64)
        self.longest = max(lengths.values(), default=1)
        self.symbols = np.zeros(1 << self.longest, np.uint32)
        self.steps = np.ones(1 << self.longest, np.uint8)
        code = last = 0
        for i in ids:
            code <<= lengths[i] - last
            last = lengths[i]
            self.bits[i], self.codes[i] = last, code
            row = slice(code << (self.longest - last), (code + 1) << (self.longest - last))
            self.symbols[row], self.steps[row] = i, last
            code += 1

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes in a row as big-endian 64-bit words, and the offset of every STRETCH-th."""
        size, code = self.bits[ids], self.codes[ids]
        ends = np.cumsum(size)
        begin = ends - size
        # A code lies in the word where it begins and may reach into the next.
        word, room = (begin >> np.uint64(6)).astype(np.int64), np.uint64(64) - (begin & np.uint64(63))
        over = np.where(size > room, size - room, np.uint64(0))
        out = np.zeros(word[-1] + 3, np.uint64)
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        out[word[first]] = np.bitwise_or.reduceat(np.where(over > 0, code >> over, code << (room - size + over)), first)
        tail = np.flatnonzero(over)
        out[word[tail] + 1] |= code[tail] << (np.uint64(64) - over[tail])
        return out.astype(">u8").tobytes(), begin[::STRETCH].astype("<u4")

    def decode(self, payload: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, one of each stretch at a time."""
        words, at = np.frombuffer(payload, ">u8").astype(np.uint64), offsets.astype(np.uint64)
        out = np.zeros((STRETCH, len(at)), np.uint32)
        for i in range(min(STRETCH, n)):
            if i == (n - 1) % STRETCH + 1:
                at = at[:-1]  # the last stretch has ended
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            # Shifting twice keeps a shift by all 64 bits defined.
            ahead = (words[word] << shift) | (words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift))
            row = (ahead >> np.uint64(64 - self.longest)).astype(np.int64)
            out[i, :len(at)] = self.symbols[row]
            at = at + self.steps[row]
        return out.T.reshape(-1)[:n]


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Write (doc_id, ids) as coded blocks in ascending order of doc_id, and the code lengths beside them.

    Documents without an id come first.  Each task writes the blocks of one
    range of ids, so no document set is ever gathered.
    """
    lengths = code_lengths(count_ids(tokens))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, number = Codebook(lengths), 0
        docs: list[int | None] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            payload, offsets = book.encode(np.concatenate(parts))
            return pa.record_batch([
                pa.array([number], pa.int64()), pa.array([docs], pa.list_(pa.int64())), pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                pa.array([offsets.tobytes()], pa.binary()), pa.array([payload], pa.binary())], ["block", "doc_ids", "sizes", "offsets", "payload"])

        held = 0
        for b in batches:
            for doc_id, ids in zip(b.column("doc_id").to_pylist(), b.column("ids")):
                docs.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), "<u4"))
                held += len(parts[-1])
                if held >= BLOCK:
                    yield block()
                    docs, parts, held, number = [], [], 0, number + 1
        if docs:
            yield block()

    spark = tokens.sparkSession
    blocks = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").select("doc_id", "ids").mapInArrow(
        coded, "block long, doc_ids array<long>, sizes array<long>, offsets binary, payload binary")
    blocks.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame(sorted(lengths.items()), "id long, bits int").coalesce(1).write.parquet(f"{path}/codes")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from files of ``write_tokens``; start counts the ids of all documents before."""
    lengths = {r.id: r.bits for r in spark.read.parquet(f"{path}/codes").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda s, n: s + n)
    sizes = blocks.select("part", "block", total.alias("n"))

    def before(rows: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    within = sizes.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("_within"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.partitionBy().orderBy("part")).alias("_before"))
    starts = within.join(parts, "part").select("part", "block", (F.col("_within") + F.col("_before")).alias("first"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for b in batches:
            for row in range(b.num_rows):
                r = b.slice(row, 1).to_pylist()[0]
                sizes = np.array(r["sizes"])
                ids = book.decode(r["payload"], np.frombuffer(r["offsets"], "<u4"), int(sizes.sum()))
                ends = np.cumsum(sizes)
                yield pa.record_batch([
                    pa.array(r["doc_ids"], pa.int64()), pa.array(r["first"] + ends - sizes), pa.array(sizes), pa.array([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, sizes)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    # Only a row for each block is joined in, so no payload moves.
    return blocks.join(broadcast_small(starts), ["part", "block"]).mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to coded files, read these back and return where its ids lie, with a checksum."""
    scratch = Scratch(spark, "tokens")
    tokens = scratch.save(tokenise(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")), "ids")
    path = f"{scratch.folder}/files"
    write_tokens(tokens, path)
    scratch.drop("ids")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
