"""Byte-level BPE by tree reduction: encode halves, join neighbours, repeat.

A text is first cut by the split pattern; no token crosses such a cut.  Each
part is halved until it is short.  Two encoded neighbours are joined by
encoding a window around their border again, which grows until the tokens
outside it are known to stay.

Why they stay: merges happen one at a time, lowest rank first, leftmost first.
If a merge ever crossed the border of two tokens, the first one to do so would
also happen when the bytes of just these two tokens are encoded.  So a row of
tokens is the encoding of its bytes exactly if every two neighbours, encoded
together, give themselves.  Only the pairs at the edges of a window need that
test.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.sources.tables import table

#: The pattern that belongs to the rank file: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Parts of at most this many bytes are not halved.
LEAF = 32
#: Runs of white space with the signs after them: a cut before white space is one of the split pattern, too.
RUN = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Different runs and pairs of tokens whose results a task remembers.
REMEMBERED = 1 << 19
#: Ids in an output batch, unless one document has more.
BATCH = 1 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file, which executors read from a local path."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes texts by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.ranks, self.leaf = ranks, leaf
        self.runs: dict[str, tuple[int, ...]] = {}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.split = regex.compile(SPLIT).findall

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        out: list[int] = []
        known = self.runs
        for run in RUN.findall(text):
            ids = known.get(run)
            if ids is None:
                ids = tuple(i for part in self.split(run) for i in self.encode_part(part.encode()))
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(run) <= self.leaf:
                    known[run] = ids
            out += ids
        return out

    def encode_part(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern; one that is a token is that token, whether or not merges lead to it."""
        return [self.ranks[data]] if data in self.ranks else [self.ranks[t] for t in self.reduce(data)]

    def reduce(self, data: bytes) -> list[bytes]:
        """Tokens of one part, from those of its halves."""
        if len(data) <= self.leaf:
            return self.merge(data)
        half = 1 << (len(data) - 1).bit_length() - 1  # powers of two suit repeated characters
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of two neighbours together; only a window around their border changes."""
        if self.stays(left[-1], right[0]):
            return left + right
        i = j = 1
        while True:
            window, before, after = self.merge(b"".join(left[-i:] + right[:j])), left[:-i], right[j:]
            more_left = before and not self.stays(before[-1], window[0])
            more_right = after and not self.stays(window[-1], after[0])
            if not more_left and not more_right:
                return before + window + after
            i, j = i * 2 if more_left else i, j * 2 if more_right else j

    def stays(self, a: bytes, b: bytes) -> bool:
        """Whether two neighbouring tokens, encoded together, give themselves."""
        found = self.stable.get((a, b))
        if found is None:
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            found = self.stable[a, b] = self.merge(a + b) == [a, b]
        return found

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of a run of bytes: join the pair of lowest rank, leftmost first, while there is one."""
        if len(data) > 2 * self.leaf:
            return self.merge_long(data)
        rank, none = self.ranks.get, len(self.ranks)
        tokens = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(tokens[i - 1] + tokens[i], none)
            if i < len(pairs):
                pairs[i] = rank(tokens[i] + tokens[i + 1], none)
        return tokens

    def merge_long(self, data: bytes) -> list[bytes]:
        """The same for a wide window, with the pairs in a heap."""
        ranks, n = self.ranks, len(data)
        ends, previous = list(range(1, n + 1)), list(range(-1, n))  # of the token that begins at each place
        heap = [(ranks[data[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue  # one of the two was joined elsewhere meanwhile
            ends[start], ends[middle] = end, 0
            if end < n:
                previous[end] = start
            for first, second in ((previous[start], start), (start, end)):
                if first >= 0 and second < n and (pair := data[first:ends[second]]) in ranks:
                    heapq.heappush(heap, (ranks[pair], first, second, ends[second]))
        out, at = [], 0
        while at < n:
            out.append(data[at:ends[at]])
            at = ends[at]
        return out


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) of whole texts, special tokens being ordinary text.

    A null or empty text has no ids.  Rows that repeat stay; columns other
    than doc_id and text are left out.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(load_ranks(rank_file))
        for b in batches:
            ids, ends, begin = [], [0], 0
            for i, text in enumerate(b.column("text"), 1):
                ids += encoder.encode(text.as_py() or "")
                ends.append(len(ids))
                if len(ids) >= BATCH or i == b.num_rows:
                    yield pa.record_batch([b.column("doc_id").slice(begin, i - begin), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32)))], ["doc_id", "ids"])
                    ids, ends, begin = [], [0], i

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, rank_file: str) -> DataFrame:
    """The rows of ``tokens`` (doc_id, ids) with ``data``, the bytes that the ids stand for."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in load_ranks(rank_file).items()}

        def text(ids: list[int]) -> bytes:
            if len(ids) <= BATCH:
                return b"".join(map(token_bytes.__getitem__, ids))
            return text(ids[:len(ids) // 2]) + text(ids[len(ids) // 2:])

        for b in batches:
            for at in range(0, b.num_rows, 256):
                some = b.slice(at, 256)
                data = pa.array([text(ids.values.to_numpy().tolist()) for ids in some.column("ids")], pa.binary())
                yield pa.record_batch([some.column("doc_id"), some.column("ids"), data], ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, data binary")


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    both = decode_documents(encode_documents(table(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
