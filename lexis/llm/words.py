"""ASCII-lower-cased words of many texts at once, as places in one buffer of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z become a-z and other ASCII signs than digits a space; bytes of all other characters stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``most`` bytes of text; a longer text stands alone."""
    for b in batches:
        sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in b.column(column)], np.int64)
        ends, at = np.cumsum(sizes), 0
        while at < b.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + most, "right")))
            yield b.slice(at, to - at)
            at = to


def find_words(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """(buffer, begin, end, text) of all words of letters, digits and characters beyond ASCII.

    One space parts the words of a text in the buffer, so consecutive words
    are one slice of it.  A null text has no words.
    """
    parts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]
    raw = np.frombuffer(b" ".join([*parts, b""]).translate(FOLD), np.uint8)
    word = raw != 32
    after = np.r_[False, word[:-1]]
    kept = word | after  # each word and the sign behind it
    place = np.cumsum(kept) - 1
    first, last = np.flatnonzero(word & ~after), np.flatnonzero(~word & after)
    limits = np.cumsum([len(p) + 1 for p in parts])
    return raw[kept].tobytes(), place[first], place[last], np.searchsorted(limits, first, "right")
