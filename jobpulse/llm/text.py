"""Text helpers shared by the corpus operators.

Column builders stay inside Spark. The numpy helpers work on the UTF-8 bytes of
a whole Arrow column at a time, in slices of bounded size, so that the memory of
a task doesn't follow the size of its batches.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Java patterns of one word: anything between white space, or letters and digits (any character beyond ASCII counts).
SPACED_WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2_000_000

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
#: Which bytes belong to a word, after lower-casing.
SPACED = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
ALNUM = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 97) & (_byte <= 122))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Words between white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SPACED_WORD)).cast("long")


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about `most` bytes.

    Yields (first row, row after the last, bytes, offsets of the texts in them).
    A longer text is a slice of its own. Nulls are empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    a = 0
    while a < n:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + most, "right")) - 1)
        yield a, b, data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
        a = b


def word_bounds(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of each text (one entry more than texts)."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


_SYMBOL = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(which: str, factor: np.uint64, n: int) -> np.ndarray:
    if len(_powers[which]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), factor)
        steps[0] = 1
        _powers[which] = np.multiply.accumulate(steps)
    return _powers[which]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes that depends on its content alone."""
    up, down = _power("up", _STEP, len(data) + 1), _power("down", _BACK, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOL[data] * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hashes that `span_hashes` gives to the spans of `size` bytes from each place."""
    up, down = _power("up", _STEP, len(data) + 1), _power("down", _BACK, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SYMBOL[data] * up[:len(data)], out=total[1:])
    return mixed((total[size:] - total[:-size]) * down[:len(total) - size] + np.uint64(size))


def hashes_of(words: list[str]) -> np.ndarray:
    """The hashes that `span_hashes` gives these words."""
    joined = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in joined], dtype=np.int64)
    data = np.frombuffer(b"".join(joined), np.uint8)
    return span_hashes(data, np.concatenate(([0], ends[:-1])).astype(np.int64), ends) if words else np.zeros(0, np.uint64)
