"""Vectorised 64-bit hashes of words and word sequences, straight from Arrow text columns.

Words are maximal runs of bytes other than space and the ASCII controls 9-13.
A word's hash is a polynomial over its bytes and a sequence's hash a
polynomial over its words' hashes, both modulo 2**64 and then mixed, so the
hashes of all windows of any length cost one pass of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once; bounds the working memory for texts of any length.
SEGMENT = 1 << 18
# Bytes of text that are worked on at once, where texts are no longer.
SLICE = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C13
WORD_BASE = 0xD6E8FEB86659FD93

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# ASCII other than letters and digits, for words that punctuation ends too.
NOT_ALNUM = np.zeros(256, dtype=bool)
NOT_ALNUM[:128] = [not chr(code).isalnum() for code in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# The longest table of powers so far, for each base.
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for every ``i`` below ``size`` at least."""
    if base not in _tables or len(_tables[base][0]) < size:
        length = 1 << max(16, int(size).bit_length())
        up = np.full(length, base, dtype=np.uint64)
        down = np.full(length, pow(base, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        _tables[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _tables[base]


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets in them; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def fold_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold[data]


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the words before each row (one entry more than rows).

    ``between`` marks the bytes that stand between words.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=inside[1:-1])
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which inverse powers of the base give the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(False)[data] * powers(BYTE_BASE, len(data))[0][: len(data)], out=sums[1:])
    return sums


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One hash per word; ``fold_case`` reads A-Z as a-z."""
    out = np.empty(len(first), dtype=np.uint64)
    values, at = _byte_values(fold_case), 0
    while at < len(first):
        base = first[at]
        to = max(at + 1, int(np.searchsorted(last, base + SEGMENT, side="right")))
        size = int(last[to - 1] - base)
        up, down = powers(BYTE_BASE, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        begin = first[at:to] - base
        out[at:to] = (sums[last[at:to] - base] - sums[begin]) * down[begin]
        at = to
    return mix(out)


def sequence_hashes(words: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hashes of the word sequences that begin at ``start`` and hold ``length`` words."""
    up, down = powers(WORD_BASE, len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[start + length] - sums[start]) * down[start] + np.uint64(1) * np.asarray(length).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
