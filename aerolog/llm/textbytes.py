"""Splitting and hashing whole texts as bytes, many documents at a time.

Arrow hands a task its texts as one UTF-8 buffer. Working on that buffer with
numpy costs a few nanoseconds a byte and creates no Python object per word.
Separators are ASCII in every rule used here, so splitting bytes equals
splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64

# Byte classes: anything but ASCII white space; ASCII letters and digits plus
# every byte of a non-ASCII character.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALNUM = np.zeros(256, bool)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    ALNUM[_low:_high] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (shift-multiply rounds)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_SYMBOLS = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
SYMBOLS = _SYMBOLS
LOWER_SYMBOLS = _SYMBOLS[LOWER]

_BASE = 0xD1342543DE82EF95
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(1 << 20, 1 << (n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=U64)
    return _powers["up"], _powers["down"]


class Spans:
    """Hashes of any span of a symbol sequence in constant time each.

    A polynomial prefix sum modulo 2**64; equal spans have equal hashes
    wherever they stand.
    """

    def __init__(self, symbols: np.ndarray):
        up, self._down = _power_tables(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, U64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


class Words(NamedTuple):
    """Word bounds in a buffer; words of document i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Runs of word bytes, never joined across two documents."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and document offsets of a string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def blocks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole documents in runs of about ``size`` bytes: (from row, to row, bytes, offsets).

    Bounds the working arrays whatever the number of rows in an Arrow batch; a
    document longer than ``size`` is a run of its own.
    """
    if not len(column):
        return
    data, offsets = buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        to = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        to = min(rows, max(row + 1, to))
        yield row, to, data[offsets[row]: offsets[to]], offsets[row: to + 1] - offsets[row]
        row = to


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each window of ``width``, the last one on ties."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    where, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = where[: len(where) - step], where[step:]
        where = np.where(values[right] <= values[left], right, left)
        reach += step
    return where[:count]
