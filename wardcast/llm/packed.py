"""NumPy views of Arrow text columns: byte chunks, word bounds and rolling hashes.

The operators that look at every word or byte of a corpus work on the UTF-8
buffer of an Arrow column instead of on Python strings. A chunk holds whole
documents and about ``CHUNK_BYTES`` of text (one longer document is a chunk of
its own), so a task's memory does not follow the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 & ~7 | 5  # 5 modulo 8: its powers repeat as late as they can


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + len(starts) - 1`` of a column, as one byte array."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text or binary column into chunks of whole rows; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        at = offsets[row : last + 1] - offsets[row]
        yield Chunk(row, data[offsets[row] : offsets[last]], at[:-1], at[1:])
        row = last


def _byte_table(change: dict[int, int]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for k, v in change.items():
        table[k] = v
    return table


LOWER_ASCII = _byte_table({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


# Letters of ASCII, and every byte of longer characters.
LETTERS = np.array([c >= 0x80 or chr(c).isalpha() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class RollingHash:
    """Hashes of any ranges of one array, from prefix sums modulo 2**64.

    The array holds bytes, or 64-bit hashes of longer symbols such as words.
    """

    def __init__(self, data: np.ndarray):
        self._down = _powers(pow(_MULTIPLIER, -1, 1 << 64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        codes = BYTE_CODES[data] if data.dtype == np.uint8 else data
        np.cumsum(codes * _powers(_MULTIPLIER, len(data)), out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class Words(NamedTuple):
    """Words of a chunk in order: bounds in the chunk's bytes, the row of each, and words before each row."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def words_of(chunk: Chunk, word_bytes: np.ndarray = ~WHITE_SPACE) -> Words:
    """Maximal runs of ``word_bytes`` within each row.

    By default these are all bytes other than space, tab and line breaks
    (0x09 to 0x0D).
    """
    inside = word_bytes[chunk.data]
    breaks = np.zeros(len(inside) + 1, dtype=bool)
    breaks[chunk.starts] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, np.append(chunk.starts, len(inside)))
    rows = np.repeat(np.arange(len(chunk.starts)), np.diff(first))
    return Words(starts, ends, rows, first)


def word_hashes(chunk: Chunk) -> tuple[np.ndarray, Words]:
    """A 64-bit hash of every word after lower-casing A-Z, and the words' bounds."""
    words = words_of(chunk)
    return RollingHash(LOWER_ASCII[chunk.data]).ranges(words.starts, words.ends), words


_STEPS = np.array([pow(_MULTIPLIER, 3 * k + 2, 1 << 64) for k in range(64)], dtype=np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each row its sorted distinct shingle hashes.

    A row with fewer than ``width`` words has one shingle, its whole word
    sequence; a row without words has none.
    """
    for chunk in text_chunks(column):
        hashes, words = word_hashes(chunk)
        rolled = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += hashes[k : k + len(rolled)] * _STEPS[k]
        rolled = mix(rolled)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                short = hashes[a:b] * _STEPS[: b - a]
                yield mix(np.array([short.sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
