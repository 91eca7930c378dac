"""Numpy helpers over the UTF-8 bytes of Arrow text columns.

``text_blocks`` cuts an Arrow stream into blocks of bounded size (one longer
text is a block of its own), so a task's memory does not follow its partition.
Hashes are polynomials modulo 2**64 read from prefix sums: the hash of any
byte range costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 2 << 20

_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base % 2**64, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def byte_table(lower: bool) -> np.ndarray:
    """Value of each byte in a hash (never 0), with A-Z read as a-z if ``lower``."""
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] += np.uint64(32)
    return table


class PrefixHash:
    """Hashes of ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers(base, n), out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 2**64), n + 1)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def range(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``[start, end)``; the length is part of it."""
        return mix(self.raw(start, end) + (end - start).astype(np.uint64) * _MIX)


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): consecutive rows, their texts' bytes joined, and where each text starts and ends."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = pc.fill_null(batch.column(text), "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(column))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each run of bytes marked in ``is_word``; runs end with their text."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return none, none, none
    inside = is_word[data]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def space_separated() -> np.ndarray:
    """Bytes that belong to words: all but space and \\t to \\r."""
    table = np.ones(256, bool)
    table[[0x20, 9, 10, 11, 12, 13]] = False
    return table


def row_counts(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n).astype(np.int64)
