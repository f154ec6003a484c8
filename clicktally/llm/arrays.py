"""Numpy views of Arrow text columns, and hashing of words and byte windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK_BYTES = 1 << 20

#: One random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the start of each row in them (one more than rows); nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def row_blocks(starts: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``limit`` bytes together; a longer row is a run of its own."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        yield first, min(last, rows)
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a common public hash)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: np.uint64, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, length), _powers(BASE_INVERSE, length)


def power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``length`` of each."""
    if length <= 2 * BLOCK_BYTES:
        return _power_table(2 * BLOCK_BYTES)
    return _powers(BASE, length), _powers(BASE_INVERSE, length)


class SubstringHashes:
    """Hashes of any substrings of ``data`` in constant time each; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.up, self.down = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * self.up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each row, and the first word of each row (one more than rows).

    Words are runs of bytes other than ASCII white space; with ``fold_case``
    A-Z count as a-z.
    """
    values = BYTE_VALUES.copy()
    if fold_case:
        values[65:91] = values[97:123]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACES[data]
    change = inside[1:] != inside[:-1]
    borders = starts[1:-1]
    joined = borders[inside[borders] & inside[borders + 1]] if len(borders) else borders
    edges = np.flatnonzero(change)
    begins, ends = edges[0::2], edges[1::2]
    if len(joined):  # a word at the end of a row meets one at the start of the next
        joined = np.unique(joined)
        begins, ends = np.sort(np.concatenate([begins, joined])), np.sort(np.concatenate([ends, joined]))
    return SubstringHashes(data, values)(begins, ends), np.searchsorted(begins, starts)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbours in ``hashes``."""
    count = max(0, len(hashes) - width + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        out *= BASE
        out += hashes[i : i + count]
    return mix(out)
