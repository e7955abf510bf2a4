"""Hashed words and word n-grams of whole texts, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), unchanged.
Texts arrive as Arrow string columns; their bytes are hashed in place, so no
Python object is made per word. Null texts count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20  # texts hashed at a time; a longer text is hashed on its own

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM_BASE = np.uint64(0xD1342543DE82EF95)


@lru_cache(maxsize=2)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = np.full((2, size), _BASE, np.uint64)
    steps[1] = pow(_BASE, -1, 1 << 64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and each value's offset in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of slices of at most ``SLICE_BYTES`` bytes, or one row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    _, offsets = string_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, column[first:last]
        first = last


class Words:
    """The words of some texts: where they lie in the texts' bytes, and their text."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, offsets = string_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = ~_IS_SPACE[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(inside))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        #: words of text i are those numbered first[i] to first[i + 1]
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, seed: int = 1) -> np.ndarray:
        """A 64-bit hash of every word; other seeds give independent hashes."""
        size = len(self.data)
        power, inverse = _powers(max(SLICE_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_byte_values(seed)[self.data] * power[:size], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive hashes; runs may cross texts."""
    size = max(len(hashes) - n + 1, 0)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * _GRAM_BASE + hashes[k : k + size]
    return mix(total)


def gram_starts(first: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` positions start ``n`` words of one text."""
    inside = np.ones(size, bool)
    for k in range(1, n):
        at = first[1:] - k
        inside[at[(at >= 0) & (at < size)]] = False
    return inside
