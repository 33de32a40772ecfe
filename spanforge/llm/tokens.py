"""Vectorised word and shingle hashing of Arrow text columns.

Tasks that look at every word of a corpus cannot afford Python objects per word.
These helpers work on the UTF-8 bytes of a block of texts with numpy: word
boundaries come from a byte mask and 64-bit word hashes from one running sum, so
a block of a few megabytes costs a few dozen array passes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_EXACT = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _EXACT.copy()
_LOWER[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, 1024)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= 8 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class RangeHash:
    """Hashes of arbitrary ranges of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = powers(_INVERSE, len(self._sums))[starts]
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * shift + length)


@dataclass
class Block:
    """Some texts of a column: their bytes and the offsets that part them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes the mask marks."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def hasher(self, lower: bool) -> RangeHash:
        return RangeHash((_LOWER if lower else _EXACT)[self.data])


@dataclass
class Words:
    """Byte ranges of all words of a block; ``bounds`` parts them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """For each word, the position of its text in the block."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts of about ``block_bytes``."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + block_bytes, side="right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Block(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def words(block: Block) -> Words:
    """Find the words of a block; no word runs on from one text into the next."""
    inside = ~_SPACE[block.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    before[block.offsets] = False
    after = np.zeros(len(inside) + 1, bool)
    after[:-1] = inside
    after[block.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and their bounds by text."""
    n = max(len(hashes) - size + 1, 0)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _U(pow(_BASE, i + 2, 1 << 64))
    fits = np.ones(n, bool)
    for i in range(1, size):
        crossed = bounds[1:-1] - i
        fits[crossed[(crossed >= 0) & (crossed < n)]] = False
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    return mix(total[fits]), np.concatenate([[0], np.cumsum(counts)])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`windows`, but a text with fewer words is one shingle of all its words."""
    found, cuts = windows(hashes, bounds, size)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return found, cuts
    whole = RangeHash(hashes)(bounds[short], bounds[short + 1])
    return np.insert(found, cuts[short], whole), cuts + np.searchsorted(short, np.arange(len(cuts)))
