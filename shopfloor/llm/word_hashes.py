"""Vectorised hashing of the words of many texts, straight from Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Hashing takes some fifty bytes of memory for each byte of text in a slice.
SLICE_BYTES = 1 << 18

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_ODD = 0x9E3779B97F4A7C15  # an odd multiplier has an inverse modulo 2^64


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    """base^0, base^1, ... modulo 2^64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit number for every byte; A-Z share those of a-z if ``lower``."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(_ODD))


def rolling(values: np.ndarray, width: int, base: int = _ODD) -> np.ndarray:
    """Rabin-Karp hashes of every ``width`` consecutive values (modulo 2^64, mixed)."""
    if len(values) < width:
        return np.zeros(0, dtype=np.uint64)
    size = 1 << int(len(values)).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(base, size)[:len(values)])])
    windows = sums[width:] - sums[:-width]
    return mix(windows * powers(pow(base, -1, 1 << 64), size)[:len(windows)])


@dataclass(frozen=True)
class Words:
    """Hashes of all words of a slice of rows; row ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_words(texts: pa.Array, lower: bool) -> Words:
    """Words are runs of anything but space, tab, line feed, \\v, \\f and \\r."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    filled = ~_SPACES[raw]
    starts, ends = filled.copy(), filled.copy()
    starts[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    starts[edges] = filled[edges]
    ends[edges - 1] = filled[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = 1 << int(len(raw)).bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values(lower)[raw] * powers(_ODD, size)[:len(raw)])])
    inverse = powers(pow(_ODD, -1, 1 << 64), size)
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text; a longer text is alone in its slice."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
