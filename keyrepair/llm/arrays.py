"""NumPy helpers for ragged arrays, stored as concatenated values with offsets.

Sequence ``i`` of such an array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# Base of the polynomial hash. Any odd number with well-distributed bits works.
BASE = 0x9E3779B97F4A7C15
# Memory-intensive steps process long arrays in chunks of this many values.
STRETCH = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each ``width``-value window within a sequence, and the count per sequence."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return ranges(offsets[:-1], counts), counts


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def mask_to_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Return the offsets of the sequences that start wherever ``start_mask`` is true."""
    return np.flatnonzero(np.append(start_mask, True))


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    # Sorting starts and stops independently changes the ranges, but not their union.
    starts, stops = np.sort(starts), np.sort(stops)
    is_merged_start = np.ones(len(starts), bool)
    is_merged_start[1:] = starts[1:] > stops[:-1]
    boundaries = np.zeros(size + 1, bool)
    boundaries[starts[is_merged_start]] = True
    boundaries[stops[np.roll(is_merged_start, -1)]] ^= True
    return np.logical_xor.accumulate(boundaries[:-1])


def count_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prefix_counts = np.zeros(len(offsets), np.int64)
    for start in range(0, len(mask), STRETCH):
        prefix_counts += np.searchsorted(
            np.flatnonzero(mask[start : start + STRETCH]), offsets - start
        )
    return np.diff(prefix_counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rehash(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded ``splitmix64``. Different seeds give uncorrelated results."""
    return splitmix64(values + np.uint64((seed + 1) * BASE % 2**64))


class PrefixHashes:
    """Compute the polynomial hash, modulo 2**64, of any slice of ``values`` in constant time."""

    def __init__(self, values: np.ndarray):
        size = len(values)
        terms = _powers(BASE, size)
        terms *= values
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        # Inverse powers shift a slice to position 0, where its first value is multiplied by the base.
        self._shifts = _powers(pow(BASE, -1, 2**64), size + 1)
        self._shifts *= np.uint64(BASE)

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + sizes] - self._sums[starts]) * self._shifts[starts]

    def sliding(self, size: int) -> np.ndarray:
        """Return the hash of every sliding window of ``size`` values."""
        hashes = self._sums[size:] - self._sums[:-size]
        hashes *= self._shifts[: len(hashes)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` to the powers 1 to ``count``. An outer product is faster than a long cumprod."""
    low_powers = np.cumprod(np.full(256, base, np.uint64))
    high_factors = np.full(count // 256 + 1, low_powers[-1])
    high_factors[0] = 1
    return np.outer(np.cumprod(high_factors), low_powers).ravel()[:count]
