"""Sort suffixes by their first ``depth`` bytes, using logarithmic-time comparisons.

Each comparison finds the longest common extension of two suffixes by binary search over prefix
hashes, then compares a single byte. Comparisons are vectorized with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from keyrepair.llm.arrays import PrefixHashes, run_start_mask, mask_to_offsets, ranges

# Suffixes are first bucketed by this many leading bytes, which fit in one integer comparison.
BUCKET_BYTES = 5
# Limits the number of bytes copied per batch for direct comparison.
COMPARE_BATCH_BYTES = 1 << 21

LessThanFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's suffix array and a mask of the suffixes equal to their predecessor.

    ``group_ids`` must be below 2**24, and ``data`` must have ``depth`` bytes from every start.
    The hash-based order is verified against the bytes. If a hash collision has corrupted it, the
    sort falls back to direct byte comparison.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    bucket_keys = group_ids.astype(np.uint64)
    for byte_index in range(min(BUCKET_BYTES, depth)):
        bucket_keys = bucket_keys << 8 | data[starts + byte_index]
    order = np.argsort(bucket_keys)
    is_bucket_start = run_start_mask(bucket_keys[order])
    bucketed = starts[order]
    offsets = mask_to_offsets(is_bucket_start)
    non_first = np.flatnonzero(~is_bucket_start)

    hashes = PrefixHashes(data)

    def compare_by_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_lengths = longest_common_extension(hashes, left, right, depth - 1)
        return data[left + prefix_lengths] <= data[right + prefix_lengths]

    def compare_by_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _compare_bytes(data, left, right, depth) <= 0

    for comparator in (compare_by_hashes, compare_by_bytes):
        suffixes = _merge_sort(bucketed, offsets, comparator)
        signs = _compare_bytes(
            data, suffixes[non_first - 1], suffixes[non_first], depth
        )
        if (signs <= 0).all():
            break
    equals_previous = np.zeros(len(suffixes), bool)
    equals_previous[non_first] = signs == 0
    return suffixes, equals_previous


def find_first_equal_suffix(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Map each suffix to the index of the first with the same hash, or its own on a collision."""
    hashes = PrefixHashes(data).of(starts, depth)
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    is_match = _compare_bytes(data, starts[first_indices[inverse]], starts, depth) == 0
    return np.where(is_match, first_indices[inverse], np.arange(len(starts)))


def longest_common_extension(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the hash-based common prefix length of each pair of suffixes, capped at ``limit``."""
    prefix_lengths = np.full(len(left), limit)
    mismatched = np.flatnonzero(hashes.of(left, limit) != hashes.of(right, limit))
    left, right = left[mismatched], right[mismatched]
    lower_bounds = np.zeros(len(mismatched), np.int64)
    for bit in reversed(range(limit.bit_length())):
        probes = np.minimum(lower_bounds + (1 << bit), limit)
        lower_bounds = np.where(
            hashes.of(left, probes) == hashes.of(right, probes), probes, lower_bounds
        )
    prefix_lengths[mismatched] = lower_bounds
    return prefix_lengths


def _merge_sort(
    items: np.ndarray, offsets: np.ndarray, comparator: LessThanFn
) -> np.ndarray:
    """Merge sort each sequence bottom-up, merging all pairs of runs of a given width in one pass."""
    items = items.copy()
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    width = 1
    while (is_unsorted := sizes > width).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        merge_counts = (sizes + width - 1) // (2 * width)
        left_starts = np.repeat(starts, merge_counts) + 2 * width * ranges(
            np.zeros_like(merge_counts), merge_counts
        )
        stops = np.minimum(
            left_starts + 2 * width, np.repeat(starts + sizes, merge_counts)
        )
        _merge_runs(items, left_starts, width, stops, comparator)
        width *= 2
    return items


def _merge_runs(
    items: np.ndarray,
    left_starts: np.ndarray,
    width: int,
    stops: np.ndarray,
    comparator: LessThanFn,
) -> None:
    """Merge runs in place: position right items by binary search, then fill gaps with left items."""
    right_sizes = stops - left_starts - width
    right_indices = ranges(left_starts + width, right_sizes)
    right_items = items[right_indices]
    left_items = items[ranges(left_starts, np.full(len(left_starts), width))]
    run_starts = np.repeat(left_starts, right_sizes)
    low, high = run_starts.copy(), run_starts + width
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_after = comparator(items[middle], right_items[active])
        low[active[is_after]] = middle[is_after] + 1
        high[active[~is_after]] = middle[~is_after]
    # The running maximum keeps the targets distinct even if a hash collision corrupts a search.
    targets = right_indices - width + np.maximum.accumulate(low) - run_starts
    is_free = np.zeros(len(items), bool)
    is_free[ranges(left_starts, stops - left_starts)] = True
    is_free[targets] = False
    items[targets], items[is_free] = right_items, left_items


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compare pairs of suffixes bytewise, returning -1, 0 or 1 if left is less, equal or greater."""
    windows = sliding_window_view(data, depth)
    signs = np.empty(len(left), np.int8)
    batch_size = max(1, COMPARE_BATCH_BYTES // depth)
    for batch_start in range(0, len(left), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        left_bytes = windows[left[batch]]
        right_bytes = windows[right[batch]]
        first_mismatch = np.arange(len(left_bytes)), (left_bytes != right_bytes).argmax(
            axis=1
        )
        signs[batch] = np.sign(
            left_bytes[first_mismatch].astype(np.int16) - right_bytes[first_mismatch]
        )
    return signs
