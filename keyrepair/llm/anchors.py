"""Split texts into segments keyed by minimizer, so that identical windows always share a key.

A window's anchor (its minimizer) is the smallest hash among the long substrings starting at its
first ``reach`` positions, so it depends only on the window's contents. Adjacent windows usually
share an anchor, and each such run is emitted as one segment. A shorter reach means longer
substrings, which distinguish more windows at the cost of more segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from keyrepair.llm.arrays import (
    PrefixHashes,
    run_start_mask,
    mask_to_offsets,
    sizes_to_offsets,
    ranges,
    window_starts,
)
from keyrepair.llm.texts import TextArray, block_slices, flatten

# Cap the segment size, since text with a short period has the same anchor throughout.
MAX_SEGMENT_WINDOWS = 4096
# Small enough for a chunk's hashes to fit in the CPU cache.
HASH_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Segments:
    """Runs of windows in ``data`` that share a key, described by ``keys``, ``starts`` and ``sizes``.

    ``recurs`` flags segments whose anchor occurs more than once in ``data``. Only those segments
    can contain two identical windows.
    """

    data: np.ndarray
    window: int
    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    recurs: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Return all keys, followed by a second copy of the recurring ones."""
        return np.concatenate([self.keys, self.keys[self.recurs]])

    def to_table(self, selection: np.ndarray | slice = slice(None)) -> pa.Table:
        """Return the selected segments as an Arrow table of ``key, start, windows, bytes``."""
        starts = self.starts[selection]
        sizes = self.sizes[selection]
        return pa.table(
            {
                "key": self.keys[selection].view(np.int64),
                "start": starts,
                "windows": sizes,
                "bytes": extract_segment_bytes(self.data, starts, sizes, self.window),
            }
        )


def extract_segment_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, window_size: int
) -> pa.Array:
    """Return the bytes covered by ``sizes[i]`` consecutive windows starting at ``starts[i]``."""
    stops = starts + sizes + window_size - 1
    buffer = data.tobytes()
    segment_bytes = [
        buffer[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.array(segment_bytes, pa.binary())


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme that re-anchors the hot keys in ``crowded[n]`` with the next shorter reach."""

    window: int
    crowded: tuple[np.ndarray, ...] = ()

    @property
    def can_narrow(self) -> bool:
        return self._reach(len(self.crowded)) > 1

    def narrowed_at(self, hot_keys: np.ndarray) -> Anchoring:
        return replace(self, crowded=(*self.crowded, np.sort(hot_keys.view(np.uint64))))

    def segments(self, texts: TextArray) -> Segments:
        """Split one or more texts into segments."""
        data, offsets = flatten(texts)
        parts = []
        for block_offsets in self._blocks(texts, offsets):
            for keys, starts, sizes, is_recurring in self._levels(
                data[block_offsets[0] : block_offsets[-1]],
                block_offsets - block_offsets[0],
            ):
                parts.append((keys, starts + block_offsets[0], sizes, is_recurring))
        return Segments(data, self.window, *map(np.concatenate, zip(*parts)))

    def _blocks(self, texts: TextArray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield offsets for small batches of texts, or for overlapping chunks of a long text."""
        for row_slice in block_slices(texts, HASH_CHUNK_BYTES):
            block_offsets = offsets[row_slice.start : row_slice.stop + 1]
            for start in range(
                block_offsets[0], block_offsets[-1] + 1, 2 * HASH_CHUNK_BYTES
            ):
                yield block_offsets.clip(
                    start, start + 2 * HASH_CHUNK_BYTES + self.window - 1
                )

    def _levels(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the result of ``_find_minimizer_runs`` for each reach, excluding hot keys."""
        hashes = PrefixHashes(data)
        positions, _ = window_starts(offsets, self.window)
        candidates = hashes.sliding(self.window - self._reach(0) + 1)
        candidate_starts = positions
        for level, hot_keys in enumerate((*self.crowded, np.zeros(0, np.uint64))):
            runs = _find_minimizer_runs(
                candidates, candidate_starts, positions, self._reach(level)
            )
            is_hot = _isin_sorted(runs[0], hot_keys)
            yield [column[~is_hot] for column in runs]
            _, starts, sizes, _ = (column[is_hot] for column in runs)
            if not len(starts):
                return
            # Later levels hash only the substrings of segments with hot keys.
            reach = self._reach(level + 1)
            candidates = hashes.of(
                ranges(starts, sizes + reach - 1), self.window - reach + 1
            )
            candidate_starts = ranges(sizes_to_offsets(sizes + reach - 1)[:-1], sizes)
            positions = ranges(starts, sizes)

    def _reach(self, level: int) -> int:
        """Return the reach at ``level``: a power of two, initially up to two thirds of the window."""
        max_exponent = max(1, 2 * self.window // 3).bit_length() - 1
        return 1 << max(0, max_exponent - 2 * level)


def _find_minimizer_runs(
    candidates: np.ndarray,
    candidate_starts: np.ndarray,
    positions: np.ndarray,
    reach: int,
) -> tuple[np.ndarray, ...]:
    """Return the key, start, size and recurrence flag of each run of ``positions`` with one minimizer.

    ``candidate_starts`` holds the index of the first of each position's ``reach`` candidates.
    """
    sliding_min = candidates
    for step in (1 << bit for bit in range(reach.bit_length() - 1)):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
    keys = sliding_min[candidate_starts]
    is_run_start = run_start_mask(keys)
    is_run_start[1:] |= np.diff(positions) > 1

    run_offsets = mask_to_offsets(is_run_start)
    segments_per_run = -(-np.diff(run_offsets) // MAX_SEGMENT_WINDOWS)
    offsets_in_run = MAX_SEGMENT_WINDOWS * ranges(
        np.zeros_like(segments_per_run), segments_per_run
    )
    segment_starts = np.repeat(run_offsets[:-1], segments_per_run) + offsets_in_run
    keys = keys[segment_starts]

    sorted_candidates = np.sort(candidates[candidates <= keys.max(initial=0)])
    is_recurring = _isin_sorted(
        keys, sorted_candidates[~run_start_mask(sorted_candidates)]
    )
    return (
        keys,
        positions[segment_starts],
        np.diff(segment_starts, append=len(positions)),
        is_recurring,
    )


def _isin_sorted(keys: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, keys) < np.searchsorted(
        sorted_values, keys, "right"
    )
