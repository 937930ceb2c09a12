"""Weighted word shingles, with ProbMinHash signatures and exact similarity.

The similarity is the probability Jaccard index (Moulton and Jiang, 2018), which equals the plain
Jaccard index when every shingle occurs once. Signatures use ProbMinHash (Ertl, 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from keyrepair.llm.arrays import (
    BASE,
    PrefixHashes,
    run_start_mask,
    mask_to_offsets,
    splitmix64,
    offsets_to_sequence_ids,
    ranges,
)
from keyrepair.llm.texts import TextArray, split_normalized_words

# Shingles in more texts than this are counted by matrix multiplication, rarer ones pairwise.
RARE_SHINGLE_THRESHOLD = 16
MATRIX_COLUMNS = 1024
# Limits the number of Poisson arrivals sampled per batch.
SCATTER_BATCH_SIZE = 1 << 18
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """The sorted, distinct shingle hashes of each text, weighted by relative frequency."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, width: int) -> Shingles:
        """Build shingles of ``width`` words. A shorter text yields one, or none if it has no words."""
        words = split_normalized_words(texts)
        word_counts = np.diff(words.offsets)
        counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        text_ids = np.repeat(np.arange(len(counts)), counts)
        prefix_hashes = PrefixHashes(words.vocabulary_hashes()[:, 0][words.ids])
        hashes = prefix_hashes.of(
            ranges(words.offsets[:-1], counts), np.minimum(word_counts, width)[text_ids]
        )
        sort_keys = [("text", "ascending"), ("hash", "ascending")]
        hashes = (
            pa.table({"text": text_ids, "hash": hashes})
            .sort_by(sort_keys)["hash"]
            .to_numpy()
        )
        run_offsets = mask_to_offsets(run_start_mask(hashes) | run_start_mask(text_ids))
        text_ids = text_ids[run_offsets[:-1]]
        offsets = np.searchsorted(text_ids, np.arange(len(counts) + 1))
        return cls(
            hashes[run_offsets[:-1]], np.diff(run_offsets) / counts[text_ids], offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``size`` slots for each text.

        Two texts match in a slot with probability equal to their similarity. Each shingle is a
        Poisson process seeded by its hash, with its weight as the rate. Every arrival is assigned
        to a random slot, and each slot keeps its earliest arrival. A process stops once it reaches
        the maximum slot time of its text, which usually takes a single arrival.
        """
        min_times = np.full((len(self), size), np.inf)
        signatures = np.zeros((len(self), size), np.uint64)
        text_ids = offsets_to_sequence_ids(self.offsets)
        seeds = splitmix64(self.hashes)
        rates = self.weights
        elapsed, num_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            batch_size = max(1, min(num_draws // 2, SCATTER_BATCH_SIZE // len(seeds)))
            steps = np.arange(
                num_draws, num_draws + batch_size, dtype=np.uint64
            ) * np.uint64(BASE)
            random_bits = splitmix64(steps[:, None] + seeds)
            wait_times = -np.log(((random_bits >> 24) + 1) / 2.0**40) / rates
            wait_times[0] += elapsed
            arrivals = np.cumsum(wait_times, axis=0)
            slots = text_ids * size + ((random_bits & 0xFFFFFF) * size >> 24).view(
                np.int64
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), arrivals.ravel())
            is_earliest = min_times.ravel()[slots] == arrivals
            signatures.ravel()[slots[is_earliest]] = seeds[np.nonzero(is_earliest)[1]]
            is_active = arrivals[-1] < min_times.max(axis=1)[text_ids]
            text_ids = text_ids[is_active]
            seeds = seeds[is_active]
            rates = rates[is_active]
            elapsed = arrivals[-1][is_active]
            num_draws = num_draws + batch_size
        return signatures

    def similarity(self, left: int, right: int) -> float:
        """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``."""
        left_slice, right_slice = (
            slice(*self.offsets[text_id : text_id + 2]) for text_id in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.hashes[left_slice],
            self.hashes[right_slice],
            assume_unique=True,
            return_indices=True,
        )
        x = self.weights[left_slice][left_idx]
        y = self.weights[right_slice][right_idx]
        # Sorted by y / x, the maximum is the x term up to shingle i and the y term after it.
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y))
        )

    def classes(
        self, threshold: float, initial_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Label each text with the smallest label in its connected component.

        Texts are connected if their similarity is at least ``threshold`` or they share a label
        in ``initial_labels``. By default, each text starts with its own index as its label.
        """
        shared_weights = self._shared_weights()
        labels = (
            np.arange(len(self)) if initial_labels is None else initial_labels.copy()
        )
        for text_id in range(1, len(self)):
            left = shared_weights[text_id, :text_id]
            right = shared_weights[:text_id, text_id]
            # Similarity is at most 1 / (1 / left + 1 / right - 1). The margin covers float32 error.
            is_candidate = left * right * (1.001 + 1 / threshold) > left + right
            candidates = np.flatnonzero(is_candidate)
            while len(candidates := candidates[labels[candidates] != labels[text_id]]):
                if self.similarity(text_id, candidates[0]) >= threshold - TOLERANCE:
                    min_label, max_label = sorted(labels[[text_id, candidates[0]]])
                    labels[labels == max_label] = min_label
                candidates = candidates[1:]
        return labels

    def _shared_weights(self) -> np.ndarray:
        """Return a matrix where ``[x, y]`` is the weight in text ``x`` of shingles also in ``y``."""
        order = np.argsort(self.hashes)
        text_ids = offsets_to_sequence_ids(self.offsets)[order]
        weights = self.weights[order].astype(np.float32)
        is_run_start = run_start_mask(self.hashes[order])
        offsets = mask_to_offsets(is_run_start)
        run_ends = np.repeat(offsets[1:], np.diff(offsets))
        doc_freqs = np.repeat(np.diff(offsets), np.diff(offsets))
        shared_weights = np.zeros((len(self), len(self)), np.float32)

        rare = np.flatnonzero(doc_freqs <= RARE_SHINGLE_THRESHOLD)
        gap = 1
        while len(rare := rare[rare + gap < run_ends[rare]]):
            for left, right in ((rare, rare + gap), (rare + gap, rare)):
                np.add.at(
                    shared_weights.ravel(),
                    text_ids[left] * len(self) + text_ids[right],
                    weights[left],
                )
            gap += 1

        common = np.flatnonzero(doc_freqs > RARE_SHINGLE_THRESHOLD)
        block_ids, columns = np.divmod(
            np.cumsum(is_run_start[common]) - 1, MATRIX_COLUMNS
        )
        for block_id in range(block_ids.max(initial=-1) + 1):
            entries = slice(*np.searchsorted(block_ids, [block_id, block_id + 1]))
            matrix = np.zeros((len(self), columns[entries].max() + 1), np.float32)
            matrix[text_ids[common[entries]], columns[entries]] = weights[
                common[entries]
            ]
            shared_weights += matrix @ np.sign(matrix).T
        return shared_weights
