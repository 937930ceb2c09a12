"""Deleted interpolation (Jelinek and Mercer, 1980): mixing n-gram estimates of several orders.

A token's probability is a weighted sum of the uniform distribution and each order's relative
frequency. An order's reliability depends on how often its context was seen, so each bucket of
context counts has its own weights. These are fitted by expectation-maximisation (EM) on held-out
counts, which exclude the text being predicted.

The ``counts`` and ``context_counts`` arrays have one row per order and one column per token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

# A bucket id packs the bit length of each order's context count.
BUCKET_BITS = 6
# Held-out tokens are grouped into cells by relative frequency, quantised on a log scale.
CELL_BITS = 8
STEPS_PER_HALVING = 2
MAX_ORDER = 63 // (BUCKET_BITS + CELL_BITS)
MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Interpolation ``weights`` per bucket: the uniform distribution first, then each order."""

    weights: dict[int, np.ndarray]
    uniform: float

    def probabilities(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        """Return the interpolated probability of each token.

        Buckets with no held-out tokens use equal weights for all estimates whose context was seen.
        """
        bucket_indices, buckets = pd.factorize(assign_buckets(context_counts))
        weights = np.transpose(
            [
                self.weights.get(bucket, _uniform_weights(bucket, len(counts)))
                for bucket in buckets
            ]
        )
        estimates = [self.uniform, *map(_relative_frequency, counts, context_counts)]
        return sum(
            weight[bucket_indices] * estimate
            for weight, estimate in zip(weights, estimates)
        )


def assign_buckets(context_counts: np.ndarray) -> np.ndarray:
    """Return the bucket id of each token.

    All unigrams share one context, so the id only records whether that context was seen.
    """
    buckets = np.sign(context_counts[0])
    for order, frequencies in enumerate(context_counts[1:], start=1):
        _, bit_lengths = np.frexp(frequencies)
        buckets |= bit_lengths << BUCKET_BITS * order
    return buckets


def pool_token_counts(
    counts: np.ndarray, context_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (bucket, cell) pairs and the number of tokens in each."""
    codes = assign_buckets(context_counts)
    for frequency in map(_relative_frequency, counts[::-1], context_counts[::-1]):
        is_seen = frequency > 0
        neg_log_freq = -np.log2(np.where(is_seen, frequency, 1).astype(np.float32))
        codes = codes << CELL_BITS | is_seen + np.rint(
            STEPS_PER_HALVING * neg_log_freq
        ).astype(np.int64)
    codes, token_counts = np.unique(codes, return_counts=True)
    return *np.divmod(codes, 1 << CELL_BITS * len(counts)), token_counts


def fit_weights(
    bucket: int, cells: np.ndarray, token_counts: np.ndarray, order: int, uniform: float
) -> np.ndarray:
    """Fit one bucket's weights by EM, maximising the likelihood of its ``pool_token_counts`` output.

    A pseudocount of one is split evenly across the estimates so that no word has zero probability.
    """
    steps = _unpack_bit_fields(cells, CELL_BITS, order)
    frequencies = np.where(steps > 0, 0.5 ** ((steps - 1) / STEPS_PER_HALVING), 0)
    estimates = np.vstack([np.full(len(cells), uniform), frequencies])
    weights = prior = _uniform_weights(bucket, order)
    for _ in range(MAX_ITERATIONS):
        expected_counts = prior + weights * (
            estimates @ (token_counts / (weights @ estimates))
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < CONVERGENCE_TOLERANCE:
            break
    return weights


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    is_usable = np.append(True, _unpack_bit_fields(bucket, BUCKET_BITS, order) > 0)
    return is_usable / is_usable.sum()


def _relative_frequency(counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
    # A count can only exceed its context count when two n-grams have a hash collision.
    return np.minimum(counts, context_counts) / np.maximum(context_counts, 1)


def _unpack_bit_fields(
    codes: np.ndarray | int, bits: int, num_fields: int
) -> np.ndarray:
    return np.array([codes >> bits * i & (1 << bits) - 1 for i in range(num_fields)])
