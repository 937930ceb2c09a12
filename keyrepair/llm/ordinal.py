"""Cumulative-link ordinal regression on sparse features.

Each row has one latent score, the weighted sum of its features. The probability that its grade
exceeds ``k`` is the sigmoid of that score minus threshold ``k``. The weights are shared across
thresholds and the thresholds are increasing, so grade probabilities are never negative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEARNING_RATE = 1.0


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a matrix whose ``[row, k]`` entry is the probability that the grade exceeds ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    epochs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based ``grades`` using AdaGrad with an L1 ``penalty``."""
    cumulative_counts = np.cumsum(np.bincount(grades, sample_weights) + 1)
    thresholds = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1:] - cumulative_counts[:-1])
    )
    weights = np.zeros(features.shape[1])
    # Parameterize the thresholds as the first value plus log gaps so that they stay ordered.
    threshold_params = np.append(thresholds[:1], np.log(np.diff(thresholds)))
    weight_accumulator = np.ones_like(weights)
    param_accumulator = np.ones_like(threshold_params)
    for _ in range(epochs):
        score_grad, threshold_grad = compute_gradients(
            features.times(weights), thresholds, grades, sample_weights
        )
        weight_grad = features.transposed_times(score_grad)
        rates = _adagrad_rates(weight_accumulator, weight_grad)
        updated_weights = weights + rates * weight_grad
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - rates * penalty, 0
        )

        param_grad = np.cumsum(threshold_grad[::-1])[::-1]
        param_grad[1:] = param_grad[1:] * np.diff(thresholds)
        threshold_params += _adagrad_rates(param_accumulator, param_grad) * param_grad
        thresholds = np.cumsum(
            np.append(threshold_params[:1], np.exp(threshold_params[1:]))
        )
    return weights, thresholds


def compute_gradients(
    scores: np.ndarray,
    thresholds: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted log-likelihood's gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    # Likelihood: sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
    gap_grad = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_grad = sample_weights * (-_sigmoid(lower - scores) - gap_grad)
    upper_grad = sample_weights * (_sigmoid(scores - upper) + gap_grad)
    bound_grad = np.bincount(grades, lower_grad, len(bounds))
    bound_grad = bound_grad + np.bincount(grades + 1, upper_grad, len(bounds))
    return -(lower_grad + upper_grad), bound_grad[1:-1]


def _adagrad_rates(accumulator: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    accumulator += gradient**2
    return LEARNING_RATE / np.sqrt(accumulator)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
