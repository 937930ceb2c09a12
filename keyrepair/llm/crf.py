"""Batched exact inference for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from keyrepair.llm.arrays import sizes_to_offsets, ranges


class Posterior:
    """Forward-backward inference over sequences of ``ids``, computed in the dtype of ``scores``.

    ``scores[id, label]`` and ``transitions[label, next label]`` are in log space. Items are packed
    in time-major order, longest sequence first. Each time step then advances all active sequences
    at once, and these are always the leading rows of the previous step.

    For a piece of a longer sequence, pass the boundary messages as ``before`` and ``after``.
    """

    def __init__(
        self,
        scores: np.ndarray,
        transitions: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
        before: np.ndarray | float = 1.0,
        after: np.ndarray | float = 1.0,
    ):
        lengths = np.diff(offsets)
        length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
        self._position = ranges(np.zeros_like(lengths), lengths)
        step_offsets = sizes_to_offsets(np.bincount(self._position))
        self._place = step_offsets[self._position] + np.repeat(length_rank, lengths)
        packed_ids = np.empty_like(ids)
        packed_ids[self._place] = ids
        steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for (prev_start, start), (_, stop) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]

        transition_weights = np.exp(transitions - transitions.max()).astype(
            scores.dtype
        )
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).take(
            packed_ids, axis=0
        )
        forward = emissions * before
        backward = np.ones_like(emissions) * after
        # Rows are only defined up to a constant factor, so normalize them to avoid underflow.
        ones = np.ones((len(transition_weights), 1), scores.dtype)
        for prev, curr in steps:
            alpha = forward[prev].dot(transition_weights) * emissions[curr]
            np.divide(alpha, alpha.dot(ones), out=forward[curr])
        for prev, curr in reversed(steps):
            beta = (backward[curr] * emissions[curr]).dot(transition_weights.T)
            np.divide(beta, beta.dot(ones), out=backward[prev])
        self._moves = transition_weights
        self._total = ones
        self._emitted = emissions
        self._forward = forward
        self._backward = backward

    def labels(self) -> np.ndarray:
        """Return the marginal label probabilities, indexed by ``[item, label]``."""
        marginals = self._forward * self._backward
        marginals /= marginals.dot(self._total)
        return marginals.take(self._place, axis=0)

    def message_to_next(self) -> np.ndarray:
        """Return the forward message for the next piece's first label. Assumes one sequence."""
        message = self._forward[-1].dot(self._moves)
        return message / message.sum()

    def message_to_previous(self) -> np.ndarray:
        message = self._moves.dot(self._backward[0] * self._emitted[0])
        return message / message.sum()

    def transitions(self) -> np.ndarray:
        """Return expected transition counts over all sequences, by ``[label, next label]``."""
        target_items = np.flatnonzero(self._position)
        source_weights = self._forward.take(self._place[target_items - 1], axis=0)
        target_weights = (self._backward * self._emitted).take(
            self._place[target_items], axis=0
        )
        target_weights /= (source_weights.dot(self._moves) * target_weights).dot(
            self._total
        )
        return self._moves * source_weights.T.dot(target_weights)
