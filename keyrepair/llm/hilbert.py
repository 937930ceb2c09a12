"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return a byte key for each row of ``cells``; sorting by key gives Hilbert curve order.

    Each cell has one coordinate per dimension, ``bits`` wide (at most eight).
    """
    axes = np.array(cells.T, np.uint8, order="C")
    # Undo the curve's reflections and rotations in each subcube, starting at the coarsest level.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the resulting bits level by level gives the Hilbert index in Gray code.
    gray_code = np.vstack([axes >> level & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
