"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each row's Hilbert index, given `bits` bits per coordinate. Consecutive indices are adjacent cells."""
    if cells.shape[1] * bits > 63:
        raise ValueError("a key holds 63 bits at most")
    axes = cells.T.astype(np.int64)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            # The coordinate bits read so far form a Gray code, so each key bit is their cumulative parity.
            keys = keys << 1 | (keys & 1) ^ level_bit
            # Rotate the selected half to the canonical orientation: reflect the first axis, or swap it with this one.
            swap_mask = np.where(level_bit, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(level_bit, low_mask, swap_mask)
    return keys
