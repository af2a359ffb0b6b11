"""Rolling hashes over the sliding windows of a byte string."""

from __future__ import annotations

import numpy as np

_HASH_BASE = 0x9E3779B1
_MIX_MULTIPLIER = 0x85EBCA6B


def compute_rolling_hashes(data: bytes, window_size: int) -> np.ndarray:
    """Return a 32-bit hash for each window of ``window_size`` bytes, in order. Each depends only on its window.

    The window size doubles on each pass, so only a few passes are needed, each a single vectorized operation.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = (
            hashes[:-step] * np.uint32(pow(_HASH_BASE, current_size, 1 << 32))
            + hashes[step:]
        )
        current_size += step
    hashes *= np.uint32(_HASH_BASE)
    hashes ^= hashes >> 15
    hashes *= np.uint32(_MIX_MULTIPLIER)
    return hashes
