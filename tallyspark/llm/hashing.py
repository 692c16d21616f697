"""Bit counts of many hashes at once."""

from __future__ import annotations

import numpy as np

_LOW_BITS = np.uint64(0x0101010101010101)


def bit_counts(hashes: bytes, width: int) -> np.ndarray:
    """How often each of ``width`` bits is set (highest bit of the first byte first) in hashes laid end to end.

    Eight bytes are counted at a time: their lowest bits add up within each byte,
    for up to 255 hashes before a byte could run over.
    """
    words = np.frombuffer(hashes, np.uint64).reshape(-1, width // 64)
    if not len(words):
        return np.zeros(width, np.int64)
    groups, counts = np.arange(0, len(words), 255), np.empty((width // 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(words >> np.uint64(bit) & _LOW_BITS, groups)
        counts[:, 7 - bit] = sums.view(np.uint8).sum(axis=0, dtype=np.int64)
    return counts.ravel()
