"""Hashes of any slices of a byte string, computed for many slices at once."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_SHIFT = np.uint64(32)


def _grown(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), factor & _MASK, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> _SHIFT)


class Slices:
    """Polynomial prefix sums of ``data`` (bytes as uint8), modulo 2**64.

    The hash of a slice depends on its bytes alone, not on where it stands,
    so equal slices of different texts, or of one text, hash alike.
    """

    def __init__(self, data: np.ndarray):
        up, self._down = _grown(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for arrays of bounds. Slices of unlike length never compare."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hash of every slice of one length, by its start."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


def fold_to(h: np.ndarray, bits: int) -> np.ndarray:
    """The top ``bits`` bits of a mixed hash, as an index."""
    return (h >> np.uint64(64 - bits)).astype(np.int64)
