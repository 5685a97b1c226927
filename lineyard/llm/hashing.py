"""Rolling 64-bit hashes of byte strings in numpy."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


class _Powers:
    """Powers of the factor and of its inverse, as far as the longest text so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            cls.up, cls.down = (np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(size, f))])
                                for f in (FACTOR, _INVERSE))
        return cls.up, cls.down


class Slices:
    """Hashes of any slices of one string of small numbers, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _Powers.to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def of_length(self, n: int) -> np.ndarray:
        """The hashes of all slices of ``n`` numbers."""
        many = len(self._sums) - n
        return (self._sums[n:] - self._sums[:many]) * self._down[:many]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, so that their order says nothing about the text."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * FACTOR
    return hashes ^ (hashes >> np.uint64(29))
