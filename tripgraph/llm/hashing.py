"""Hashes of all substrings of a text, computed array by array."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=4)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hash of any substring of ``text`` from two prefix sums (a polynomial modulo 2**64)."""

    def __init__(self, text: np.ndarray):
        room = 1 << max(16, int(len(text) + 1).bit_length())
        self._inverse = _powers(_INVERSE, room)
        self._sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[:len(text)], out=self._sums[1:])

    def grams(self, size: int) -> np.ndarray:
        sums = self._sums
        return _mix((sums[size:] - sums[:-size]) * self._inverse[:len(sums) - size])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def _mix(value: np.ndarray) -> np.ndarray:
    for _ in range(2):
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))
