"""A minimal perfect hash: n different keys get the places 0 to n - 1, at about three bits a key.

Keys are pairs of 64-bit hashes. Each level has two bits for each key that is
left; keys that are alone at their bit stay there, the others try the next level.
A key's place is the number of set bits before its own. Keys that were never
added get some place or none, so whoever asks compares a fingerprint there.
"""

from __future__ import annotations

import numpy as np

from jobpulse.llm.text import mixed

_MOST_LEVELS = 64
_STEPS = np.random.default_rng(11).integers(0, 2**63, _MOST_LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _spots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(first + second * _STEPS[level]) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, sizes: list[int], bits: bytes):
        self.sizes, self.bits = sizes, bits
        self._words = np.frombuffer(bits, np.uint64)
        self._before = np.concatenate(([0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)))

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        """The hash of different keys; the same key twice is an error."""
        left, sizes, levels = np.arange(len(first)), [], []
        while len(left):
            if len(sizes) == _MOST_LEVELS:
                raise ValueError("a key occurs twice")
            size = -(-2 * len(left) // 64) * 64
            spots = _spots(first[left], second[left], len(sizes), size)
            taken = np.bincount(spots, minlength=size)
            sizes.append(size)
            levels.append(taken == 1)
            left = left[taken[spots] > 1]
        return cls(sizes, np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").tobytes())

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        found, left, start = np.full(len(first), -1), np.arange(len(first)), 0
        for level, size in enumerate(self.sizes):
            at = start + _spots(first[left], second[left], level, size)
            word, bit = self._words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = (word & bit) != 0
            found[left[here]] = (self._before[at >> 6] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
            left, start = left[~here], start + size
        return found
