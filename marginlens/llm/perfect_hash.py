"""Minimal perfect hashing: n distinct keys get the numbers 0 to n - 1 from about four bits a key.

Every key aims at a place in a bit array of twice as many bits.  Keys alone at their
place stay there, the others go on to the next, smaller array.  A key's number is the
count of set bits before its own.  Keys are pairs of 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marginlens.llm.word_hashes import mixed


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(high ^ mixed(low + np.uint64(level))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``sizes``: bits of each array; ``words``: all arrays' bits, 64 a word."""

    sizes: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(high):
            size = 64 * -(-2 * len(high) // 64)
            at = _places(high, low, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            rest = ~alone[at]
            high, low = high[rest], low[rest]
        return cls(sizes, np.concatenate([np.zeros(0, np.uint64), *words]))

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's number; another key's, or -1, for keys that are not among those built from."""
        found, open_ = np.full(len(high), -1), np.arange(len(high))
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        first = 0
        for level, size in enumerate(self.sizes):
            at = first + _places(high[open_], low[open_], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) > 0
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (before[at >> 6] + lower)[hit]
            open_ = open_[~hit]
            first += size
        return found
