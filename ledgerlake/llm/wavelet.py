"""A wavelet matrix over small class codes: how often a class occurs before any position."""

from __future__ import annotations

import numpy as np


class Bits:
    """A bit vector with counts per 64 bits, so ones before a position are found in one step."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Number of ones before each position in ``at``."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Codes of ``n_bits`` bits each, stored bit by bit, highest first.

    Every level holds one bit of all codes, in the order left by the level above,
    which moves codes with a zero bit before those with a one.
    """

    def __init__(self, codes: np.ndarray, n_bits: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in range(n_bits - 1, -1, -1):
            bits = (codes >> shift) & 1
            ones = bits.astype(bool)
            zeros = codes[~ones]
            self.levels.append((shift, Bits(bits), len(zeros)))
            codes = np.concatenate([zeros, codes[ones]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs before each position in ``at``."""
        first, last = np.zeros_like(at), at
        for shift, bits, n_zeros in self.levels:
            a, b = bits.ones(first), bits.ones(last)
            first, last = ((n_zeros + a, n_zeros + b) if code >> shift & 1
                           else (first - a, last - b))
        return last - first
