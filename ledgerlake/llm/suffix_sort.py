"""Suffix sorting in two stages, with numpy: sort some suffixes directly, induce the rest.

A suffix that is smaller than the one starting a byte later is sorted directly, by
its first bytes. Every other suffix is larger than its successor, so when buckets
of equal first bytes are scanned in ascending order, the successor's place is
already known and gives the suffix its place within its own bucket.
"""

from __future__ import annotations

import numpy as np

# Bytes compared when sorting directly; equal in all of them counts as a tie.
DEPTH = 56


def big_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them; 0 after the end."""
    words = np.zeros(len(text) + DEPTH, np.uint64)
    words[:len(text)] = text
    for n in (1, 2, 4):
        words[:-n] = (words[:-n] << np.uint64(8 * n)) | words[n:]
    return words


def rises(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successors; the last one counts as such."""
    n = len(text)
    grows = np.append(text[1:] > text[:-1], True)
    differs = np.append(text[1:] != text[:-1], True)
    next_change = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return grows[next_change]


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, exact to ``DEPTH`` bytes at least.

    ``text`` ends with a 0 byte. Zero bytes part pieces that are sorted together.
    """
    small = rises(text)
    direct = np.flatnonzero(small)
    direct = direct[np.lexsort([words[direct + k] for k in range(DEPTH - 8, -1, -8)])]
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = induced[byte]
        if bucket:
            wave = np.concatenate(bucket)
            bucket = [wave]
            while len(wave):
                wave = wave[wave > 0] - 1
                wave = wave[(text[wave] == byte) & ~small[wave]]
                bucket.append(wave)
        scanned = np.concatenate([*bucket, direct[direct_ends[byte]:direct_ends[byte + 1]]])
        if not len(scanned):
            continue
        order.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[(text[before] > byte) & ~small[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        ends = np.cumsum(np.bincount(first, minlength=256))
        for larger in np.unique(first).tolist():
            induced[larger].append(before[ends[larger - 1]:ends[larger]])
    return np.concatenate(order)


def common_prefix_at_least(words: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``length`` bytes (8 to 56) with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for k in [*range(0, length - 8, 8), length - 8]:
        here = words[order + k]
        same[1:] &= here[1:] == here[:-1]
    return same
