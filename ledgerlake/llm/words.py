"""Words of whole Arrow batches, found and hashed on their UTF-8 bytes with numpy.

A word is a run of ASCII digits, ASCII letters (A-Z folded to a-z) and all
non-ASCII characters; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken from a batch in slices of about this many bytes, so temporary
# arrays stay small; one longer text forms a slice of its own.
SLICE_BYTES = 4_000_000

_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)

_STEP = np.uint64(0x100000001B3)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (wrapping arithmetic)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; NULL counts as empty text.

    ``offsets`` has one entry more than there are rows and starts at 0.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


@dataclass
class Words:
    """Words of a slice in text order; ``first`` has each row's first word and a final end."""

    folded: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, i: int, n: int) -> bytes:
        """``n`` words from word ``i`` on, joined by one blank."""
        return b" ".join(self.folded[a:b].tobytes()
                         for a, b in zip(self.start[i:i + n], self.end[i:i + n], strict=True))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of one slice of texts; a word never crosses from one text into the next."""
    folded = _FOLD[data]
    inside = folded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.zeros(len(start), np.uint64)
    active, at = np.arange(len(start)), start
    while len(active):
        hashes[active] = (hashes[active] + folded[at]) * _STEP
        at = at + 1
        more = at < end[active]
        active, at = active[more], at[more]
    return Words(folded, start, end, np.searchsorted(start, offsets), mix(hashes))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words (shorter than the input by size - 1)."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + hashes[k:k + n]) * _STEP
    return mix(out)


def window_rows(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of the ``window_hashes`` lie inside one text, as a mask."""
    n = max(n_words - size + 1, 0)
    inside = np.ones(n, bool)
    for k in range(1, size):
        crossing = first[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return inside
