"""Repeatable pseudo-random draws computed from column values.

``rand(seed)`` depends on how rows are spread over partitions, so a re-run on
another cluster layout gives other values. These draws hash the seed, a purpose
label and the row's key instead, so each value depends only on its inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = 1 << 53


def _hash(seed: int, label: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(label), *cols)


def uniform01(seed: int, label: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) fixed by seed, label and keys."""
    return F.pmod(_hash(seed, label, *keys), F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def uniform_int(seed: int, label: str, lo: int | Column, hi: int | Column,
                *keys: Column | str) -> Column:
    """An integer drawn uniformly from lo..hi inclusive, fixed by seed, label and keys."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    span = (hi_c - lo_c + F.lit(1)).cast("long")
    return lo_c + F.pmod(_hash(seed, label, *keys), span)
