"""Planting NULLs into a table for development copies of production data.

Both operators decide each cell from a hash of (seed, column, key), so the
result is the same whatever the partitioning or cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.draws import uniform01, uniform_int
from ledgerlake.operators.ranking import number_rows


def inject_nulls(df: DataFrame, key: str, cols: Sequence[str], seed: int,
                 rate: float = 0.05) -> DataFrame:
    """Blank each listed cell independently with probability ``rate``."""
    cols = set(cols)
    out = [
        F.when(uniform01(seed, name, key) >= F.lit(rate), F.col(name)).alias(name)
        if name in cols else F.col(name)
        for name in df.columns
    ]
    return df.select(*out)


def inject_nulls_capped(df: DataFrame, key: str, cols: Sequence[str], seed: int,
                        block: int = 20, position: str | None = None,
                        n_rows: int | None = None, cells_filled: bool = False) -> DataFrame:
    """Blank exactly one filled cell per listed column in every complete block of ``block`` rows.

    Rows are numbered 1..n by ascending ``key`` (or taken from a dense
    ``position`` column already numbered 1..n, with ``n_rows`` = n if known)
    and cut into blocks; the last, incomplete block is left alone. In each
    complete block the seed picks one of the cells that are not NULL yet, so a
    column gains exactly floor(n / block) new NULLs (fewer only where a whole
    block is already NULL) and never more than 1 / block of its rows.

    Picking among filled cells needs a count per block, a window over groups of
    ``block`` rows. When the caller knows every listed cell is filled
    (``cells_filled``), the pick is a plain position and needs no shuffle.
    """
    cols = set(cols)
    if position is None:
        numbered = number_rows(df, [F.col(key).asc()], name="_pos")
        pos = F.col("_pos")
    else:
        numbered = df
        pos = F.col(position)
    if n_rows is None:
        n_rows = df.select(F.count(F.lit(1))).scalar()
    block_no = F.floor((pos - F.lit(1)) / F.lit(block))
    complete = (block_no + F.lit(1)) * F.lit(block) <= n_rows
    numbered = numbered.withColumn("_block", block_no).withColumn("_in_block", pos)
    if cells_filled:
        offset = F.pmod(pos - F.lit(1), F.lit(block))
        out = [
            F.when(~(complete & (offset == uniform_int(seed, name, 0, block - 1, "_block"))),
                   F.col(name)).alias(name)
            if name in cols else F.col(name)
            for name in df.columns
        ]
        return numbered.select(*out)
    in_block = Window.partitionBy("_block")
    upto = in_block.orderBy("_in_block").rowsBetween(Window.unboundedPreceding, 0)
    out = []
    for name in df.columns:
        if name not in cols:
            out.append(F.col(name))
            continue
        filled = F.col(name).isNotNull()
        rank = F.sum(F.when(filled, 1).otherwise(0)).over(upto)
        n_filled = F.count(F.col(name)).over(in_block)
        pick = F.lit(1) + F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(name), F.col("_block")),
                                 F.greatest(n_filled, F.lit(1)))
        out.append(F.when(~(complete & filled & (rank == pick)), F.col(name)).alias(name))
    return numbered.select(*out)
