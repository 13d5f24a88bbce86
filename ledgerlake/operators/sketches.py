"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], name: str,
                     accuracy: int = 10_000, value_type: str = "int") -> DataFrame:
    """One row per q: a value present in ``col`` whose rank is within n / accuracy of q * n."""
    qs = [float(q) for q in qs]
    est = df.agg(F.percentile_approx(col, qs, accuracy).alias("_values"))
    # Without any value the estimate is NULL; each q still gets its row, with NULL.
    values = F.coalesce(F.col("_values"), F.array_repeat(F.lit(None).cast(value_type), len(qs)))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), values.alias("_values"))
    return est.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("_values").cast(value_type).alias(name)
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float, name: str = "approx_count",
                  candidate_share: float | None = None) -> DataFrame:
    """Every value of ``col`` with at least ``min_share`` of the rows, with its count.

    A first pass keeps a frequent-items summary of at most 1 / candidate_share
    counters per task (a superset of the values above that share); a second
    pass counts only those candidates, so memory stays bounded however many
    distinct values there are. NULL values are ignored.
    """
    support = candidate_share or min_share / 2.0
    candidates = df.select(col).filter(F.col(col).isNotNull()).freqItems([col], support)
    cand = candidates.select(F.explode(F.col(f"{col}_freqItems")).alias(col))
    total = df.select(F.count(F.lit(1))).scalar()
    counts = (
        df.select(col)
        .join(F.broadcast(cand), col)
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(name))
    )
    return counts.filter(F.col(name) >= F.lit(min_share) * total)
