"""Keeping the latest row per key, by an explicit order, without a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` tuple.

    ``max_by`` is an ordinary aggregate with map-side partial results, so a
    key with very many versions is reduced inside each task before the shuffle.
    """
    columns = list(columns or [c for c in df.columns if c not in order])
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")
    )
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])
