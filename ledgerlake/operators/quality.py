"""Load checks in one pass: per-column NULL, blank and unparseable counts, NULL-rate caps."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.parse import is_blank


def _stack(one_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn the single aggregate row into one row per column entry."""
    return one_row.select(F.inline(F.array(*entries)))


def column_profile(df: DataFrame,
                   unparseable: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Per column: n_rows, n_null, n_blank (text only) and n_unparseable.

    ``unparseable`` maps a column name to a predicate that is true for a
    non-NULL, non-blank value failing the column's intended type. All counts
    come from a single aggregation, so the table is read once and every task
    contributes partial counts regardless of skew.
    """
    unparseable = dict(unparseable or {})
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, name in enumerate(df.columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        blank = is_blank(c) if name in text_cols else F.lit(False)
        aggs.append(F.count_if(c.isNotNull() & blank).alias(f"_blank{i}"))
        if name in unparseable:
            bad = c.isNotNull() & ~blank & unparseable[name](c)
            aggs.append(F.count_if(bad).alias(f"_bad{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_bad{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"_null{i}").alias("n_null"),
            F.col(f"_blank{i}").alias("n_blank"),
            F.col(f"_bad{i}").alias("n_unparseable"),
        )
        for i, name in enumerate(df.columns)
    ]
    return _stack(one, entries)


def null_rate_audit(df: DataFrame, max_rate: float = 0.05) -> DataFrame:
    """Per column: n_null, null_rate = n_null / rows (NULL for no rows) and ok = rate within the cap.

    NaN and empty text are values, not NULLs.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    entries = []
    for i, name in enumerate(df.columns):
        rate = F.when(F.col("_rows") > 0, F.col(f"_null{i}") / F.col("_rows"))
        entries.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"_null{i}").alias("n_null"),
                rate.cast("double").alias("null_rate"),
                F.coalesce(rate <= F.lit(max_rate), F.lit(True)).alias("ok"),
            )
        )
    return _stack(one, entries)
