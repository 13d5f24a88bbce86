"""Generic cleaning operators: typing text columns, completeness, dates, group means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parse import strict_date, text_to_double_or_nan, text_to_int
from ledgerlake.operators.joins import join_summary
from ledgerlake.operators.sums import stable_mean

# How a text column is typed: "int" truncates decimal text toward zero,
# "double" reads decimal text (and "NaN") as DOUBLE.
_TYPERS = {"int": text_to_int, "double": text_to_double_or_nan}


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Type text columns in place (``{"year": "int", "area": "double"}``); junk becomes NULL."""
    return df.withColumns({c: _TYPERS[kind](c) for c, kind in types.items()})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None,
                    nan_cols: Sequence[str] = ()) -> DataFrame:
    """Keep rows with no NULL in ``subset`` (default: every column) and no NaN in ``nan_cols``."""
    cond: Column = F.lit(True)
    for c in subset or df.columns:
        cond = cond & F.col(c).isNotNull()
    for c in nan_cols:
        cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def parse_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert ``yyyy-MM-dd`` text columns to DATE in place; timestamps are truncated to dates."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        out[c] = strict_date(c) if dtype == "string" else F.col(c).cast("date")
    return df.withColumns(out)


def year_range(date_col: str, year: int | Column) -> Column:
    """``date_col`` within one calendar year, as a half-open range (prunable by statistics)."""
    y = F.lit(year) if isinstance(year, int) else year
    return (F.col(date_col) >= F.make_date(y, F.lit(1), F.lit(1))) & (
        F.col(date_col) < F.make_date(y + F.lit(1), F.lit(1), F.lit(1)))


def filter_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    return df.filter(year_range(date_col, year))


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                prefix: str = "mean_") -> DataFrame:
    """One row per key: the mean of each column over its non-NULL values, in any row order."""
    return df.groupBy(*keys).agg(*[stable_mean(F.col(c)).alias(prefix + c) for c in cols])


def attach_group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                       prefix: str = "mean_") -> DataFrame:
    """Every row with its group's means; rows with a NULL key get NULL means.

    The means are aggregated once (partial aggregation absorbs a hot key) and
    joined back as a checked-size summary, never computed by a window that
    would put a whole group into one task.
    """
    known = df
    for k in keys:
        known = known.filter(F.col(k).isNotNull())
    means = group_means(known, keys, cols, prefix)
    return join_summary(df, means, list(keys), "left").select(
        *df.columns, *[prefix + c for c in cols])


def impute_group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by the group's mean; NaN is a value and is never replaced."""
    prefix = "_mean_"
    joined = attach_group_means(df, keys, cols, prefix)
    return joined.select(*[
        F.coalesce(F.col(c), F.col(prefix + c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])
