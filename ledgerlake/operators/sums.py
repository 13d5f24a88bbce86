"""Sums and means that do not depend on row order and never lose a value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: Column, times: Column | None = None) -> Column:
    """Sum of DOUBLE ``value`` (times a whole number, if given), as DOUBLE; NULL without values.

    If every value has at most six decimals and fits DECIMAL(18,6), decimals are
    added, which gives the same total in any order. Otherwise doubles are added.
    """
    dec = value.try_cast("decimal(18,6)")
    fits = F.bool_and(value.isNull() | F.coalesce(dec.cast("double") == value, F.lit(False)))
    if times is None:
        exact, plain = F.try_sum(dec), F.sum(value)
    else:
        exact, plain = F.try_sum(dec * times.cast("decimal(19,0)")), F.sum(value * times)
    return F.coalesce(F.when(fits, exact.cast("double")), plain)


def stable_sum(value: Column) -> Column:
    """Sum of a DOUBLE column of measurements that is the same in any row order.

    Values are added as decimals with 18 places, far finer than a DOUBLE of their
    size. NaN, infinite or huge values (from about 1e20) make it a plain sum.
    """
    dec = value.try_cast("decimal(38,18)")
    fits = F.bool_and(value.isNull() | dec.isNotNull())
    return F.coalesce(F.when(fits, F.try_sum(dec).cast("double")), F.sum(value))


def stable_mean(value: Column) -> Column:
    """Mean of the known values of a DOUBLE column, from ``stable_sum``."""
    return F.try_divide(stable_sum(value), F.count(value))


def exact_mean(value: Column) -> Column:
    """Mean of the known values of a DOUBLE column, from ``exact_sum``."""
    return F.try_divide(exact_sum(value), F.count(value))
