"""Times as numbers, without a shift by the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_since_1970(ts: str, dtype: str = "timestamp_ntz") -> Column:
    """Microseconds from 1970-01-01 00:00 to the TIMESTAMP or TIMESTAMP_NTZ column ``ts``."""
    passed = F.col(ts) - F.lit("1970-01-01 00:00:00").cast(dtype)
    seconds = passed.cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")
