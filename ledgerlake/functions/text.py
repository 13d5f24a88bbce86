"""Formatting numbers as text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal_text(x: Column) -> Column:
    """A DOUBLE as the shortest decimal text that reads back to the same value.

    Spark prints doubles the Java way, switching to exponent form from 1e7 on
    (``4.8620914E7``). For magnitudes from 1e-4 up to 1e16 the same digits are
    re-written in plain positional form (``48620914.0``); outside that range,
    and for NaN and infinities, the Java text is kept.
    """
    java = x.cast("string")
    mag = F.abs(x)
    plain = F.regexp_replace(java.cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    use_plain = java.contains("E") & (mag >= F.lit(1e-4)) & (mag < F.lit(1e16))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(use_plain, plain).otherwise(java)
