"""Dictionaries parsed from ranked text lists (one entry per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parse import strip_blanks
from ledgerlake.operators.ranking import number_rows


def _numbered(values: DataFrame, value_col: str, order_col: str) -> DataFrame:
    numbered = number_rows(values, [F.col(order_col).asc()], name="_idx")
    return numbered.select(F.col("_idx").cast("int").alias("idx"), value_col)


def name_dictionary(lines: DataFrame, min_len: int = 5, line_col: str = "line",
                    order_col: str = "line_no") -> DataFrame:
    """idx, name: the second white-space token of each ``rank name`` line, if long enough.

    Lines with fewer than two tokens give nothing; the rank token is ignored
    whatever its form; repeated names are kept. idx numbers the names 1..n in
    line order.
    """
    tokens = F.split(strip_blanks(F.col(line_col)), r"\s+")
    name = F.try_element_at(tokens, F.lit(2))
    kept = lines.select(order_col, name.alias("name")).filter(
        F.col("name").isNotNull() & (F.length("name") >= min_len)
    )
    return _numbered(kept, "name", order_col)


def city_dictionary(lines: DataFrame, min_len: int = 0, line_col: str = "line",
                    order_col: str = "line_no") -> DataFrame:
    """idx, city: the third tab-separated field from the end of each line, kept as is.

    Counting from the end makes a missing leading rank harmless; lines with
    fewer than three fields give nothing.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    city = F.when(F.size(fields) >= 3, F.element_at(fields, -3))
    kept = lines.select(order_col, city.alias("city")).filter(
        F.col("city").isNotNull() & (F.length("city") >= min_len)
    )
    return _numbered(kept, "city", order_col)
