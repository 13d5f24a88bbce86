"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from ledgerlake.functions.parse import (
    decimal_text,
    is_blank,
    strict_date,
    strip_blanks,
    text_to_double_or_nan,
    text_to_int,
)
from ledgerlake.functions.draws import uniform01, uniform_int

__all__ = [
    "decimal_text",
    "is_blank",
    "strict_date",
    "strip_blanks",
    "text_to_double_or_nan",
    "text_to_int",
    "uniform01",
    "uniform_int",
]
