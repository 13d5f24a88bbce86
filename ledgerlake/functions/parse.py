"""Tolerant parsing of numbers and dates held as text.

Registers exported from spreadsheets carry numbers such as ``1953.0``,
``1 953``, ``n/a`` or ``NaN``. These helpers turn text into typed values and
junk into NULL, without depending on the session's ANSI setting: every cast is
guarded by a pattern, so no row can fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A calendar date written exactly as four-digit year, two-digit month, two-digit day.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"

# White space removed around values: space, tab, line feed, carriage return,
# form feed and vertical tab.
BLANKS = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Text without leading and trailing white space."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space; NULL stays NULL."""
    return strip_blanks(c) == F.lit("")


def decimal_text(c: Column | str) -> Column:
    """The text as DOUBLE when it is a decimal number (blanks around it ignored), else NULL.

    Kept to a small expression: filters on typed columns are pushed below the
    projection that types them, so every extra copy of the parse is paid again.
    """
    s = strip_blanks(c)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def is_finite(d: Column) -> Column:
    """True for finite numbers; Spark orders NaN above every number, so NaN fails too."""
    return F.abs(d) < F.lit(float("inf"))


def text_to_int(c: Column | str) -> Column:
    """Decimal text truncated toward zero to INT; NULL for junk, non-finite or out-of-range values.

    ``try_cast`` from DOUBLE truncates toward zero and gives NULL for NaN,
    infinities and values outside the INT range, whatever the ANSI setting.
    """
    return decimal_text(c).try_cast("int")


def text_to_double_or_nan(c: Column | str) -> Column:
    """Decimal text as DOUBLE; the text ``NaN`` gives NaN; junk and too large numbers give NULL."""
    s = strip_blanks(c)
    number = decimal_text(c)
    return F.when(F.lower(s) == "nan", F.lit(float("nan"))).when(is_finite(number), number)


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day as DATE; anything else NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))
