"""Joins of a large fact table to a summary computed from it or from another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlake.session import stored


def join_summary(facts: DataFrame, summary: DataFrame, on: str | Sequence[str],
                 how: str = "left") -> DataFrame:
    """Join ``facts`` to a per-key ``summary`` that is computed once, when this is called.

    The summary is written to the shared work folder and read back, so Spark knows
    its size in bytes: it is broadcast only within the session's own limit, and
    otherwise joined by a shuffle whose skewed keys adaptive execution splits.
    Nothing is cached, so a later run sees changed tables.
    """
    return facts.join(stored(summary, "summary"), on, how)
