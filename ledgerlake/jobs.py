"""Named jobs for the command line: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import (
    clients,
    error_paths,
    housing,
    housing_jobs,
    library,
    nearby_houses,
    persons,
    purchases,
    reports,
    synthetic_houses,
    weather,
    weather_shifts,
    weblogs,
    words,
)
from ledgerlake.streaming import reports as streams

Job = Callable[[SparkSession, str], DataFrame]


def _collect(*modules) -> dict[str, Job]:
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in dir(module):
            if name.startswith("run_"):
                jobs[name.removeprefix("run_")] = getattr(module, name)
    return jobs


JOBS: dict[str, Job] = _collect(housing, housing_jobs, library, persons, purchases, weather,
                                weblogs, words, reports, streams, clients, nearby_houses,
                                synthetic_houses, error_paths, weather_shifts)
