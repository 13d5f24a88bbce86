"""Run one named job and write its result.

    spark-submit --py-files ledgerlake.zip ledgerlake/__main__.py \
        top_regions /data/tables /data/out/top_regions
    python -m ledgerlake person_generator /data/tables /data/out/persons --set n=5000
    python -m ledgerlake --list

The session comes from the launcher (``spark-submit`` settings, or a local
session when run with plain ``python``); the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ledgerlake.jobs import JOBS


def _value(text: str) -> int | dt.date | str:
    """A whole number, a date (yyyy-mm-dd) or, failing both, the text itself."""
    for read in (int, dt.date.fromisoformat):
        try:
            return read(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, as in --set n=5000 --set as_of=2024-06-30")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"ledgerlake-{args.job}").getOrCreate()
    options = {name: _value(text) for name, text in (s.split("=", 1) for s in args.set)}
    JOBS[args.job](spark, args.tables_dir, **options).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
