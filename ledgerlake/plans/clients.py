"""Distinct clients of any span of days, answered from one small record per day.

A day's record is a sketch of its client addresses. Sketches of several days can be
merged, and a client seen on more than one of them still counts once, so no span needs
the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.weblogs import read_web_logs
from ledgerlake.session import work_dir
from ledgerlake.sources.files import path_exists
from ledgerlake.sources.tables import merge_into_table

# 2^14 registers: a record of 16 KB and a standard error below one percent.
SKETCH_BITS = 14
SPANS = (1, 7, 30)


def daily_clients(logs: DataFrame) -> DataFrame:
    """One record per calendar day with a request: the date and a sketch of its clients."""
    return logs.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.hll_sketch_agg("ip", SKETCH_BITS).alias("clients"))


def add_daily_clients(logs: DataFrame, records_path: str) -> DataFrame:
    """Add log rows to the daily records at ``records_path`` and return these.

    Only the days of these rows change. Rows may come late, and rows added again
    change nothing.
    """
    spark = logs.sparkSession
    days = daily_clients(logs)
    if path_exists(spark, records_path):
        known = spark.read.schema(days.schema).parquet(records_path)
        days = days.unionByName(known.join(days.select("date"), "date", "left_semi")).groupBy(
            "date").agg(F.hll_union_agg("clients").alias("clients"))
    merge_into_table(days, records_path, "date")
    return spark.read.schema(days.schema).parquet(records_path)


def clients_by_period(records: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For every recorded day, the distinct clients of the spans of days that end with it."""
    ago = records.select("clients", "date", F.explode(F.sequence(
        F.lit(0), F.lit(max(spans) - 1))).alias("ago"))
    ended = ago.select(F.date_add("date", F.col("ago")).alias("date"), "ago", "clients").join(
        records.select("date"), "date", "left_semi")
    return ended.groupBy("date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("clients")))).alias(
            f"clients_{n}d") for n in spans])


def run_clients_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = work_dir(spark, "clients_by_period") + "/days"
    return clients_by_period(add_daily_clients(read_web_logs(spark, tables_dir), records))
