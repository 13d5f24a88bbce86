"""The traffic, weather and library reports of one data folder, in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import library, weather, weblogs


def run_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report row: job, report, rank (weather only), key and value.

    The tables may be Parquet or CSV files with headers.
    """
    def part(job: str, rows: DataFrame) -> DataFrame:
        rank = F.col("rank") if "rank" in rows.columns else F.lit(None)
        return rows.select(F.lit(job).alias("job"), "report", rank.cast("int").alias("rank"),
                           "key", F.col("value").cast("double").alias("value"))

    return (
        part("web_logs", weblogs.run_web_log_report(spark, tables_dir))
        .unionByName(part("weather", weather.run_weather_report(spark, tables_dir)))
        .unionByName(part("library", library.run_library_report(spark, tables_dir)))
    )
