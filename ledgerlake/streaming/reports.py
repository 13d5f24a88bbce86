"""Streaming reports over access logs and station readings.

Each ``start_*`` function starts a query over a folder of Parquet files; each
``run_*`` runner streams a table folder to its end and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.parse import strict_date
from ledgerlake.functions.times import micros_since_1970
from ledgerlake.plans.weather import RAW_WEATHER_SCHEMA
from ledgerlake.plans.weblogs import WEB_LOG_SCHEMA
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import table_path
from ledgerlake.streaming.running import file_stream, run_to_end, running_totals


def start_bytes_by_day(spark: SparkSession, source: str, result: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    logs = file_stream(spark, source, WEB_LOG_SCHEMA, max_files_per_trigger)
    return running_totals(
        logs, [F.to_date("timestamp").alias("date")],
        [F.sum("response_size").cast("long").alias("total_response_size")],
        result, checkpoint, available_now)


def start_status_counts(spark: SparkSession, source: str, result: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None
                       ) -> StreamingQuery:
    logs = file_stream(spark, source, WEB_LOG_SCHEMA, max_files_per_trigger)
    return running_totals(
        logs, ["response_code"],
        [F.count(F.lit(1)).alias("n_requests"), F.sum("response_size").cast("long").alias("n_bytes")],
        result, checkpoint, available_now)


def start_ip_counts(spark: SparkSession, source: str, result: str, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None
                    ) -> StreamingQuery:
    logs = file_stream(spark, source, WEB_LOG_SCHEMA, max_files_per_trigger)
    return running_totals(
        logs, ["ip"],
        [F.count("method").alias("request_count"), F.max("timestamp").alias("last_seen")],
        result, checkpoint, available_now)


def start_station_totals(spark: SparkSession, source: str, result: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    readings = file_stream(spark, source, RAW_WEATHER_SCHEMA, max_files_per_trigger)
    return running_totals(
        readings, ["station_id"],
        [F.count(F.lit(1)).alias("n_readings"),
         F.sum("precipitation").alias("total_precipitation"),
         F.max(strict_date("date")).alias("last_date")],
        result, checkpoint, available_now)


def start_hourly_watermark(spark: SparkSession, source: str, result: str, checkpoint: str,
                           available_now: bool = True, lateness: str = "1 hour",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Requests per hour, each hour written once after the watermark passes its end.

    Rows more than ``lateness`` behind the latest timestamp seen in earlier
    micro-batches are dropped; state for closed hours is released.
    """
    logs = file_stream(spark, source, WEB_LOG_SCHEMA, max_files_per_trigger)
    # Watermarks need a zoned timestamp. The zone-less time is read as UTC, whatever the
    # session's zone, so no hour is skipped or doubled when clocks change.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def without_zone(instant: str) -> F.Column:
        return epoch + F.make_dt_interval(secs=F.unix_seconds(F.col(instant)))

    hourly = (
        logs.withColumn("_event", F.timestamp_micros(micros_since_1970("timestamp")))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .select(without_zone("window.start").alias("hour_start"),
                without_zone("window.end").alias("hour_end"),
                "n_requests")
    )
    writer = (
        hourly.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", result)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(spark: SparkSession, tables_dir: str, table: str, start, job: str) -> DataFrame:
    base = work_dir(spark, job)
    result, checkpoint = f"{base}/result", f"{base}/checkpoint"
    run_to_end(start(spark, table_path(tables_dir, table), result, checkpoint))
    return spark.read.parquet(result)


def run_stream_bytes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "web_logs", start_bytes_by_day, "stream_bytes_by_day")


def run_stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "web_logs", start_status_counts, "stream_status_counts")


def run_stream_ip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "web_logs", start_ip_counts, "stream_ip_counts")


def run_stream_station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "weather", start_station_totals, "stream_station_totals")


def run_stream_hourly_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "web_logs", start_hourly_watermark, "stream_hourly_watermark")


# The same results stated in DuckDB SQL: the final state equals the batch aggregate
# over the whole table.

STREAM_BYTES_BY_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(response_size) AS BIGINT) AS total_response_size
FROM web_logs GROUP BY 1
"""

STREAM_STATUS_COUNTS_SQL = """
SELECT response_code, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(sum(response_size) AS BIGINT) AS n_bytes
FROM web_logs GROUP BY 1
"""

STREAM_IP_COUNTS_SQL = """
SELECT ip, CAST(count(method) AS BIGINT) AS request_count, max("timestamp") AS last_seen
FROM web_logs GROUP BY 1
"""

STREAM_STATION_TOTALS_SQL = r"""
SELECT station_id, CAST(count(*) AS BIGINT) AS n_readings, sum(precipitation) AS total_precipitation,
       max(CASE WHEN regexp_full_match("date", '\d{4}-\d{2}-\d{2}')
                THEN TRY_CAST("date" AS DATE) END) AS last_date
FROM weather GROUP BY 1
"""
