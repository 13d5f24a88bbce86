"""Web-server access logs: traffic reports, validation, sessions and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlake.functions.draws import uniform_int
from ledgerlake.operators.ranking import running_max_before, top_k
from ledgerlake.operators.sessions import sessionize
from ledgerlake.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from ledgerlake.session import checkpointed, work_dir
from ledgerlake.sources.tables import read_table, table_path

LOG_COLUMNS = ["ip", "timestamp", "method", "url", "response_code", "response_size"]

WEB_LOG_SCHEMA = StructType([
    StructField("ip", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
    StructField("response_code", IntegerType()),
    StructField("response_size", IntegerType()),
])

# The documented value domains of the log fields.
METHODS = ["GET", "POST", "PUT", "DELETE"]
RESPONSE_CODES = [200, 301, 404, 500]
MIN_RESPONSE_SIZE = 100
MAX_RESPONSE_SIZE = 10_000
ERROR_CODES = [404, 500]


def read_web_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_logs", WEB_LOG_SCHEMA)


def day_of(ts: str = "timestamp") -> F.Column:
    """Calendar date of a zone-less timestamp, without any zone shift."""
    return F.to_date(F.col(ts))


def top_ips(logs: DataFrame, k: int = 10) -> DataFrame:
    counts = logs.groupBy("ip").agg(F.count("method").alias("request_count"))
    return top_k(counts, k, [F.col("request_count").desc(), F.col("ip").asc()])


def requests_by_method(logs: DataFrame, n: str | None = None) -> DataFrame:
    """Requests per exact method text; the NULL method row counts 0, as count skips NULLs.

    A row is one request, or as many as its column ``n`` says.
    """
    known = F.when(F.col("method").isNull(), 0)
    count = F.sum(known.otherwise(F.col(n))) if n else F.count("method")
    return logs.groupBy("method").agg(count.alias("method_count"))


def status_count(logs: DataFrame, code: int = 404, n: str | None = None) -> DataFrame:
    """Requests answered with ``code``; a row is one, or as many as its column ``n`` says."""
    count = F.coalesce(F.sum(n), F.lit(0)) if n else F.count(F.lit(1))
    return logs.filter(F.col("response_code") == F.lit(code)).agg(count.alias("n_requests"))


def response_size_by_day(logs: DataFrame) -> DataFrame:
    return (
        logs.groupBy(day_of().alias("date"))
        .agg(F.sum("response_size").cast("long").alias("total_response_size"))
        .orderBy("date")
    )


def status_by_day(logs: DataFrame) -> DataFrame:
    """Requests per (day, code) and their share of the day.

    The day totals come from a window over the already aggregated (day, code)
    rows, which are few, never over the raw log.
    """
    per_code = logs.groupBy(day_of().alias("date"), "response_code").agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    day_total = F.sum("n_requests").over(Window.partitionBy("date"))
    return per_code.withColumn("share", (F.col("n_requests") / day_total).cast("double"))


def requests_by_hour(logs: DataFrame) -> DataFrame:
    """Daily traffic profile: per hour of day (0-23), requests, failed requests and bytes."""
    return logs.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("response_code").isin(ERROR_CODES)).alias("n_errors"),
        F.sum("response_size").cast("long").alias("total_bytes"),
    )


def page_traffic(logs: DataFrame) -> DataFrame:
    """Use of every page: requests, clients, missing and failed answers, bytes, latest times.

    A page is the url without its query string and fragment; requests without a url
    share the page NULL.
    """
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    code = F.col("response_code")
    return logs.groupBy(page.alias("page")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("ip").alias("n_clients"),
        F.count_if(code == 404).alias("n_not_found"),
        F.count_if(code == 500).alias("n_errors"),
        F.sum("response_size").cast("long").alias("total_bytes"),
        F.max(F.when(code == 200, F.col("timestamp"))).alias("last_ok"),
        F.max(F.when(code == 404, F.col("timestamp"))).alias("last_not_found"),
    )


def error_rate_by_ip(logs: DataFrame) -> DataFrame:
    n_req = F.count("response_code")
    n_err = F.count_if(F.col("response_code").isin(ERROR_CODES))
    return logs.groupBy("ip").agg(
        n_req.alias("n_requests"),
        n_err.alias("n_errors"),
        F.when(n_req > 0, n_err / n_req).cast("double").alias("error_rate"),
    )


def validation_reason() -> F.Column:
    """Comma-joined names of the failed domain checks, '' when the row passes."""
    checks = [
        ("method", F.coalesce(F.col("method").isin(METHODS), F.lit(False))),
        ("response_code", F.coalesce(F.col("response_code").isin(RESPONSE_CODES), F.lit(False))),
        ("response_size", F.coalesce(
            F.col("response_size").between(MIN_RESPONSE_SIZE, MAX_RESPONSE_SIZE), F.lit(False))),
        ("url", F.coalesce(F.col("url").startswith("/"), F.lit(False))),
    ]
    return F.concat_ws(",", *[F.when(~ok, F.lit(name)) for name, ok in checks])


def web_logs_validation(logs: DataFrame) -> DataFrame:
    return (
        logs.select(*LOG_COLUMNS, validation_reason().alias("reason"))
        .filter(F.col("reason") != "")
    )


def with_day_and_validity(logs: DataFrame) -> DataFrame:
    return logs.select(
        *LOG_COLUMNS,
        day_of().alias("date"),
        (validation_reason() == "").alias("valid"),
    )


LOADED_LOG_SCHEMA = StructType(WEB_LOG_SCHEMA.fields + [
    StructField("date", DateType()),
    StructField("valid", BooleanType()),
])


def load_web_logs(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Load access logs into a table partitioned by day; a re-run replaces only its days.

    The logs are read with their declared schema (no inference pass).
    """
    logs = spark.read.schema(WEB_LOG_SCHEMA).parquet(source_path)
    # Rebalancing by day gives about one file per day instead of one per task
    # and day; adaptive execution splits an oversized (very busy) day over
    # several tasks and merges small ones, without a sampling pass over the input.
    (
        with_day_and_validity(logs)
        .hint("rebalance", "date")
        .sortWithinPartitions("date", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(table_path)
    )
    loaded = spark.read.schema(LOADED_LOG_SCHEMA).parquet(table_path)
    return loaded.select(*LOG_COLUMNS, "date", "valid")


def late_arrivals_by_day(logs_in_file_order: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per day: rows, rows arriving more than ``late_minutes`` behind the latest earlier row, delay.

    Arrival order is the order of rows in the log files (file, then position).
    A row is late when its timestamp lies more than ``late_minutes`` before the
    largest timestamp of all rows that arrived before it; this sizes the
    watermark a stream over the same log needs. The running maximum is a
    distributed prefix scan.
    """
    order = [F.col("_file").asc(), F.col("_row").asc()]
    scanned = running_max_before(
        logs_in_file_order.select("_file", "_row", "timestamp"), order, "timestamp",
        name="_latest_before")
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("_latest_before")) / F.lit(
        60_000_000.0)
    late = F.col("_latest_before") > F.col("timestamp") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(late_minutes))
    return scanned.groupBy(day_of().alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, delay)).alias("max_delay_minutes"),
    )


def read_web_logs_in_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with its arrival order: file path and row position within the file."""
    return read_web_logs(spark, tables_dir).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))


def web_log_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    s = sessionize(logs, "ip", "timestamp", gap_minutes, size_col="response_size",
                   distinct_col="url")
    return s.select(
        "ip", "session_start", "session_end",
        F.col("n_rows").alias("n_requests"),
        F.col("total_size").alias("total_bytes"),
        F.col("n_distinct").alias("n_urls"),
    )


def approx_distinct_ips(logs: DataFrame) -> DataFrame:
    """HyperLogLog++ with 8,192 registers: about 1.2% standard error, constant memory."""
    return approx_distinct(logs, "ip", "n_ips", rsd=0.0125)


def approx_top_ips(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    return heavy_hitters(logs, "ip", min_share, "approx_count")


RESPONSE_SIZE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_response_size_quantiles(logs: DataFrame) -> DataFrame:
    return approx_quantiles(logs, "response_size", RESPONSE_SIZE_QUANTILES, "response_size")


# Path sections of generated request URLs.
URL_SECTIONS = ["catalog", "item", "cart", "account", "search", "blog", "static", "api/v1/orders"]


def generate_web_logs(spark: SparkSession, n: int, seed: int, as_of: dt.date,
                      partitions: int | None = None) -> DataFrame:
    """n repeatable synthetic log rows for a development environment.

    Private IPv4 client, a time within the calendar year of ``as_of`` up to
    that day, one of the documented methods and codes, a URL path and a size in
    the documented range. Each value is a hash draw of (seed, column, row id),
    so the rows are the same on any cluster layout; rows are generated on the
    executors.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    start = F.make_timestamp_ntz(F.lit(as_of.year), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0))
    seconds = (as_of - dt.date(as_of.year, 1, 1)).days * 86400 + 86399

    def pick(values, label):
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, uniform_int(seed, label, 1, len(values), "id").cast("int"))

    return ids.select(
        F.concat_ws(".", F.lit("192"), F.lit("168"),
                    uniform_int(seed, "ip3", 0, 255, "id").cast("string"),
                    uniform_int(seed, "ip4", 1, 254, "id").cast("string")).alias("ip"),
        (start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                    uniform_int(seed, "ts", 0, seconds, "id"))).alias("timestamp"),
        pick(METHODS, "method").alias("method"),
        F.concat(F.lit("/"), pick(URL_SECTIONS, "url"), F.lit("/"),
                 uniform_int(seed, "url_id", 1, 50_000, "id").cast("string")).alias("url"),
        pick(RESPONSE_CODES, "code").cast("int").alias("response_code"),
        uniform_int(seed, "size", MIN_RESPONSE_SIZE, MAX_RESPONSE_SIZE, "id").cast("int")
        .alias("response_size"),
    )


def web_log_report(logs: DataFrame) -> DataFrame:
    """The four traffic reports in one long table: report, key, value.

    The log is read twice: to count the requests of each client, and to add up those of
    each day, method and response code, from which the other three reports are made.
    """
    days = checkpointed(logs.groupBy(
        day_of().alias("timestamp"), "method", "response_code").agg(
        F.count(F.lit(1)).alias("n_requests"), F.sum("response_size").alias("response_size")))

    def part(report: str, rows: DataFrame, key: F.Column, value: str) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), key.cast("string").alias("key"),
                           F.col(value).cast("long").alias("value"))

    return (
        part("top_ips", top_ips(logs), F.col("ip"), "request_count")
        .unionByName(part("requests_by_method", requests_by_method(days, "n_requests"),
                          F.col("method"), "method_count"))
        .unionByName(part("status_404", status_count(days, 404, "n_requests"), F.lit(None),
                          "n_requests"))
        .unionByName(part("bytes_by_day", response_size_by_day(days),
                          F.date_format("date", "yyyy-MM-dd"), "total_response_size"))
    )


# Runners over a folder of tables.

def run_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ips(read_web_logs(spark, tables_dir))


def run_requests_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_method(read_web_logs(spark, tables_dir))


def run_status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_count(read_web_logs(spark, tables_dir))


def run_response_size_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_size_by_day(read_web_logs(spark, tables_dir))


def run_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_by_day(read_web_logs(spark, tables_dir))


def run_requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_by_hour(read_web_logs(spark, tables_dir))


def run_page_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_traffic(read_web_logs(spark, tables_dir))


def run_error_rate_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rate_by_ip(read_web_logs(spark, tables_dir))


def run_web_logs_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_logs_validation(read_web_logs(spark, tables_dir))


def run_web_logs_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "web_logs_load")
    return load_web_logs(spark, table_path(tables_dir, "web_logs"), out + "/web_logs")


def run_late_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_by_day(read_web_logs_in_file_order(spark, tables_dir))


def run_web_log_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_log_sessions(read_web_logs(spark, tables_dir))


def run_approx_distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_ips(read_web_logs(spark, tables_dir))


def run_approx_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_ips(read_web_logs(spark, tables_dir))


def run_approx_response_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_response_size_quantiles(read_web_logs(spark, tables_dir))


def run_web_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_log_report(read_web_logs(spark, tables_dir))


# The same results stated in DuckDB SQL, over the table ``web_logs``.

TOP_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, ip) AS INTEGER) AS rank, ip,
       request_count
FROM (SELECT ip, CAST(count(method) AS BIGINT) AS request_count FROM web_logs GROUP BY ip) c
ORDER BY request_count DESC, ip LIMIT 10
"""

REQUESTS_BY_METHOD_SQL = """
SELECT method, CAST(count(method) AS BIGINT) AS method_count FROM web_logs GROUP BY method
"""

STATUS_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_requests FROM web_logs WHERE response_code = 404
"""

RESPONSE_SIZE_BY_DAY_SQL = """
SELECT CAST("timestamp" AS DATE) AS date, CAST(sum(response_size) AS BIGINT) AS total_response_size
FROM web_logs GROUP BY 1 ORDER BY 1
"""

STATUS_BY_DAY_SQL = """
SELECT date, response_code, n_requests,
       CAST(n_requests / sum(n_requests) OVER (PARTITION BY date) AS DOUBLE) AS share
FROM (SELECT CAST("timestamp" AS DATE) AS date, response_code,
             CAST(count(*) AS BIGINT) AS n_requests
      FROM web_logs GROUP BY 1, 2) t
"""

ERROR_RATE_BY_IP_SQL = """
SELECT ip, CAST(count(response_code) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE response_code IN (404, 500)) AS BIGINT) AS n_errors,
       CAST(CASE WHEN count(response_code) > 0 THEN
            count(*) FILTER (WHERE response_code IN (404, 500)) / count(response_code) END
            AS DOUBLE) AS error_rate
FROM web_logs GROUP BY ip
"""

_REASON_SQL = """concat_ws(',',
    CASE WHEN NOT coalesce(method IN ('GET', 'POST', 'PUT', 'DELETE'), false) THEN 'method' END,
    CASE WHEN NOT coalesce(response_code IN (200, 301, 404, 500), false) THEN 'response_code' END,
    CASE WHEN NOT coalesce(response_size BETWEEN 100 AND 10000, false) THEN 'response_size' END,
    CASE WHEN NOT coalesce(starts_with(url, '/'), false) THEN 'url' END)"""

WEB_LOGS_VALIDATION_SQL = f"""
SELECT * FROM (SELECT ip, "timestamp", method, url, response_code, response_size,
                      {_REASON_SQL} AS reason FROM web_logs) t
WHERE reason <> ''
"""

WEB_LOGS_LOAD_SQL = f"""
SELECT ip, "timestamp", method, url, response_code, response_size,
       CAST("timestamp" AS DATE) AS date, {_REASON_SQL} = '' AS valid
FROM web_logs
"""

WEB_LOG_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR "timestamp" > lag("timestamp") OVER w + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM web_logs WINDOW w AS (PARTITION BY ip ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY "timestamp"
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT ip, min("timestamp") AS session_start, max("timestamp") AS session_end,
       CAST(count(*) AS BIGINT) AS n_requests, CAST(sum(response_size) AS BIGINT) AS total_bytes,
       CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM numbered GROUP BY ip, sid
"""

WEB_LOG_REPORT_SQL = f"""
SELECT 'top_ips' AS report, ip AS key, request_count AS value FROM ({TOP_IPS_SQL}) a
UNION ALL
SELECT 'requests_by_method', method, method_count FROM ({REQUESTS_BY_METHOD_SQL}) b
UNION ALL
SELECT 'status_404', NULL, n_requests FROM ({STATUS_COUNT_SQL}) c
UNION ALL
SELECT 'bytes_by_day', strftime(date, '%Y-%m-%d'), total_response_size
FROM ({RESPONSE_SIZE_BY_DAY_SQL}) d
"""

REQUESTS_BY_HOUR_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_requests,
       CAST(count(*) FILTER (WHERE response_code IN (404, 500)) AS BIGINT) AS n_errors,
       CAST(sum(response_size) AS BIGINT) AS total_bytes
FROM web_logs GROUP BY 1
"""

PAGE_TRAFFIC_SQL = """
SELECT split_part(split_part(url, '?', 1), '#', 1) AS page, count(*) AS n_requests,
       count(DISTINCT ip) AS n_clients, count(*) FILTER (response_code = 404) AS n_not_found,
       count(*) FILTER (response_code = 500) AS n_errors,
       CAST(sum(response_size) AS BIGINT) AS total_bytes,
       max("timestamp") FILTER (response_code = 200) AS last_ok,
       max("timestamp") FILTER (response_code = 404) AS last_not_found
FROM web_logs GROUP BY 1
"""
