"""From which pages, and over which redirects, visitors reach missing or failing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import micros_since_1970
from ledgerlake.operators.joins import join_summary
from ledgerlake.plans.weblogs import ERROR_CODES, LOG_COLUMNS, read_web_logs
from ledgerlake.session import stored

REDIRECT = 301


def _runs(logs: DataFrame, gap_minutes: int) -> DataFrame:
    """Each answer that is no redirect, with the redirects directly before it in its time slot.

    One row per (ip, slot, run). ``ended`` is that answer with the page last answered
    with 200 before it, and NULL for redirects at the end of a slot.
    """
    micros = micros_since_1970("timestamp", logs.schema["timestamp"].dataType.simpleString())
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    # Spread by client and slot, equal rows already meet, so distinct() moves nothing again.
    rows = (
        logs.select(*LOG_COLUMNS, (micros - F.pmod(micros, F.lit(gap_minutes * 60_000_000)))
                    .alias("slot"))
        .repartition("ip", "slot").distinct()
        .select("ip", "slot", "timestamp", page.alias("page"), "response_code")
    )
    earlier = Window.partitionBy("ip", "slot").orderBy(
        "timestamp", F.col("page").asc_nulls_first(), F.col("response_code").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, -1)
    redirect = F.col("response_code").eqNullSafe(REDIRECT)
    ok = F.when(F.col("response_code") == 200, F.struct("page"))
    placed = rows.withColumns({
        "run": F.count_if(~redirect).over(earlier),
        "ok_before": F.last(ok, ignorenulls=True).over(earlier),
    })
    redirects = F.sort_array(F.collect_list(F.when(redirect, F.struct("timestamp", "page"))))
    return placed.groupBy("ip", "slot", "run").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"),
        F.max(F.when(~redirect, F.struct("timestamp", "page", "response_code", "ok_before")))
        .alias("ended"),
        F.transform(redirects, lambda r: F.coalesce(r["page"], F.lit(""))).alias("via"),
    )


def _slots(runs: DataFrame, gap_minutes: int) -> DataFrame:
    """Per client and slot: its session, the answers before it there and the last page with 200."""
    ok = F.col("ended.response_code") == 200
    slots = runs.groupBy("ip", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count("ended").alias("n"),
        F.max_by(F.struct("ended.page"), F.when(ok, F.col("run"))).alias("ok"))
    in_time = Window.partitionBy("ip").orderBy("slot")
    silent = F.col("start") > F.lag("end").over(in_time) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(gap_minutes))
    sessions = slots.withColumn("new", F.when(silent, 1).otherwise(0)).withColumn(
        "session", F.sum("new").over(in_time))
    earlier = Window.partitionBy("ip", "session").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    return sessions.select(
        "ip", "slot", "session", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.last("ok", ignorenulls=True).over(earlier).alias("ok_before_slot"))


def paths_to_errors(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Missing (404) and failing (500) pages by the way that led to them.

    ``from_page`` is the page the client last got (200) in the same session, ``via`` the
    redirected pages directly before the error. Equal log rows count once; rows of one
    moment are ordered by page, then code.

    All rows of a client within one slot, as wide as the gap, belong to one session. So
    rows are ordered inside slots, and only one row per slot is ordered per client: a
    very busy client stays spread over many tasks. A run of redirects that crosses slots
    is put together by the number of answers before it in its session.
    """
    runs = stored(_runs(logs, gap_minutes), "redirect-runs")
    code = F.col("ended.response_code")
    wanted = runs.where(F.col("ended").isNull() | code.isin(ERROR_CODES))
    placed = join_summary(wanted, _slots(runs, gap_minutes), ["ip", "slot"], "inner")
    error = F.when(F.col("ended").isNotNull(), F.struct(
        "ended.*", F.coalesce("ended.ok_before", "ok_before_slot")["page"].alias("from_page")))
    errors = placed.groupBy("ip", "session", (F.col("n_before") + F.col("run")).alias("run")).agg(
        F.max(error).alias("error"),
        F.flatten(F.sort_array(F.collect_list(F.struct("slot", "via")))["via"]).alias("via"),
    ).where("error IS NOT NULL")
    return errors.groupBy(
        "error.from_page", F.when(F.size("via") > 0, F.array_join("via", " > ")).alias("via"),
        "error.page", "error.response_code",
    ).agg(F.count(F.lit(1)).alias("n_errors"), F.count_distinct("ip").alias("n_clients"),
          F.max("error.timestamp").alias("last_seen"))


def run_paths_to_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paths_to_errors(read_web_logs(spark, tables_dir))


# The same result stated in DuckDB SQL, over the table ``web_logs``.
PATHS_TO_ERRORS_SQL = """
WITH r AS (
  SELECT ip, "timestamp" AS t, split_part(split_part(url, '?', 1), '#', 1) AS page,
         response_code AS code
  FROM (SELECT DISTINCT ip, "timestamp", method, url, response_code, response_size FROM web_logs)),
m AS (SELECT *, row_number() OVER w AS i,
             CASE WHEN t > lag(t) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY t, page NULLS FIRST, code NULLS FIRST)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY ip ORDER BY i) AS session FROM m),
p AS (SELECT *, max(i) FILTER (code = 200) OVER w AS ok,
             coalesce(max(i) FILTER (code IS DISTINCT FROM 301) OVER w, 0) AS answered
      FROM s WINDOW w AS (PARTITION BY ip, session ORDER BY i
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
e AS (SELECT p.ip, p.t, p.page, p.code, p.i, any_value(o.page) AS from_page,
             string_agg(coalesce(v.page, ''), ' > ' ORDER BY v.i) FILTER (v.i IS NOT NULL) AS via
      FROM p LEFT JOIN s o ON o.ip = p.ip AND o.i = p.ok
      LEFT JOIN s v ON v.ip = p.ip AND v.session = p.session AND v.i > p.answered AND v.i < p.i
      WHERE p.code IN (404, 500) GROUP BY ALL)
SELECT from_page, via, page, code AS response_code, count(*) AS n_errors,
       count(DISTINCT ip) AS n_clients, max(t) AS last_seen
FROM e GROUP BY ALL
"""
