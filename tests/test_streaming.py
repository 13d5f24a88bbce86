import datetime as dt

import pytest

from ledgerlake.plans.weather import RAW_WEATHER_SCHEMA
from ledgerlake.plans.weblogs import WEB_LOG_SCHEMA
from ledgerlake.streaming import reports as R
from ledgerlake.streaming.running import file_stream, run_to_end
from tests.sqlcheck import assert_same

CASES = [
    (R.run_stream_bytes_by_day, R.STREAM_BYTES_BY_DAY_SQL),
    (R.run_stream_status_counts, R.STREAM_STATUS_COUNTS_SQL),
    (R.run_stream_ip_counts, R.STREAM_IP_COUNTS_SQL),
    (R.run_stream_station_totals, R.STREAM_STATION_TOTALS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_matches_batch(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)


RESTARTS = [
    ("web_logs", WEB_LOG_SCHEMA, R.start_bytes_by_day, R.STREAM_BYTES_BY_DAY_SQL),
    ("web_logs", WEB_LOG_SCHEMA, R.start_status_counts, R.STREAM_STATUS_COUNTS_SQL),
    ("web_logs", WEB_LOG_SCHEMA, R.start_ip_counts, R.STREAM_IP_COUNTS_SQL),
    ("weather", RAW_WEATHER_SCHEMA, R.start_station_totals, R.STREAM_STATION_TOTALS_SQL),
]


@pytest.mark.parametrize("table,schema,start,sql", RESTARTS, ids=[r[2].__name__ for r in RESTARTS])
def test_restart_does_not_double_count(spark, tables_dir, duck_by_dir, tmp_path, table, schema,
                                       start, sql):
    rows = spark.read.schema(schema).parquet(f"{tables_dir}/{table}.parquet")
    parts = rows.randomSplit([0.5, 0.3, 0.2], seed=1)
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    parts[0].write.mode("append").parquet(landing)
    run_to_end(start(spark, landing, result, ckpt, max_files_per_trigger=1))
    parts[1].write.mode("append").parquet(landing)
    parts[2].write.mode("append").parquet(landing)
    run_to_end(start(spark, landing, result, ckpt, max_files_per_trigger=1))
    run_to_end(start(spark, landing, result, ckpt))
    assert_same(spark.read.parquet(result), duck_by_dir(tables_dir), sql)


def test_state_partitions_leave_other_queries_alone(spark, tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    logs = file_stream(spark, f"{tables_dir}/web_logs.parquet", WEB_LOG_SCHEMA, n_state_partitions=3)
    assert logs.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (logs.sparkSession.conf.get("spark.sql.session.timeZone")
            == spark.conf.get("spark.sql.session.timeZone"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_hourly_watermark_drops_late_rows(spark, tmp_path):
    # Made-up requests: the second file holds one row far behind the first file's times.
    t = dt.datetime(2024, 3, 1, 10, 0)
    first = [("10.0.0.1", t + dt.timedelta(minutes=m), "GET", "/", 200, 100) for m in (0, 10, 70, 130)]
    late = [("10.0.0.2", t + dt.timedelta(minutes=5), "GET", "/", 200, 100),
            ("10.0.0.2", t + dt.timedelta(minutes=190), "GET", "/", 200, 100),
            ("10.0.0.2", t + dt.timedelta(minutes=400), "GET", "/", 200, 100)]
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    spark.createDataFrame(first, WEB_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_to_end(R.start_hourly_watermark(spark, landing, result, ckpt))
    spark.createDataFrame(late, WEB_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_to_end(R.start_hourly_watermark(spark, landing, result, ckpt))
    got = {r["hour_start"].hour: r["n_requests"] for r in spark.read.parquet(result).collect()}
    assert got[10] == 2
    assert got[11] == 1
    assert got[12] == 1
    assert got[13] == 1
    assert 16 not in got
    rows = spark.read.parquet(result)
    assert rows.count() == rows.select("hour_start").distinct().count()


def test_hours_do_not_move_with_the_clocks(spark, tmp_path):
    # In New York, clocks jump from 02:00 to 03:00 on this day; log times have no zone.
    times = [dt.datetime(2024, 3, 10, h, 30) for h in (1, 2, 3, 9)]
    rows = [("10.0.0.1", t, "GET", "/", 200, 100) for t in times]
    landing, result, ckpt = (str(tmp_path / n) for n in ("landing", "result", "ckpt"))
    spark.createDataFrame(rows, WEB_LOG_SCHEMA).coalesce(1).write.parquet(landing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        run_to_end(R.start_hourly_watermark(spark, landing, result, ckpt))
        got = sorted(tuple(r) for r in spark.read.parquet(result).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    day = dt.datetime(2024, 3, 10)
    assert got == [(day.replace(hour=h), day.replace(hour=h + 1), 1) for h in (1, 2, 3)]
