import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import weblogs as W
from tests.sqlcheck import assert_same

CASES = [
    (W.run_requests_by_hour, W.REQUESTS_BY_HOUR_SQL),
    (W.run_top_ips, W.TOP_IPS_SQL),
    (W.run_requests_by_method, W.REQUESTS_BY_METHOD_SQL),
    (W.run_status_count, W.STATUS_COUNT_SQL),
    (W.run_response_size_by_day, W.RESPONSE_SIZE_BY_DAY_SQL),
    (W.run_status_by_day, W.STATUS_BY_DAY_SQL),
    (W.run_page_traffic, W.PAGE_TRAFFIC_SQL),
    (W.run_error_rate_by_ip, W.ERROR_RATE_BY_IP_SQL),
    (W.run_web_logs_validation, W.WEB_LOGS_VALIDATION_SQL),
    (W.run_web_logs_load, W.WEB_LOGS_LOAD_SQL),
    (W.run_web_log_sessions, W.WEB_LOG_SESSIONS_SQL),
    (W.run_web_log_report, W.WEB_LOG_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)


def test_approx_distinct_ips_within_five_percent(spark, tables_dir, duck_by_dir):
    est = W.run_approx_distinct_ips(spark, tables_dir).collect()[0]["n_ips"]
    true = duck_by_dir(tables_dir).execute("SELECT count(DISTINCT ip) FROM web_logs").fetchone()[0]
    assert abs(est - true) <= 0.05 * true


def test_approx_top_ips_reports_heavy_hitters(spark, tables_dir, duck_by_dir):
    got = {r["ip"]: r["approx_count"] for r in W.run_approx_top_ips(spark, tables_dir).collect()}
    con = duck_by_dir(tables_dir)
    n = con.execute("SELECT count(*) FROM web_logs").fetchone()[0]
    true = dict(con.execute("SELECT ip, count(*) FROM web_logs WHERE ip IS NOT NULL GROUP BY ip")
                .fetchall())
    for ip, c in true.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, c in got.items():
        assert true[ip] >= 0.005 * n
        assert abs(c - true[ip]) <= 0.001 * n


def test_approx_quantiles_rank_error(spark, tables_dir, duck_by_dir):
    rows = W.run_approx_response_size_quantiles(spark, tables_dir).collect()
    con = duck_by_dir(tables_dir)
    values = sorted(v for (v,) in con.execute(
        "SELECT response_size FROM web_logs WHERE response_size IS NOT NULL").fetchall())
    m = len(values)
    assert sorted(r["q"] for r in rows) == list(W.RESPONSE_SIZE_QUANTILES)
    for r in rows:
        v = r["response_size"]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        target = r["q"] * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_sessions_split_on_gap_and_keep_exact_gap(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        ("10.0.0.1", t0, "GET", "/a", 200, 100),
        ("10.0.0.1", t0 + dt.timedelta(minutes=30), "GET", "/b", 200, None),
        ("10.0.0.1", t0 + dt.timedelta(minutes=61), "GET", "/a", 200, 300),
        ("10.0.0.1", t0 + dt.timedelta(minutes=61), "GET", "/a", 200, 300),
        ("10.0.0.2", t0 + dt.timedelta(minutes=59), "GET", None, 404, None),
        ("10.0.0.2", t0 + dt.timedelta(minutes=75), "GET", "/c", 404, None),
    ]
    df = spark.createDataFrame(rows, W.WEB_LOG_SCHEMA)
    got = sorted(tuple(r) for r in W.web_log_sessions(df).collect())
    assert got == [
        ("10.0.0.1", t0, t0 + dt.timedelta(minutes=30), 2, 100, 2),
        ("10.0.0.1", t0 + dt.timedelta(minutes=61), t0 + dt.timedelta(minutes=61), 2, 600, 1),
        ("10.0.0.2", t0 + dt.timedelta(minutes=59), t0 + dt.timedelta(minutes=75), 2, None, 1),
    ]


def test_load_rerun_replaces_days(spark, tables_dir, tmp_path):
    from ledgerlake.sources.tables import table_path
    src = table_path(tables_dir, "web_logs")
    first = W.load_web_logs(spark, src, str(tmp_path / "logs")).count()
    second = W.load_web_logs(spark, src, str(tmp_path / "logs"))
    assert second.count() == first
    assert second.filter(F.col("date").isNull()).count() == 0


def test_generated_logs_follow_domains_and_repeat(spark):
    import datetime as dt
    as_of = dt.date(2024, 6, 30)
    a = W.generate_web_logs(spark, 2000, seed=3, as_of=as_of)
    b = W.generate_web_logs(spark, 2000, seed=3, as_of=as_of, partitions=5)
    assert [(f.name, f.dataType) for f in a.schema.fields] == [
        (f.name, f.dataType) for f in W.WEB_LOG_SCHEMA.fields]
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert len(rows) == 2000
    assert W.web_logs_validation(a).count() == 0
    for r in rows:
        assert dt.datetime(2024, 1, 1) <= r["timestamp"] < dt.datetime(2024, 7, 1)
        assert r["ip"].startswith("192.168.")


def test_late_arrivals_match_file_order_scan(spark, tables_dir):
    import duckdb
    src = f"{tables_dir}/web_logs.parquet"
    want = duckdb.connect().execute(f"""
        WITH o AS (
          SELECT "timestamp",
                 max("timestamp") OVER (ORDER BY file_row_number
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM read_parquet('{src}', file_row_number=true))
        SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n_rows,
               count(*) FILTER (WHERE before > "timestamp" + INTERVAL 60 MINUTE) AS n_late,
               max(CASE WHEN before > "timestamp" + INTERVAL 60 MINUTE
                        THEN epoch_us(before) - epoch_us("timestamp") END) / 60000000.0 AS m
        FROM o GROUP BY 1""").fetchall()
    got = W.run_late_arrivals_by_day(spark, tables_dir).collect()
    def norm(rows):
        return sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 6)) for r in rows)

    assert norm(got) == norm(want)
    assert sum(r[2] for r in got) > 0


def test_quantiles_of_no_values_give_null_rows(spark):
    import datetime as dt
    rows = [("1", dt.datetime(2024, 1, 1), "GET", "/", 200, None)]
    logs = spark.createDataFrame(rows, W.WEB_LOG_SCHEMA)
    got = sorted(tuple(r) for r in W.approx_response_size_quantiles(logs).collect())
    assert got == [(q, None) for q in W.RESPONSE_SIZE_QUANTILES]


def test_traffic_report_counts_repeated_and_incomplete_rows(spark):
    import datetime as dt
    day = dt.datetime(2024, 1, 1, 23, 59)
    rows = [("1", day, "GET", "/", 404, 5), ("1", day, "GET", "/", 404, 5), ("1", day, None, None, 404, None),
            ("2", dt.datetime(2024, 1, 2), "get", "/", None, None), ("2", None, "GET", "/", 200, 7)]
    got = W.web_log_report(spark.createDataFrame(rows, W.WEB_LOG_SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("top_ips", "1", 2), ("top_ips", "2", 2),
        ("requests_by_method", "GET", 3), ("requests_by_method", "get", 1),
        ("requests_by_method", None, 0), ("status_404", None, 3),
        ("bytes_by_day", "2024-01-01", 10), ("bytes_by_day", "2024-01-02", None),
        ("bytes_by_day", None, 7)], key=repr)
