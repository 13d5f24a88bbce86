import datetime as dt

from ledgerlake.plans import error_paths
from ledgerlake.plans.weblogs import WEB_LOG_SCHEMA
from tests.sqlcheck import assert_same


def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir):
    assert_same(error_paths.run_paths_to_errors(spark, tables_dir), duck_by_dir(tables_dir),
                error_paths.PATHS_TO_ERRORS_SQL)


def _log(spark, rows):
    return spark.createDataFrame(
        [(ip, dt.datetime(2024, 5, 1, hour, minute), "GET", url, code, 500)
         for ip, hour, minute, url, code in rows], WEB_LOG_SCHEMA)


def test_redirects_are_followed_across_half_hours_but_not_sessions(spark):
    rows = [
        ("a", 10, 0, "/home", 200), ("a", 10, 29, "/old", 301), ("a", 10, 31, "/older?x=1", 301),
        ("a", 10, 32, "/gone", 404), ("a", 10, 32, "/gone", 404),
        ("a", 11, 30, "/gone", 404),
        ("b", 12, 0, "/home#top", 200), ("b", 12, 1, "/old", 301), ("b", 12, 2, "/older", 301),
        ("b", 12, 3, "/gone", 404), ("b", 12, 40, "/home", 301),
    ]
    for order in (rows, rows[::-1]):
        got = {tuple(r) for r in error_paths.paths_to_errors(_log(spark, order)).collect()}
        assert got == {
            ("/home", "/old > /older", "/gone", 404, 2, 2, dt.datetime(2024, 5, 1, 12, 3)),
            (None, None, "/gone", 404, 1, 1, dt.datetime(2024, 5, 1, 11, 30)),
        }


def test_pages_without_url_and_empty_log(spark):
    rows = [("a", 9, 0, "/home", 200), ("a", 9, 1, None, 200), ("a", 9, 2, None, 301),
            ("a", 9, 3, None, 500), ("a", 9, 4, "/x", None), ("a", 9, 5, "/y", 404)]
    got = {tuple(r)[:4] for r in error_paths.paths_to_errors(_log(spark, rows)).collect()}
    assert got == {(None, "", None, 500), (None, None, "/y", 404)}
    assert error_paths.paths_to_errors(_log(spark, [])).count() == 0
