"""Hand-built inputs for the corner cases of parsing, cleaning, ranking and reports."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlake.functions.parse import strict_date
from ledgerlake.plans import housing as H
from ledgerlake.plans import library as L
from ledgerlake.plans import weather as WX
from ledgerlake.plans import weblogs as W


def _house(i, year="1971.0", square="100.5", pop="5", region="R", city="C", desc="d",
           lat=55.0, lon=37.0):
    return (i, lat, lon, year, square, pop, region, city, f"addr {i}", desc)


def _houses(spark, rows):
    return spark.createDataFrame(rows, H.RAW_HOUSES_SCHEMA)


def test_typing_rules(spark):
    texts = ["1971.0", "1971.9", "-1971.9", "n/a", "1 234.5", "", "NaN", "99999999999",
             " 1953 ", "1e3", "2147483647.9", "2147483648", "+7", ".5", "1953d", None]
    rows = [_house(i, year=t, square=t, pop=t) for i, t in enumerate(texts)]
    typed = {r["house_id"]: r for r in H.type_houses(_houses(spark, rows)).collect()}
    years = [typed[i]["maintenance_year"] for i in range(len(texts))]
    assert years == [1971, 1971, -1971, None, None, None, None, None, 1953, 1000,
                     2147483647, None, 7, 0, None, None]
    squares = [typed[i]["square"] for i in range(len(texts))]
    assert squares[0] == 1971.0 and squares[1] == 1971.9 and squares[4] is None
    assert squares[5] is None and math.isnan(squares[6]) and squares[7] == 99999999999.0
    assert squares[8] == 1953.0 and squares[14] is None and squares[15] is None


def test_clean_keeps_empty_text_and_drops_nan(spark):
    rows = [_house(1, desc=""), _house(2, square="NaN"), _house(3, lat=float("nan")),
            _house(4, region=None), _house(5), _house(5)]
    ids = sorted(r["house_id"] for r in H.clean_houses(H.type_houses(_houses(spark, rows))).collect())
    assert ids == [1, 5, 5]


def test_median_odd_even_and_decades(spark):
    rows = [_house(i, year=y) for i, y in enumerate(["1959", "1960", "1961", "1970"])]
    clean = H.clean_houses(H.type_houses(_houses(spark, rows)))
    assert H.median_build_year(clean).collect()[0][0] == 1960.5
    assert H.median_build_year(clean.filter("house_id < 3")).collect()[0][0] == 1960.0
    decades = {r["decade"]: r["count_description"] for r in H.buildings_by_decade(clean).collect()}
    assert decades == {1950: 1, 1960: 2, 1970: 1}
    empty = clean.filter("house_id < 0")
    assert H.median_build_year(empty).collect()[0][0] is None
    assert H.average_build_year(empty).collect()[0][0] is None


def test_top_regions_ties_and_fewer_than_k(spark):
    rows = [_house(i, region=r) for i, r in enumerate(["b", "a", "c", "c", "b", "a", "a"])]
    clean = H.clean_houses(H.type_houses(_houses(spark, rows)))
    got = [tuple(r) for r in H.top_regions(clean, k=2).collect()]
    assert got == [(1, "a", 3), (2, "b", 2)]
    assert H.top_regions(clean).count() == 3


def test_extremes_keep_ties_and_single_building_regions(spark):
    rows = [_house(1, square="10", region="x"), _house(2, square="50", region="x"),
            _house(3, square="50", region="x"), _house(4, square="10", region="x"),
            _house(5, square="30", region="y"), _house(6, square="20", region="x")]
    clean = H.clean_houses(H.type_houses(_houses(spark, rows)))
    got = sorted((r["house_id"], r["is_largest"], r["is_smallest"])
                 for r in H.extreme_buildings_by_region(clean).collect())
    assert got == [(1, False, True), (2, True, False), (3, True, False), (4, False, True),
                   (5, True, True)]


def test_largest_houses_threshold_is_strict(spark):
    rows = [_house(1, square="60"), _house(2, square="60.01"), _house(3, square="61")]
    clean = H.clean_houses(H.type_houses(_houses(spark, rows)))
    got = [(r["rank"], r["house_id"]) for r in H.largest_houses(clean).collect()]
    assert got == [(1, 3), (2, 2)]


def test_profile_counts_blank_and_unparseable(spark):
    rows = [_house(1, year=" ", square="n/a", pop="99999999999"),
            _house(2, year="1 953", square="NaN", pop=None, lat=float("nan")),
            _house(3)]
    prof = {r["column"]: r for r in H.houses_ingest_profile(_houses(spark, rows)).collect()}
    assert prof["maintenance_year"]["n_blank"] == 1
    assert prof["maintenance_year"]["n_unparseable"] == 1
    assert prof["square"]["n_unparseable"] == 2
    assert prof["population"]["n_null"] == 1 and prof["population"]["n_unparseable"] == 1
    assert prof["latitude"]["n_unparseable"] == 1
    assert all(r["n_rows"] == 3 for r in prof.values())


def test_null_rate_audit_empty_table(spark):
    empty = _houses(spark, []).select(*H.HOUSE_COLUMNS)
    rows = H.houses_null_rate_audit(empty).collect()
    assert len(rows) == 10
    assert all(r["null_rate"] is None and r["ok"] for r in rows)


def test_status_count_and_methods_with_nulls(spark):
    t = dt.datetime(2024, 5, 1, 12, 0)
    rows = [("1", t, "GET", "/", 404, 100), ("1", t, None, "/", 404, 100),
            ("2", t, "get", "/", None, None), ("2", t, " POST", "/", 200, 5)]
    logs = spark.createDataFrame(rows, W.WEB_LOG_SCHEMA)
    assert W.status_count(logs).collect()[0][0] == 2
    assert W.status_count(logs, 301).collect()[0][0] == 0
    methods = {r["method"]: r["method_count"] for r in W.requests_by_method(logs).collect()}
    assert methods == {"GET": 1, None: 0, "get": 1, " POST": 1}
    reasons = {(r["method"], r["reason"]) for r in W.web_logs_validation(logs).collect()}
    assert reasons == {(None, "method"), ("get", "method,response_code,response_size"),
                       (" POST", "method,response_size")}


def test_date_parsing_is_strict(spark):
    texts = ["2023-02-30", "2023/05/01", "2023-05-1", "", None, "2024-02-29", "2023-12-31"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = [r[0] for r in df.select(strict_date("date")).collect()]
    assert got == [None, None, None, None, None, dt.date(2024, 2, 29), dt.date(2023, 12, 31)]


def test_year_filter_bounds(spark):
    rows = [("s", "2022-12-31", 1.0, 1.0, 1.0), ("s", "2023-01-01", 2.0, 1.0, 1.0),
            ("s", "2023-12-31", 3.0, 1.0, 1.0), ("s", "2024-01-01", 4.0, 1.0, 1.0),
            ("s", "2023-13-01", 5.0, 1.0, 1.0)]
    raw = spark.createDataFrame(rows, WX.RAW_WEATHER_SCHEMA)
    got = sorted(r["temperature"] for r in WX.readings_for_year(raw, 2023).collect())
    assert got == [2.0, 3.0]


def test_wettest_station_uses_filled_values_and_latest_year(spark):
    d23, d24 = dt.date(2023, 6, 1), dt.date(2024, 6, 1)
    rows = [("a", d23, 1.0, 10.0, 1.0), ("a", d24, 1.0, None, 1.0), ("b", d24, 1.0, 6.0, 1.0),
            (None, d24, 1.0, 100.0, 1.0)]
    readings = spark.createDataFrame(rows, WX.READINGS_SCHEMA)
    imputed = WX.impute_with_station_means(readings)
    got = [tuple(r) for r in WX.wettest_station(imputed, dates_from=readings).collect()]
    assert got == [(None, 100.0)]
    got = [tuple(r) for r in WX.wettest_station(imputed.filter(F.col("station_id").isNotNull()),
                                                dates_from=readings).collect()]
    assert got == [("a", 10.0)]
    assert WX.wettest_station(imputed, year=2030).count() == 0


def test_library_join_edges(spark):
    authors = spark.createDataFrame(
        [(1, "Ann", None, "X"), (2, "Ann", None, "Y"), (3, "Bob", None, None)], L.AUTHORS_SCHEMA)
    books = spark.createDataFrame(
        [(10, "T1", 1, "g", 5.0, "2001-01-01"), (11, None, 2, "g", None, "01.02.2003"),
         (12, "T3", 9, "g", 1.0, "2000-01-01"), (13, "T4", None, None, 2.0, None)],
        L.RAW_BOOKS_SCHEMA).withColumn("publish_date", strict_date("publish_date"))
    lib = L.library_join(authors, books)
    assert sorted((r["book_id"], r["author_id"]) for r in lib.collect()) == [(10, 1), (11, 2)]
    orphans = sorted((r["book_id"], r["reason"]) for r in L.orphan_books(authors, books).collect())
    assert orphans == [(12, "unknown_author"), (13, "null_author")]
    avg = [(r["author_id"], r["avg_price"]) for r in L.average_price_by_author(lib).collect()]
    assert avg == [(1, 5.0), (2, None)]
    genre = [tuple(r) for r in L.books_by_genre(lib).collect()]
    assert genre == [("g", 1)]


def test_reports_on_empty_inputs(spark, tmp_path):
    from ledgerlake.plans import housing_jobs as J
    logs = spark.createDataFrame([], W.WEB_LOG_SCHEMA)
    rows = [tuple(r) for r in W.web_log_report(logs).collect()]
    assert rows == [("status_404", None, 0)]
    clean = H.clean_houses(H.type_houses(_houses(spark, [])))
    marts = {(r["mart"], r["key"]): r["value"] for r in J.build_marts(clean, str(tmp_path)).collect()}
    assert marts == {("avg_year", None): None, ("median_year", None): None}
