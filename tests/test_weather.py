import pytest

from ledgerlake.plans import weather as WX
from tests.sqlcheck import assert_same

CASES = [
    (WX.run_station_coverage, WX.STATION_COVERAGE_SQL),
    (WX.run_weather_load, WX.WEATHER_LOAD_SQL),
    (WX.run_weather_daily_series, WX.WEATHER_DAILY_SERIES_SQL),
    (WX.run_station_means, WX.STATION_MEANS_SQL),
    (WX.run_weather_imputed, WX.WEATHER_IMPUTED_SQL),
    (WX.run_attach_station_means, WX.ATTACH_STATION_MEANS_SQL),
    (WX.run_hottest_days, WX.HOTTEST_DAYS_SQL),
    (WX.run_wettest_station, WX.WETTEST_STATION_SQL),
    (WX.run_monthly_mean_temperature, WX.MONTHLY_MEAN_TEMPERATURE_SQL),
    (WX.run_weather_for_year, WX.WEATHER_FOR_YEAR_SQL),
    (WX.run_wettest_station_by_year, WX.WETTEST_STATION_BY_YEAR_SQL),
    (WX.run_weather_anomalies, WX.WEATHER_ANOMALIES_SQL),
    (WX.run_weather_trend, WX.WEATHER_TREND_SQL),
    (WX.run_weather_report, WX.WEATHER_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)


def test_imputation_edge_cases(spark):
    import datetime as dt
    d = dt.date(2023, 1, 1)
    nan = float("nan")
    rows = [
        ("A", d, 1.0, None, 2.0),
        ("A", d, None, 4.0, nan),
        (None, d, None, 1.0, 1.0),
        ("B", d, None, None, None),
    ]
    df = spark.createDataFrame(rows, WX.READINGS_SCHEMA)
    got = sorted((tuple(r) for r in WX.impute_with_station_means(df).collect()),
                 key=lambda r: (str(r[0]), str(r[2])))
    assert got[0][:4] == ("A", d, 1.0, 4.0)
    assert got[1][:4] == ("A", d, 1.0, 4.0)
    winds = sorted(str(got[i][4]) for i in (0, 1))
    assert winds == ["2.0", "nan"]
    assert got[2] == ("B", d, None, None, None)
    assert got[3] == (None, d, None, 1.0, 1.0)


def test_equal_totals_go_to_the_smallest_station(spark):
    import datetime as dt
    day = [dt.date(2024, 1, d) for d in range(1, 6)]
    # Both stations have the same readings in another order, and two gaps to fill.
    readings = {"b": [0.1, None, 0.2, 0.3, None], "a": [0.3, 0.2, None, 0.1, None]}
    rows = [(s, d, 1.0, p, 1.0) for s, values in readings.items()
            for d, p in zip(day, values, strict=True)]
    for order in (rows, rows[::-1]):
        df = spark.createDataFrame(order, WX.READINGS_SCHEMA).coalesce(1)
        filled = WX.impute_with_station_means(df)
        assert WX.wettest_station(filled).first()[0] == "a"
        assert WX.wettest_station_by_year(filled).first()[1] == "a"
        report = WX.weather_report(df).filter("report = 'wettest_station'").first()
        assert (report["key"], report["value"]) == ("a", 1.0)
