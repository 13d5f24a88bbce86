import datetime as dt

import pytest

from ledgerlake.plans import weather_shifts
from ledgerlake.plans.weather import READINGS_SCHEMA
from tests.sqlcheck import assert_same


def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir):
    assert_same(weather_shifts.run_weather_level_shifts(spark, tables_dir),
                duck_by_dir(tables_dir), weather_shifts.WEATHER_LEVEL_SHIFTS_SQL)


def _readings(spark, stations):
    return spark.createDataFrame(
        [(station, dt.date(2024, 1, day), value, None, None)
         for station, values in stations.items() for day, value in enumerate(values, 1)],
        READINGS_SCHEMA)


def test_finds_the_day_of_a_new_level(spark):
    readings = _readings(spark, {
        "moved": [1.0] * 10 + [5.0] * 8, "steady": [3.0] * 18, "short": [1.0, 1.0, 5.0, 5.0, 5.0],
        None: [1.0] * 10 + [5.0] * 8, "unread": [None, float("nan")] * 9})
    rows = weather_shifts.weather_level_shifts(readings, min_days=3).collect()
    assert [tuple(r)[:4] for r in rows] == [("moved", dt.date(2024, 1, 11), 10, 8)]
    assert rows[0]["shift"] == pytest.approx(4.0)


def test_the_earliest_of_equal_splits_wins(spark):
    readings = _readings(spark, {"a": [0.3, 0.1, 0.3], "b": [0.1, 0.7, 0.1]})
    rows = weather_shifts.weather_level_shifts(readings, min_days=1).collect()
    assert {(r["station_id"], r["shift_date"].day) for r in rows} == {("a", 2), ("b", 2)}
