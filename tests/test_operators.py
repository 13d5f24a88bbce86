"""Generic operators on small inputs built here, including their large-input code paths."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import coerce_types, drop_incomplete, impute_group_mean
from ledgerlake.operators.joins import join_summary
from ledgerlake.operators.latest import latest_per_key
from ledgerlake.operators.ranking import number_rows
from ledgerlake.operators.sessions import sessionize
from ledgerlake.operators.sketches import heavy_hitters
from ledgerlake.plans.weather import run_weather_imputed
from ledgerlake.sources.tables import merge_into_table


def test_results_follow_a_table_replaced_between_runs(spark, tmp_path):
    def write(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    def reading(temperature):
        write("weather", station_id=["s", "s"], date=["2024-01-01", "2024-01-02"],
              temperature=[temperature, None], precipitation=[0.0, 0.0], wind_speed=[1.0, 1.0])
        rows = run_weather_imputed(spark, str(tmp_path)).collect()
        return sorted(r["temperature"] for r in rows)

    assert reading(1.0) == [1.0, 1.0]
    assert reading(100.0) == [100.0, 100.0]


def test_number_rows_dense_with_ties_over_many_ranges(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), F.col("id"))
    numbered = number_rows(df, [F.col("g").asc()], name="pos", partitions=13)
    rows = numbered.collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 5001))
    by_pos = sorted(rows, key=lambda r: r["pos"])
    assert [r["g"] for r in by_pos] == sorted(r["g"] for r in rows)


def test_latest_per_key_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(500)] + [(2, 0, "only")]
    df = spark.createDataFrame(rows, "k long, ord long, v string").repartition(7)
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["ord"], ["k", "v"]).collect()}
    assert got == {1: "v499", 2: "only"}


def test_sessions_cross_several_chunks(spark):
    t0 = dt.datetime(2024, 2, 1, 9, 50)
    times = [t0 + dt.timedelta(minutes=30 * i) for i in range(6)]
    times += [t0 + dt.timedelta(hours=5)]
    rows = [("a", t, f"/u{i % 2}", 10) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, url string, size int")
    got = sorted(tuple(r) for r in sessionize(df, "k", "ts", 30, size_col="size",
                                               distinct_col="url").collect())
    assert got == [("a", times[0], times[5], 6, 60, 2), ("a", times[6], times[6], 1, 10, 1)]


def test_sessions_of_a_very_busy_client(spark):
    # One client sends 60,000 requests in 20 hours, with one silence of 31 minutes.
    t0 = dt.datetime(2024, 2, 1)
    second = F.col("id") + F.when(F.col("id") >= 30_000, 31 * 60).otherwise(0)
    df = spark.range(0, 60_000).select(
        F.lit("busy").alias("k"),
        (F.lit(t0) + F.make_dt_interval(secs=second)).cast("timestamp_ntz").alias("ts"),
        (F.col("id") % 7).cast("string").alias("url"), F.lit(1).alias("size"))
    got = sorted(tuple(r) for r in sessionize(df, "k", "ts", 30, size_col="size",
                                               distinct_col="url").collect())
    end = t0 + dt.timedelta(seconds=29_999)
    again = end + dt.timedelta(seconds=31 * 60 + 1)
    assert got == [("busy", t0, end, 30_000, 30_000, 7),
                   ("busy", again, again + dt.timedelta(seconds=29_999), 30_000, 30_000, 7)]


def test_only_sessions_across_half_hours_return_to_their_values(spark, capsys):
    t0 = dt.datetime(2024, 2, 1, 9, 0)
    rows = [(k, t0 + dt.timedelta(minutes=m), url, size) for k, m, url, size in [
        ("short", 1, "/a", 1), ("short", 1, "/a", 1), ("short", 2, None, None),
        ("short", 62, "/a", None), ("long", 29, "/a", 1), ("long", 31, "/a", 2),
        ("long", 32, "/b", None), (None, 1, "/a", 1)]] + [("short", None, "/a", 1)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, url string, size int")
    found = sessionize(df, "k", "ts", 30, size_col="size", distinct_col="url")
    assert sorted(map(tuple, found.collect())) == [
        ("long", rows[4][1], rows[6][1], 3, 3, 2),
        ("short", rows[0][1], rows[2][1], 3, 2, 1), ("short", rows[3][1], rows[3][1], 1, None, 1)]
    # Sessions inside one half hour come as they are stored, without a further shuffle.
    found.explain()
    plan = capsys.readouterr().out
    assert "Union" in plan and "Exchange" not in plan.split("FileScan")[0]


def test_sessions_ignore_clock_changes(spark):
    # In New York, clocks jump from 02:00 to 03:00 on this day; these times have no zone.
    times = [dt.datetime(2024, 3, 10, h, 30) for h in (1, 2, 3)]
    df = spark.createDataFrame([("a", t) for t in times], "k string, ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(tuple(r) for r in sessionize(df, "k", "ts", 30).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("a", t, t, 1) for t in times]


def test_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    merge_into_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, "k")
    broken = spark.range(2, 4).select(
        F.col("id").alias("k"),
        F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise("new").alias("v"))
    with pytest.raises(Exception, match="stop"):
        merge_into_table(broken, path, "k")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b")]
    merge_into_table(spark.createDataFrame([(2, "new"), (3, "c")], "k long, v string"), path, "k")
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [
        (1, "a"), (2, "new"), (3, "c")]


def test_merge_refuses_a_new_table_beside_a_replaced_one(spark, tmp_path):
    path, updates = tmp_path / "t", spark.createDataFrame([(1, "a")], "k long, v string")
    merge_into_table(updates, str(path), "k")
    path.rename(tmp_path / "t.replaced-1")
    with pytest.raises(RuntimeError, match="replaced-1"):
        merge_into_table(updates, str(path), "k")


def test_heavy_hitters_on_skewed_key(spark):
    hot = [("hot",)] * 3000
    warm = [("warm",)] * 150
    cold = [(f"c{i}",) for i in range(6000)]
    df = spark.createDataFrame(hot + warm + cold + [(None,)] * 10, "ip string").repartition(8)
    got = {r["ip"]: r["c"] for r in heavy_hitters(df, "ip", 0.01, "c").collect()}
    assert got == {"hot": 3000, "warm": 150}


def test_generic_cleaning(spark):
    df = spark.createDataFrame([("g", "1.5", "7.9"), ("g", None, "x"), (None, "2", "1")],
                               "k string, a string, b string")
    typed = coerce_types(df, {"a": "double", "b": "int"})
    assert [tuple(r) for r in typed.orderBy(F.col("a").asc_nulls_first()).collect()] == [
        ("g", None, None), ("g", 1.5, 7), (None, 2.0, 1)]
    assert drop_incomplete(typed).count() == 1
    filled = {(r["k"], r["b"]): r["a"] for r in impute_group_mean(typed, ["k"], ["a"]).collect()}
    assert filled == {("g", 7): 1.5, ("g", None): 1.5, (None, 1): 2.0}


def test_command_line_runs_a_job(spark, tmp_path):
    import os

    from ledgerlake.__main__ import main
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["top_regions", tables, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_join_summary_with_a_hot_key(spark):
    facts = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 101).alias("k"),
        F.col("id").alias("v"))
    summary = facts.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = join_summary(facts, summary, "k", "inner")
    assert joined.count() == 30000
    assert joined.where("k = 0").select("n").distinct().count() == 1
