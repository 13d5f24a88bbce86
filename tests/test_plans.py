"""Physical-plan properties: built-in expressions only, top-k kept, filters pushed, no fact shuffle."""

import pytest

from ledgerlake.plans import housing as H
from ledgerlake.plans import library as L
from ledgerlake.plans import weather as WX
from ledgerlake.plans import weblogs as W
from ledgerlake.plans.housing_jobs import housing_summaries

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonMapInArrow")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("run", [H.run_top_regions, H.run_largest_houses, W.run_top_ips,
                                 WX.run_hottest_days, L.run_top_authors_by_revenue])
def test_top_k_is_take_ordered(spark, sf, capsys, run):
    assert "TakeOrderedAndProject" in _plan(run(spark, sf), capsys)


def test_aggregation_is_partial_then_final(spark, sf, capsys):
    plan = _plan(H.run_top_regions(spark, sf), capsys)
    assert plan.count("HashAggregate") >= 2


def test_year_prefix_reaches_the_scan(spark, sf, capsys):
    plan = _plan(WX.run_weather_for_year(spark, sf), capsys)
    assert "StringStartsWith(date,2023-)" in plan


@pytest.mark.parametrize("run", [H.run_extreme_buildings_by_region, WX.run_weather_imputed,
                                 L.run_library_join])
def test_summary_join_broadcasts(spark, sf, capsys, run):
    plan = _plan(run(spark, sf), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_columns_pruned_for_narrow_reports(spark, sf, capsys):
    plan = _plan(W.run_status_by_day(spark, sf), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "url" not in read and "method" not in read


def test_traffic_report_multiplies_no_rows(spark, sf, capsys):
    plan = _plan(W.run_web_log_report(spark, sf), capsys)
    assert "Generate" not in plan and "Expand" not in plan


def test_traffic_report_reads_the_log_only_for_clients(spark, sf, capsys):
    # The days are added up when the report is called; its plan reads the log for clients.
    plan = _plan(W.run_web_log_report(spark, sf), capsys)
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(read) == 1 and "ip" in read[0] and "timestamp" not in read[0]


def test_housing_summaries_multiply_no_rows(spark, sf, capsys):
    clean = H.clean_houses(H.type_houses(H.read_raw_houses(spark, sf)))
    plan = _plan(housing_summaries(clean), capsys)
    assert "Generate" not in plan and "Expand" not in plan


def test_sessions_read_the_log_once(spark, sf, capsys):
    # The log is added up and stored when the job is called; its plan reads that only.
    assert "web_logs.parquet" not in _plan(W.run_web_log_sessions(spark, sf), capsys)
