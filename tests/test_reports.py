"""Reports made from CSV copies of the tables equal those made from the tables."""

import datetime as dt

from ledgerlake.plans.reports import run_all_reports
from ledgerlake.plans.weblogs import WEB_LOG_SCHEMA
from ledgerlake.sources.files import read_csv_table, write_csv_table
from ledgerlake.sources.tables import read_table


def test_reports_from_csv_files(spark, tables_dir, tmp_path):
    for name in ("web_logs", "weather", "authors", "books"):
        write_csv_table(read_table(spark, tables_dir, name), str(tmp_path / f"{name}.csv"))

    def rows(folder):
        return sorted((tuple(r)[:4] + (r["value"] and round(r["value"], 6),)
                       for r in run_all_reports(spark, folder).collect()), key=repr)

    assert rows(str(tmp_path)) == rows(tables_dir)


def test_csv_tables_read_back_exactly(spark, tmp_path):
    # Made-up log rows with text that is hard to keep in a CSV file.
    texts = [None, "", " a ", 'say "x", y', "one\ntwo", "one\r\ntwo", "back\\slash\\", "\\\"",
             "Ж", "null", "#", ","]
    rows = [(t, dt.datetime(2024, 3, 10, 2, 30, 0, i), "GET", t, None, i)
            for i, t in enumerate(texts)]
    write_csv_table(spark.createDataFrame(rows, WEB_LOG_SCHEMA), str(tmp_path / "t"))
    back = read_csv_table(spark, str(tmp_path / "t"), WEB_LOG_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[5]) == rows
