import glob
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import housing as H
from ledgerlake.plans import housing_jobs as J
from ledgerlake.sources.tables import table_path, write_sorted_table
from tests.sqlcheck import assert_same, normalise, spark_rows

CASES = [
    (J.run_houses_csv_roundtrip, J.HOUSES_CSV_ROUNDTRIP_SQL),
    (J.run_houses_quarantine, J.HOUSES_QUARANTINE_SQL),
    (J.run_houses_sorted_table, J.HOUSES_SORTED_TABLE_SQL),
    (J.run_housing_load, J.HOUSING_LOAD_SQL),
    (J.run_housing_marts, J.HOUSING_MARTS_SQL),
    (J.run_housing_daily_run, J.HOUSING_DAILY_RUN_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)


def test_csv_roundtrip_without_mark(spark, tables_dir, duck_by_dir, tmp_path):
    raw = J.read_register(spark, table_path(tables_dir, "houses"))
    back = J.csv_roundtrip(spark, raw, str(tmp_path / "plain.csv"), byte_order_mark=False,
                           single_file=True)
    with open(tmp_path / "plain.csv", "rb") as f:
        assert f.read(2) != b"\xff\xfe"
    assert_same(back, duck_by_dir(tables_dir), J.HOUSES_CSV_ROUNDTRIP_SQL)


def test_csv_roundtrip_mark_and_hard_text(spark, tmp_path):
    # Made-up register rows with a comma, a doubled quote, a line break and Cyrillic text.
    rows = [(1, 55.5, 37.25, "1953.0", "585.60", "5", "Тверская область", "Тверь",
             'ул. "Ленина", 5', "line one\nline two"),
            (2, None, None, None, "", "n/a", "Край ", None, None, None)]
    raw = spark.createDataFrame(rows, H.RAW_HOUSES_SCHEMA)
    back = J.csv_roundtrip(spark, raw.repartition(2), str(tmp_path / "bom"), byte_order_mark=True)
    parts = glob.glob(str(tmp_path / "bom" / "part-*"))
    assert parts
    for part in parts:
        with open(part, "rb") as f:
            assert f.read(2) == b"\xff\xfe"
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    assert got[0] == ("1", "55.5", "37.25", "1953.0", "585.60", "5", "Тверская область", "Тверь",
                      'ул. "Ленина", 5', "line one\nline two")
    assert got[1][0] == "2" and got[1][1] is None and got[1][4] in ("", None)
    assert got[1][6] == "Край "


def test_quarantine_partitions_rows(spark, tables_dir):
    raw = J.read_register(spark, table_path(tables_dir, "houses"))
    clean, rejected = J.split_quarantine(raw)
    assert clean.count() + rejected.count() == raw.count()
    assert rejected.filter(F.col("reason") == "").count() == 0


def test_upsert_latest_wins_and_is_idempotent(spark, tables_dir, tmp_path):
    src = table_path(tables_dir, "houses")
    con = duckdb.connect()
    typed = H.HOUSES_TYPED_SQL.replace(
        "FROM houses", f"FROM read_parquet('{src}', file_row_number=true)")
    typed = typed.replace("SELECT house_id, latitude,",
                          "SELECT file_row_number, house_id, latitude,", 1)
    clean = f"""SELECT * FROM ({typed}) t WHERE house_id IS NOT NULL AND latitude IS NOT NULL
      AND longitude IS NOT NULL AND maintenance_year IS NOT NULL AND square IS NOT NULL
      AND population IS NOT NULL AND region IS NOT NULL AND locality_name IS NOT NULL
      AND address IS NOT NULL AND description IS NOT NULL AND NOT isnan(latitude)
      AND NOT isnan(longitude) AND NOT isnan(square)"""
    want = con.execute(f"""SELECT * EXCLUDE (file_row_number, rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY file_row_number DESC) AS rk
        FROM ({clean}) c) WHERE rk = 1""").fetchall()
    target = str(tmp_path / "houses")
    first = J.upsert_register(spark, src, target)
    assert normalise(spark_rows(first)) == normalise(want)
    second = J.upsert_register(spark, src, target)
    assert normalise(spark_rows(second)) == normalise(want)


def test_merge_keeps_absent_rows(spark, tmp_path):
    from ledgerlake.sources.tables import merge_into_table
    target = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    merge_into_table(a, target, "k")
    b = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    merge_into_table(b, target, "k")
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]


def test_sorted_table_files_sorted_and_schema_checked(spark, tables_dir, tmp_path):
    out = J.run_houses_sorted_table(spark, tables_dir)
    path = out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    for f in glob.glob(os.path.join(path, "*.parquet")):
        ids = pq.read_table(f, columns=["house_id"]).column(0).to_pylist()
        assert ids == sorted(ids)
    other = spark.createDataFrame([(1,)], "house_id int")
    with pytest.raises(ValueError):
        write_sorted_table(other, path, "house_id")


def test_load_twice_and_row_count(spark, tables_dir, tmp_path, duck_by_dir):
    src = table_path(tables_dir, "houses")
    out = str(tmp_path / "clean")
    r1 = J.housing_load(spark, src, out)
    r2 = J.housing_load(spark, src, out)
    n_raw = duck_by_dir(tables_dir).execute("SELECT count(*) FROM houses").fetchone()[0]
    assert r1.raw_rows == r2.raw_rows == n_raw
    assert spark.read.parquet(out + "_row_count").collect()[0][0] == n_raw
    n_clean = duck_by_dir(tables_dir).execute(
        f"SELECT count(*) FROM ({H.HOUSES_CLEAN_SQL})").fetchone()[0]
    assert spark.read.parquet(out).count() == n_clean


def test_daily_run_restart_gives_same_tables(spark, tables_dir, tmp_path):
    src = table_path(tables_dir, "houses")
    base = str(tmp_path / "run")
    a = normalise(spark_rows(J.housing_daily_run(spark, src, base)))
    b = normalise(spark_rows(J.housing_daily_run(spark, src, base)))
    assert a == b
    for name in J.MART_NAMES:
        assert os.path.isdir(os.path.join(base, "marts", name))


def test_load_from_source_csv_equals_load_from_parquet(spark, tables_dir, tmp_path):
    src = table_path(tables_dir, "houses")
    raw = J.read_register(spark, src)
    csv_path = str(tmp_path / "register.csv")
    from ledgerlake.sources.files import write_utf16_csv
    write_utf16_csv(raw.repartition(3), csv_path, byte_order_mark=True, single_file=False)
    from_csv = J.housing_load(spark, csv_path, str(tmp_path / "from_csv"))
    from_parquet = J.housing_load(spark, src, str(tmp_path / "from_parquet"))
    assert from_csv.raw_rows == from_parquet.raw_rows
    a = normalise(spark_rows(spark.read.parquet(from_csv.table_path)))
    b = normalise(spark_rows(spark.read.parquet(from_parquet.table_path)))
    assert a == b


def test_daily_run_fails_without_building_marts(spark, tmp_path):
    base = str(tmp_path / "run")
    with pytest.raises(Exception):
        J.housing_daily_run(spark, str(tmp_path / "missing.parquet"), base)
    assert not os.path.exists(os.path.join(base, "marts"))


def test_history_numbers_versions_and_names_changes(spark, tmp_path):
    # Made-up houses: 1 is revised and later changed back, 2 comes twice unchanged.
    def house(house_id, square, region="R"):
        return (house_id, 1.0, 2.0, "1950", square, "5", region, "T", "A", "D")
    rows = [house(1, "10"), house(2, "7"), house(1, "10.0"), house(1, "20", "S"), house(2, "7"),
            house(1, "10"), house(3, "n/a")]
    source = str(tmp_path / "houses.parquet")
    spark.createDataFrame(rows, H.RAW_HOUSES_SCHEMA).coalesce(1).write.parquet(source)
    for _ in range(2):
        history = J.write_history(spark, source, str(tmp_path / "history"))
        got = history.select("house_id", "version", "square", "n_rows", "changed", "is_current")
        assert sorted(map(tuple, got.collect())) == [
            (1, 1, 10.0, 2, None, False), (1, 2, 20.0, 1, "square,region", False),
            (1, 3, 10.0, 1, "square,region", True), (2, 1, 7.0, 2, None, True)]


def test_current_versions_are_the_upserted_houses(spark, tables_dir, tmp_path):
    source = table_path(tables_dir, "houses")
    history = J.write_history(spark, source, str(tmp_path / "history"))
    current = history.filter("is_current").select(*H.HOUSE_COLUMNS)
    houses = J.upsert_register(spark, source, str(tmp_path / "houses"))
    assert current.exceptAll(houses).isEmpty() and houses.exceptAll(current).isEmpty()
    n_clean = H.clean_houses(H.type_houses(J.read_register(spark, source))).count()
    assert history.selectExpr("sum(n_rows)").first()[0] == n_clean
