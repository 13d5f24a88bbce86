import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.nulls import inject_nulls, inject_nulls_capped
from ledgerlake.plans import persons as PR
from ledgerlake.plans.library import AUTHORS_SCHEMA, read_authors
from ledgerlake.sources.files import dated_csv_export, list_names, read_csv
from ledgerlake.sources.text_lists import city_dictionary, name_dictionary
from tests.sqlcheck import assert_same, normalise, spark_rows


def test_name_dictionary(spark, tables_dir, duck_by_dir):
    assert_same(PR.run_name_dictionary(spark, tables_dir), duck_by_dir(tables_dir),
                PR.NAME_DICTIONARY_SQL)


def test_city_dictionary(spark, tables_dir, duck_by_dir):
    assert_same(PR.run_city_dictionary(spark, tables_dir), duck_by_dir(tables_dir),
                PR.CITY_DICTIONARY_SQL)


def test_dictionary_edge_lines(spark):
    names = spark.createDataFrame(
        [(1, "1 Anna"), (2, "2 Maria"), (3, ""), (4, "  34-35   Olga  "), (5, "7"),
         (6, "8 Pavel extra")], "line_no int, line string")
    got = [tuple(r) for r in name_dictionary(names, 4).orderBy("idx").collect()]
    assert got == [(1, "Anna"), (2, "Maria"), (3, "Olga"), (4, "Pavel")]
    cities = spark.createDataFrame(
        [(1, "Moscow\tMoscow region\t100"), (2, "2\tSaint Petersburg\tNorth\t50"), (3, ""),
         (4, "3\tKazan (city)\tTatarstan\t10")], "line_no int, line string")
    got = [tuple(r) for r in city_dictionary(cities, 7).orderBy("idx").collect()]
    assert got == [(1, "Saint Petersburg"), (2, "Kazan (city)")]


def test_inject_nulls_rate_and_repeatable(spark):
    df = spark.range(1, 20001).select(F.col("id").alias("k"), F.lit("x").alias("a"),
                                      F.lit(1).alias("b"))
    out = inject_nulls(df, "k", ["a", "b"], seed=7)
    shares = out.agg(F.avg(F.col("a").isNull().cast("double")),
                     F.avg(F.col("b").isNull().cast("double"))).collect()[0]
    assert all(abs(s - 0.05) <= 0.01 for s in shares)
    again = inject_nulls(df.repartition(3), "k", ["a", "b"], seed=7)
    assert normalise(spark_rows(out)) == normalise(spark_rows(again))
    other = inject_nulls(df, "k", ["a", "b"], seed=8)
    assert normalise(spark_rows(out)) != normalise(spark_rows(other))


@pytest.mark.parametrize("n,expected", [(0, 0), (10, 0), (19, 0), (20, 1), (39, 1), (1000, 50)])
def test_inject_nulls_capped_counts(spark, n, expected):
    df = spark.range(1, n + 1).select(F.col("id").alias("k"), F.lit("x").alias("a"))
    out = inject_nulls_capped(df, "k", ["a"], seed=3)
    assert out.count() == n
    assert out.filter(F.col("a").isNull()).count() == expected
    assert out.filter(F.col("k").isNull()).count() == 0


def test_capped_nulls_are_new_even_with_existing_nulls(spark):
    rows = [(i, None if i % 3 == 0 else "x", "y") for i in range(1, 101)]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    out = inject_nulls_capped(df, "k", ["a", "b"], seed=5)
    joined = df.alias("i").join(out.alias("o"), "k")
    for c in ("a", "b"):
        new = joined.filter(F.col(f"i.{c}").isNotNull() & F.col(f"o.{c}").isNull()).count()
        assert new == 5
        assert joined.filter(F.col(f"i.{c}").isNull() & F.col(f"o.{c}").isNotNull()).count() == 0


def test_inject_nulls_on_authors(spark, tables_dir):
    authors = read_authors(spark, tables_dir)
    out = PR.run_inject_nulls_capped(spark, tables_dir)
    n = authors.count()
    joined = authors.alias("a").join(out.alias("o"), "author_id")
    for c in PR.AUTHOR_NULL_COLUMNS:
        planted = joined.filter(F.col(f"a.{c}").isNotNull() & F.col(f"o.{c}").isNull()).count()
        changed = joined.filter(F.col(f"o.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(
            F.col(f"o.{c}"))).count()
        assert changed == 0
        assert planted == n // 20
    assert out.count() == n


def test_dated_csv_export_single_file(spark, tables_dir, tmp_path):
    authors = read_authors(spark, tables_dir)
    out = str(tmp_path / "export")
    for _ in range(2):
        path = dated_csv_export(authors, out, "2024-06-30", single_file=True)
    assert list_names(spark, out) == ["2024-06-30-dev.csv"]
    back = read_csv(spark, path, AUTHORS_SCHEMA, {"multiLine": "true", "escape": '"'})
    assert normalise(spark_rows(back)) == normalise(spark_rows(authors))


def _dictionaries(spark):
    names = spark.createDataFrame([(i + 1, f"{i + 1} Name{chr(97 + i)}x") for i in range(10)],
                                  "line_no int, line string")
    cities = spark.createDataFrame([(i + 1, f"{i + 1}\tCitytown{i}\tRegion\t100")
                                    for i in range(8)], "line_no int, line string")
    return name_dictionary(names, 5), city_dictionary(cities, 7)


@pytest.mark.parametrize("n", [0, 19, 20, 1000])
def test_generate_persons_rules(spark, n):
    names, cities = _dictionaries(spark)
    as_of = dt.date(2024, 6, 30)
    people = PR.generate_persons(spark, n, names, cities, seed=11, as_of=as_of)
    rows = people.collect()
    assert len(rows) == n
    for c in PR.PERSON_COLUMNS:
        assert sum(r[c] is None for r in rows) == n // 20
    name_set = {r["name"] for r in names.collect()}
    city_set = {r["city"] for r in cities.collect()}
    for r in rows:
        if r["name"] is not None:
            assert r["name"] in name_set
        if r["city"] is not None:
            assert r["city"] in city_set
        if r["email"] is not None:
            local, domain = r["email"].split("@")
            assert domain in PR.EMAIL_DOMAINS
        if r["age"] is not None:
            assert 18 <= r["age"] <= 95
            if r["registration_date"] is not None:
                assert dt.date(as_of.year - r["age"], 1, 1) <= r["registration_date"] <= as_of
        if r["salary"] is not None:
            assert 50_000 <= r["salary"] <= 499_999
    ids = sorted(r["id"] for r in rows if r["id"] is not None)
    assert len(set(ids)) == len(ids) and all(1 <= i <= n for i in ids)


def test_generate_persons_repeatable(spark):
    names, cities = _dictionaries(spark)
    as_of = dt.date(2024, 6, 30)
    a = PR.generate_persons(spark, 500, names, cities, seed=5, as_of=as_of)
    b = PR.generate_persons(spark, 500, names, cities, seed=5, as_of=as_of, partitions=3)
    c = PR.generate_persons(spark, 500, names, cities, seed=6, as_of=as_of)
    assert normalise(spark_rows(a)) == normalise(spark_rows(b))
    assert normalise(spark_rows(a)) != normalise(spark_rows(c))


def test_person_export_is_one_file(spark, tmp_path):
    names, cities = _dictionaries(spark)
    as_of = dt.date(2024, 6, 30)
    people = PR.generate_persons(spark, 200, names, cities, seed=5, as_of=as_of)
    out = str(tmp_path / "dev")
    PR.export_persons(spark, people, out, as_of)
    PR.export_persons(spark, people, out, as_of)
    assert os.listdir(out) == ["2024-06-30-dev.csv"]
    back = read_csv(spark, out + "/2024-06-30-dev.csv", PR.PERSON_SCHEMA)
    assert normalise(spark_rows(back)) == normalise(spark_rows(people))


def test_empty_person_export_is_one_file(spark, tmp_path):
    names, cities = _dictionaries(spark)
    as_of = dt.date(2024, 6, 30)
    people = PR.generate_persons(spark, 0, names, cities, seed=5, as_of=as_of)
    out = str(tmp_path / "dev")
    PR.export_persons(spark, people, out, as_of)
    assert os.listdir(out) == ["2024-06-30-dev.csv"]
    assert read_csv(spark, out + "/2024-06-30-dev.csv", PR.PERSON_SCHEMA).count() == 0


def test_exported_authors_keep_empty_text(spark, tmp_path):
    rows = [(1, "", None, None), (2, None, dt.date(1950, 1, 2), ""), (3, 'a "b",\nc', None, "x"),
            (4, " ", None, "NULL")]
    spark.createDataFrame(rows, AUTHORS_SCHEMA).write.parquet(str(tmp_path / "authors.parquet"))
    got = PR.run_dated_csv_export(spark, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == rows
