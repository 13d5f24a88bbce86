"""Synthetic person tables for development environments, and NULL planting on real tables.

Production data often cannot be copied to development. These jobs build a
repeatable stand-in: every value is drawn from a hash of (seed, column, id),
so the same seed and size give the same rows on any cluster layout, and rows
are generated on the executors, never on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from ledgerlake.functions.draws import uniform_int
from ledgerlake.operators.joins import join_summary
from ledgerlake.operators.nulls import inject_nulls, inject_nulls_capped
from ledgerlake.plans.library import AUTHORS_SCHEMA, read_authors
from ledgerlake.session import work_dir
from ledgerlake.sources.files import dated_csv_export, read_csv, read_csv_table
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.text_lists import city_dictionary, name_dictionary

# Mail domains of the generated e-mail addresses.
EMAIL_DOMAINS = ["yandex.ru", "gmail.com", "mail.ru"]
MIN_AGE, MAX_AGE = 18, 95
MIN_SALARY, MAX_SALARY = 50_000, 499_999

PERSON_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("city", StringType()),
    StructField("age", LongType()),
    StructField("salary", LongType()),
    StructField("registration_date", DateType()),
])
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]

AUTHOR_NULL_COLUMNS = ["name", "birth_date", "country"]


def _pick(ids: DataFrame, dictionary: DataFrame, value: str, seed: int) -> DataFrame:
    """Attach a uniformly drawn dictionary entry (by its dense idx 1..m) to every id."""
    size = dictionary.select(F.count(F.lit(1))).scalar()
    drawn = ids.withColumn("idx", uniform_int(seed, value, F.lit(1), size, "id").cast("int"))
    return join_summary(drawn, dictionary.select("idx", value), "idx", "inner").drop("idx")


def generate_persons(spark: SparkSession, n: int, names: DataFrame, cities: DataFrame,
                     seed: int, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    """n persons with ids 1..n, then NULLs planted: exactly floor(n / 20) per column.

    name and city are uniform draws from the dictionaries; email is the name at
    one of the mail domains; age and salary are uniform in their ranges; the
    registration date lies between a birth date in the year (as_of year - age)
    and ``as_of``, both inclusive.
    """
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    people = _pick(_pick(ids, names, "name", seed), cities, "city", seed)
    as_of_c = F.lit(as_of).cast("date")
    age = uniform_int(seed, "age", MIN_AGE, MAX_AGE, "id")
    birth_year = F.year(as_of_c) - F.col("age")
    year_start = F.make_date(birth_year, F.lit(1), F.lit(1))
    year_days = F.datediff(F.make_date(birth_year + F.lit(1), F.lit(1), F.lit(1)), year_start)
    birth = F.date_add(year_start, uniform_int(seed, "birth", F.lit(0), year_days - F.lit(1), "id")
                       .cast("int"))
    people = people.withColumn("age", age.cast("long")).withColumn("_birth", birth)
    span = F.datediff(as_of_c, F.col("_birth"))
    domain = F.element_at(F.array(*[F.lit(d) for d in EMAIL_DOMAINS]),
                          uniform_int(seed, "domain", 1, len(EMAIL_DOMAINS), "id").cast("int"))
    full = people.select(
        "id",
        "name",
        F.concat(F.col("name"), F.lit("@"), domain).alias("email"),
        "city",
        "age",
        uniform_int(seed, "salary", MIN_SALARY, MAX_SALARY, "id").cast("long").alias("salary"),
        F.date_add(F.col("_birth"), uniform_int(seed, "registration", F.lit(0), span, "id")
                   .cast("int")).alias("registration_date"),
    )
    return inject_nulls_capped(full, "id", PERSON_COLUMNS, seed, block=20, position="id",
                               n_rows=n, cells_filled=True)


def export_persons(spark: SparkSession, people: DataFrame, out_dir: str, as_of: dt.date) -> str:
    """Export the person table as exactly one ``<as_of>-dev.csv`` file."""
    return dated_csv_export(people, out_dir, as_of.isoformat(), single_file=True)


def read_name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_lines")


def read_city_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_lines")


# Runners over a folder of tables.

def run_name_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_dictionary(read_name_lines(spark, tables_dir), min_len=5)


def run_city_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_dictionary(read_city_lines(spark, tables_dir), min_len=0)


def run_person_generator(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42,
                         as_of: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Generate ``n`` persons, export them as one dated CSV file and return it read back."""
    names = name_dictionary(read_name_lines(spark, tables_dir), min_len=5)
    cities = city_dictionary(read_city_lines(spark, tables_dir), min_len=7)
    people = generate_persons(spark, n, names, cities, seed, as_of)
    path = export_persons(spark, people, work_dir(spark, "person_generator"), as_of)
    return read_csv(spark, path, PERSON_SCHEMA, {"multiLine": "true"})


def run_inject_nulls(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return inject_nulls(read_authors(spark, tables_dir), "author_id", AUTHOR_NULL_COLUMNS, seed)


def run_inject_nulls_capped(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return inject_nulls_capped(read_authors(spark, tables_dir), "author_id",
                               AUTHOR_NULL_COLUMNS, seed)


def run_dated_csv_export(spark: SparkSession, tables_dir: str,
                         run_date: str = "2024-06-30") -> DataFrame:
    """Export the authors as one dated CSV and return the file read back."""
    out = work_dir(spark, "dated_csv_export")
    path = dated_csv_export(read_authors(spark, tables_dir), out, run_date, single_file=True)
    return read_csv_table(spark, path, AUTHORS_SCHEMA)


# The same results stated in DuckDB SQL, for the dictionaries over ``name_lines`` and
# ``city_lines``.

NAME_DICTIONARY_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS idx, name FROM (
  SELECT line_no,
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+')[2] AS name
  FROM name_lines) t
WHERE name IS NOT NULL AND length(name) >= 5
"""

CITY_DICTIONARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS idx, city FROM (
  SELECT line_no, CASE WHEN len(string_split(line, chr(9))) >= 3
                       THEN string_split(line, chr(9))[-3] END AS city
  FROM city_lines) t
WHERE city IS NOT NULL AND length(city) >= 0
"""

DATED_CSV_EXPORT_SQL = "SELECT author_id, name, birth_date, country FROM authors"
