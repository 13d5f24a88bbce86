"""Housing jobs that write tables: load, quarantine, upsert, sorted table, marts, daily run.

Each job raises on any read, typing or write error; nothing is swallowed. Every
write replaces its target, so re-running a job (or a whole daily run after a
stop) ends with the same tables instead of appended copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.operators.latest import latest_per_key
from ledgerlake.plans import housing as H
from ledgerlake.operators.ranking import top_k
from ledgerlake.plans.housing import (
    HOUSE_COLUMNS,
    RAW_HOUSES_SCHEMA,
    clean_houses,
    decade_of,
    is_complete,
    missing_reason,
    type_houses,
    typed_columns,
)
from ledgerlake.session import stored, work_dir
from ledgerlake.sources.files import path_exists, read_utf16_csv, write_utf16_csv
from ledgerlake.sources.jdbc import jdbc_scan, jdbc_sink
from ledgerlake.sources.tables import merge_into_table, table_path, write_sorted_table

TEXT_HOUSES_SCHEMA = StructType([StructField(c, StringType()) for c in HOUSE_COLUMNS])

MART_NAMES = ["avg_year", "median_year", "top_regions", "top_cities", "buildings_max_min",
              "building_in_yer"]


def read_register(spark: SparkSession, source_path: str) -> DataFrame:
    """The raw register from Parquet, or from its UTF-16LE CSV source format (``*.csv``)."""
    if source_path.endswith(".csv"):
        return read_utf16_csv(spark, source_path, RAW_HOUSES_SCHEMA)
    return spark.read.schema(RAW_HOUSES_SCHEMA).parquet(source_path)


def csv_roundtrip(spark: SparkSession, raw: DataFrame, path: str,
                  byte_order_mark: bool, single_file: bool = False) -> DataFrame:
    """Write the register in its UTF-16LE CSV source format and read it back as text.

    By default the register is written as a folder of CSV parts in parallel,
    each part with its header (and mark); multi-line CSV cannot be split, so
    the read-back gets its parallelism from the number of parts.
    """
    write_utf16_csv(raw, path, byte_order_mark=byte_order_mark, single_file=single_file)
    return read_utf16_csv(spark, path, TEXT_HOUSES_SCHEMA)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows, rejected raw rows with the reason they were rejected).

    A row is rejected exactly when the clean register would drop it; the reason
    lists the columns that are NULL or NaN after typing, in table order.
    """
    clean = clean_houses(type_houses(raw))
    typed = raw.select(
        *HOUSE_COLUMNS,
        *[F.col(c).alias(f"_t_{c}") for c in HOUSE_COLUMNS if c not in typed_columns()],
        *[e.alias(f"_t_{c}") for c, e in typed_columns().items()],
    )
    rejected = typed.filter(~is_complete("_t_")).select(
        *HOUSE_COLUMNS, missing_reason("_t_").alias("reason"))
    return clean, rejected


def quarantine_register(spark: SparkSession, source_path: str, houses_path: str,
                        quarantine_path: str) -> DataFrame:
    """Write clean rows to the houses table and rejected rows to the quarantine table."""
    raw = read_register(spark, source_path)
    clean, rejected = split_quarantine(raw)
    clean.write.mode("overwrite").parquet(houses_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def clean_in_input_order(spark: SparkSession, source_path: str) -> DataFrame:
    """The clean register with its input order: file, then row position within the file."""
    raw = spark.read.schema(RAW_HOUSES_SCHEMA).parquet(source_path).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    return raw.withColumns(typed_columns()).filter(is_complete())


def upsert_register(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Merge the clean register into the houses table keyed by house_id.

    Among clean rows sharing an id the one latest in input order wins.
    """
    clean = clean_in_input_order(spark, source_path)
    latest = latest_per_key(clean, "house_id", ["_file", "_row"], HOUSE_COLUMNS)
    merge_into_table(latest, target_path, "house_id")
    return spark.read.parquet(target_path).select(*HOUSE_COLUMNS)


def house_versions(clean: DataFrame) -> DataFrame:
    """Every version of each building, in input order: its values, number, rows and changes.

    Neighbouring rows of a building with the same ten values are one version. The rows
    of one building are compared in one task, which sorts them on disk if need be.
    """
    one_house = Window.partitionBy("house_id")
    in_order = one_house.orderBy("_file", "_row")
    before = F.col("_before")
    changed = F.concat_ws(",", *[F.when(F.col(c) != before[c], F.lit(c)) for c in HOUSE_COLUMNS])
    starts = (
        clean.withColumns({
            "_before": F.lag(F.struct(*HOUSE_COLUMNS)).over(in_order),
            "_at": F.row_number().over(in_order),
            "_rows": F.count(F.lit(1)).over(one_house)})
        .withColumn("changed", F.when(before.isNotNull(), changed))
        .filter(F.col("changed").isNull() | (F.col("changed") != ""))
    )
    by_start = one_house.orderBy("_at")
    next_start = F.lead("_at").over(by_start)
    return starts.select(
        *HOUSE_COLUMNS,
        F.row_number().over(by_start).alias("version"),
        (F.coalesce(next_start, F.col("_rows") + F.lit(1)) - F.col("_at")).alias("n_rows"),
        "changed",
        next_start.isNull().alias("is_current"),
    )


def write_history(spark: SparkSession, source_path: str, history_path: str) -> DataFrame:
    """Replace the history table by all versions in the register at ``source_path``."""
    versions = house_versions(clean_in_input_order(spark, source_path))
    versions.write.mode("overwrite").parquet(history_path)
    return spark.read.parquet(history_path)


@dataclass
class LoadResult:
    raw_rows: int
    table_path: str


def housing_load(spark: SparkSession, source_path: str, clean_path: str) -> LoadResult:
    """Count the raw rows, type, drop incomplete rows and replace the clean houses table.

    The raw count is observed during the same scan that feeds the write, so
    the register is read once. It is also written next to the table as a
    one-row ``<table>_row_count`` table.
    """
    seen = Observation("raw_register")
    raw = read_register(spark, source_path).observe(seen, F.count(F.lit(1)).alias("n_rows"))
    clean_houses(type_houses(raw)).write.mode("overwrite").parquet(clean_path)
    n = int(seen.get["n_rows"])
    spark.createDataFrame([(n,)], "n_rows bigint").write.mode("overwrite").parquet(
        clean_path.rstrip("/") + "_row_count")
    return LoadResult(n, clean_path)


def housing_summaries(clean: DataFrame) -> DataFrame:
    """Buildings and area range per region, town and build year, from one aggregation.

    The result has one row per combination that occurs, so the six summaries are
    cut from it without another pass over the buildings.
    """
    return clean.groupBy("region", "locality_name", "maintenance_year").agg(
        F.count("description").alias("n"),
        F.max("square").alias("max_square"),
        F.min("square").alias("min_square"),
    )


def _marts(figures: DataFrame, areas: DataFrame) -> dict[str, DataFrame]:
    """The six summary tables, from buildings (n) by region, town and build year.

    ``areas`` has a region's areas as max_square and min_square, in any number of rows.
    """
    year, n = F.col("maintenance_year"), F.col("n")

    def count_by(key: F.Column | str, name: str) -> DataFrame:
        return figures.groupBy(key).agg(F.sum(n).alias(name))

    def top(key: str) -> DataFrame:
        order = [F.col("count_object").desc(), F.col(key).asc()]
        return top_k(count_by(key, "count_object"), 10, order).select(key, "count_object")

    by_year = count_by("maintenance_year", "n")
    return {
        "avg_year": by_year.agg(F.try_divide(F.sum(year * n), F.sum(n)).alias("average_year")),
        "median_year": by_year.agg(F.percentile(year, 0.5, n).alias("median_year")),
        "top_regions": top("region"),
        "top_cities": top("locality_name"),
        "buildings_max_min": areas.groupBy("region").agg(
            F.max("max_square").alias("max_square"), F.min("min_square").alias("min_square")),
        "building_in_yer": count_by(decade_of(year).alias("decade"), "count_description"),
    }


def build_marts(clean: DataFrame, out_dir: str) -> DataFrame:
    """Build and replace the six summary tables from clean rows; return them in long form.

    The figures come from one parallel aggregation over the clean rows; each
    small summary is then written as one file ordered by its first column.
    """
    figures = stored(housing_summaries(clean), "housing_summaries")
    _write_marts(_marts(figures, figures), out_dir)
    return read_marts_long(clean.sparkSession, out_dir)


def build_marts_from_counts(stock: DataFrame, areas: DataFrame, out_dir: str) -> None:
    """Write the six summary tables from counts (n) of buildings and of areas by region."""
    both = areas.select("region", F.col("square").alias("max_square"),
                        F.col("square").alias("min_square"))
    _write_marts(_marts(stock, both), out_dir)


def _write_marts(marts: dict[str, DataFrame], out_dir: str) -> None:
    for name, mart in marts.items():
        first = mart.columns[0]
        # At most one row per region or decade is left to write.
        mart.coalesce(1).sortWithinPartitions(first).write.mode("overwrite").parquet(
            f"{out_dir}/{name}")


def housing_marts(spark: SparkSession, clean_path: str, out_dir: str) -> DataFrame:
    """The six summary tables built from the clean houses table at ``clean_path``."""
    return build_marts(spark.read.parquet(clean_path), out_dir)


def read_marts_long(spark: SparkSession, out_dir: str) -> DataFrame:
    """The six written summary tables as rows of (mart, key, value, value2)."""
    def part(name: str, key: F.Column, value: str, value2: str | None = None) -> DataFrame:
        t = spark.read.parquet(f"{out_dir}/{name}")
        return t.select(
            F.lit(name).alias("mart"), key.cast("string").alias("key"),
            F.col(value).cast("double").alias("value"),
            (F.col(value2) if value2 else F.lit(None)).cast("double").alias("value2"),
        )

    parts = [
        part("avg_year", F.lit(None), "average_year"),
        part("median_year", F.lit(None), "median_year"),
        part("top_regions", F.col("region"), "count_object"),
        part("top_cities", F.col("locality_name"), "count_object"),
        part("buildings_max_min", F.col("region"), "max_square", "min_square"),
        part("building_in_yer", F.col("decade"), "count_description"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def housing_daily_run(spark: SparkSession, source_path: str, base_dir: str) -> DataFrame:
    """Load the register, then build the marts from the table just written.

    The marts start only after the load committed (its success marker, when
    the cluster writes one, must be present). Both stages replace their tables,
    so a run restarted after a stop, or run twice in a day, ends with the same
    clean table and the same six summaries.
    """
    clean_path = f"{base_dir}/clean_houses"
    housing_load(spark, source_path, clean_path)
    marker_on = spark.sparkContext._jsc.hadoopConfiguration().get(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") == "true"
    if marker_on and not path_exists(spark, f"{clean_path}/_SUCCESS"):
        raise RuntimeError(f"load of {clean_path} did not commit; summaries not built")
    return housing_marts(spark, clean_path, f"{base_dir}/marts")


def jdbc_roundtrip(clean: DataFrame, url: str, table: str, properties: dict[str, str],
                   mode: str = "append", num_partitions: int = 8) -> DataFrame:
    """Write clean houses to a database table over JDBC and read them back in parallel.

    The table is created from the frame's columns and types when absent; rows
    are inserted in batches by every task. The read-back is split into
    ``num_partitions`` ranges of house_id, whose bounds come from one
    aggregate over the written rows. Errors propagate and fail the job.
    """
    spark = clean.sparkSession
    jdbc_sink(clean, url, table, properties, mode=mode, num_partitions=num_partitions)
    bounds = clean.agg(F.min("house_id").alias("lo"), F.max("house_id").alias("hi")).first()
    if bounds["lo"] is None:
        return jdbc_scan(spark, url, table, properties)
    return jdbc_scan(spark, url, table, properties, partition_column="house_id",
                     lower_bound=int(bounds["lo"]), upper_bound=int(bounds["hi"]) + 1,
                     num_partitions=num_partitions).select(*HOUSE_COLUMNS)


# Runners over a folder of tables.

def run_houses_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.schema(RAW_HOUSES_SCHEMA).parquet(table_path(tables_dir, "houses"))
    base = work_dir(spark, "houses_csv_roundtrip")
    return csv_roundtrip(spark, raw, f"{base}/houses_bom.csv", byte_order_mark=True)


def run_houses_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "houses_quarantine")
    return quarantine_register(spark, table_path(tables_dir, "houses"), f"{base}/houses",
                               f"{base}/quarantine")


def run_houses_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "houses_upsert")
    return upsert_register(spark, table_path(tables_dir, "houses"), f"{base}/houses")


def run_houses_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_history(spark, table_path(tables_dir, "houses"),
                         work_dir(spark, "houses_history") + "/versions")


def run_houses_sorted_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "houses_sorted_table")
    raw = spark.read.schema(RAW_HOUSES_SCHEMA).parquet(table_path(tables_dir, "houses"))
    write_sorted_table(clean_houses(type_houses(raw)), f"{base}/houses", "house_id")
    return spark.read.parquet(f"{base}/houses")


def run_housing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = work_dir(spark, "housing_load")
    result = housing_load(spark, table_path(tables_dir, "houses"), f"{base}/clean_houses")
    return spark.read.parquet(result.table_path)


def run_housing_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.schema(RAW_HOUSES_SCHEMA).parquet(table_path(tables_dir, "houses"))
    return build_marts(clean_houses(type_houses(raw)), work_dir(spark, "housing_marts"))


def run_housing_daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return housing_daily_run(spark, table_path(tables_dir, "houses"),
                             work_dir(spark, "housing_daily_run"))


# The same results stated in DuckDB SQL, over the raw table ``houses``.

HOUSES_CSV_ROUNDTRIP_SQL = """
SELECT CAST(house_id AS VARCHAR) AS house_id, CAST(latitude AS VARCHAR) AS latitude,
       CAST(longitude AS VARCHAR) AS longitude, NULLIF(maintenance_year, '') AS maintenance_year,
       NULLIF(square, '') AS square, NULLIF(population, '') AS population,
       NULLIF(region, '') AS region, NULLIF(locality_name, '') AS locality_name,
       NULLIF(address, '') AS address, NULLIF(description, '') AS description
FROM houses
"""

HOUSES_QUARANTINE_SQL = f"""
WITH t AS ({H.HOUSES_TYPED_SQL}),
r AS (SELECT row_number() OVER () AS rn, * FROM houses),
tr AS (SELECT row_number() OVER () AS rn, * FROM t)
SELECT r.house_id, r.latitude, r.longitude, r.maintenance_year, r.square, r.population, r.region,
       r.locality_name, r.address, r.description,
       concat_ws(',',
         CASE WHEN tr.house_id IS NULL THEN 'house_id' END,
         CASE WHEN tr.latitude IS NULL OR isnan(tr.latitude) THEN 'latitude' END,
         CASE WHEN tr.longitude IS NULL OR isnan(tr.longitude) THEN 'longitude' END,
         CASE WHEN tr.maintenance_year IS NULL THEN 'maintenance_year' END,
         CASE WHEN tr.square IS NULL OR isnan(tr.square) THEN 'square' END,
         CASE WHEN tr.population IS NULL THEN 'population' END,
         CASE WHEN tr.region IS NULL THEN 'region' END,
         CASE WHEN tr.locality_name IS NULL THEN 'locality_name' END,
         CASE WHEN tr.address IS NULL THEN 'address' END,
         CASE WHEN tr.description IS NULL THEN 'description' END) AS reason
FROM r JOIN tr ON r.rn = tr.rn
WHERE tr.house_id IS NULL OR tr.latitude IS NULL OR tr.longitude IS NULL
   OR tr.maintenance_year IS NULL OR tr.square IS NULL OR tr.population IS NULL
   OR tr.region IS NULL OR tr.locality_name IS NULL OR tr.address IS NULL
   OR tr.description IS NULL OR isnan(tr.latitude) OR isnan(tr.longitude) OR isnan(tr.square)
"""

HOUSING_LOAD_SQL = H.HOUSES_CLEAN_SQL

HOUSES_SORTED_TABLE_SQL = H.HOUSES_CLEAN_SQL

HOUSING_MARTS_SQL = f"""
SELECT 'avg_year' AS mart, CAST(NULL AS VARCHAR) AS key, average_year AS value,
       CAST(NULL AS DOUBLE) AS value2
FROM ({H.AVERAGE_BUILD_YEAR_SQL}) a
UNION ALL
SELECT 'median_year', NULL, median_year, NULL FROM ({H.MEDIAN_BUILD_YEAR_SQL}) m
UNION ALL
SELECT 'top_regions', region, CAST(count_object AS DOUBLE), NULL
FROM ({H.TOP_REGIONS_SQL}) r
UNION ALL
SELECT 'top_cities', locality_name, CAST(count_object AS DOUBLE), NULL
FROM ({H.TOP_CITIES_SQL}) c
UNION ALL
SELECT 'buildings_max_min', region, max_square, min_square
FROM ({H.AREA_RANGE_BY_REGION_SQL}) x
UNION ALL
SELECT 'building_in_yer', CAST(decade AS VARCHAR), CAST(count_description AS DOUBLE), NULL
FROM ({H.BUILDINGS_BY_DECADE_SQL}) d
"""

HOUSING_DAILY_RUN_SQL = HOUSING_MARTS_SQL
