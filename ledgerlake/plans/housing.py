"""Building register: typing, cleaning and the housing summary reports.

The register arrives with every measure as text. ``type_houses`` turns the
numeric text into numbers (junk becomes NULL), ``clean_houses`` keeps rows
with no missing value, and the reports summarise the clean rows by region,
town and decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerlake.functions.parse import (
    decimal_text,
    is_finite,
    text_to_double_or_nan,
    text_to_int,
)
from ledgerlake.operators.joins import join_summary
from ledgerlake.operators.quality import column_profile, null_rate_audit
from ledgerlake.operators.ranking import top_k
from ledgerlake.sources.tables import read_table

HOUSE_COLUMNS = [
    "house_id", "latitude", "longitude", "maintenance_year", "square", "population",
    "region", "locality_name", "address", "description",
]

RAW_HOUSES_SCHEMA = StructType([
    StructField("house_id", LongType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("maintenance_year", StringType()),
    StructField("square", StringType()),
    StructField("population", StringType()),
    StructField("region", StringType()),
    StructField("locality_name", StringType()),
    StructField("address", StringType()),
    StructField("description", StringType()),
])

# Columns whose NaN also counts as missing.
NAN_COLUMNS = ("latitude", "longitude", "square")


def read_raw_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw register with its declared schema."""
    return read_table(spark, tables_dir, "houses", RAW_HOUSES_SCHEMA)


def typed_columns() -> dict[str, F.Column]:
    """The typing of the numeric text columns, by column name."""
    return {
        "maintenance_year": text_to_int("maintenance_year"),
        "square": text_to_double_or_nan("square"),
        "population": text_to_int("population"),
    }


def type_houses(raw: DataFrame) -> DataFrame:
    """Numeric text to numbers: years and floor counts to INT (truncated), area to DOUBLE."""
    return raw.withColumns(typed_columns()).select(*HOUSE_COLUMNS)


def is_complete(prefix: str = "") -> F.Column:
    """True when no column is NULL and no coordinate or area is NaN."""
    cond = F.lit(True)
    for c in HOUSE_COLUMNS:
        cond = cond & F.col(prefix + c).isNotNull()
    for c in NAN_COLUMNS:
        cond = cond & ~F.isnan(F.col(prefix + c))
    return cond


def clean_houses(typed: DataFrame) -> DataFrame:
    """Typed rows with a value in every column; nothing is de-duplicated."""
    return typed.filter(is_complete())


def missing_reason(prefix: str = "") -> F.Column:
    """Comma-joined names of the columns that are NULL or NaN after typing, in table order."""
    parts = []
    for c in HOUSE_COLUMNS:
        missing = F.col(prefix + c).isNull()
        if c in NAN_COLUMNS:
            missing = missing | F.isnan(F.col(prefix + c))
        parts.append(F.when(missing, F.lit(c)))
    return F.concat_ws(",", *parts)


def row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("n_rows"))


def average_build_year(clean: DataFrame) -> DataFrame:
    return clean.agg(F.avg("maintenance_year").cast("double").alias("average_year"))


def median_build_year(clean: DataFrame) -> DataFrame:
    """Exact median; the aggregation state is a count per distinct year."""
    return clean.agg(F.median("maintenance_year").cast("double").alias("median_year"))


def approx_median_build_year(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """A year present in the data whose rank is within n / accuracy of the middle."""
    return clean.agg(
        F.percentile_approx("maintenance_year", 0.5, accuracy).cast("int").alias("median_year")
    )


def area_range_by_region(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region").agg(
        F.max("square").alias("max_square"), F.min("square").alias("min_square")
    )


def decade_of(year: F.Column, width: int = 10) -> F.Column:
    """Year minus its remainder mod ``width``, the remainder taking the year's sign."""
    return (year - year % F.lit(width)).cast("int")


def buildings_by_decade(clean: DataFrame, width: int = 10) -> DataFrame:
    """Buildings (non-NULL descriptions) per bucket of ``width`` years of construction."""
    return clean.groupBy(decade_of(F.col("maintenance_year"), width).alias("decade")).agg(
        F.count("description").alias("count_description")
    )


def houses_by_region_decade(clean: DataFrame) -> DataFrame:
    """Building stock per region and decade of construction: count and mean area."""
    return clean.groupBy("region", decade_of(F.col("maintenance_year")).alias("decade")).agg(
        F.count(F.lit(1)).alias("n_houses"),
        F.avg("square").alias("avg_square"),
    )


def top_regions(clean: DataFrame, k: int = 10) -> DataFrame:
    counts = clean.groupBy("region").agg(F.count("description").alias("count_object"))
    return top_k(counts, k, [F.col("count_object").desc(), F.col("region").asc()])


def top_cities(clean: DataFrame, k: int = 10) -> DataFrame:
    counts = clean.groupBy("locality_name").agg(F.count("description").alias("count_object"))
    return top_k(counts, k, [F.col("count_object").desc(), F.col("locality_name").asc()])


def extreme_buildings_by_region(clean: DataFrame) -> DataFrame:
    """Every building whose area equals its region's largest or smallest, ties kept.

    The per-region extremes are aggregated first (partial aggregation absorbs
    a hot region) and joined back; a window over the region would put a whole
    region into one task instead.
    """
    ranges = area_range_by_region(clean)
    joined = join_summary(clean, ranges, "region", "inner")
    flagged = joined.withColumns({
        "is_largest": F.col("square") == F.col("max_square"),
        "is_smallest": F.col("square") == F.col("min_square"),
    })
    return flagged.filter(F.col("is_largest") | F.col("is_smallest")).select(
        *HOUSE_COLUMNS, "is_largest", "is_smallest"
    )


def largest_houses(clean: DataFrame, min_square: float = 60.0, k: int = 25) -> DataFrame:
    """The k largest houses with area strictly above ``min_square``."""
    order = [F.col("square").desc(), F.col("house_id").asc()] + [
        F.col(c).asc() for c in HOUSE_COLUMNS if c not in ("square", "house_id")
    ]
    return top_k(clean.filter(F.col("square") > F.lit(min_square)), k, order)


def region_summary(clean: DataFrame) -> DataFrame:
    """One profile row per region: size, towns, build years and area."""
    return clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_houses"),
        F.count_distinct("locality_name").alias("n_localities"),
        F.avg("maintenance_year").cast("double").alias("avg_year"),
        F.median("maintenance_year").cast("double").alias("median_year"),
        F.min("square").alias("min_square"),
        F.max("square").alias("max_square"),
        F.sum("square").alias("total_square"),
    )


def build_year_impute_by_region(typed: DataFrame) -> DataFrame:
    """Fill a missing build year with its region's mean instead of dropping the house."""
    means = (
        typed.filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.avg("maintenance_year").alias("_region_year"))
    )
    joined = join_summary(typed.select("house_id", "region", "maintenance_year"), means,
                          "region", "left")
    year = F.col("maintenance_year").cast("double")
    return joined.select(
        "house_id",
        "region",
        F.coalesce(year, F.col("_region_year")).alias("maintenance_year"),
        (year.isNull() & F.col("_region_year").isNotNull()).alias("imputed"),
    )


def duplicate_houses(raw: DataFrame) -> DataFrame:
    """House ids with two or more raw rows, and how many distinct versions they have.

    Exact repeats are merged by a first aggregation over all columns (combined
    map-side), so even an id holding a large share of the rows never lands
    whole in one task; the second aggregation counts rows and versions per id.
    """
    versions = raw.groupBy(*HOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("house_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_id.filter(F.col("n_rows") >= 2)


def _not_int(c: F.Column) -> F.Column:
    return text_to_int(c).isNull()


def _not_finite_number(c: F.Column) -> F.Column:
    return F.coalesce(~is_finite(decimal_text(c)), F.lit(True))


def houses_ingest_profile(raw: DataFrame) -> DataFrame:
    """Per column of the raw register: rows, NULLs, blanks and values failing their type."""
    return column_profile(raw.select(*HOUSE_COLUMNS), {
        "maintenance_year": _not_int,
        "population": _not_int,
        "square": _not_finite_number,
        "latitude": F.isnan,
        "longitude": F.isnan,
    })


def houses_null_rate_audit(raw: DataFrame, max_rate: float = 0.05) -> DataFrame:
    return null_rate_audit(raw.select(*HOUSE_COLUMNS), max_rate)


# Runners: read the register from a folder of tables and return one report.

def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_houses(type_houses(read_raw_houses(spark, tables_dir)))


def run_house_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_count(read_raw_houses(spark, tables_dir))


def run_houses_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_houses(read_raw_houses(spark, tables_dir))


def run_houses_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def run_average_build_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_build_year(_clean(spark, tables_dir))


def run_median_build_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_build_year(_clean(spark, tables_dir))


def run_approx_median_build_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_build_year(_clean(spark, tables_dir))


def run_area_range_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_range_by_region(_clean(spark, tables_dir))


def run_buildings_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buildings_by_decade(_clean(spark, tables_dir))


def run_houses_by_region_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return houses_by_region_decade(_clean(spark, tables_dir))


def run_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_regions(_clean(spark, tables_dir))


def run_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_cities(_clean(spark, tables_dir))


def run_extreme_buildings_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extreme_buildings_by_region(_clean(spark, tables_dir))


def run_largest_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_houses(_clean(spark, tables_dir))


def run_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_summary(_clean(spark, tables_dir))


def run_build_year_impute_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_year_impute_by_region(type_houses(read_raw_houses(spark, tables_dir)))


def run_duplicate_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_houses(read_raw_houses(spark, tables_dir))


def run_houses_ingest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return houses_ingest_profile(read_raw_houses(spark, tables_dir))


def run_null_rate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return houses_null_rate_audit(read_raw_houses(spark, tables_dir))


# The same results stated in DuckDB SQL, for the reports above, over the raw table ``houses``.

HOUSES_TYPED_SQL = r"""
SELECT house_id, latitude, longitude,
  CASE WHEN regexp_full_match(y, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
        AND TRY_CAST(y AS DOUBLE) > -2147483649 AND TRY_CAST(y AS DOUBLE) < 2147483648
       THEN CAST(trunc(TRY_CAST(y AS DOUBLE)) AS INTEGER) END AS maintenance_year,
  CASE WHEN lower(q) = 'nan' THEN CAST('NaN' AS DOUBLE)
       WHEN regexp_full_match(q, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(q AS DOUBLE) END AS square,
  CASE WHEN regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
        AND TRY_CAST(p AS DOUBLE) > -2147483649 AND TRY_CAST(p AS DOUBLE) < 2147483648
       THEN CAST(trunc(TRY_CAST(p AS DOUBLE)) AS INTEGER) END AS population,
  region, locality_name, address, description
FROM (
  SELECT *,
    regexp_replace(maintenance_year, '^\s+|\s+$', '', 'g') AS y,
    regexp_replace(square, '^\s+|\s+$', '', 'g') AS q,
    regexp_replace(population, '^\s+|\s+$', '', 'g') AS p
  FROM houses
) AS stripped
"""

HOUSES_CLEAN_SQL = f"""
SELECT * FROM ({HOUSES_TYPED_SQL}) AS typed
WHERE house_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND maintenance_year IS NOT NULL AND square IS NOT NULL AND population IS NOT NULL
  AND region IS NOT NULL AND locality_name IS NOT NULL AND address IS NOT NULL
  AND description IS NOT NULL
  AND NOT isnan(latitude) AND NOT isnan(longitude) AND NOT isnan(square)
"""

HOUSES_BY_REGION_DECADE_SQL = f"""
SELECT region, CAST(maintenance_year - maintenance_year % 10 AS INTEGER) AS decade,
       CAST(count(*) AS BIGINT) AS n_houses, avg(square) AS avg_square
FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY 1, 2
"""

HOUSE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM houses"

AVERAGE_BUILD_YEAR_SQL = f"""
SELECT CAST(avg(maintenance_year) AS DOUBLE) AS average_year FROM ({HOUSES_CLEAN_SQL}) AS clean
"""

MEDIAN_BUILD_YEAR_SQL = f"""
SELECT CAST(quantile_cont(maintenance_year, 0.5) AS DOUBLE) AS median_year
FROM ({HOUSES_CLEAN_SQL}) AS clean
"""

AREA_RANGE_BY_REGION_SQL = f"""
SELECT region, max(square) AS max_square, min(square) AS min_square
FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY region
"""

BUILDINGS_BY_DECADE_SQL = f"""
SELECT CAST(maintenance_year - maintenance_year % 10 AS INTEGER) AS decade,
       CAST(count(description) AS BIGINT) AS count_description
FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY 1
"""

TOP_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_object DESC, region) AS INTEGER) AS rank,
       region, count_object
FROM (SELECT region, CAST(count(description) AS BIGINT) AS count_object
      FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY region) AS counts
ORDER BY count_object DESC, region LIMIT 10
"""

TOP_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count_object DESC, locality_name) AS INTEGER) AS rank,
       locality_name, count_object
FROM (SELECT locality_name, CAST(count(description) AS BIGINT) AS count_object
      FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY locality_name) AS counts
ORDER BY count_object DESC, locality_name LIMIT 10
"""

EXTREME_BUILDINGS_BY_REGION_SQL = f"""
WITH clean AS ({HOUSES_CLEAN_SQL}),
ranges AS (SELECT region, max(square) AS mx, min(square) AS mn FROM clean GROUP BY region)
SELECT c.*, c.square = r.mx AS is_largest, c.square = r.mn AS is_smallest
FROM clean c JOIN ranges r ON c.region = r.region
WHERE c.square = r.mx OR c.square = r.mn
"""

LARGEST_HOUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY square DESC, house_id, latitude, longitude,
         maintenance_year, population, region, locality_name, address, description) AS INTEGER)
         AS rank, *
FROM ({HOUSES_CLEAN_SQL}) AS clean
WHERE square > 60
ORDER BY square DESC, house_id, latitude, longitude, maintenance_year, population, region,
         locality_name, address, description
LIMIT 25
"""

REGION_SUMMARY_SQL = f"""
SELECT region, CAST(count(*) AS BIGINT) AS n_houses,
       CAST(count(DISTINCT locality_name) AS BIGINT) AS n_localities,
       CAST(avg(maintenance_year) AS DOUBLE) AS avg_year,
       CAST(quantile_cont(maintenance_year, 0.5) AS DOUBLE) AS median_year,
       min(square) AS min_square, max(square) AS max_square, sum(square) AS total_square
FROM ({HOUSES_CLEAN_SQL}) AS clean GROUP BY region
"""

BUILD_YEAR_IMPUTE_BY_REGION_SQL = f"""
WITH typed AS ({HOUSES_TYPED_SQL}),
means AS (SELECT region, avg(maintenance_year) AS m FROM typed
          WHERE region IS NOT NULL GROUP BY region)
SELECT t.house_id, t.region,
       CAST(coalesce(CAST(t.maintenance_year AS DOUBLE), means.m) AS DOUBLE) AS maintenance_year,
       (t.maintenance_year IS NULL AND means.m IS NOT NULL) AS imputed
FROM typed t LEFT JOIN means ON t.region = means.region
"""

DUPLICATE_HOUSES_SQL = """
SELECT house_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT house_id, latitude, longitude, maintenance_year, square, population, region,
             locality_name, address, description, count(*) AS copies
      FROM houses GROUP BY ALL) AS versions
GROUP BY house_id HAVING sum(copies) >= 2
"""

_PROFILE_TEMPLATE = """
SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS n_blank,
       CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS n_unparseable
FROM houses
"""

_NUM = r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'"
_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _bad_int(c: str) -> str:
    s = _STRIP.format(c=c)
    return (f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND NOT coalesce("
            f"regexp_full_match({s}, {_NUM}) AND TRY_CAST({s} AS DOUBLE) > -2147483649 "
            f"AND TRY_CAST({s} AS DOUBLE) < 2147483648, false)")


def _bad_finite(c: str) -> str:
    s = _STRIP.format(c=c)
    return (f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND NOT coalesce("
            f"regexp_full_match({s}, {_NUM}) AND isfinite(TRY_CAST({s} AS DOUBLE)), false)")


def _profile_sql() -> str:
    parts = []
    for c in HOUSE_COLUMNS:
        text = c not in ("house_id", "latitude", "longitude")
        blank = f"{c} IS NOT NULL AND regexp_full_match({c}, '\\s*')" if text else "false"
        if c in ("maintenance_year", "population"):
            bad = _bad_int(c)
        elif c == "square":
            bad = _bad_finite(c)
        elif c in ("latitude", "longitude"):
            bad = f"isnan({c})"
        else:
            bad = "false"
        parts.append(_PROFILE_TEMPLATE.format(c=c, blank=blank, bad=bad))
    return " UNION ALL ".join(parts)


HOUSES_INGEST_PROFILE_SQL = _profile_sql()

NULL_RATE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null,
       CAST(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) / count(*) END
            AS DOUBLE) AS null_rate,
       coalesce(count(*) FILTER (WHERE {c} IS NULL) / NULLIF(count(*), 0) <= 0.05, true) AS ok
FROM houses"""
    for c in HOUSE_COLUMNS
)
