"""Daily station readings: date parsing, gap filling with station means and the weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from ledgerlake.operators.cleaning import (
    attach_group_means,
    filter_year,
    group_means,
    impute_group_mean,
    parse_dates,
)
from ledgerlake.operators.cleaning import year_range as date_year_range
from ledgerlake.operators.joins import join_summary
from ledgerlake.operators.ranking import top_k
from ledgerlake.operators.sums import stable_sum
from ledgerlake.session import checkpointed, work_dir
from ledgerlake.sources.tables import read_table, table_path

MEASURES = ["temperature", "precipitation", "wind_speed"]
READING_COLUMNS = ["station_id", "date"] + MEASURES

RAW_WEATHER_SCHEMA = StructType([
    StructField("station_id", StringType()),
    StructField("date", StringType()),
    StructField("temperature", DoubleType()),
    StructField("precipitation", DoubleType()),
    StructField("wind_speed", DoubleType()),
])

READINGS_SCHEMA = StructType([
    StructField("station_id", StringType()),
    StructField("date", DateType()),
    StructField("temperature", DoubleType()),
    StructField("precipitation", DoubleType()),
    StructField("wind_speed", DoubleType()),
])


def read_raw_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather", RAW_WEATHER_SCHEMA)


def parse_readings(raw: DataFrame) -> DataFrame:
    """Date text to DATE (strict yyyy-MM-dd, real days only); everything else unchanged."""
    return parse_dates(raw, ["date"]).select(*READING_COLUMNS)


def load_readings(spark: SparkSession, source_path: str, table_path_out: str) -> DataFrame:
    """Write the typed readings table and return it as read back."""
    raw = spark.read.schema(RAW_WEATHER_SCHEMA).parquet(source_path)
    parse_readings(raw).write.mode("overwrite").parquet(table_path_out)
    return spark.read.schema(READINGS_SCHEMA).parquet(table_path_out)


def station_means(readings: DataFrame) -> DataFrame:
    """All-time mean of each measure per station (NULL station its own row)."""
    return group_means(readings, ["station_id"], MEASURES)


def attach_station_means(readings: DataFrame) -> DataFrame:
    """Each reading with its station's means; the means are a checked-size summary join."""
    return attach_group_means(readings.select(*READING_COLUMNS), ["station_id"], MEASURES)


def impute_with_station_means(readings: DataFrame) -> DataFrame:
    """Replace each NULL measure by its station's all-time mean; NaN is a value and stays."""
    return impute_group_mean(readings.select(*READING_COLUMNS), ["station_id"], MEASURES)


def hottest_days(imputed: DataFrame, k: int = 5) -> DataFrame:
    candidates = imputed.filter(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    best = top_k(candidates.select("date", "temperature"), k,
                 [F.col("temperature").desc(), F.col("date").asc_nulls_last()])
    return best


def year_range(year: F.Column | int) -> F.Column:
    """Dates from 1 January to 31 December of ``year``, as a range (prunable by statistics)."""
    return date_year_range("date", year)


def latest_year(readings: DataFrame) -> F.Column:
    """The latest calendar year among non-NULL dates, as a scalar subquery."""
    return readings.select(F.max(F.year("date"))).scalar()


def _wettest_order():
    return [F.col("total_precipitation").desc_nulls_last(), F.col("station_id").asc_nulls_last()]


def wettest_station(imputed: DataFrame, year: int | None = None,
                    dates_from: DataFrame | None = None) -> DataFrame:
    """The station with the most precipitation in ``year`` (default: the latest year present)."""
    y = latest_year(dates_from if dates_from is not None else imputed) if year is None else year
    totals = imputed.filter(year_range(y)).groupBy("station_id").agg(
        stable_sum(F.col("precipitation")).alias("total_precipitation")
    )
    return totals.orderBy(*_wettest_order()).limit(1)


def wettest_station_by_year(imputed: DataFrame) -> DataFrame:
    """Per calendar year the wettest station; the ranking window runs over yearly totals only."""
    totals = (
        imputed.filter(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), "station_id")
        .agg(stable_sum(F.col("precipitation")).alias("total_precipitation"))
    )
    best = F.row_number().over(Window.partitionBy("year").orderBy(*_wettest_order()))
    return (
        totals.withColumn("_r", best).filter(F.col("_r") == 1)
        .select(F.col("year").cast("int"), "station_id", "total_precipitation")
    )


def monthly_mean_temperature(imputed: DataFrame) -> DataFrame:
    return (
        imputed.groupBy(F.month("date").cast("int").alias("month"))
        .agg(F.avg("temperature").alias("avg_temperature"))
        .orderBy("month")
    )


def weather_for_year(readings: DataFrame, year: int) -> DataFrame:
    return filter_year(readings, "date", year)


def readings_for_year(raw: DataFrame, year: int) -> DataFrame:
    """Parsed readings of one year, reading only row groups that can hold that year.

    A valid date text starts with its four-digit year, so the prefix test on the
    raw text (which Parquet evaluates against row-group statistics) drops no
    row that the exact date range would keep.
    """
    candidates = raw.filter(F.col("date").startswith(f"{year:04d}-"))
    return weather_for_year(parse_readings(candidates), year)


def weather_anomalies(readings: DataFrame, min_readings: int = 10,
                      threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample deviations from their (station, month) mean."""
    valid = readings.filter(
        F.col("station_id").isNotNull() & F.col("date").isNotNull()
        & F.col("temperature").isNotNull() & ~F.isnan("temperature")
    ).withColumn("_month", F.month("date"))
    stats = (
        valid.groupBy("station_id", "_month")
        .agg(F.avg("temperature").alias("mean"), F.stddev_samp("temperature").alias("stddev"),
             F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_readings)
        .drop("_n")
    )
    joined = join_summary(valid, stats, ["station_id", "_month"], "inner")
    dev = F.col("temperature") - F.col("mean")
    return joined.filter(F.abs(dev) > F.lit(threshold) * F.col("stddev")).select(
        "station_id", "date", "temperature", "mean", "stddev",
        (dev / F.col("stddev")).alias("z"),
    )


def weather_trend(imputed: DataFrame) -> DataFrame:
    """Least-squares slope of the yearly mean temperature per station, years weighted equally."""
    yearly = (
        imputed.filter(
            F.col("station_id").isNotNull() & F.col("date").isNotNull()
            & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        )
        .groupBy("station_id", F.year("date").alias("year"))
        .agg(F.avg("temperature").alias("_mean"))
    )
    return (
        yearly.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_years"),
             F.regr_slope(F.col("_mean"), F.col("year").cast("double")).alias("slope"))
        .filter(F.col("n_years") >= 2)
    )


def station_coverage(readings: DataFrame) -> DataFrame:
    """Per station: first and last valid date, days with a reading, and their share of the span."""
    valid = readings.filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    per = valid.groupBy("station_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
    )
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return per.select(
        "station_id", "first_date", "last_date", "n_days", span.alias("span_days"),
        (F.col("n_days") / span).cast("double").alias("coverage"),
    )


def daily_series(readings: DataFrame) -> DataFrame:
    """One row per station and day from its first to its last dated reading, without gaps.

    A day's measures are the means of its readings. Where a day has none, the
    station's all-time mean stands in, which also counts undated readings. The raw
    readings are added up per station and day first, so the windows run over days.
    """
    days = readings.filter(F.col("station_id").isNotNull()).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("_readings"),
        *[F.sum(m).alias(f"_sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"_n_{m}") for m in MEASURES],
    )
    station = Window.partitionBy("station_id")
    dated = (
        days.withColumns({
            f"_mean_{m}": F.try_divide(F.sum(f"_sum_{m}").over(station),
                                       F.sum(f"_n_{m}").over(station)) for m in MEASURES})
        .filter(F.col("date").isNotNull())
        .withColumn("_next", F.lead("date").over(station.orderBy("date")))
    )
    last_before_next = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    filled = dated.withColumn("_day", F.explode(F.sequence("date", last_before_next)))
    read = F.col("_day") == F.col("date")
    return filled.select(
        "station_id", F.col("_day").alias("date"),
        F.when(read, F.col("_readings")).otherwise(0).alias("n_readings"),
        *[F.coalesce(F.when(read, F.try_divide(F.col(f"_sum_{m}"), F.col(f"_n_{m}"))),
                     F.col(f"_mean_{m}")).alias(m) for m in MEASURES],
    )


def weather_figures(imputed: DataFrame) -> DataFrame:
    """Monthly mean temperatures and precipitation per (station, year) from one aggregation."""
    keys = F.array(
        F.struct(F.lit("month").alias("kind"), F.month("date").alias("month"),
                 F.lit(None).cast("string").alias("station"), F.lit(None).cast("int").alias("year")),
        F.struct(F.lit("station_year").alias("kind"), F.lit(None).cast("int").alias("month"),
                 F.col("station_id").alias("station"), F.year("date").alias("year")),
    )
    fanned = imputed.select(F.inline(keys), "temperature", "precipitation")
    return fanned.groupBy("kind", "month", "station", "year").agg(
        F.avg("temperature").alias("avg_temperature"),
        stable_sum(F.col("precipitation")).alias("total_precipitation"),
    )


def weather_report(readings: DataFrame) -> DataFrame:
    """The weather job in long form: hottest readings, wettest station, monthly means.

    Monthly means and yearly station totals come from one aggregation over the
    filled readings, checkpointed; the latest year is read from those totals.
    The hottest readings are a top-k over the filled readings.
    """
    imputed = impute_with_station_means(readings)
    figures = checkpointed(weather_figures(imputed))
    hot = hottest_days(imputed).select(
        F.lit("hottest_days").alias("report"), F.col("rank"),
        F.date_format("date", "yyyy-MM-dd").alias("key"), F.col("temperature").alias("value"),
    )
    yearly = figures.filter((F.col("kind") == "station_year") & F.col("year").isNotNull())
    latest = yearly.select(F.max("year")).scalar()
    wet = (
        yearly.filter(F.col("year") == latest)
        .select(F.col("station").alias("station_id"), "total_precipitation")
        .orderBy(*_wettest_order()).limit(1)
        .select(F.lit("wettest_station").alias("report"), F.lit(None).cast("int").alias("rank"),
                F.col("station_id").alias("key"), F.col("total_precipitation").alias("value"))
    )
    monthly = figures.filter(F.col("kind") == "month").select(
        F.lit("monthly_mean_temperature").alias("report"), F.lit(None).cast("int").alias("rank"),
        F.col("month").cast("string").alias("key"), F.col("avg_temperature").alias("value"),
    )
    return hot.unionByName(wet).unionByName(monthly)


# Runners over a folder of tables.

def _readings(spark, tables_dir):
    return parse_readings(read_raw_weather(spark, tables_dir))


def run_weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "weather_load")
    return load_readings(spark, table_path(tables_dir, "weather"), out + "/readings")


def run_weather_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_series(_readings(spark, tables_dir))


def run_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_means(_readings(spark, tables_dir))


def run_weather_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_with_station_means(_readings(spark, tables_dir))


def run_attach_station_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_station_means(_readings(spark, tables_dir))


def run_hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hottest_days(impute_with_station_means(_readings(spark, tables_dir)))


def run_wettest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = _readings(spark, tables_dir)
    return wettest_station(impute_with_station_means(readings), dates_from=readings)


def run_monthly_mean_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_mean_temperature(impute_with_station_means(_readings(spark, tables_dir)))


def run_weather_for_year(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    return readings_for_year(read_raw_weather(spark, tables_dir), year)


def run_wettest_station_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wettest_station_by_year(impute_with_station_means(_readings(spark, tables_dir)))


def run_weather_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_anomalies(_readings(spark, tables_dir))


def run_weather_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_trend(impute_with_station_means(_readings(spark, tables_dir)))


def run_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_coverage(_readings(spark, tables_dir))


def run_weather_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_report(_readings(spark, tables_dir))


# The same results stated in DuckDB SQL, over the raw table ``weather``.

WEATHER_LOAD_SQL = r"""
SELECT station_id,
       CASE WHEN regexp_full_match("date", '\d{4}-\d{2}-\d{2}') THEN TRY_CAST("date" AS DATE) END
         AS date,
       temperature, precipitation, wind_speed
FROM weather
"""

STATION_MEANS_SQL = f"""
SELECT station_id, avg(temperature) AS mean_temperature, avg(precipitation) AS mean_precipitation,
       avg(wind_speed) AS mean_wind_speed
FROM ({WEATHER_LOAD_SQL}) r GROUP BY station_id
"""

ATTACH_STATION_MEANS_SQL = f"""
WITH r AS ({WEATHER_LOAD_SQL}),
m AS (SELECT station_id, avg(temperature) AS mt, avg(precipitation) AS mp, avg(wind_speed) AS mw
      FROM r WHERE station_id IS NOT NULL GROUP BY station_id)
SELECT r.*, m.mt AS mean_temperature, m.mp AS mean_precipitation, m.mw AS mean_wind_speed
FROM r LEFT JOIN m ON r.station_id = m.station_id
"""

WEATHER_IMPUTED_SQL = f"""
SELECT station_id, date, coalesce(temperature, mean_temperature) AS temperature,
       coalesce(precipitation, mean_precipitation) AS precipitation,
       coalesce(wind_speed, mean_wind_speed) AS wind_speed
FROM ({ATTACH_STATION_MEANS_SQL}) a
"""

HOTTEST_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, date ASC NULLS LAST) AS INTEGER) AS rank,
       date, temperature
FROM ({WEATHER_IMPUTED_SQL}) i
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
ORDER BY temperature DESC, date ASC NULLS LAST LIMIT 5
"""

WETTEST_STATION_SQL = f"""
WITH i AS ({WEATHER_IMPUTED_SQL})
SELECT station_id, sum(precipitation) AS total_precipitation
FROM i WHERE year(date) = (SELECT max(year(date)) FROM i)
GROUP BY station_id
ORDER BY total_precipitation DESC NULLS LAST, station_id ASC NULLS LAST LIMIT 1
"""

MONTHLY_MEAN_TEMPERATURE_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, avg(temperature) AS avg_temperature
FROM ({WEATHER_IMPUTED_SQL}) i GROUP BY 1 ORDER BY 1
"""

WEATHER_FOR_YEAR_SQL = f"""
SELECT * FROM ({WEATHER_LOAD_SQL}) r WHERE date >= DATE '2023-01-01' AND date <= DATE '2023-12-31'
"""

WETTEST_STATION_BY_YEAR_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, station_id, total_precipitation FROM (
  SELECT year(date) AS year, station_id, sum(precipitation) AS total_precipitation,
         row_number() OVER (PARTITION BY year(date)
                            ORDER BY sum(precipitation) DESC NULLS LAST,
                                     station_id ASC NULLS LAST) AS r
  FROM ({WEATHER_IMPUTED_SQL}) i WHERE date IS NOT NULL GROUP BY 1, 2) t
WHERE r = 1
"""

WEATHER_ANOMALIES_SQL = f"""
WITH v AS (SELECT *, month(date) AS m FROM ({WEATHER_LOAD_SQL}) r
           WHERE station_id IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
             AND NOT isnan(temperature)),
s AS (SELECT station_id, m, avg(temperature) AS mean, stddev_samp(temperature) AS sd
      FROM v GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT v.station_id, v.date, v.temperature, s.mean, s.sd AS stddev,
       (v.temperature - s.mean) / s.sd AS z
FROM v JOIN s ON v.station_id = s.station_id AND v.m = s.m
WHERE abs(v.temperature - s.mean) > 3 * s.sd
"""

WEATHER_TREND_SQL = f"""
SELECT station_id, CAST(count(*) AS BIGINT) AS n_years, regr_slope(ym, CAST(y AS DOUBLE)) AS slope
FROM (SELECT station_id, year(date) AS y, avg(temperature) AS ym
      FROM ({WEATHER_IMPUTED_SQL}) i
      WHERE station_id IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
        AND NOT isnan(temperature)
      GROUP BY 1, 2) t
GROUP BY station_id HAVING count(*) >= 2
"""

STATION_COVERAGE_SQL = f"""
SELECT station_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS n_days,
       CAST(datediff('day', min(date), max(date)) + 1 AS INTEGER) AS span_days,
       CAST(count(DISTINCT date) / (datediff('day', min(date), max(date)) + 1) AS DOUBLE)
         AS coverage
FROM ({WEATHER_LOAD_SQL}) r
WHERE station_id IS NOT NULL AND date IS NOT NULL
GROUP BY station_id
"""

WEATHER_REPORT_SQL = f"""
SELECT 'hottest_days' AS report, rank, strftime(date, '%Y-%m-%d') AS key, temperature AS value
FROM ({HOTTEST_DAYS_SQL}) h
UNION ALL
SELECT 'wettest_station', CAST(NULL AS INTEGER), station_id, total_precipitation
FROM ({WETTEST_STATION_SQL}) w
UNION ALL
SELECT 'monthly_mean_temperature', CAST(NULL AS INTEGER), CAST(month AS VARCHAR), avg_temperature
FROM ({MONTHLY_MEAN_TEMPERATURE_SQL}) m
"""

WEATHER_DAILY_SERIES_SQL = f"""
WITH r AS (SELECT * FROM ({WEATHER_LOAD_SQL}) w WHERE station_id IS NOT NULL),
m AS (SELECT station_id, avg(temperature) AS t, avg(precipitation) AS p, avg(wind_speed) AS w
      FROM r GROUP BY station_id),
span AS (SELECT station_id, unnest(generate_series(min("date"), max("date"), INTERVAL 1 DAY)) AS day
         FROM r WHERE "date" IS NOT NULL GROUP BY station_id)
SELECT span.station_id, CAST(day AS DATE) AS date, count(r.station_id) AS n_readings,
       coalesce(avg(temperature), any_value(m.t)) AS temperature,
       coalesce(avg(precipitation), any_value(m.p)) AS precipitation,
       coalesce(avg(wind_speed), any_value(m.w)) AS wind_speed
FROM span JOIN m ON m.station_id = span.station_id
LEFT JOIN r ON r.station_id = span.station_id AND r."date" = CAST(day AS DATE)
GROUP BY 1, 2
"""
