"""The day on which a station's temperature level changed most, as after a move or a new sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.weather import WEATHER_LOAD_SQL, parse_readings, read_raw_weather

# Deviations up to this size are rounding noise.
NOISE = 1e-9
# Two splits are equally good if they differ by less than this share of all squared deviations.
TIE = 1e-12


def weather_level_shifts(readings: DataFrame, min_days: int = 180) -> DataFrame:
    """Per station, the split of its days into two levels that explains its temperatures best.

    A day counts with its mean temperature, less the station's mean for that month of the
    year, so seasons make no shift. Each part has at least ``min_days`` days with a
    reading; the earliest of equally good splits wins. Stations with fewer days, or
    without any deviation, have no row.

    The squared distances from two means are least where ``n1 * n2 * (mean2 - mean1)^2``
    is largest, which running sums give for every day at once. Readings are added up per
    day first, so the windows run over the days of a station.
    """
    days = (
        readings.where("station_id IS NOT NULL AND date IS NOT NULL "
                       "AND temperature IS NOT NULL AND NOT isnan(temperature)")
        .groupBy("station_id", "date").agg(F.avg("temperature").alias("value"))
        .repartition("station_id")
    )
    monthly = Window.partitionBy("station_id", F.month("date"))
    station = Window.partitionBy("station_id")
    earlier = station.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    deviation = F.col("deviation")
    splits = (
        days.withColumn("deviation", F.col("value") - F.avg("value").over(monthly))
        .select("station_id", "date",
                F.count(F.lit(1)).over(earlier).alias("n_before"),
                F.sum(deviation).over(earlier).alias("sum_before"),
                F.count(F.lit(1)).over(station).alias("n"),
                F.sum(deviation).over(station).alias("sum"),
                F.sum(deviation * deviation).over(station).alias("squares"),
                F.max(F.abs(deviation)).over(station).alias("largest"))
        .withColumn("n_after", F.col("n") - F.col("n_before"))
        .where((F.col("n_before") >= max(min_days, 1)) & (F.col("n_after") >= min_days)
               & (F.col("largest") > NOISE))
        .withColumn("shift", (F.col("sum") - F.col("sum_before")) / F.col("n_after")
                    - F.col("sum_before") / F.col("n_before"))
        .withColumn("gain", F.col("shift") * F.col("shift") * F.col("n_before")
                    * F.col("n_after") / F.col("n"))
    )
    best = splits.withColumn("best", F.max("gain").over(station)).where(
        F.col("gain") >= F.col("best") - TIE * F.col("squares"))
    return best.groupBy("station_id").agg(
        F.min(F.struct("date", "n_before", "n_after", "shift")).alias("split")).select(
        "station_id", F.col("split.date").alias("shift_date"), "split.n_before", "split.n_after",
        "split.shift")


def run_weather_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_level_shifts(parse_readings(read_raw_weather(spark, tables_dir)))


# The same result stated in DuckDB SQL, over the raw table ``weather``: the squared
# distances of every split are added up as they are defined.
WEATHER_LEVEL_SHIFTS_SQL = f"""
WITH v AS (SELECT station_id, date, avg(temperature) AS value FROM ({WEATHER_LOAD_SQL}) r
           WHERE station_id IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
             AND NOT isnan(temperature) GROUP BY ALL),
d AS (SELECT station_id, date,
             value - avg(value) OVER (PARTITION BY station_id, month(date)) AS x FROM v),
s AS (SELECT station_id, date, count(*) OVER a AS n_before, count(*) OVER b AS n_after,
             avg(x) OVER b - avg(x) OVER a AS shift,
             var_pop(x) OVER a * count(*) OVER a + var_pop(x) OVER b * count(*) OVER b AS error,
             max(abs(x)) OVER (PARTITION BY station_id) AS largest
      FROM d
      WINDOW a AS (PARTITION BY station_id ORDER BY date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             b AS (PARTITION BY station_id ORDER BY date
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, date AS shift_date, n_before, n_after, shift FROM s
WHERE n_before >= 180 AND n_after >= 180 AND largest > 1e-9
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(error, 6), date) = 1
"""
