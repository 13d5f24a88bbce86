"""Buildings that may stand in the register under several ids, as they lie close together.

Positions are points on a sphere, cut into cubes. A point is sent to every cube within half
the distance looked for, so two points that are close enough meet in at least one cube, and
neither the poles nor the 180th meridian need special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans.housing import read_raw_houses

EARTH_RADIUS = 6_371_000.0
MAX_METRES = 50.0
CUBE_METRES = 200.0
# Distances that differ by less are equal.
TOLERANCE = 0.001


def house_positions(raw: DataFrame) -> DataFrame:
    """Distinct positions of each house_id with its known addresses, without case and blanks."""
    latitude, longitude = F.col("latitude"), F.col("longitude")
    known = latitude.between(-90, 90) & longitude.between(-180, 180)
    address = F.regexp_replace(F.lower("address"), r"(?U)\s+", "")
    addresses = raw.select("house_id", address.alias("address")).groupBy("house_id").agg(
        F.collect_set("address").alias("addresses"))
    return raw.where(known).select("house_id", "latitude", "longitude").distinct().join(
        addresses, "house_id")


def distance_metres(a: str, b: str) -> Column:
    """Distance along the sphere between the positions of two sides of a join."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    apart = F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude"))
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(apart / 2), 2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def nearby_houses(raw: DataFrame, metres: float = MAX_METRES) -> DataFrame:
    """One row per house_id that lies within ``metres`` of another one.

    Gives the number of such ids, the closest of them (the smallest id, if several are
    equally close), its distance, and whether one has the same address. Rows without a
    valid position take no part. The work grows with the pairs that are close together.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = house_positions(raw).select("*", *[
        (EARTH_RADIUS * at).alias(axis) for axis, at in axes.items()])
    reach = (metres + TOLERANCE) / 2
    for axis in axes:
        points = points.withColumn(axis, F.explode(F.sequence(
            F.floor((F.col(axis) - reach) / CUBE_METRES),
            F.floor((F.col(axis) + reach) / CUBE_METRES))))
    close = points.alias("own").join(points.alias("other"), list(axes)).where(
        "own.house_id < other.house_id").withColumn(
        "metres", distance_metres("own", "other")).where(F.col("metres") <= metres)

    # Two points may meet in several cubes. Each pair of ids is compared in one direction only.
    found = close.groupBy("own.house_id", F.col("other.house_id").alias("other_id")).agg(
        F.min("metres").alias("metres"),
        F.bool_or(F.arrays_overlap("own.addresses", "other.addresses")).alias("same_address"))
    pairs = found.select(F.inline(F.array(*[
        F.struct(F.col(own).alias("house_id"), F.col(other).alias("other_id"), "metres", "same_address")
        for own, other in [("house_id", "other_id"), ("other_id", "house_id")]])))
    closest = F.min("metres").over(Window.partitionBy("house_id"))
    return pairs.withColumn("closest", closest).groupBy("house_id").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.when(F.col("metres") <= F.col("closest") + TOLERANCE, F.col("other_id"))).alias(
            "nearest_id"),
        F.min("metres").alias("distance_m"), F.bool_or("same_address").alias("same_address"))


def run_nearby_duplicate_houses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearby_houses(read_raw_houses(spark, tables_dir))
