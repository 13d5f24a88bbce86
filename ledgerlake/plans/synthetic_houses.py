"""An invented building register that resembles the real one, for development environments.

Regions and towns are drawn as often as they occur. Build year, area and floors are drawn
one by one from a sample of the region's buildings, so no real building is copied.
Coordinates, addresses and descriptions are made up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.draws import uniform01, uniform_int
from ledgerlake.operators.ranking import count_not_above
from ledgerlake.plans.housing import HOUSE_COLUMNS, clean_houses, read_raw_houses, type_houses
from ledgerlake.session import stored, work_dir

# Buildings sampled per region: so many from each of some groups.
SAMPLE_GROUPS, SAMPLE_PER_GROUP = 8, 500
MEASURES = ("maintenance_year", "square", "population")
STREETS = ("Sample", "Model", "Pattern", "Example", "Trial", "Placeholder")


def region_samples(clean: DataFrame) -> DataFrame:
    """Per region, build year, area and floors of some thousand buildings picked by a hash."""
    hashed = clean.select("region", *MEASURES, F.xxhash64(*HOUSE_COLUMNS).alias("hash"))
    group = F.pmod("hash", F.lit(SAMPLE_GROUPS))
    in_order = Window.partitionBy("region", "group").orderBy("hash", *MEASURES)
    chosen = hashed.withColumn("group", group).withColumn(
        "place", F.row_number().over(in_order)).where(F.col("place") <= SAMPLE_PER_GROUP)
    return chosen.groupBy("region").agg(
        F.array_sort(F.collect_list(F.struct("hash", *MEASURES))).alias("sample"))


def town_shares(clean: DataFrame) -> DataFrame:
    """Every town of a region with its middle, and the number of buildings up to it (``upto``)."""
    towns = stored(clean.groupBy("region", "locality_name").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.median("latitude"), 3).alias("mid_latitude"),
        F.round(F.median("longitude"), 3).alias("mid_longitude")), "towns")
    upto = Window.orderBy("region", "locality_name").rowsBetween(Window.unboundedPreceding, 0)
    return towns.select("region", "locality_name", "mid_latitude", "mid_longitude",
                        F.row_number().over(Window.orderBy("region", "locality_name")).alias("town"),
                        F.sum("n").over(upto).alias("upto"))


def synthetic_houses(clean: DataFrame, seed: int = 0, n: int | None = None) -> DataFrame:
    """``n`` invented buildings (by default as many as there are clean houses), ids from 1.

    The same houses, ``n`` and ``seed`` give the same rows on any cluster. Without clean
    houses there are none.
    """
    spark = clean.sparkSession
    towns = stored(town_shares(clean).join(region_samples(clean), "region"), "town-samples")
    total = towns.select(F.max("upto")).first()[0] or 0
    ids = spark.range(1, (total if n is None else n if total else 0) + 1).withColumnRenamed(
        "id", "house_id")
    cuts = towns.select(F.array_sort(F.collect_list("upto"))).scalar()
    drawn = ids.select("house_id", cuts.alias("cuts"), uniform_int(
        seed, "town", 0, max(total, 1) - 1, "house_id").alias("drawn"))
    placed = drawn.select("house_id", (count_not_above(F.col("cuts"), F.col("drawn")) + 1).alias(
        "town")).join(towns, "town")

    def measure(name: str) -> Column:
        at = uniform_int(seed, name, 0, F.size("sample") - 1, "house_id")
        return F.get("sample", at.cast("int"))[name].alias(name)

    def near(middle: str, limit: int) -> Column:
        """Within a few kilometres of the town's middle, with more places than a survey has."""
        at = F.col(middle) + (uniform01(seed, middle, "house_id") - 0.5) / 20
        return F.greatest(F.least(at, F.lit(float(limit))), F.lit(-float(limit)))

    street = F.element_at(F.array(*map(F.lit, STREETS)), uniform_int(
        seed, "street", 1, len(STREETS), "house_id").cast("int"))
    number = uniform_int(seed, "number", 1, 199, "house_id").cast("string")
    return placed.select(
        "house_id", near("mid_latitude", 90).alias("latitude"),
        near("mid_longitude", 180).alias("longitude"), *[measure(m) for m in MEASURES],
        "region", "locality_name",
        F.concat(street, F.lit(" street (invented) "), number).alias("address"),
        F.concat(F.lit("Invented building no. "), F.col("house_id").cast("string")).alias(
            "description"))


def run_synthetic_houses(spark: SparkSession, tables_dir: str, seed: int = 0,
                         n: int | None = None) -> DataFrame:
    """Write the invented register as a table and return it."""
    clean = clean_houses(type_houses(read_raw_houses(spark, tables_dir)))
    path = work_dir(spark, "synthetic_houses") + "/houses"
    invented = synthetic_houses(clean, seed, n)
    invented.write.parquet(path)
    return spark.read.schema(invented.schema).parquet(path)
