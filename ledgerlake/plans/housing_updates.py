"""The six housing summaries, kept current as deliveries of the register arrive.

The state after a delivery is a folder of its own: the latest values of every building
(only the columns that the summaries use), counts of buildings by region, town and build
year, and counts by region and area. A delivery adds its new values to the counts and
takes off those it replaces, so no earlier delivery is read again and a replaced area is
gone even if it was the largest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.latest import latest_per_key
from ledgerlake.plans.housing_jobs import build_marts_from_counts, read_marts_long
from ledgerlake.sources.files import list_names, path_exists

VALUES = ["region", "locality_name", "maintenance_year", "square"]
STOCK = ["region", "locality_name", "maintenance_year"]
AREAS = ["region", "square"]


def latest_state(spark: SparkSession, base_dir: str) -> tuple[int, str | None]:
    """Number and folder of the last state that was completed; (0, None) if there is none."""
    names = list_names(spark, base_dir) if path_exists(spark, base_dir) else []
    complete = [(int(n.split("-")[1]), f"{base_dir}/{n}") for n in names
                if n.startswith("state-") and path_exists(spark, f"{base_dir}/{n}/complete")]
    return max(complete, default=(0, None))


def _recount(changes: DataFrame, known: DataFrame | None, keys: list[str]) -> DataFrame:
    counts = changes.groupBy(*keys).agg(F.sum("n").alias("n"))
    if known is not None:
        counts = counts.unionByName(known).groupBy(*keys).agg(F.sum("n").alias("n"))
    return counts.where("n > 0")


def add_delivery(delivery: DataFrame, base_dir: str, order: list[str]) -> DataFrame:
    """Take clean houses into the state under ``base_dir``; return the summaries in long form.

    Of several rows with one house_id the last in ``order`` wins, and a delivery wins
    over earlier ones. A delivery that is repeated, or taken in again after a stop,
    changes nothing: values equal to those known cancel out, and a state that was not
    completed is left aside. Earlier states stay until someone removes them.
    """
    spark = delivery.sparkSession
    number, last = latest_state(spark, base_dir)
    state = f"{base_dir}/state-{number + 1}-{uuid.uuid4().hex[:8]}"

    def known(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{last}/{name}") if last else None

    latest_per_key(delivery, "house_id", order, ["house_id", *VALUES]).write.parquet(
        f"{state}/delivered")
    new = spark.read.parquet(f"{state}/delivered")
    houses, changes = new, new.select(*VALUES, F.lit(1).alias("n"))
    if (old := known("houses")) is not None:
        replaced = old.join(new.select("house_id"), "house_id", "left_semi")
        changes = changes.unionByName(replaced.select(*VALUES, F.lit(-1).alias("n")))
        houses = old.join(new.select("house_id"), "house_id", "left_anti").unionByName(new)
    houses.write.parquet(f"{state}/houses")
    for name, keys in (("stock", STOCK), ("areas", AREAS)):
        _recount(changes, known(name), keys).write.parquet(f"{state}/{name}")

    build_marts_from_counts(spark.read.parquet(f"{state}/stock"),
                            spark.read.parquet(f"{state}/areas"), f"{state}/marts")
    spark.range(1).write.parquet(f"{state}/complete")
    return read_marts_long(spark, f"{state}/marts")
