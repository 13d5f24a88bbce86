"""Top-k reports, dense row numbering and running maxima without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with their rank 1..k as INT.

    Sort and limit stay together so Spark plans a ``TakeOrderedAndProject``:
    each task keeps its own k best rows and only those reach the final merge.
    The rank is numbered over those k rows alone.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def count_not_above(ordered: Column, value: Column) -> Column:
    """How many elements of the sorted array ``ordered`` are at most ``value``, by bisection."""
    steps = F.ceil(F.log2(F.size(ordered) + 1.0)).cast("int")
    halving = F.sequence(steps, F.lit(1), F.lit(-1))

    def narrow(found: Column, step: Column) -> Column:
        further = found + F.pow(F.lit(2.0), step - 1).cast("int")
        fits = (further <= F.size(ordered)) & (F.get(ordered, further - 1) <= value)
        return F.when(fits, further).otherwise(found)

    return F.when(F.size(ordered) == 0, 0).otherwise(F.aggregate(halving, F.lit(0), narrow))


def _ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``order`` and sorted inside each range.

    Without an explicit count adaptive execution may merge adjacent small
    ranges; merged ranges are still disjoint and in order, which is all the
    prefix scans below rely on.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    return ranged.sortWithinPartitions(*order)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n numbering the rows of ``df`` in ``order`` (a BIGINT).

    A window without PARTITION BY would move every row into one task. Instead
    the rows are range-partitioned on the order and sorted inside each range;
    the position is the number of rows in earlier ranges plus the row's index
    inside its own range. Only one count per range goes through a small
    (bounded by the partition count) prefix sum that is broadcast back.
    Rows tied on the whole order get interchangeable consecutive positions.

    The range bounds come from a sample, so two evaluations of the same plan
    may cut the ranges differently. The tagged rows are therefore written once
    with a reliable checkpoint (to the shared checkpoint folder) and both the
    range sizes and the final numbering read that one copy; a lost executor
    re-reads the files instead of re-sampling.
    """
    ranged = _ranges(df, order, partitions)
    tagged = checkpointed(
        ranged.withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright(F.col("_rowid"), 33))
        .withColumn("_local", F.col("_rowid") - F.shiftleft(F.col("_range"), 33))
    )
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long")
    )
    return numbered.drop("_rowid", "_range", "_local", "_offset")


def running_max_before(df: DataFrame, order: Sequence[Column], value: str,
                       name: str = "max_before", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value`` among all rows that come earlier in ``order``.

    A prefix scan without a global window: rows are range-partitioned on the
    order and written once with a reliable checkpoint; each range's maximum is
    combined into a running maximum over the ranges (one row per range,
    broadcast back), and inside a range a window over that range alone adds
    the rows before. The first row gets NULL.
    """
    ranged = _ranges(df, order, partitions)
    tagged = checkpointed(
        ranged.withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright(F.col("_rowid"), 33))
    )
    per_range = tagged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("_range", F.max("_range_max").over(before).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy("_rowid").rowsBetween(
        Window.unboundedPreceding, -1)
    within = tagged.withColumn("_inside", F.max(value).over(inside))
    joined = within.join(F.broadcast(carried), "_range")
    best = F.greatest(F.col("_carried"), F.col("_inside"))
    return joined.withColumn(name, best).drop("_rowid", "_range", "_carried", "_inside")
