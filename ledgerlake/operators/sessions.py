"""Gap-based sessions per key that stay parallel even when one key is very hot.

Two rows of a key in the same time slot, as wide as the gap, always belong to one
session. So the rows are first added up per (key, slot, value), with partial sums in
each task, and stored. Sessions are then found over the slots of a key, whose number
is bounded by time and not by the number of rows. A session inside one slot is complete
with the sums of that slot; only longer ones go back to their values, to count each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.times import micros_since_1970
from ledgerlake.operators.joins import join_summary
from ledgerlake.session import stored


def sessionize(df: DataFrame, key: str, ts: str, gap_minutes: int = 30,
               size_col: str | None = None, distinct_col: str | None = None) -> DataFrame:
    """One row per session: key, session_start, session_end, n_rows, [total_size], [n_distinct].

    A session starts at a key's first row and at every row more than the gap
    after the key's previous row; rows exactly one gap apart stay together.
    Rows without a key or a time belong to no session.
    """
    micros = micros_since_1970(ts, df.schema[ts].dataType.simpleString())
    slot = micros - F.pmod(micros, F.lit(gap_minutes * 60_000_000))
    value = F.col(distinct_col) if distinct_col else F.lit(None).cast("string")
    size = F.col(size_col) if size_col else F.lit(None).cast("long")
    parts = stored(
        df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, slot.alias("_slot"), value.alias("_value"))
        .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"),
             F.count(F.lit(1)).alias("_rows"), F.sum(size).cast("long").alias("_size")),
        "session_parts")

    slots = parts.groupBy(key, "_slot").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_rows").alias("n_rows"), F.sum("_size").alias("total_size"),
        F.count("_value").alias("n_distinct"))
    in_time = Window.partitionBy(key).orderBy("_slot")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    goes_on = F.col("session_start") <= F.lag("session_end").over(in_time) + gap
    slots = stored(
        slots.withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_session", F.sum("_new").over(in_time))
        .withColumn("_whole", (F.col("_new") == 1) & (F.lead("_new", 1, 1).over(in_time) == 1)),
        "session_slots")

    of_longer = slots.filter("NOT _whole")
    values = join_summary(parts.select(key, "_slot", "_value"),
                          of_longer.select(key, "_slot", "_session"), [key, "_slot"], "inner")
    longer = of_longer.unionByName(values, allowMissingColumns=True).groupBy(key, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"), F.sum("total_size").alias("total_size"),
        F.count_distinct("_value").alias("n_distinct"))
    columns = [key, "session_start", "session_end", "n_rows",
               *(["total_size"] if size_col else []), *(["n_distinct"] if distinct_col else [])]
    return slots.filter("_whole").select(columns).unionByName(longer.select(columns))
