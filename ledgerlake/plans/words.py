"""Word lists: keep long words and upper-case them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.sources.tables import read_table

WORD_BATCHES_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("words", ArrayType(StringType())),
])


def long_strings_upper(df: DataFrame, col: str = "words", longer_than: int = 3) -> DataFrame:
    """Keep the strings longer than ``longer_than`` characters, then upper-case them.

    On an array column this works per list, keeping order and repeats; NULL
    elements are dropped and a NULL list stays NULL. On a string column it keeps
    the rows with a long enough value. Length counts Unicode characters before
    upper-casing; upper-casing follows full Unicode rules (``ß`` becomes ``SS``).
    """
    if isinstance(df.schema[col].dataType, ArrayType):
        kept = F.filter(F.col(col), lambda w: w.isNotNull() & (F.length(w) > F.lit(longer_than)))
        return df.withColumn(col, F.transform(kept, lambda w: F.upper(w)))
    return df.filter(F.length(col) > F.lit(longer_than)).withColumn(col, F.upper(col))


def run_long_strings_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    batches = read_table(spark, tables_dir, "word_batches", WORD_BATCHES_SCHEMA)
    return long_strings_upper(batches).select("batch_id", "words")
