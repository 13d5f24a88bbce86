import pytest


def test_shortest_decimal_text(spark):
    from pyspark.sql import functions as F
    from ledgerlake.functions.text import shortest_decimal_text
    vals = [48620914.0, 23.5, 0.0001, 0.1 + 0.2, 1234567.0, 12345678.9, -5e7, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(shortest_decimal_text(F.col("x"))).collect()]
    assert got == ["48620914.0", "23.5", "0.0001", "0.30000000000000004", "1234567.0",
                   "12345678.9", "-50000000.0", "0.0"]
