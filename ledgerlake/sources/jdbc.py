"""Database tables over JDBC: parallel partitioned reads and batched parallel writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table; with a numeric ``partition_column`` and bounds, in parallel.

    Without partitioning options the JDBC source reads through one connection
    in one task, so large tables should always name a column and its range.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict[str, str],
              mode: str = "append", batch_size: int = 10_000, num_partitions: int | None = None,
              create_table_options: str | None = None) -> None:
    """Write ``df`` to a database table, creating it from the frame's schema if absent.

    Rows are inserted in batches by every task in parallel (``num_partitions``
    caps the number of concurrent connections). Errors propagate and fail the
    job. ``create_table_options`` is appended to the generated CREATE TABLE,
    for example an engine and sort key.
    """
    writer = df.write.mode(mode).option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=properties)
