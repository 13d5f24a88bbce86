"""Reading the input tables of a data folder, and writing sorted and merged tables."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.files import list_names, move, path_exists, read_csv_table


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; with ``schema`` no type is inferred.

    Where there is no ``<name>.parquet`` but a ``<name>.csv`` (one file or a folder of
    files with headers), that is read; it needs the schema.
    """
    if schema is not None and not path_exists(spark, table_path(tables_dir, name)):
        csv = os.path.join(tables_dir, f"{name}.csv")
        if path_exists(spark, csv):
            return read_csv_table(spark, csv, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def same_columns(a: StructType, b: StructType) -> bool:
    """Same column names and types in the same order (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def write_sorted_table(df: DataFrame, path: str, sort_col: str,
                       partitions: int | None = None) -> None:
    """Write ``df`` as a Parquet table whose files each hold a sorted range of ``sort_col``.

    The table is created from the frame's schema when absent; an existing table
    must have the same columns and types, and its rows are replaced. Range
    partitioning gives every file a disjoint key range, so readers can skip
    files by their min/max statistics.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.parquet(path).schema
        if not same_columns(existing, df.schema):
            raise ValueError(f"table at {path} has another schema: {existing.simpleString()}")
    # Without an explicit count adaptive execution merges adjacent small ranges,
    # so small tables get few files; merged ranges stay disjoint and ordered.
    ranged = (df.repartitionByRange(partitions, sort_col) if partitions
              else df.repartitionByRange(sort_col))
    ranged.sortWithinPartitions(sort_col).write.mode("overwrite").parquet(path)


def merge_into_table(updates: DataFrame, path: str, key: str) -> None:
    """Upsert ``updates`` (one row per key) into the Parquet table at ``path``.

    Rows of the table whose key appears in ``updates`` are replaced, all others
    are kept, and an absent table is created. Merging the same updates twice
    leaves the same rows.

    The merged table is written beside the old one and takes its place only when
    complete, so a merge that fails leaves the table as it was. The old table is
    kept as ``<path>.replaced-<n>``; remove such copies when no reader needs them.
    If a stop between the two renames leaves only that copy, the next merge fails
    and names it, rather than starting an empty table.
    """
    spark = updates.sparkSession
    path = path.rstrip("/")
    parent, name = os.path.dirname(path) or ".", os.path.basename(path)
    replaced = []
    if path_exists(spark, parent):
        replaced = [int(n.rsplit("-", 1)[1]) for n in list_names(spark, parent)
                    if re.fullmatch(re.escape(name) + r"\.replaced-\d+", n)]
    exists = path_exists(spark, path)
    if replaced and not exists:
        raise RuntimeError(f"{path} is missing but {path}.replaced-{max(replaced)} is there: "
                           "rename it back, or move it away to start a new table")
    merged = updates
    if exists:
        current = spark.read.schema(updates.schema).parquet(path)
        merged = current.join(updates.select(key), key, "left_anti").unionByName(updates)
    complete = f"{path}.merged-{uuid.uuid4().hex}"
    merged.write.parquet(complete)
    if exists:
        move(spark, path, f"{path}.replaced-{max(replaced, default=0) + 1}")
    move(spark, complete, path)
