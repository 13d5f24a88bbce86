"""File sinks and sources: single-file CSV exports, UTF-16 register CSVs, text reports.

File moves go through the Hadoop file-system API of the session, so they work
on any file system the cluster can write to (HDFS, object stores, local).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# CSV dialect of every file written or read here: quotes doubled inside quoted
# fields, and blanks around values kept exactly as they are.
CSV_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, p: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(p)


def _fs(spark: SparkSession, p: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, p).getFileSystem(conf)


def path_exists(spark: SparkSession, p: str) -> bool:
    return bool(_fs(spark, p).exists(_path(spark, p)))


def is_file(spark: SparkSession, p: str) -> bool:
    fs = _fs(spark, p)
    path = _path(spark, p)
    return bool(fs.exists(path) and fs.getFileStatus(path).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(_path(spark, folder)))


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename, replacing an older file ``dst``."""
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_p, dst_p = _path(spark, src), _path(spark, dst)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_p.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    opts = spark.sparkContext._gateway.new_array(rename, 1)
    opts[0] = rename.OVERWRITE
    fc.rename(src_p, dst_p, opts)


def _remove_own(spark: SparkSession, p: str) -> None:
    """Remove a file or folder that this run created itself."""
    fs = _fs(spark, p)
    path = _path(spark, p)
    if fs.exists(path):
        fs.delete(path, True)


def write_single_csv(df: DataFrame, target: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as exactly one CSV file at ``target`` (header included), replacing it.

    Rows are computed in parallel and only the final write runs as one task
    (``repartition(1)``, not ``coalesce(1)``, so upstream work stays spread).
    The part file is renamed onto the target; the scratch folder, its success
    marker and checksum side files are removed, as this run made them.
    """
    spark = df.sparkSession
    parent = target.rsplit("/", 1)[0]
    scratch = f"{parent}/.export-{uuid.uuid4().hex}"
    writer = df.repartition(1).write.mode("overwrite").option("header", "true")
    for k, v in {**CSV_TEXT_OPTIONS, **(options or {})}.items():
        writer = writer.option(k, v)
    writer.csv(scratch)
    parts = [n for n in list_names(spark, scratch) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {parts}")
    if path_exists(spark, target) and not is_file(spark, target):
        # An earlier export of several parts: moved aside in one step and kept, because
        # another run made it.
        move(spark, target, f"{parent}/.replaced-{uuid.uuid4().hex}")
    move(spark, f"{scratch}/{parts[0]}", target)
    name = target.rsplit("/", 1)[1]
    checksum = f"{parent}/.{name}.crc"
    if path_exists(spark, checksum):
        _remove_own(spark, checksum)
    _remove_own(spark, scratch)


def dated_csv_export(df: DataFrame, out_dir: str, run_date: str,
                     single_file: bool = False) -> str:
    """Export ``df`` as ``<out_dir>/<run_date>-dev.csv`` with a header, replacing an older export.

    By default the export is a folder of CSV parts written in parallel; with
    ``single_file`` it is exactly one file with no marker or checksum files.
    NULL is written as an empty field.
    """
    target = f"{out_dir.rstrip('/')}/{run_date}-dev.csv"
    if single_file:
        write_single_csv(df, target)
    else:
        df.write.mode("overwrite").option("header", "true").options(**CSV_TEXT_OPTIONS).csv(target)
    return target


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header; without ``schema`` the types are inferred.

    Inference costs an extra pass over the files, so production loads should
    declare the schema.
    """
    reader = spark.read.option("header", "true").options(**CSV_TEXT_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def text_report_sink(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Append ``df`` as text lines (fields joined by ``sep``, NULL written as empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("append").text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType,
             options: dict[str, str] | None = None) -> DataFrame:
    """Read CSV with a header and a declared schema (no inference pass)."""
    reader = spark.read.schema(schema).option("header", "true")
    for k, v in {**CSV_TEXT_OPTIONS, **(options or {})}.items():
        reader = reader.option(k, v)
    return reader.csv(path)


# CSV tables that read back exactly: text may hold line breaks, an empty field is NULL and
# a quoted empty one is empty text. The reader needs a mark for NULL that no text equals.
CSV_TABLE_OPTIONS = {
    **CSV_TEXT_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
NULL_MARK = "\u0001NULL\u0001"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of UTF-8 CSV files with headers, in parallel."""
    df.write.option("header", "true").options(**CSV_TABLE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header and a declared schema, line breaks in text included.

    Such a file is read by one task; the number of files gives the parallelism.
    """
    return read_csv(spark, path, schema,
                    {**CSV_TABLE_OPTIONS, "multiLine": "true", "nullValue": NULL_MARK})


# Options of the register's source format: UTF-16LE text whose quoted fields
# may contain separators, line breaks and doubled quotes.
UTF16_CSV_OPTIONS = {
    "encoding": "UTF-16LE",
    "multiLine": "true",
    **CSV_TEXT_OPTIONS,
}


def write_utf16_csv(df: DataFrame, path: str, byte_order_mark: bool = False,
                    single_file: bool = True) -> None:
    """Write ``df`` in the register's source format, optionally starting with a byte-order mark.

    The mark is the character U+FEFF in front of the first header name; the
    UTF-16LE encoder turns it into the bytes FF FE at the start of the file.
    """
    if byte_order_mark:
        first = df.columns[0]
        df = df.withColumnRenamed(first, "\ufeff" + first)
    opts = dict(UTF16_CSV_OPTIONS)
    opts.pop("multiLine")
    if single_file:
        write_single_csv(df, path, opts)
    else:
        writer = df.write.mode("overwrite").option("header", "true")
        for k, v in opts.items():
            writer = writer.option(k, v)
        writer.csv(path)


def read_utf16_csv(spark: SparkSession, path: str, schema: StructType,
                   encoding: str = "UTF-16LE") -> DataFrame:
    """Read multi-line CSV in ``encoding`` with a declared schema, with or without a mark.

    A multi-line CSV file cannot be split, so each file is read by one task;
    parallelism comes from the number of files. Convert such sources to Parquet
    once and run the jobs on the Parquet copy.
    """
    return read_csv(spark, path, schema, {**UTF16_CSV_OPTIONS, "encoding": encoding})
