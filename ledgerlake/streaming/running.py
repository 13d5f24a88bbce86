"""Running aggregates over file streams, with state and progress checkpointed.

Rows arrive as files in a folder (any number per micro-batch). Aggregation
state and source progress live in the checkpoint folder, so a stopped query
restarts where it left off without counting any file twice. No watermark is
set for the running totals: a late row still adds to its group, however late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.sources.files import is_file


def _stream_session(spark: SparkSession, n_state_partitions: int) -> SparkSession:
    """A session with the settings of ``spark``, but its own number of shuffle partitions."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.shuffle.partitions", str(n_state_partitions))
    return own


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None,
                n_state_partitions: int | None = None) -> DataFrame:
    """Parquet files under ``path`` (a folder, a glob or one file) as a stream.

    The schema is declared, so no file is read to infer it. Aggregates of the stream
    keep their state in ``n_state_partitions`` (default: the cluster's parallelism),
    fixed when the checkpoint is created. The stream has a session of its own, so
    other queries keep their shuffle setting.
    """
    own = _stream_session(spark, n_state_partitions or spark.sparkContext.defaultParallelism)
    reader = own.readStream.schema(schema)
    if is_file(spark, path):
        # A single file is named by a glob matching exactly it; the file source
        # treats a plain path as the folder to watch.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _replace_result(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every group; replacing the table makes a
        # replayed batch (same id after a restart) write the same rows again.
        batch.write.mode("overwrite").parquet(result_path)
    return write


def running_totals(stream: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column],
                   result_path: str, checkpoint_path: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start a query keeping ``aggs`` per ``keys`` up to date in the table at ``result_path``.

    The result table is rewritten after every micro-batch with all groups.
    With ``available_now`` the query processes what is there and stops.
    """
    totals = stream.groupBy(*keys).agg(*aggs)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_replace_result(result_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
