"""File stream sources and ``foreachBatch`` helpers for exactly-once processing."""

import math
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.stored_table import BatchId

Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# A batch with multiple files is read by multiple tasks, even if the files are small.
_FILES_PER_BATCH = 4
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: str, batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of roughly ``batches`` micro-batches to backfill a job.

    A table with enough files is streamed in place. Otherwise it is first rewritten into more files
    in the shared scratch folder, since a file is never split across batches.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    min_files = batches * _FILES_PER_BATCH
    if num_files < min_files:
        path = new_scratch_path(spark, "arrivals")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files)).parquet(
            path
        )
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, schema, max(1, math.ceil(num_files / batches))
    )


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, BatchId], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on every micro-batch, checkpointing the stream under ``path``.

    After a restart Spark replays the unfinished batch with the same ID, so ``process_batch`` must
    either pass the batch ID to the tables it writes to or be idempotent itself.
    """
    return (
        stream.writeStream.foreachBatch(
            lambda df, epoch_id: process_batch(df, BatchId("stream", epoch_id))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{path}/progress")
        .trigger(**trigger)
        .start()
    )


def start_small_aggregation(
    aggregated_df: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame], None],
    trigger: Trigger,
    output_mode: str,
) -> StreamingQuery:
    """Start a streaming aggregation with small state. ``write_batch`` must be idempotent.

    Spark creates one state store per shuffle partition configured at query start, and each store
    writes a file per batch. To limit the file count, the query runs in a separate session with the
    caller's configuration but at most one shuffle partition per core.
    """
    spark = aggregated_df.sparkSession
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    session.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        min(num_partitions, spark.sparkContext.defaultParallelism),
    )
    # Use a global temp view to share the query plan between sessions.
    view_name = f"stream_{uuid.uuid4().hex}"
    aggregated_df.createGlobalTempView(view_name)
    try:
        stream = session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        return start_foreach_batch(
            stream, path, lambda df, batch_id: write_batch(df), trigger, output_mode
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
