"""Streaming job for sales corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.operators.corrections import (
    get_invalid_corrections,
    get_valid_corrections,
    keep_latest_corrections,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.sources.stored_table import BatchId, VersionedTable
from tiercast.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)


def _merge_corrections(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return keep_latest_corrections(
        stored.unionByName(arrived), F.sum("changes").alias("changes")
    )


def start_overrides(
    corrections: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Maintain the ``overrides`` table: the latest correction and change count per pair and day.

    Deletes are kept as tombstones, so a late-arriving lower ``correction_id`` can't undo them.
    Invalid corrections are written to ``quarantine`` with a rejection reason.
    """
    spark = corrections.sparkSession
    overrides = VersionedTable(spark, f"{path}/overrides", "ds")
    quarantine = VersionedTable(spark, f"{path}/quarantine")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        valid_df = get_valid_corrections(batch).withColumn(
            "changes", F.lit(1).cast("bigint")
        )
        run_concurrently(
            spark,
            lambda: overrides.merge(valid_df, _merge_corrections, batch_id),
            lambda: quarantine.append(get_invalid_corrections(batch), batch_id),
        )

    return start_foreach_batch(corrections, path, process_batch, trigger)
