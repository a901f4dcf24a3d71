"""Queries that run the streaming jobs to completion over a replayed input table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.stored_table import load_table
from tiercast.sources.tables import SCHEMAS, read_table, table_path
from tiercast.streaming import corrections, forecasts, sales
from tiercast.streaming.runner import replay_table

StreamingJob = Callable[[DataFrame, str], StreamingQuery]


def _catch_up(
    spark: SparkSession, data_dir: str, source_table: str, start_job: StreamingJob
) -> str:
    """Replay all of ``source_table`` through a streaming job and return the job's output path."""
    path = new_scratch_path(spark, "stream")
    stream = replay_table(
        spark, table_path(data_dir, source_table), SCHEMAS[source_table]
    )
    start_job(stream, path).awaitTermination()
    return path


def _backfill(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    start_job: StreamingJob,
    output_table: str,
) -> DataFrame:
    """Run a streaming job to completion and load its ``output_table``."""
    return load_table(
        spark, f"{_catch_up(spark, data_dir, source_table, start_job)}/{output_table}"
    )


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated sales; invalid rows are quarantined."""
    return _backfill(spark, data_dir, "daily_sales", sales.start_ingest, "sales")


def stream_node_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shop and overall totals with late-arrival metrics."""
    return _backfill(spark, data_dir, "daily_sales", sales.start_node_totals, "totals")


def stream_series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-item pairs with enough months to forecast, and when each qualified."""
    path = _catch_up(spark, data_dir, "daily_sales", sales.start_completeness)
    return sales.read_qualified_pairs(spark, path)


def stream_smoothed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed next-day forecasts for shop-item pairs, shops and the total."""
    path = _catch_up(spark, data_dir, "daily_sales", sales.start_smoothed_levels)
    return sales.read_smoothed_levels(spark, path)


def stream_shop_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a shop reported no sales."""
    return _backfill(
        spark, data_dir, "daily_sales", sales.start_shop_sales_gaps, "silences"
    )


def stream_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest override for each corrected (shop, item, date) key, including deletes."""
    return _backfill(
        spark, data_dir, "sales_corrections", corrections.start_overrides, "overrides"
    )


def stream_reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally reconcile leaf forecasts as base forecasts arrive or are reissued."""
    start_job = forecasts.start_reconciliation
    return _backfill(spark, data_dir, "base_forecasts", start_job, "reconciled")


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published forecasts' errors against incoming sales, per shop and day."""
    archive = read_table(spark, data_dir, "forecast_archive")

    def start_job(raw_sales: DataFrame, path: str) -> StreamingQuery:
        return forecasts.start_forecast_errors(raw_sales, archive, path)

    return _backfill(spark, data_dir, "daily_sales", start_job, "errors")
