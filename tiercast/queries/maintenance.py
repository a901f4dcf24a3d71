"""Queries that load stored tables incrementally and read back the results."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators.ets.fit import STATE_COLUMNS, TYPE_COLUMNS
from tiercast.operators.sales import clean_sales
from tiercast.plans import corrections, model_store, serving
from tiercast.plans.refresh import HierarchyStore
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.tables import read_table, split_by_time


def merge_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily quantities, merge in the corrections and return the non-deleted rows."""
    scratch_dir = new_scratch_path(spark, "quantities")
    path = f"{scratch_dir}/table"
    quarantine_path = f"{scratch_dir}/quarantine"
    corrections.store_quantities(
        clean_sales(read_table(spark, data_dir, "daily_sales")), path
    )
    corrections_df = read_table(spark, data_dir, "sales_corrections")
    corrections.merge_corrections(corrections_df, path, quarantine_path)
    return corrections.read_current_quantities(spark, path)


def patch_node_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the node totals, propagate corrections up the hierarchy and return the affected rows."""
    path = new_scratch_path(spark, "node-totals")
    corrections.store_node_totals(
        clean_sales(read_table(spark, data_dir, "daily_sales")), path
    )
    return corrections.patch_node_totals(
        read_table(spark, data_dir, "sales_corrections"), path
    )


def incremental_hierarchy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales in three batches by arrival time, refreshing the hierarchy of complete pairs."""
    store = HierarchyStore(spark, new_scratch_path(spark, "hierarchy"))
    raw_sales_df = read_table(spark, data_dir, "daily_sales")
    for batch_index, batch_df in enumerate(
        split_by_time(raw_sales_df, "received_at", 3)
    ):
        store.load(f"arrivals-{batch_index}", batch_df)
    return store.read()


def upsert_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archived runs into the serving table in two batches, keeping the latest valid forecasts."""
    path = new_scratch_path(spark, "serving")
    for batch_df in split_by_time(
        read_table(spark, data_dir, "forecast_archive"), "run_at", 2
    ):
        serving.upsert_runs(batch_df, path)
    return serving.read_serving_forecasts(spark, path)


def update_ets_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the stored models forward to the end of the history, and return their new states."""
    scratch_dir = new_scratch_path(spark, "model-store")
    model_store.import_models(
        read_table(spark, data_dir, "ets_states"), f"{scratch_dir}/models"
    )
    history_df = read_table(spark, data_dir, "node_history")
    updated_df = model_store.update_models(
        history_df, f"{scratch_dir}/models", f"{scratch_dir}/omitted"
    )
    return updated_df.select("unique_id", "last_ds", "days", *STATE_COLUMNS)


def refit_stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and store missing, invalid or stale models, and return every node's model."""
    path = new_scratch_path(spark, "model-store")
    model_store.import_models(read_table(spark, data_dir, "ets_states"), path)
    models_df = model_store.refit_stale_models(
        read_table(spark, data_dir, "node_history"), path
    )
    summary_columns = (
        "unique_id",
        "old_model_id",
        "outcome",
        "last_ds",
        *TYPE_COLUMNS,
        "level_state",
    )
    return models_df.select(*summary_columns)
