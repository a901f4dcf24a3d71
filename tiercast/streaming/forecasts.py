"""Streaming jobs that reconcile published forecasts and monitor their accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiercast.operators.archive import get_current_forecasts
from tiercast.operators.evaluation import compute_shop_day_errors
from tiercast.operators.reconcile.least_squares import nonnegative
from tiercast.operators.reconcile.tree import (
    DAY_KEYS,
    build_forecast_tree,
    get_latest_forecasts,
    flag_leaves_at_depth,
)
from tiercast.operators.sales import clean_sales
from tiercast.operators.series import (
    Calendar,
    aggregate_daily,
    get_distinct_series,
    filter_series,
)
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.stored_table import BatchId, VersionedTable, save_table
from tiercast.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

SHOP_DAY_KEYS = ("shop_id", "ds")


def start_reconciliation(
    issued: DataFrame,
    path: str,
    leaf_depth: int = 3,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``reconciled`` table: non-negative leaf forecasts reconciled across all levels.

    The ``base`` table holds the latest forecast for each node. A single updated forecast can change
    every leaf for that day, so each day in a batch is reconciled again and fully replaced.
    """
    base = VersionedTable(issued.sparkSession, f"{path}/base", "ds")
    reconciled = VersionedTable(issued.sparkSession, f"{path}/reconciled", "ds")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        updates = get_latest_forecasts(batch)
        base.merge(
            updates,
            lambda old, new: get_latest_forecasts(old.unionByName(new)),
            batch_id,
        )
        affected = filter_series(
            base.read(around=batch), get_distinct_series(batch, DAY_KEYS)
        )
        leaves = nonnegative(
            build_forecast_tree(flag_leaves_at_depth(affected, leaf_depth))
        ).filter("is_leaf")
        reconciled.upsert(leaves.select(*updates.columns, "y_rec"), DAY_KEYS, batch_id)

    return start_foreach_batch(issued, path, process_batch, trigger)


def start_forecast_errors(
    raw: DataFrame,
    archive: DataFrame,
    path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``errors`` table: forecast errors for each shop and day with reported sales.

    The current forecasts are snapshotted from ``archive`` when the job starts. Absolute errors
    can't be updated incrementally, so each batch's daily totals are appended to the ``actuals``
    table, and errors for the affected shop-days are recomputed from it.
    """
    spark = raw.sparkSession
    forecasts = save_table(get_current_forecasts(archive), f"{path}/forecasts")
    forecast_days = Calendar.of(forecasts)
    actuals = VersionedTable(spark, f"{path}/actuals", "ds")
    errors = VersionedTable(spark, f"{path}/errors", "ds")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        sales = clean_sales(batch)
        batch_totals = checkpoint(
            aggregate_daily(sales.filter(sales["ds"] >= forecast_days.first_ds))
        )
        actuals.append(batch_totals, batch_id)
        affected_keys = get_distinct_series(batch_totals, SHOP_DAY_KEYS)
        totals = aggregate_daily(
            filter_series(actuals.read(around=batch_totals), affected_keys)
        )
        errors.upsert(
            compute_shop_day_errors(filter_series(forecasts, affected_keys), totals),
            SHOP_DAY_KEYS,
            batch_id,
        )

    return start_foreach_batch(raw, path, process_batch, trigger)
