"""Stage three: fit every node, forecast, reconcile and export."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.dates import check_horizon
from tiercast.functions.node_ids import is_numbered_path
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.forecast import (
    DEFAULT_HORIZON,
    forecast_ets,
    get_latest_models,
)
from tiercast.operators.hierarchy import filter_level, restore_keys
from tiercast.operators.reconcile.least_squares import nonnegative
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.operators.series import (
    NODE_KEYS,
    Calendar,
    get_distinct_series,
    filter_series,
    pack_series,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.bundle import DEFAULT_LEVEL_TYPES, Bundle, load_bundle
from tiercast.sources.exports import export_path, write_predictions
from tiercast.sources.stored_table import save_table


@dataclass(frozen=True)
class ExportResult:
    """A completed export: its path, its rows, and a report of series with missing forecasts."""

    path: str
    rows: DataFrame
    left_out: DataFrame


def _write_export(
    forecasts: DataFrame,
    excluded: DataFrame,
    output_path: str,
    run_time: dt.datetime | None,
) -> ExportResult:
    run_time = run_time or dt.datetime.now()
    report_path = export_path(output_path, run_time, "left_out")
    forecasts, excluded = run_concurrently(
        forecasts.sparkSession,
        lambda: checkpoint(forecasts),
        lambda: save_table(excluded, report_path),
    )
    return ExportResult(
        write_predictions(forecasts, output_path, run_time), forecasts, excluded
    )


def forecast_bundle(bundle: Bundle, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Return base forecasts ``y_hat`` and non-negative, coherent ``y_rec`` for every node."""
    check_horizon(horizon)
    settings = bundle.settings
    packed = filter_series(
        pack_series(bundle.series),
        get_distinct_series(bundle.summing_matrix, NODE_KEYS),
    )
    base = forecast_ets(fit_auto_ets(packed, settings.season_length), horizon).drop(
        "step"
    )
    tree = build_forecast_tree(flag_leaves_at_depth(base, len(settings.levels)))
    return nonnegative(tree).select("unique_id", "ds", "y_hat", "y_rec")


def batch_forecast(
    spark: SparkSession,
    bundle_path: str,
    output_path: str,
    horizon: int = DEFAULT_HORIZON,
    run_time: dt.datetime | None = None,
    all_levels: bool = False,
) -> ExportResult:
    """Forecast a saved bundle and export the leaves with their keys, or ``all_levels`` by id.

    The export is named after ``run_time``, which defaults to now. Series outside the hierarchy are
    listed in the ``left_out_<run time>`` table under ``output_path``.
    """
    check_horizon(horizon)
    bundle = load_bundle(spark, bundle_path)
    forecasts = forecast_bundle(bundle, horizon)
    if not all_levels:
        leaves = filter_level(forecasts, bundle.level_tags, bundle.settings.levels)
        forecasts = restore_keys(leaves, bundle.level_types)
    series_ids = get_distinct_series(bundle.series, NODE_KEYS)
    excluded = series_ids.join(bundle.level_tags, "unique_id", "left_anti")
    return _write_export(forecasts, excluded, output_path, run_time)


def forecast_saved_models(
    saved_models: DataFrame,
    output_path: str,
    horizon: int = DEFAULT_HORIZON,
    run_time: dt.datetime | None = None,
) -> ExportResult:
    """Export reconciled leaf forecasts from each node's latest saved model, without refitting.

    All models use the latest ``last_ds`` as their forecast origin. The report lists the models
    that produce null forecasts, with the number of days affected.
    """
    check_horizon(horizon)
    origin = Calendar.of(saved_models, "last_ds").last_ds
    base = forecast_ets(get_latest_models(saved_models), horizon, after=origin).drop(
        "step"
    )
    has_forecast = F.col("y_hat").isNotNull()
    valid = base.filter(has_forecast).withColumn(
        "is_leaf", is_numbered_path("unique_id")
    )
    leaves = nonnegative(build_forecast_tree(valid)).filter("is_leaf")
    forecasts = restore_keys(
        leaves.select("unique_id", "ds", "y_hat", "y_rec"),
        StructType.fromDDL(DEFAULT_LEVEL_TYPES),
    )
    failed = (
        base.filter(~has_forecast).groupBy("unique_id").agg(F.count("*").alias("days"))
    )
    return _write_export(forecasts, failed, output_path, run_time)
