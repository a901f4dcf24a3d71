"""Model fitting and forecasting queries."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiercast.functions.node_ids import as_segment, is_numbered_path
from tiercast.operators.ets import forecast as ets
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.fixed import fit_holt_winters, tune_damped_trend
from tiercast.operators.hierarchy import restore_keys, with_labels
from tiercast.operators.models.autoregression import fit_autoregression
from tiercast.operators.models.baselines import forecast_baselines
from tiercast.operators.models.sparse_demand import (
    estimate_demand_rates,
    compute_launch_curves,
)
from tiercast.operators.panel import add_total_level, aggregate_daily_with_completeness
from tiercast.operators.reconcile.tree import get_latest_forecasts
from tiercast.operators.sales import get_sales_calendar, clean_sales
from tiercast.operators.series import (
    NODE_KEYS,
    PAIR_KEYS,
    get_distinct_series,
    filter_series,
    pack_series,
)
from tiercast.plans import forecast, model_store, nightly
from tiercast.plans.aggregate import build_hierarchy, bundle_node_series
from tiercast.plans.assortment import forecast_assortment
from tiercast.plans.backtest import backtest_global_model
from tiercast.plans.end_to_end import run_end_to_end
from tiercast.plans.quantiles import (
    simulate_reconciled_paths,
    compute_stock_levels,
    summarise_sample_paths,
)
from tiercast.runtime.workspace import checkpoint, new_scratch_path
from tiercast.sources.bundle import DEFAULT_LEVEL_TYPES, DEFAULT_SEASON_LENGTH
from tiercast.sources.csv_files import read_written_csv
from tiercast.sources.exports import write_predictions
from tiercast.sources.stored_table import save_table
from tiercast.sources.tables import read_table
from tiercast.sources.versions import save_record

REGIONAL_LEVELS = ("total", "region", "shop_id", "item_id")


def _read_node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_series(read_table(spark, data_dir, "node_history"))


def _read_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ets.get_latest_models(read_table(spark, data_dir, "ets_states"))


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw sales to exported, reconciled 30-day shop-item forecasts."""
    scratch_dir = new_scratch_path(spark, "end-to-end")
    raw_sales_df = read_table(spark, data_dir, "daily_sales")
    return run_end_to_end(
        spark, raw_sales_df, f"{scratch_dir}/work", f"{scratch_dir}/exports"
    )


def batch_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle the node history, fit every node and export reconciled 30-day leaf forecasts."""
    scratch_dir = new_scratch_path(spark, "batch-forecast")
    bundle_node_series(
        read_table(spark, data_dir, "node_history"), f"{scratch_dir}/bundle"
    )
    return forecast.batch_forecast(
        spark, f"{scratch_dir}/bundle", f"{scratch_dir}/exports"
    ).rows


def forecast_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eight-week forecasts for every node of a regional hierarchy with weekly seasonality."""
    scratch_dir = new_scratch_path(spark, "all-levels")
    bundle_path = f"{scratch_dir}/bundle"
    output_path = f"{scratch_dir}/exports"
    shops_df = read_table(spark, data_dir, "shop_directory")
    panel_df = add_total_level(read_table(spark, data_dir, "leaf_panel"))
    regional_df = with_labels(
        panel_df, shops_df, "shop_id", ["region"], clean=as_segment
    )
    build_hierarchy(spark, regional_df, bundle_path, REGIONAL_LEVELS, season_length=7)
    return forecast.batch_forecast(
        spark, bundle_path, output_path, 56, all_levels=True
    ).rows


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reconciled 30-day leaf forecasts from the saved models, without refitting."""
    models_df = read_table(spark, data_dir, "ets_states")
    return forecast.forecast_saved_models(
        models_df, new_scratch_path(spark, "exports")
    ).rows


def refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: roll saved models forward, refit unusable ones, reconcile and export."""
    scratch_dir = new_scratch_path(spark, "nightly")
    model_store.import_models(
        read_table(spark, data_dir, "ets_states"), f"{scratch_dir}/models"
    )
    history_df = read_table(spark, data_dir, "node_history")
    return nightly.refresh_forecasts(
        history_df, f"{scratch_dir}/models", f"{scratch_dir}/exports"
    )


def export_leaf_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest base forecasts for leaves with history, and read them back."""
    history_nodes_df = get_distinct_series(
        read_table(spark, data_dir, "node_history"), NODE_KEYS
    )
    latest_df = get_latest_forecasts(
        read_table(spark, data_dir, "base_forecasts")
    ).drop("forecast_id")
    leaves_df = filter_series(
        latest_df.filter(is_numbered_path("unique_id")), history_nodes_df
    )
    export_df = restore_keys(leaves_df, StructType.fromDDL(DEFAULT_LEVEL_TYPES))
    path = write_predictions(export_df, new_scratch_path(spark, "exports"))
    return read_written_csv(spark, path, export_df.schema)


def auto_ets_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, fit and save an ETS model for every node."""
    models_df = fit_auto_ets(_read_node_series(spark, data_dir), DEFAULT_SEASON_LENGTH)
    return save_table(models_df, new_scratch_path(spark, "models")).drop(
        "sigma2", "converged"
    )


def ets_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days from each node's latest saved ETS model."""
    return ets.forecast_ets(_read_latest_models(spark, data_dir))


def ets_forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day standard deviations and interval half-widths for the saved additive models."""
    return ets.compute_prediction_intervals(_read_latest_models(spark, data_dir))


def reconciled_forecast_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's 30-day quantiles from 200 reconciled, non-negative sample paths."""
    return summarise_sample_paths(
        simulate_reconciled_paths(read_table(spark, data_dir, "node_history"))
    )


def order_up_to_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock level per node that covers 14-day demand in 95% of reconciled sample paths."""
    return compute_stock_levels(
        simulate_reconciled_paths(
            read_table(spark, data_dir, "node_history"), horizon=14
        )
    )


def tune_smoothing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each node's damped-trend smoothing parameters by grid search."""
    return tune_damped_trend(_read_node_series(spark, data_dir))


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per node using damped additive Holt-Winters with fixed parameters."""
    return ets.forecast_ets(fit_holt_winters(_read_node_series(spark, data_dir))).drop(
        "step"
    )


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days per node with each of the four baseline methods."""
    return forecast_baselines(_read_node_series(spark, data_dir))


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a daily demand rate for each shop-item pair that fails the completeness check."""
    raw_sales_df = read_table(spark, data_dir, "daily_sales")
    incomplete_df = aggregate_daily_with_completeness(clean_sales(raw_sales_df)).filter(
        "NOT is_complete"
    )
    return estimate_demand_rates(incomplete_df, get_sales_calendar(raw_sales_df))


def next_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast coherent 30-day demand for all shop-item pairs (complete or not), shops and the total."""
    return forecast_assortment(read_table(spark, data_dir, "daily_sales"))


def cold_start_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales of new shop-item pairs on each of their first 30 days, by category."""
    raw_sales_df = read_table(spark, data_dir, "daily_sales")
    catalog_df = read_table(spark, data_dir, "item_catalog")
    return compute_launch_curves(
        clean_sales(raw_sales_df), catalog_df, get_sales_calendar(raw_sales_df)
    )


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear autoregression pooled across all leaves, then forecast 30 days."""
    leaves_df = checkpoint(
        pack_series(read_table(spark, data_dir, "leaf_panel"), PAIR_KEYS)
    )
    model = fit_autoregression(leaves_df)
    save_record(spark, new_scratch_path(spark, "autoregression"), asdict(model))
    return model.forecast(leaves_df)


def global_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a global model across all leaves, and score it on the last 30 days."""
    leaves_df = pack_series(read_table(spark, data_dir, "leaf_panel"), PAIR_KEYS)
    catalog_df = read_table(spark, data_dir, "item_catalog")
    shops_df = read_table(spark, data_dir, "shop_directory")
    leaves_df = with_labels(leaves_df, catalog_df, "item_id", ["category"])
    leaves_df = with_labels(leaves_df, shops_df, "shop_id", ["region"])
    model_path = new_scratch_path(spark, "global-model")
    return backtest_global_model(leaves_df, ["category", "region"], model_path)
