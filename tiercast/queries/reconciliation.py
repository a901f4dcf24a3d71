"""Queries that apply each reconciliation method to the planning system's forecasts."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators.archive import deduplicate_forecasts, is_latest_run
from tiercast.operators.ets.forecast import get_latest_models
from tiercast.operators.panel import add_total_level
from tiercast.operators.reconcile import least_squares, proportional
from tiercast.operators.reconcile.covariance import shrunk_covariance
from tiercast.operators.reconcile.crossed import crossed_groups
from tiercast.operators.reconcile.rounding import round_coherently
from tiercast.operators.reconcile.tree import (
    build_forecast_tree,
    get_latest_forecasts,
    flag_leaves_at_depth,
    flag_childless_leaves,
)
from tiercast.sources.bundle import DEFAULT_LEVELS
from tiercast.sources.tables import read_table

_OUTPUT_COLUMNS = ("unique_id", "ds", "y_hat", "y_rec")


def _read_base_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_forecasts = get_latest_forecasts(
        read_table(spark, data_dir, "base_forecasts")
    )
    return flag_leaves_at_depth(latest_forecasts.drop("forecast_id"))


def _read_forecast_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_forecast_tree(_read_base_forecasts(spark, data_dir))


def reconcile_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with ordinary least squares; results may be negative."""
    return least_squares.ordinary(_read_forecast_tree(spark, data_dir)).select(
        *_OUTPUT_COLUMNS
    )


def reconcile_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with non-negative least squares."""
    return least_squares.nonnegative(_read_forecast_tree(spark, data_dir)).select(
        *_OUTPUT_COLUMNS
    )


def reconcile_structural_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with non-negative least squares, using weights based on each node's leaf count."""
    return least_squares.structural_weights(
        _read_forecast_tree(spark, data_dir)
    ).select(*_OUTPUT_COLUMNS, "leaves")


def reconcile_fixed_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with non-negative least squares, fixing the total at its planned value."""
    return least_squares.fixed_total(_read_forecast_tree(spark, data_dir)).select(
        *_OUTPUT_COLUMNS
    )


def reconcile_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with weighted least squares, using the saved models' error variances."""
    models = get_latest_models(read_table(spark, data_dir, "ets_states"))
    reconciled = least_squares.variance_weights(
        _read_forecast_tree(spark, data_dir), models
    )
    return reconciled.select(*_OUTPUT_COLUMNS, "error_variance")


def reconcile_shrunk_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile with MinT, using a shrunk covariance of the node history's first differences."""
    return shrunk_covariance(
        _read_forecast_tree(spark, data_dir),
        read_table(spark, data_dir, "node_history"),
    )


def reconcile_deep_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the deep, unbalanced regional hierarchy with non-negative least squares."""
    regional_forecasts = read_table(spark, data_dir, "regional_forecasts")
    base_forecasts = flag_childless_leaves(
        get_latest_forecasts(regional_forecasts).drop("forecast_id"), regional_forecasts
    )
    return least_squares.nonnegative(build_forecast_tree(base_forecasts)).select(
        *_OUTPUT_COLUMNS
    )


def reconcile_crossed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile against both shop and chain-wide item totals with non-negative least squares."""
    return crossed_groups(_read_base_forecasts(spark, data_dir))


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll leaf forecasts up to shops and the total, and report the gap to each base forecast."""
    return proportional.bottom_up(_read_base_forecasts(spark, data_dir)).select(
        *_OUTPUT_COLUMNS, "gap"
    )


def reconcile_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate the total forecast to the leaves in proportion to their historical sales."""
    history = read_table(spark, data_dir, "node_history")
    return proportional.top_down(_read_base_forecasts(spark, data_dir), history).select(
        *_OUTPUT_COLUMNS
    )


def reconcile_middle_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate shop forecasts to their items and roll them up to the total."""
    return proportional.middle_out(_read_base_forecasts(spark, data_dir))


def round_forecasts_coherently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the latest run's item, shop and total demand to whole units, preserving coherence."""
    archive = read_table(spark, data_dir, "forecast_archive")
    latest_forecasts = deduplicate_forecasts(archive.filter(is_latest_run(archive)))
    return round_coherently(add_total_level(latest_forecasts), DEFAULT_LEVELS)
