"""Forecast evaluation queries: backtests, accuracy metrics and prediction intervals."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import evaluation
from tiercast.operators.archive import compute_forecast_revisions
from tiercast.operators.ets.forecast import get_latest_models
from tiercast.operators.ets.update import compute_residual_diagnostics, roll_forward
from tiercast.operators.models.baselines import score_baselines
from tiercast.operators.series import pack_series
from tiercast.plans import backtest
from tiercast.sources.tables import read_table


def _read_archive_and_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive_df = read_table(spark, data_dir, "forecast_archive")
    return archive_df, read_table(spark, data_dir, "daily_sales")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, forecast and reconcile at three past cutoffs, and return forecasts with actuals."""
    return backtest.rolling_backtest(read_table(spark, data_dir, "node_history"))


def compare_reconciliation_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score seven reconciliation methods at each level, holding out the last 30 days."""
    return backtest.compare_reconciliations(read_table(spark, data_dir, "node_history"))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four baseline methods over rolling cutoffs and flag the best for each node."""
    return score_baselines(pack_series(read_table(spark, data_dir, "node_history")))


def ets_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, RMSE and autocorrelation of the saved models' out-of-sample residuals."""
    models_df = get_latest_models(read_table(spark, data_dir, "ets_states"))
    return compute_residual_diagnostics(
        roll_forward(models_df, read_table(spark, data_dir, "node_history"))
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute archived forecast errors by level and horizon, before and after reconciliation."""
    return evaluation.compute_accuracy_by_level(
        *_read_archive_and_sales(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of published forecast errors at each horizon."""
    return evaluation.compute_error_quantiles(*_read_archive_and_sales(spark, data_dir))


def scaled_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scale-independent errors (MASE and RMSSE) per run and shop-item pair."""
    return evaluation.compute_scaled_errors(*_read_archive_and_sales(spark, data_dir))


def most_biased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items with the largest absolute forecast bias in each shop."""
    return evaluation.get_most_biased_items(*_read_archive_and_sales(spark, data_dir))


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% conformal intervals for the latest run from each shop-item pair's past errors."""
    return evaluation.compute_conformal_intervals(
        *_read_archive_and_sales(spark, data_dir)
    )


def month_end_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly units per shop-item pair as month-to-date sales plus current forecasts."""
    return evaluation.compute_monthly_outlook(*_read_archive_and_sales(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's revisions to previously published forecasts, per shop."""
    return compute_forecast_revisions(read_table(spark, data_dir, "forecast_archive"))
