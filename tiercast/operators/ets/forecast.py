"""Closed-form point forecasts and prediction intervals from saved models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import explode_horizon
from tiercast.functions.ets import error_propagation_weight, point_forecast
from tiercast.functions.numbers import is_finite
from tiercast.operators.series import NODE_KEYS

DEFAULT_HORIZON = 30

# Standard normal quantiles for central intervals, by coverage in percent.
INTERVAL_Z_SCORES = {80: 1.281552, 95: 1.959964}


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the model with the highest ``model_id`` for each node, even if it is invalid."""
    value_columns = [name for name in models.columns if name != "unique_id"]
    latest_model = F.max_by(F.struct(*value_columns), "model_id").alias("model")
    return models.groupBy("unique_id").agg(latest_model).select("unique_id", "model.*")


def has_valid_weights() -> Column:
    """Check that a model's trend and season codes are known and the weights they use are finite."""
    trend_type = F.col("trend_type")
    season_type = F.col("season_type")
    has_valid_trend = (trend_type == "N") | (
        is_finite("beta")
        & ((trend_type == "A") | ((trend_type == "Ad") & is_finite("phi")))
    )
    has_valid_season = (season_type == "N") | (
        season_type.isin("A", "M") & is_finite("gamma") & (F.size("season_states") > 0)
    )
    return F.coalesce(
        is_finite("alpha") & has_valid_trend & has_valid_season, F.lit(False)
    )


def forecast_ets(
    models: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    keys: Sequence[str] = NODE_KEYS,
    after: Column | None = None,
) -> DataFrame:
    """Forecast ``y_hat`` for the days after each model's ``last_ds`` or a shared later date ``after``.

    ``step`` is relative to the model's own ``last_ds``. Invalid models produce null forecasts.
    """
    step_offset = F.lit(0) if after is None else F.datediff(after, "last_ds")
    step = F.col("step")
    return (
        models.withColumn("ahead", explode_horizon(horizon))
        .withColumn("step", F.col("ahead") + step_offset)
        .select(
            *keys,
            F.date_add("last_ds", step).alias("ds"),
            step,
            point_forecast(step).alias("y_hat"),
        )
    )


def compute_prediction_intervals(
    models: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Compute each forecast's standard deviation ``sd`` and normal interval half-widths.

    The closed form holds for fully additive models; all others get nulls.
    """
    step = F.col("step")
    is_additive = (F.col("error_type") == "A") & (F.col("season_type") != "M")
    is_supported = (
        is_additive & has_valid_weights() & is_finite("sigma2") & (F.col("sigma2") >= 0)
    )
    error_weight = F.when(step == 1, 1.0).otherwise(error_propagation_weight(step - 1))
    cumulative_window = Window.partitionBy("unique_id").orderBy("step")
    return (
        models.withColumn("step", explode_horizon(horizon))
        .select(
            "unique_id",
            F.date_add("last_ds", step).alias("ds"),
            step,
            F.when(is_supported, F.col("sigma2") * F.pow(error_weight, 2)).alias(
                "added_variance"
            ),
        )
        .withColumn("sd", F.sqrt(F.sum("added_variance").over(cumulative_window)))
        .withColumns(
            {f"half_width_{p}": z * F.col("sd") for p, z in INTERVAL_Z_SCORES.items()}
        )
        .drop("added_variance")
    )
