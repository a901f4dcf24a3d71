"""Closed-form exponential smoothing (ETS) expressions over the columns of a model table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.arrays import cycle_at
from tiercast.functions.numbers import finite_or_null


def damped_steps(phi: Column, steps: Column) -> Column:
    """Compute ``phi + phi^2 + ... + phi^steps``; numerically stable for ``phi`` close to 1."""
    power_minus_one = F.when(phi > 0, F.expm1(steps * F.log(phi))).otherwise(
        F.pow(phi, steps) - 1
    )
    return F.when(phi == 1, steps.cast("double")).otherwise(
        phi * power_minus_one / (phi - 1)
    )


def cumulative_trend(steps: Column, slope: Column) -> Column:
    """Accumulate ``slope`` over ``steps`` days by ``trend_type``; null for an unknown type."""
    trend_type = F.col("trend_type")
    return (
        F.when(trend_type == "N", 0.0)
        .when(trend_type == "A", steps * slope)
        .when(trend_type == "Ad", damped_steps(F.col("phi"), steps) * slope)
    )


def point_forecast(step: Column) -> Column:
    """Forecast ``step`` days past the model's last observation; null if the model is invalid."""
    base = F.col("level_state") + cumulative_trend(step, F.col("trend_state"))
    season = cycle_at("season_states", step - 1)
    season_type = F.col("season_type")
    return finite_or_null(
        F.when(season_type == "N", base)
        .when(season_type == "A", base + season)
        .when(season_type == "M", base * season)
    )


def error_propagation_weight(lag: Column) -> Column:
    """Return the weight of a one-step error in an additive model's forecast ``lag`` days later."""
    is_seasonal_lag = (F.col("season_type") == "A") & (
        F.try_mod(lag, F.size("season_states")) == 0
    )
    seasonal_weight = F.when(is_seasonal_lag, F.col("gamma")).otherwise(0.0)
    return F.col("alpha") + cumulative_trend(lag, F.col("beta")) + seasonal_weight
