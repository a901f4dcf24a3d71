"""Baseline forecasts, used as benchmarks and as fallbacks when a model fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_mean, cycle_at, last_values
from tiercast.functions.dates import explode_horizon
from tiercast.operators.series import series_keys

DAYS_PER_WEEK = 7
# In order of preference, which breaks ties.
BASELINE_METHODS = ("naive", "weekly", "seasonal", "mean")
TIE_TOLERANCE = 1e-9


def forecast_baselines(
    packed_series: DataFrame, horizon: int = 30, season_length: int = 30
) -> DataFrame:
    """Compute four baseline forecasts per series and future day.

    ``naive`` repeats the last value, ``seasonal_naive`` repeats the last season (null where history
    is too short), ``window_mean`` is that season's mean, and ``drift`` extrapolates the line from
    the first value to the last.
    """
    step = F.col("step")
    last_value = F.element_at("y", -1)
    slope = F.try_divide(last_value - F.col("y")[0], F.size("y") - 1)
    season_index = F.size("recent") - season_length + (step - 1) % season_length
    summaries = packed_series.select(
        *series_keys(packed_series),
        "last_ds",
        last_value.alias("naive"),
        last_values("y", season_length).alias("recent"),
        array_mean(last_values("y", season_length)).alias("window_mean"),
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
    )
    return summaries.withColumn("step", explode_horizon(horizon)).select(
        *series_keys(packed_series),
        F.date_add("last_ds", step).alias("ds"),
        "naive",
        F.get("recent", season_index).alias("seasonal_naive"),
        "window_mean",
        (F.col("naive") + step * F.col("slope")).alias("drift"),
    )


def explode_origins(stride: int, min_train_size: int) -> Column:
    """Generate training sizes for rolling origins, stepping back from the end by ``stride``."""
    latest_origin = F.size("y") - stride
    origins = F.sequence(latest_origin, F.lit(min_train_size), F.lit(-stride))
    return F.explode(F.when(latest_origin >= min_train_size, origins))


def score_baselines(
    packed_series: DataFrame, horizon: int = 30, season_length: int = 30
) -> DataFrame:
    """Backtest the baselines, returning ``mae`` and an ``is_best`` flag per series and method.

    Cutoffs are one horizon apart and require two seasons of history. The methods repeat the last
    day, the last week, the last season or the last season's mean.
    """
    keys = series_keys(packed_series)
    train_size = F.col("known")
    step_index = F.col("ahead")

    def training_tail(days: int) -> Column:
        return F.slice("y", train_size - days + 1, days)

    folds = packed_series.withColumn(
        "known", explode_origins(horizon, max(2 * season_length, DAYS_PER_WEEK))
    ).select(
        *keys,
        training_tail(1).alias("naive"),
        training_tail(DAYS_PER_WEEK).alias("weekly"),
        training_tail(season_length).alias("seasonal"),
        F.array(array_mean(training_tail(season_length))).alias("mean"),
        F.slice("y", train_size + 1, horizon).alias("actuals"),
    )
    errors = [
        F.avg(F.abs(cycle_at(m, step_index) - F.col("actual"))).alias(m)
        for m in BASELINE_METHODS
    ]
    tie_threshold = F.least(*BASELINE_METHODS) * (1 + TIE_TOLERANCE)
    return (
        folds.select("*", F.posexplode("actuals").alias("ahead", "actual"))
        .groupBy(*keys)
        .agg(F.count_if(step_index == 0).cast("int").alias("folds"), *errors)
        .withColumn(
            "best",
            F.coalesce(
                *[F.when(F.col(m) <= tie_threshold, m) for m in BASELINE_METHODS]
            ),
        )
        .unpivot([*keys, "folds", "best"], list(BASELINE_METHODS), "method", "mae")
        .withColumn("is_best", F.col("method") == F.col("best"))
        .select(*keys, "method", "folds", "mae", "is_best")
    )
