"""A global regression across all series, as a challenger to per-series exponential smoothing.

The model predicts a future day's deviation from the trailing 30-day mean. Its features are each
series' recent levels, its weekly and 30-day seasonality weighted by seasonal strength, the weekday,
and categorical columns such as category and region. Series are normalized to a common scale first,
so low-volume series also inform the forecasts of high-volume ones.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import (
    array_mean,
    lagged_product_sum,
    last_values,
    mean_at_offsets,
    sum_of_squares,
)
from tiercast.functions.columns import evaluate_once
from tiercast.functions.dates import explode_horizon
from tiercast.functions.numbers import finite_or_null, floor_at_zero, null_to_zero
from tiercast.operators.models.baselines import DAYS_PER_WEEK, explode_origins
from tiercast.operators.series import series_keys

CYCLE_DAYS = 30
LOOKBACK_DAYS = 4 * CYCLE_DAYS
# Feature hashing keeps the model size independent of cardinality and handles unseen categories.
LABEL_HASH_BUCKETS = 256
REGULARISATION = 0.01

_NUMERIC_FEATURES = (
    "week_gap",
    "week_gap_fading",
    "long_gap",
    "long_gap_growing",
    "long_gap_persistent",
    "weekday_effect",
    "weekday_effect_proven",
    "cycle_effect",
    "cycle_effect_proven",
)


def _build_features(
    packed_series: DataFrame, train_size: Column, horizon: int
) -> DataFrame:
    """Build features per series, origin and step from only the ``LOOKBACK_DAYS`` up to the origin.

    ``y`` is the target value, or null if it has not been observed.
    """
    keys = series_keys(packed_series)
    long_mean = F.col("long_mean")
    y_naive = F.col("y_naive")
    scale = F.col("scale")

    def autocorrelation(lag: int) -> Column:
        return null_to_zero(F.try_divide(lagged_product_sum("centred", lag), "squares"))

    origins = (
        packed_series.withColumn("known", train_size)
        .select(
            *keys,
            F.date_add("first_ds", F.col("known") - 1).alias("origin"),
            F.slice("y", F.col("known") - LOOKBACK_DAYS + 1, LOOKBACK_DAYS).alias(
                "past"
            ),
            F.slice("y", F.col("known") + 1, horizon).alias("future"),
        )
        .withColumn("long_mean", evaluate_once(array_mean("past")))
        .withColumn("centred", F.transform("past", lambda value: value - long_mean))
        .withColumn("squares", sum_of_squares("centred"))
        .select(
            *keys,
            "origin",
            "future",
            "centred",
            long_mean,
            array_mean(last_values("past", CYCLE_DAYS)).alias("y_naive"),
            array_mean(last_values("past", DAYS_PER_WEEK)).alias("week_mean"),
            F.sqrt(1 + F.col("squares") / LOOKBACK_DAYS).alias("scale"),
            autocorrelation(1).alias("persistence"),
            (
                autocorrelation(DAYS_PER_WEEK) - autocorrelation(DAYS_PER_WEEK // 2)
            ).alias("weekly_strength"),
            (autocorrelation(CYCLE_DAYS) - autocorrelation(CYCLE_DAYS // 2)).alias(
                "cycle_strength"
            ),
        )
    )
    step = F.col("step")
    week_gap = F.col("week_mean") - y_naive
    long_gap = long_mean - y_naive
    weekday_effect = mean_at_offsets(
        "centred",
        "weekday_at",
        range(LOOKBACK_DAYS % DAYS_PER_WEEK, LOOKBACK_DAYS, DAYS_PER_WEEK),
    )
    cycle_effect = mean_at_offsets(
        "centred", "cycle_at", range(0, LOOKBACK_DAYS, CYCLE_DAYS)
    )
    features = (
        week_gap,
        week_gap / step,
        long_gap,
        long_gap * step / horizon,
        long_gap * F.col("persistence"),
        weekday_effect,
        weekday_effect * floor_at_zero("weekly_strength"),
        cycle_effect,
        cycle_effect * floor_at_zero("cycle_strength"),
    )
    ds = F.date_add("origin", step)
    return (
        origins.withColumn("step", explode_horizon(horizon))
        .withColumns(
            {
                "weekday_at": (step - 1) % DAYS_PER_WEEK,
                "cycle_at": (step - 1) % CYCLE_DAYS,
            }
        )
        .select(
            *keys,
            ds.alias("ds"),
            F.dayname(ds).alias("weekday"),
            F.get("future", step - 1).alias("y"),
            y_naive,
            scale,
            *[
                (value / scale).alias(name)
                for name, value in zip(_NUMERIC_FEATURES, features, strict=True)
            ],
        )
    )


def train_global_model(
    packed_series: DataFrame, categorical_columns: Sequence[str], horizon: int = 30
) -> PipelineModel:
    """Train on the days after the first ``LOOKBACK_DAYS``, with rolling origins one horizon apart.

    ``categorical_columns`` are string columns of ``packed_series``. Each series needs
    ``LOOKBACK_DAYS + horizon`` days. The normal equations are accumulated in a single pass, with
    no iteration or sampling.
    """
    training_data = _build_features(
        packed_series, explode_origins(horizon, LOOKBACK_DAYS), horizon
    ).withColumn("label", (F.col("y") - F.col("y_naive")) / F.col("scale"))
    stages = [
        FeatureHasher(
            inputCols=["weekday", *categorical_columns],
            outputCol="hashed",
            numFeatures=LABEL_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "hashed"], outputCol="features"),
        LinearRegression(weightCol="scale", solver="normal", regParam=REGULARISATION),
    ]
    return Pipeline(stages=stages).fit(training_data)


def predict_global_model(
    model: PipelineModel, packed_series: DataFrame, horizon: int = 30
) -> DataFrame:
    """Return the 30-day mean ``y_naive`` and a non-negative ``y_hat`` per series and future day."""
    y_hat = F.col("y_naive") + null_to_zero(
        finite_or_null(F.col("prediction") * F.col("scale"))
    )
    return model.transform(_build_features(packed_series, F.size("y"), horizon)).select(
        *series_keys(packed_series),
        "ds",
        "y_naive",
        floor_at_zero(y_hat).alias("y_hat"),
    )
