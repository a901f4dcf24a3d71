"""Backtest forecasts from historical cutoffs against actual sales."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_sum
from tiercast.functions.dates import check_horizon
from tiercast.functions.node_ids import depth_of
from tiercast.functions.numbers import root_mean_square
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.forecast import DEFAULT_HORIZON, forecast_ets
from tiercast.operators.models.global_model import (
    LOOKBACK_DAYS,
    predict_global_model,
    train_global_model,
)
from tiercast.operators.reconcile import least_squares, proportional
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.operators.series import (
    disable_broadcast,
    pack_series,
    series_keys,
    stack,
    split_holdout,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.bundle import DEFAULT_SEASON_LENGTH
from tiercast.sources.versions import write_version, require_version


def rolling_backtest(
    history: DataFrame,
    num_cutoffs: int = 3,
    horizon: int = DEFAULT_HORIZON,
    season_length: int = DEFAULT_SEASON_LENGTH,
    leaf_depth: int = 3,
) -> DataFrame:
    """Return base and reconciled forecasts with actuals ``y`` for cutoffs one horizon apart.

    The cutoff is treated as an extra key column, so all folds share one pass over the history.
    """
    check_horizon(horizon)
    packed = checkpoint(
        pack_series(history).filter(depth_of("unique_id") <= leaf_depth)
    )
    cutoff_offset = F.explode(
        F.lit([horizon * (fold + 1) for fold in range(num_cutoffs)])
    )
    train, actuals = split_holdout(packed, cutoff_offset, horizon)
    keys = ["cutoff", "unique_id"]
    date_keys = ["cutoff", "ds"]
    base = forecast_ets(fit_auto_ets(train, season_length), horizon, keys).drop("step")
    tree = build_forecast_tree(flag_leaves_at_depth(base, leaf_depth), date_keys)
    reconciled = least_squares.nonnegative(tree, date_keys)
    with_actuals = reconciled.join(disable_broadcast(actuals), [*keys, "ds"])
    return with_actuals.select(*keys, "ds", "y", "y_hat", "y_rec")


def compare_reconciliations(
    history: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    season_length: int = DEFAULT_SEASON_LENGTH,
    leaf_depth: int = 3,
) -> DataFrame:
    """Compute errors on the last ``horizon`` days per reconciliation ``method`` and ``depth``.

    All methods share the same fitted models. ``rmse_ratio`` is below 1 where a method outperforms
    the base forecasts, and ``negatives`` counts its negative forecasts.
    """
    check_horizon(horizon)
    packed = checkpoint(
        pack_series(history).filter(depth_of("unique_id") <= leaf_depth)
    )
    train, actuals = split_holdout(packed, F.lit(horizon), horizon)
    models = checkpoint(fit_auto_ets(train, season_length))
    base = flag_leaves_at_depth(forecast_ets(models, horizon).drop("step"), leaf_depth)
    tree = checkpoint(build_forecast_tree(base))
    methods = {
        "bottom_up": lambda: proportional.bottom_up(base),
        "top_down": lambda: proportional.top_down(
            base, train.withColumn("y", array_sum("y"))
        ),
        "middle_out": lambda: proportional.middle_out(base, leaf_depth - 1),
        "ols": lambda: least_squares.ordinary(tree),
        "nonnegative": lambda: least_squares.nonnegative(tree),
        "structural_weights": lambda: least_squares.structural_weights(tree),
        "variance_weights": lambda: least_squares.variance_weights(tree, models),
    }
    results = run_concurrently(history.sparkSession, *methods.values())
    columns = ("unique_id", "ds", "y_hat", "y_rec")
    error = F.col("y_rec") - F.col("y")
    base_error = F.col("y_hat") - F.col("y")
    return (
        stack(
            {name: df.select(*columns) for name, df in zip(methods, results)}, "method"
        )
        .filter(F.col("y_rec").isNotNull())
        .join(disable_broadcast(actuals), ["unique_id", "ds"])
        .groupBy("method", depth_of("unique_id").alias("depth"))
        .agg(
            F.count("*").alias("cases"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
            F.try_divide(root_mean_square(error), root_mean_square(base_error)).alias(
                "rmse_ratio"
            ),
            F.count_if(F.col("y_rec") < 0).alias("negatives"),
        )
    )


def backtest_global_model(
    packed: DataFrame,
    labels: Sequence[str],
    model_path: str,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Hold out the last ``horizon`` days, train and save the global model, and forecast the holdout.

    Returns the actual ``y``, the baseline ``y_naive`` and the model's ``y_hat``. Series too short
    for both training and testing are dropped. If none remain, no model is saved.
    """
    check_horizon(horizon)
    packed = checkpoint(packed.filter(F.size("y") >= LOOKBACK_DAYS + 2 * horizon))
    keys = [name for name in series_keys(packed) if name not in labels]
    train, actuals = split_holdout(packed, F.lit(horizon), horizon)
    actuals = actuals.select(*keys, "ds", "y")
    if packed.isEmpty():
        return actuals.withColumns({"y_naive": F.col("y"), "y_hat": F.col("y")})
    model = train_global_model(train, labels, horizon)
    with write_version(packed.sparkSession, model_path) as version:
        model.save(version.folder)
    forecasts = predict_global_model(model, train, horizon).select(
        *keys, "ds", "y_naive", "y_hat"
    )
    return actuals.join(disable_broadcast(forecasts), [*keys, "ds"])


def load_global_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the latest model saved by :func:`backtest_global_model`."""
    return PipelineModel.load(require_version(spark, model_path).folder)
