"""Forecast quantiles and stock levels from reconciled sample paths (Panagiotelis et al., 2023)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_mean, sorted_quantile
from tiercast.functions.node_ids import depth_of
from tiercast.functions.numbers import floor_at_zero, null_to_zero
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.forecast import DEFAULT_HORIZON
from tiercast.operators.ets.simulate import simulate_sample_paths
from tiercast.operators.reconcile.least_squares import reconcile_nonnegative_draws
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.operators.series import pack_series
from tiercast.sources.bundle import DEFAULT_SEASON_LENGTH

DEFAULT_DRAWS = 200
DEFAULT_PERCENTILES = (5, 25, 50, 75, 95)


def simulate_reconciled_paths(
    history: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    season_length: int = DEFAULT_SEASON_LENGTH,
    draws: int = DEFAULT_DRAWS,
    seed: int = 0,
    leaf_depth: int = 3,
) -> DataFrame:
    """Simulate coherent, non-negative sample paths as a ``draws`` array per node and forecast day.

    Nodes are the series at ``leaf_depth`` and all their ancestors. ``y_hat`` is a node's base point
    forecast, null for an ancestor without a series.
    """
    packed = pack_series(history).filter(depth_of("unique_id") <= leaf_depth)
    models = fit_auto_ets(packed, season_length, keep_errors=True)
    # Draws are much larger than their models, so co-locate sibling nodes before sampling.
    # Range partitioning by id does that while still splitting large sibling groups across tasks.
    models = models.repartitionByRange("unique_id").sortWithinPartitions("unique_id")
    sample_paths = flag_leaves_at_depth(
        simulate_sample_paths(models, horizon, draws, seed), leaf_depth
    )
    tree = build_forecast_tree(sample_paths, shuffle_leaves=False)
    return reconcile_nonnegative_draws(tree, draws).select(
        "unique_id", "ds", "y_hat", "draws"
    )


def summarise_sample_paths(
    sample_paths: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Replace ``draws`` with their mean ``y_mean`` and percentiles. Only the means are coherent."""
    quantiles = {f"p{p:02d}": sorted_quantile("draws", p / 100) for p in percentiles}
    return (
        sample_paths.withColumn("draws", F.sort_array("draws"))
        .withColumns({"y_mean": array_mean("draws"), **quantiles})
        .drop("draws")
    )


def compute_stock_levels(
    sample_paths: DataFrame, service_level: float = 0.95
) -> DataFrame:
    """Compute each node's ``order_up_to`` level: the ``service_level`` quantile of total demand.

    Quantiles aren't additive across days, so each sample path is summed over the horizon first.
    ``safety_stock`` is the excess of that level over the ``expected`` demand.
    """

    def add_draws(acc: Column, daily_draws: Column) -> Column:
        return F.zip_with(
            acc, daily_draws, lambda total, value: null_to_zero(total) + value
        )

    path_totals = F.aggregate(
        F.collect_list("draws"), F.array().cast("array<double>"), add_draws
    )
    return (
        sample_paths.groupBy("unique_id")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sort_array(path_totals).alias("demands"),
        )
        .withColumn("expected", array_mean("demands"))
        .withColumn(
            "order_up_to", F.ceil(F.round(sorted_quantile("demands", service_level), 6))
        )
        .withColumn(
            "safety_stock", floor_at_zero(F.col("order_up_to") - F.col("expected"))
        )
        .drop("demands")
    )
