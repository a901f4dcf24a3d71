"""Forecast next month's demand for the whole assortment, including intermittent shop-item pairs.

Few pairs have a complete history, and the rest can account for most units sold. Each pair is
forecast with a method suited to its history, and each shop gets an allowance for future launches.
All are then reconciled with forecasts of total sales at the shop and chain levels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import check_horizon
from tiercast.functions.node_ids import ROOT_LABEL, node_id, path_ids
from tiercast.functions.numbers import floor_at_zero, null_to_zero
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.forecast import DEFAULT_HORIZON, forecast_ets
from tiercast.operators.panel import DEFAULT_PERIODS, aggregate_daily_with_completeness
from tiercast.operators.reconcile.least_squares import reconcile_least_squares
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.operators.sales import clean_sales
from tiercast.operators.series import (
    PAIR_KEYS,
    Calendar,
    aggregate_daily,
    pack_series,
    stack,
)
from tiercast.runtime.workspace import materialize_to_parquet
from tiercast.sources.bundle import DEFAULT_SEASON_LENGTH

NEW_PAIRS_LABEL = "new"
# Keeps the variance positive when the forecast is 0.
MIN_VARIANCE = 1e-6


def _leaf_id(item_id: Column) -> Column:
    return node_id(F.lit(ROOT_LABEL), "shop_id", item_id).alias("unique_id")


def _forecast_with_smoothing(
    daily: DataFrame, season_length: int, horizon: int
) -> DataFrame:
    """Forecast horizon totals with ETS for complete pairs and for total shop and chain sales."""
    # Aggregate by shop first so that ids are built once per shop and day instead of once per sale.
    shop_totals = materialize_to_parquet(
        aggregate_daily(daily, ["shop_id"]), "shop-days"
    )
    parent_id = F.explode(path_ids(F.lit(ROOT_LABEL), "shop_id")).alias("unique_id")
    leaves = daily.filter("is_complete").select(_leaf_id(F.col("item_id")), "ds", "y")
    packed = pack_series(leaves.unionByName(shop_totals.select(parent_id, "ds", "y")))
    forecasts = forecast_ets(fit_auto_ets(packed, season_length), horizon)
    return forecasts.groupBy("unique_id").agg(F.sum("y_hat").alias("y_hat"))


def _build_demand_segments(
    daily: DataFrame, last_ds: Column, horizon: int, past_horizons: int
) -> DataFrame:
    """Return each pair's segment at the current and past cutoffs, and the units ``sold`` next.

    The segment, ``situation``, holds log2 buckets of the pair's age, days since its last
    observation and recent sales. It is null at the start of the horizon in which the pair launched.
    Days are aggregated per horizon first to avoid work that is quadratic in the history length.
    Only those totals are materialized, and each generates the empty horizons that follow it.
    """
    days_ago = F.datediff(last_ds, "ds")
    horizons_ago = F.col("horizons_ago")
    window_index = F.col("window")
    oldest_first = Window.partitionBy(*PAIR_KEYS).orderBy(window_index.desc())
    window_exprs = {
        "age": F.first("first").over(
            oldest_first.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "next_window": F.lead(window_index, default=-1).over(oldest_first),
        "next_y": F.lead("y").over(oldest_first),
    }
    horizon_totals = daily.groupBy(
        *PAIR_KEYS, F.floor(days_ago / horizon).alias("window")
    ).agg(
        F.sum("y").alias("y"),
        F.min(days_ago).alias("last"),
        F.max(days_ago).alias("first"),
    )
    pair_windows = materialize_to_parquet(
        horizon_totals.withColumns(window_exprs), "pair-windows"
    )

    def get_window_sales(target_index: Column) -> Column:
        current_sales = F.when(target_index == window_index, F.col("y"))
        return null_to_zero(
            current_sales.when(target_index == F.col("next_window"), F.col("next_y"))
        )

    recent_sales = floor_at_zero(get_window_sales(horizons_ago))
    features = (
        F.col("age") - horizons_ago * horizon,
        F.col("last") - horizons_ago * horizon,
        recent_sales,
    )
    buckets = F.array(*[F.floor(F.log2(1 + feature)) for feature in features])
    is_launch = F.col("first") == F.col("age")
    horizons = F.sequence(
        F.col("next_window") + 1, window_index + is_launch.cast("int")
    )
    snapshots = pair_windows.withColumn("horizons_ago", F.explode(horizons)).filter(
        horizons_ago <= past_horizons
    )
    return snapshots.select(
        *PAIR_KEYS,
        "horizons_ago",
        F.when(horizons_ago <= window_index, buckets).alias("situation"),
        get_window_sales(horizons_ago - 1).alias("sold"),
    )


def forecast_assortment(
    raw_df: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    periods: int = DEFAULT_PERIODS,
    season_length: int = DEFAULT_SEASON_LENGTH,
    half_life_days: float = 90.0,
) -> DataFrame:
    """Forecast each node's units, ``y_hat`` and ``y_rec``, over ``horizon`` days from ``first_ds``.

    ``method`` is 'smoothing' for complete pairs and parents. Other pairs use 'analogy': the mean
    subsequent sales of pairs in the same demand segment. Unlike a smoothed rate, this reflects that
    most of them soon stop selling. Each shop's ``new`` leaf uses 'launches', the mean sales per
    horizon from its past launches. Both means cover all past horizons, with weights that halve
    every ``half_life_days``.

    As with Poisson counts, each forecast's variance is assumed to equal its value, so
    reconciliation scales the leaves rather than shifting them, and an inactive pair stays at 0.
    """
    check_horizon(horizon)
    daily = materialize_to_parquet(
        aggregate_daily_with_completeness(clean_sales(raw_df), periods), "pair-days"
    )
    calendar = Calendar.of(daily)
    # Exclude the first horizon, since every pair looks like a launch at the start of the history.
    past_horizons = max(0, calendar.days // horizon - 1)
    segments = _build_demand_segments(
        daily.filter("NOT is_complete"), calendar.last_ds, horizon, past_horizons
    )
    current = segments.filter("horizons_ago = 0")
    historical = segments.filter("horizons_ago > 0")
    decay = 0.5 ** (horizon / half_life_days)
    weight = F.pow(decay, "horizons_ago")
    total_weight = sum(decay**n for n in range(1, past_horizons + 1))
    weighted_sales = F.sum(weight * F.col("sold"))
    segment_means = historical.groupBy("situation").agg(
        F.try_divide(weighted_sales, F.sum(weight)).alias("y_hat")
    )
    analog_forecasts = current.join(segment_means, "situation", "left").fillna(
        {"y_hat": 0.0}
    )
    launches = historical.filter(F.col("situation").isNull()).groupBy(
        _leaf_id(F.lit(NEW_PAIRS_LABEL))
    )
    forecasts_by_method = {
        "smoothing": _forecast_with_smoothing(daily, season_length, horizon),
        "analogy": analog_forecasts.select(_leaf_id(F.col("item_id")), "y_hat"),
        "launches": launches.agg((weighted_sales / total_weight).alias("y_hat")),
    }
    base_forecasts = stack(forecasts_by_method, "method").withColumn(
        "first_ds", F.date_add(calendar.last_ds, 1)
    )
    tree = build_forecast_tree(flag_leaves_at_depth(base_forecasts), by=["first_ds"])
    target = floor_at_zero("y_hat")
    reconciled = reconcile_least_squares(
        tree, target, target + MIN_VARIANCE, nonnegative=True, by=["first_ds"]
    )
    return reconciled.select("unique_id", "first_ds", "method", "y_hat", "y_rec")
