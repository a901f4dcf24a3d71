"""Evaluate archived forecasts against actuals. ``raw_sales`` is always the raw daily sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.numbers import (
    floor_at_zero,
    is_finite,
    null_to_zero,
    root_mean_square,
)
from tiercast.operators.archive import (
    get_current_forecasts,
    is_latest_run,
    get_published_forecasts,
)
from tiercast.operators.hierarchy import aggregate_levels
from tiercast.operators.panel import add_total_level
from tiercast.operators.sales import get_sales_calendar, clean_sales
from tiercast.operators.series import (
    PAIR_KEYS,
    PAIR_DAY_KEYS,
    Calendar,
    aggregate_daily,
    get_distinct_series,
    filter_series,
    disable_broadcast,
    estimate_aggregation_partitions,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint, materialize_to_parquet

LEVEL_LABELS = ("total", "shop", "item")
ERROR_PERCENTILES = (5, 50, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _join_actuals(forecasts: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Join each pair's actual sales ``y`` on the forecast date, defaulting to zero."""
    joined = forecasts.join(disable_broadcast(daily_sales), list(PAIR_DAY_KEYS), "left")
    return joined.withColumn("y", null_to_zero("y"))


def with_actuals(
    forecasts: DataFrame, raw_sales: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add actuals ``y`` to the forecasts in ``calendar``, filtering sales before the shuffle."""
    daily_sales = aggregate_daily(clean_sales(raw_sales).filter(calendar.contains()))
    return _join_actuals(forecasts.filter(calendar.contains()), daily_sales)


def _get_evaluation_calendar(archive: DataFrame, raw_sales: DataFrame) -> Calendar:
    """Return the calendar from the first forecast date to the last sales date."""
    return Calendar(Calendar.of(archive).first, get_sales_calendar(raw_sales).last)


def compute_accuracy_by_level(archive: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Compute errors by level and horizon, before (``hat``) and after (``rec``) reconciliation."""
    forecasts = get_published_forecasts(archive.filter(is_finite("y_hat")))
    scored = add_total_level(
        with_actuals(forecasts, raw_sales, _get_evaluation_calendar(archive, raw_sales))
    )
    sums = [F.sum(name).alias(name) for name in ("y", "y_hat", "y_rec")]
    node_totals = aggregate_levels(
        scored, ["total", *PAIR_KEYS], ["run_at", "ds", "horizon"], *sums
    )
    base_error = F.col("y_hat") - F.col("y")
    error = F.col("y_rec") - F.col("y")
    level = F.element_at(F.lit(list(LEVEL_LABELS)), F.col("depth"))
    return node_totals.groupBy(level.alias("level"), "horizon").agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(base_error)).alias("mae_hat"),
        F.avg(F.abs(error)).alias("mae_rec"),
        root_mean_square(base_error).alias("rmse_hat"),
        root_mean_square(error).alias("rmse_rec"),
        F.avg(error).alias("bias_rec"),
    )


def compute_error_quantiles(
    archive: DataFrame,
    raw_sales: DataFrame,
    percentiles: Sequence[int] = ERROR_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of actual minus forecast per horizon, using mergeable sketches."""
    scored = with_actuals(
        get_published_forecasts(archive),
        raw_sales,
        _get_evaluation_calendar(archive, raw_sales),
    )
    probabilities = [percent / 100 for percent in percentiles]
    estimates = F.percentile_approx(
        F.col("y") - F.col("y_rec"), probabilities, QUANTILE_ACCURACY
    )
    columns = [
        F.col("estimates")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]
    summaries = scored.groupBy("horizon").agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    return summaries.select("horizon", "n", *columns)


def _compute_daily_differences(
    daily_sales: DataFrame,
    calendar: Calendar,
    merge_before: Column,
    num_partitions: int,
) -> DataFrame:
    """Compute the absolute and squared first differences of sparse series, per pair and day.

    Each row contributes ``+y`` on its own date and ``-y`` on the next, which avoids zero-filling.
    Results for dates before ``merge_before`` are summed into that date.
    """
    deltas = F.array(
        F.struct("ds", F.col("y").alias("change")),
        F.struct(F.date_add("ds", 1).alias("ds"), (-F.col("y")).alias("change")),
    )
    return (
        daily_sales.repartition(num_partitions, *PAIR_KEYS)
        .select(*PAIR_KEYS, F.inline(deltas))
        .filter(calendar.contains() & (F.col("ds") > calendar.first_ds))
        .groupBy(*PAIR_DAY_KEYS)
        .agg(F.sum("change").alias("change"))
        .groupBy(*PAIR_KEYS, F.greatest("ds", merge_before).alias("ds"))
        .agg(
            F.sum(F.abs("change")).alias("absolute"),
            F.sum(F.pow("change", 2)).alias("squared"),
        )
    )


def compute_scaled_errors(archive: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Compute errors per run and pair, scaled by the in-sample first differences.

    ``mase`` is the ratio of mean absolute values and ``rmsse`` the ratio of root mean squares
    (Hyndman and Koehler, 2006). Both are null for a pair with constant sales.
    """
    calendar, cutoffs, pairs = run_concurrently(
        raw_sales.sparkSession,
        lambda: get_sales_calendar(raw_sales),
        lambda: Calendar.of(archive, "last_ds"),
        lambda: materialize_to_parquet(get_distinct_series(archive), "forecast-pairs"),
    )
    num_partitions = max(
        estimate_aggregation_partitions(raw_sales),
        estimate_aggregation_partitions(archive),
    )
    history = checkpoint(
        filter_series(
            aggregate_daily(clean_sales(raw_sales), tasks=num_partitions), pairs
        )
    )
    run_keys = ["run_at", "last_ds", *PAIR_KEYS]
    error = F.col("y_rec") - F.col("y")
    actuals = history.filter(Calendar.of(archive).contains()).repartition(
        num_partitions, *PAIR_DAY_KEYS
    )
    # Repartition first so deduplication runs after the join's shuffle instead of in the scan task.
    past_forecasts = archive.filter(calendar.contains()).repartition(
        num_partitions, *PAIR_DAY_KEYS
    )
    errors = (
        _join_actuals(get_published_forecasts(past_forecasts), actuals)
        .groupBy(*run_keys)
        .agg(
            F.count("*").cast("int").alias("days"),
            F.avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )

    def in_sample_mean(column: str) -> Column:
        in_sample_sum = F.sum(F.when(F.col("ds") <= F.col("last_ds"), F.col(column)))
        in_sample_end = F.least("last_ds", calendar.last_ds)
        return F.try_divide(in_sample_sum, F.datediff(in_sample_end, calendar.first_ds))

    differences = _compute_daily_differences(
        history, calendar, cutoffs.first_ds, num_partitions
    )
    return (
        errors.join(disable_broadcast(differences), list(PAIR_KEYS), "left")
        .groupBy(*run_keys, "days")
        .agg(
            F.try_divide(F.first("mae"), in_sample_mean("absolute")).alias("mase"),
            F.try_divide(F.first("rmse"), F.sqrt(in_sample_mean("squared"))).alias(
                "rmsse"
            ),
        )
    )


def get_most_biased_items(
    archive: DataFrame, raw_sales: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each shop's ``top_n`` items by the absolute total error of their current forecasts.

    Spark applies the limit within each task first, which avoids a full sort of a large shop.
    """
    bias_window = Window.partitionBy("shop_id").orderBy(
        F.abs("excess").desc(), "item_id"
    )
    return (
        with_actuals(
            get_current_forecasts(archive),
            raw_sales,
            _get_evaluation_calendar(archive, raw_sales),
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").cast("int").alias("days"),
            F.sum("y_rec").alias("y_rec"),
            F.sum("y").alias("y"),
        )
        .withColumn("excess", F.round(F.col("y_rec") - F.col("y"), 4))
        .withColumn("place", F.row_number().over(bias_window))
        .filter(F.col("place") <= top_n)
        .select("shop_id", "place", "item_id", "days", "y_rec", "y", "excess")
    )


def compute_conformal_intervals(
    archive: DataFrame, raw_sales: DataFrame, coverage: int = 90
) -> DataFrame:
    """Return the latest run's forecasts with ``coverage`` percent bounds ``lo`` and ``hi``.

    The half-width is the split-conformal quantile of the pair's ``n`` absolute errors from earlier
    runs, up to the latest run's cutoff. The bounds are null if ``n`` is too small for the coverage.
    """
    is_latest = is_latest_run(archive.filter(is_finite("y_rec")))
    latest = get_published_forecasts(archive.filter(is_latest))
    earlier = get_published_forecasts(archive.filter(~is_latest))
    scores = with_actuals(earlier, raw_sales, Calendar.of(archive)).select(
        *PAIR_DAY_KEYS, F.abs(F.col("y_rec") - F.col("y")).alias("score")
    )
    origin_keys = [*PAIR_KEYS, "last_ds"]
    score_window = Window.partitionBy(*origin_keys).orderBy("score")
    unbounded_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile_rank = F.ceil((F.count("*").over(unbounded_window) + 1) * coverage / 100)
    widths = (
        scores.join(get_distinct_series(latest, origin_keys), list(PAIR_KEYS))
        .filter(F.col("ds") <= F.col("last_ds"))
        .withColumn(
            "width",
            F.when(F.row_number().over(score_window) == quantile_rank, F.col("score")),
        )
        .groupBy(*origin_keys)
        .agg(F.count("*").alias("n"), F.max("width").alias("width"))
    )
    return latest.join(widths, origin_keys, "left").select(
        *PAIR_DAY_KEYS,
        "y_rec",
        null_to_zero("n").alias("n"),
        floor_at_zero(F.col("y_rec") - F.col("width")).alias("lo"),
        floor_at_zero(F.col("y_rec") + F.col("width")).alias("hi"),
    )


def compute_monthly_outlook(archive: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Add month-to-date sales (``sold``) to remaining forecasts (``to_come``) per pair and month.

    Sales are counted up to the archive's latest cutoff. ``is_whole`` is true if every remaining
    day of the month has a forecast.
    """
    cutoff = Calendar.of(archive, "last_ds").last_ds
    month_start = F.trunc("ds", "month").alias("month_start")
    month_to_date_sales = (
        clean_sales(raw_sales)
        .filter(F.col("ds").between(F.trunc(cutoff, "month"), cutoff))
        .groupBy(*PAIR_KEYS, month_start)
        .agg(F.sum("y").alias("sold"))
    )
    month_cutoff = F.greatest(cutoff, F.date_sub("month_start", 1))
    remaining_days = F.datediff(F.last_day("month_start"), month_cutoff)
    return (
        get_current_forecasts(archive.filter(F.col("ds") > cutoff))
        .groupBy(*PAIR_KEYS, month_start)
        .agg(
            F.sum("y_rec").alias("to_come"),
            F.count("*").cast("int").alias("forecast_days"),
        )
        .join(month_to_date_sales, [*PAIR_KEYS, "month_start"], "left")
        .select(
            *PAIR_KEYS,
            "month_start",
            null_to_zero("sold").alias("sold"),
            "to_come",
            "forecast_days",
            (null_to_zero("sold") + F.col("to_come")).alias("outlook"),
            (F.col("forecast_days") == remaining_days).alias("is_whole"),
        )
    )


def compute_shop_day_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Sum the forecasts, matching actuals and pair-level absolute errors per shop and day.

    Both inputs have one row per pair and day.
    """
    return (
        _join_actuals(forecasts, actuals)
        .groupBy("shop_id", "ds")
        .agg(
            F.count("*").alias("pairs"),
            F.sum("y_rec").alias("y_rec"),
            F.sum("y").alias("y"),
            F.sum(F.abs(F.col("y_rec") - F.col("y"))).alias("abs_error"),
        )
    )
