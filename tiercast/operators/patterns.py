"""Time series pattern detection: seasonality, level shifts, zero-sales runs and outliers.

Every window here is partitioned by a series that already has one row per day, so it is bounded by
the calendar, and it reuses the partitioning of the packed series instead of shuffling again.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_mean
from tiercast.functions.columns import evaluate_once
from tiercast.functions.dates import days_inclusive
from tiercast.functions.numbers import finite_or_zero, floor_at_zero, null_to_zero
from tiercast.operators.blocks import map_blocks
from tiercast.operators.series import NODE_KEYS, Calendar, series_keys, unpack_series

TIE_TOLERANCE = 1e-9


def aggregate_calendar_periods(
    df: DataFrame, keys: Sequence[str] = NODE_KEYS
) -> DataFrame:
    """Sum each series over every week (starting Monday) and month that overlaps the calendar.

    ``days`` counts the period's days within the calendar, and ``is_whole`` flags complete periods.
    """
    calendar = Calendar.of(df)
    # Split weeks at month boundaries so each partial sum rolls up to one week and one month.
    partial_sums = df.groupBy(
        *keys,
        F.trunc("ds", "week").alias("week"),
        F.trunc("ds", "month").alias("month"),
    ).agg(F.sum(finite_or_zero("y")).alias("y"))
    period_sums = (
        partial_sums.unpivot([*keys, "y"], ["week", "month"], "grain", "period_start")
        .repartition(*keys)
        .groupBy(*keys, "grain", "period_start")
        .agg(F.sum("y").alias("y"))
        .groupBy(*keys, "grain")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period_start", "y"))).alias(
                "sums"
            )
        )
    )

    def period_starts(grain: str) -> Column:
        step = F.expr(f"interval 1 {grain}")
        return F.sequence(F.trunc(calendar.first_ds, grain), calendar.last_ds, step)

    is_week = F.col("grain") == "week"
    start = F.col("period_start")
    starts = F.when(is_week, period_starts("week")).otherwise(period_starts("month"))
    end = F.when(is_week, F.date_add(start, 6)).otherwise(F.last_day(start))
    days = days_inclusive(
        F.greatest(start, calendar.first_ds), F.least(end, calendar.last_ds)
    )
    return period_sums.withColumn("period_start", F.explode(starts)).select(
        *keys,
        "grain",
        start,
        days.alias("days"),
        (days == days_inclusive(start, end)).alias("is_whole"),
        null_to_zero(F.element_at("sums", start)).alias("y"),
    )


def decompose(packed: DataFrame, season_length: int = 30) -> DataFrame:
    """Apply classical additive decomposition into ``trend``, ``seasonal`` and ``remainder``.

    The trend is a centred moving average over one cycle, so it is null for half a cycle at either
    end. The seasonal component requires two cycles of data and sums to 0 over one cycle.
    """
    keys = series_keys(packed)
    half_cycle = season_length // 2
    day = F.col("day")
    days = F.col("days")
    y = F.col("y")
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("day")
    cycle_sum = F.sum(y).over(ordered_window.rowsBetween(-half_cycle, half_cycle))
    if season_length % 2 == 0:
        cycle_sum -= (
            F.lag(y, half_cycle).over(ordered_window)
            + F.lead(y, half_cycle).over(ordered_window)
        ) / 2
    seasonal_window = Window.partitionBy(*keys, day % season_length)
    mean_effect = F.avg(F.when(day < season_length, F.col("effect"))).over(
        series_window
    )
    return (
        unpack_series(packed)
        .withColumn(
            "trend",
            F.when(
                day.between(half_cycle, days - half_cycle - 1),
                cycle_sum / season_length,
            ),
        )
        .withColumn("effect", F.avg(y - F.col("trend")).over(seasonal_window))
        .withColumn(
            "seasonal", F.when(days >= 2 * season_length, F.col("effect") - mean_effect)
        )
        .withColumn("remainder", y - F.col("trend") - F.col("seasonal"))
        .select(*keys, "ds", "y", "trend", "seasonal", "remainder")
    )


def score_season_lengths(packed: DataFrame, max_length: int) -> DataFrame:
    """Compute ``scores`` for season lengths 1 to ``max_length`` for each series.

    A score is the generalised cross-validation error of the detrended series around its seasonal
    means. ``scores`` is null for series shorter than ``2 * max_length`` days. This uses NumPy
    because a SQL implementation would multiply the row count by ``max_length``.
    """

    def score_block(
        y: np.ndarray, block: pa.RecordBatch
    ) -> Mapping[str, np.ndarray | None]:
        num_days = len(y)
        if num_days < 2 * max_length:
            return {"scores": None}
        time = np.arange(num_days)[:, None] - (num_days - 1) / 2
        detrended = y - y.mean(axis=0)
        detrended -= time * (time * detrended).sum(axis=0) / (time**2).sum()
        scores = []
        for length in range(1, max_length + 1):
            means = np.stack(
                [detrended[offset::length].mean(axis=0) for offset in range(length)]
            )
            sse = ((detrended - means[np.arange(num_days) % length]) ** 2).sum(axis=0)
            scores.append(sse * num_days / (num_days - length) ** 2)
        return {"scores": np.stack(scores)}

    return map_blocks(
        packed.select(*series_keys(packed), "y"), score_block, "scores array<double>"
    )


def detect_season_length(
    packed: DataFrame, max_length: int = 45, default_length: int = 30
) -> DataFrame:
    """Select the best-scoring season length for each series, preferring the shortest on ties.

    Also returns the scores for length 1 (no seasonality) and ``default_length``.
    """
    best_score = F.col("best_score")
    is_best = F.transform(
        "scores", lambda score: score <= best_score + TIE_TOLERANCE * (1 + best_score)
    )
    return (
        score_season_lengths(packed, max_length)
        .withColumn("best_score", F.array_min("scores"))
        .select(
            *series_keys(packed),
            F.get("scores", 0).alias("score_1"),
            F.get("scores", default_length - 1).alias(f"score_{default_length}"),
            best_score,
            F.array_position(is_best, True).cast("int").alias("season_length"),
        )
    )


def detect_level_shift(packed: DataFrame, min_days: int = 30) -> DataFrame:
    """Find the change point in each series whose two segment means explain the most variance.

    Both segments must span at least ``min_days``. ``shift_ds`` is the first day of the second
    segment, and ties resolve to the earliest date. Constant or too-short series return nulls.
    """
    keys = series_keys(packed)
    y = F.col("y")
    days_before = F.col("day")
    days_after = F.col("days") - F.col("day")
    ordered_window = Window.partitionBy(*keys).orderBy("day")
    series_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_before = F.sum(y).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_diff = F.col("mean_before") - F.col("mean_after")
    gain = mean_diff * mean_diff * days_before * days_after / F.col("days")
    is_best = F.col("gain") >= F.max("gain").over(series_window) * (1 - TIE_TOLERANCE)

    def value_at_shift(col_name: str) -> Column:
        return F.when(F.min(y) < F.max(y), F.min_by(col_name, "best_day"))

    return (
        unpack_series(packed)
        .withColumns(
            {
                "mean_before": F.try_divide(sum_before, days_before),
                "mean_after": (F.sum(y).over(series_window) - sum_before) / days_after,
                "deviation": y - F.sum(y).over(series_window) / F.col("days"),
            }
        )
        .withColumn("gain", F.when(F.least(days_before, days_after) >= min_days, gain))
        .withColumn("best_day", F.when(is_best, days_before))
        .groupBy(*keys)
        .agg(
            value_at_shift("ds").alias("shift_ds"),
            value_at_shift("mean_before").alias("mean_before"),
            value_at_shift("mean_after").alias("mean_after"),
            F.try_divide(value_at_shift("gain"), F.sum(F.pow("deviation", 2))).alias(
                "explained"
            ),
        )
    )


def find_zero_runs(
    packed: DataFrame, min_days: int = 14, lookback: int = 30
) -> DataFrame:
    """Find zero-sales runs of at least ``min_days`` and estimate the lost sales.

    ``missed_units`` is the run length times the mean of up to ``lookback`` days before the run.
    ``kind`` is 'leading', 'inner', 'trailing' or 'whole'.
    """
    start = F.col("start")
    end = F.col("end")
    series_length = F.size("y")

    def run_boundaries(direction: int) -> Column:
        """Return the indices of zeros whose neighbour in ``direction`` is not a zero."""

        def boundary_index(value: Column, index: Column) -> Column:
            return F.when(
                (value == 0) & ~F.get("y", index + direction).eqNullSafe(0.0), index
            )

        return F.array_compact(F.transform("y", boundary_index))

    runs = F.arrays_zip(
        run_boundaries(-1).alias("start"), run_boundaries(1).alias("end")
    )
    is_leading = start == 0
    is_trailing = end == series_length - 1
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    run_days = end - start + 1
    days_before = F.least(start, F.lit(lookback))
    baseline_mean = array_mean(F.slice("y", start - days_before + 1, days_before))
    long_runs = F.filter(runs, lambda run: run["end"] - run["start"] + 1 >= min_days)
    return packed.select("*", F.inline(long_runs)).select(
        *series_keys(packed),
        F.date_add("first_ds", start).alias("first_ds"),
        F.date_add("first_ds", end).alias("last_ds"),
        run_days.alias("days"),
        kind.alias("kind"),
        floor_at_zero(run_days * baseline_mean).alias("missed_units"),
    )


def cap_outliers(
    packed: DataFrame, iqr_multiplier: float = 3.0, min_sale_days: int = 10
) -> DataFrame:
    """Return daily rows with ``y_clean``, the value capped at the series' upper Tukey fence.

    The cap is Q3 plus ``iqr_multiplier`` times the interquartile range (floored at 1), computed
    over positive values. Series with fewer than ``min_sale_days`` positive days are not capped.
    """
    num_sale_days = F.size("sold")

    def quartile(n: int) -> Column:
        return F.get("sold", F.ceil(num_sale_days * n / 4).cast("int") - 1)

    upper_fence = quartile(3) + iqr_multiplier * F.greatest(
        F.lit(1.0), quartile(3) - quartile(1)
    )
    with_cap = (
        packed.withColumn("sold", F.sort_array(F.filter("y", lambda value: value > 0)))
        .withColumn(
            "cap", evaluate_once(F.when(num_sale_days >= min_sale_days, upper_fence))
        )
        .drop("sold")
    )
    y_clean = F.least("y", "cap")
    return unpack_series(with_cap).select(
        *series_keys(packed),
        "ds",
        "y",
        y_clean.alias("y_clean"),
        (F.col("y") > y_clean).alias("is_spike"),
    )
