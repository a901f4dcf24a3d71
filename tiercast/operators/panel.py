"""Build a panel from cleaned sales: complete series with one row per day."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.dates import timestamp_ntz_literal
from tiercast.functions.node_ids import ROOT_LABEL
from tiercast.operators.sales import PERIOD_COLUMN
from tiercast.operators.series import (
    PAIR_KEYS,
    aggregate_daily,
    zero_fill_chunks,
    filter_series,
    merge_chunks,
    aggregate_chunks,
    estimate_aggregation_partitions,
)
from tiercast.runtime.workspace import materialize_to_parquet

DEFAULT_PERIODS = 34


def _has_periods(periods: int, at_least: bool) -> Column:
    period_count = F.col("periods")
    return period_count >= periods if at_least else period_count == periods


def get_complete_series_keys(
    sales: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    periods: int = DEFAULT_PERIODS,
    at_least: bool = False,
    period_column: str = PERIOD_COLUMN,
) -> DataFrame:
    """Return the keys of series with rows of any quantity in exactly or ``at_least`` ``periods``."""
    grouped = sales.dropna(subset=list(keys)).groupBy(*keys)
    period_counts = grouped.agg(F.count_distinct(period_column).alias("periods"))
    return period_counts.filter(_has_periods(periods, at_least)).select(*keys)


def _with_period_count(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' number of ``periods`` to sales already aggregated by day and period.

    Unlike joining with :func:`get_complete_series_keys`, this avoids a second scan of the sales.
    """
    period_count = F.size(F.collect_set(PERIOD_COLUMN).over(Window.partitionBy(*keys)))
    return totals.dropna(subset=list(keys)).withColumn("periods", period_count)


def aggregate_daily_with_completeness(
    sales: DataFrame, periods: int = DEFAULT_PERIODS, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return the daily totals of all series, with a per-series ``is_complete`` flag."""
    num_partitions = estimate_aggregation_partitions(sales)
    daily_totals = aggregate_daily(sales, [*keys, PERIOD_COLUMN], num_partitions)
    with_counts = _with_period_count(
        daily_totals.repartition(num_partitions, *keys), keys
    )
    flagged = with_counts.withColumn(
        "is_complete", _has_periods(periods, at_least=False)
    )
    return aggregate_daily(flagged, [*keys, "is_complete"])


def keep_complete_series(
    sales: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    periods: int = DEFAULT_PERIODS,
    at_least: bool = False,
) -> DataFrame:
    """Return all rows of the complete series, unchanged.

    The keys are materialized first, so Spark knows their size and can avoid shuffling the sales.
    """
    complete_keys = get_complete_series_keys(sales, keys, periods, at_least)
    return filter_series(
        sales, materialize_to_parquet(complete_keys, "complete-series")
    )


def select_model_columns(
    df: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    time_column: str = "ds",
    value_column: str = "item_cnt_day",
) -> DataFrame:
    """Select the keys, the time column as ``ds`` and the value column as ``y``."""
    return df.select(
        *keys, F.col(time_column).alias("ds"), F.col(value_column).alias("y")
    )


def add_total_level(df: DataFrame, label: str = ROOT_LABEL) -> DataFrame:
    """Add the constant column ``total``, the root of the hierarchy."""
    return df.withColumn("total", F.lit(label))


def _aggregate_chunks_by_period(
    sales: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str] = ("y",),
    by: Sequence[str] = (),
) -> DataFrame:
    num_partitions = estimate_aggregation_partitions(sales)
    chunks = aggregate_chunks(
        sales, [*keys, PERIOD_COLUMN, *by], value_columns, num_partitions
    )
    return _with_period_count(chunks.repartition(num_partitions, *keys), keys)


def build_complete_chunks(
    sales: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    periods: int = DEFAULT_PERIODS,
    at_least: bool = False,
) -> DataFrame:
    """Return the chunks of complete series before zero-filling, when joining labels is cheapest."""
    complete_chunks = _aggregate_chunks_by_period(sales, keys).filter(
        _has_periods(periods, at_least)
    )
    return merge_chunks(complete_chunks, keys)


def build_complete_panel(
    sales: DataFrame,
    keys: Sequence[str] = PAIR_KEYS,
    periods: int = DEFAULT_PERIODS,
    at_least: bool = False,
) -> DataFrame:
    """Build a panel of the complete series, zero-filled over their combined date range.

    Incomplete series are dropped before zero-filling, so they never extend the calendar.
    """
    return add_total_level(
        zero_fill_chunks(build_complete_chunks(sales, keys, periods, at_least), keys)
    )


def ragged_panel(
    sales: DataFrame, min_periods: int, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return series with at least ``min_periods``, each from its own start to a common end date."""
    eligible_chunks = _aggregate_chunks_by_period(sales, keys).filter(
        F.col("periods") >= min_periods
    )
    group_keys = [*keys, "periods"]
    panel = zero_fill_chunks(
        merge_chunks(eligible_chunks, group_keys), group_keys, leading_zeros=False
    )
    return add_total_level(panel).select(*keys, "ds", "y", "total", "periods")


def build_panel_as_of(
    sales: DataFrame, as_of: dt.datetime, periods: int, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Build a point-in-time panel for backtesting without look-ahead bias.

    Only rows received before ``as_of`` determine the selected series, the calendar and ``y``.
    ``y_final`` is the same day's total including late-arriving rows.
    """

    def mask_late_arrivals(*names: str) -> dict[str, Column]:
        return {name: F.when(F.col("is_known"), F.col(name)) for name in names}

    value_columns = ["y", "y_final"]
    flagged = sales.withColumns(
        {
            "is_known": F.col("received_at") < timestamp_ntz_literal(as_of),
            "y_final": F.col("y"),
        }
    ).withColumns(mask_late_arrivals(PERIOD_COLUMN, "y"))
    complete_chunks = (
        _aggregate_chunks_by_period(flagged, keys, value_columns, by=["is_known"])
        .filter(F.col("periods") == periods)
        .withColumns(mask_late_arrivals("first_ds", "last_ds"))
    )
    return zero_fill_chunks(
        merge_chunks(complete_chunks, keys, value_columns), keys, value_columns
    )
