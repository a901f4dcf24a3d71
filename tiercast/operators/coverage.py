"""Series coverage, forecast eligibility and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.node_ids import ROOT_LABEL, path_ids
from tiercast.functions.numbers import sum_where
from tiercast.operators.panel import DEFAULT_PERIODS
from tiercast.operators.ranking import rank_within_groups
from tiercast.operators.sales import PERIOD_COLUMN
from tiercast.operators.series import (
    PAIR_KEYS,
    aggregate_daily,
    get_distinct_series,
    filter_series,
)
from tiercast.runtime.workspace import materialize_to_parquet

# 2^14 HyperLogLog registers give a 0.8% standard error in at most 16 kB per sketch.
SKETCH_PRECISION = 14


def compute_completeness(
    sales: DataFrame, keys: Sequence[str] = PAIR_KEYS, periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Compute each series' period count, date range, sale days and total units.

    A series is complete if its period count equals ``periods``.
    """
    # Count distinct days exactly using a bitmap, with one row per 64-day word.
    day = F.unix_date("ds")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(64))
    )
    bitmaps = sales.groupBy(
        *keys, PERIOD_COLUMN, F.shiftright(day, 6).alias("word")
    ).agg(
        F.bit_or(day_bit).alias("day_bits"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.sum("y").alias("units"),
    )
    # A day may appear in multiple periods; count it only in the earliest.
    word_window = Window.partitionBy(*keys, "word").orderBy(PERIOD_COLUMN)
    seen_bits = F.bit_or("day_bits").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_days = F.bit_count(
        F.col("day_bits").bitwiseAND(F.bitwise_not(F.coalesce(seen_bits, F.lit(0))))
    )
    num_periods = F.count_distinct(PERIOD_COLUMN).cast("int")
    return (
        bitmaps.repartition(*keys)
        .withColumn("new_days", new_days)
        .groupBy(*keys)
        .agg(
            num_periods.alias("periods"),
            (num_periods == periods).alias("is_complete"),
            F.min("first_ds").alias("first_ds"),
            F.max("last_ds").alias("last_ds"),
            F.sum("new_days").cast("int").alias("sale_days"),
            F.sum("units").alias("units"),
        )
    )


def sweep_period_thresholds(
    sales: DataFrame, max_periods: int = DEFAULT_PERIODS
) -> DataFrame:
    """Count the pairs, shops and units retained at each period threshold from 1 to ``max_periods``."""
    threshold = F.col("threshold")
    meets_threshold = F.col("periods") >= threshold
    units_kept = sum_where(meets_threshold, "units")
    exploded_counts = (
        sales.groupBy(*PAIR_KEYS)
        .agg(
            F.count_distinct(PERIOD_COLUMN).alias("periods"), F.sum("y").alias("units")
        )
        .groupBy("shop_id", "periods")
        .agg(F.count("*").alias("pairs"), F.sum("units").alias("units"))
        .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(max_periods))))
    )
    all_thresholds = sales.sparkSession.range(
        1, max_periods + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("threshold"))
    return (
        exploded_counts.unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            sum_where(F.col("periods") == threshold, "pairs").alias("pairs_exact"),
            sum_where(meets_threshold, "pairs").alias("pairs_kept"),
            F.count_distinct(F.when(meets_threshold, F.col("shop_id"))).alias(
                "shops_kept"
            ),
            units_kept.alias("units_kept"),
            F.try_divide(units_kept, F.sum("units")).alias("unit_share"),
        )
    )


def compute_churn(
    sales: DataFrame, window: int = 12, last_period: int = DEFAULT_PERIODS - 1
) -> DataFrame:
    """Count, per shop and period, the pairs with rows in all of the last ``window`` periods.

    ``entered`` and ``dropped`` count changes from the previous period. Periods are zero-based.
    """
    period = F.col(PERIOD_COLUMN)
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy(PERIOD_COLUMN)
    eligible = (
        sales.filter(period.between(-1, last_period))
        .select(*PAIR_KEYS, PERIOD_COLUMN)
        .distinct()
        .select(
            "shop_id",
            PERIOD_COLUMN,
            (F.lag(period, window - 1).over(pair_window) == period - window + 1).alias(
                "is_eligible"
            ),
            F.lag(period, window)
            .over(pair_window)
            .eqNullSafe(period - window)
            .alias("was_eligible"),
            F.lead(period)
            .over(pair_window)
            .eqNullSafe(period + 1)
            .alias("stays_eligible"),
        )
        .filter("is_eligible")
    )
    # A pair's last eligible period also yields a row for the period in which it drops out.
    offsets = F.when(F.col("stays_eligible"), F.lit([0])).otherwise(F.lit([0, 1]))
    is_dropped = F.col("offset") == 1
    return (
        eligible.withColumn("offset", F.explode(offsets))
        .groupBy("shop_id", (period + F.col("offset")).alias(PERIOD_COLUMN))
        .agg(
            F.count_if(~is_dropped).alias("eligible"),
            F.count_if(~is_dropped & ~F.col("was_eligible")).alias("entered"),
            F.count_if(is_dropped).alias("dropped"),
        )
        .filter(period.between(window - 1, last_period))
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate an HLL sketch's cardinality. The self-union makes it independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def estimate_series_counts(sales: DataFrame) -> DataFrame:
    """Count rows and estimate active and cumulative distinct pairs per period, by shop and overall.

    Tasks emit one mergeable HLL sketch per shop and period, which avoids shuffling distinct pairs.
    """
    cumulative_window = Window.partitionBy("unique_id").orderBy(PERIOD_COLUMN)
    sketch = F.hll_sketch_agg(F.xxhash64(*PAIR_KEYS), SKETCH_PRECISION)
    return (
        sales.filter(F.col(PERIOD_COLUMN).isNotNull())
        .groupBy("shop_id", PERIOD_COLUMN)
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
        .withColumn("unique_id", F.explode(path_ids(F.lit(ROOT_LABEL), "shop_id")))
        .groupBy("unique_id", PERIOD_COLUMN)
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("sketch_so_far", F.hll_union_agg("sketch").over(cumulative_window))
        .select(
            "unique_id",
            PERIOD_COLUMN,
            "n_rows",
            _estimate_cardinality("sketch").alias("active_series"),
            _estimate_cardinality("sketch_so_far").alias("seen_series"),
        )
    )


def stratified_sample(
    panel: DataFrame,
    downsample_factor: int = 10,
    seed: int = 0,
    keys: Sequence[str] = PAIR_KEYS,
    strata: Sequence[str] = ("shop_id",),
) -> DataFrame:
    """Return daily totals for one in ``downsample_factor`` whole series per stratum, rounded up.

    Series are ranked by a seeded hash of their keys, so the sample is deterministic regardless of
    row order. ``weight`` scales the sample back to its stratum size.
    """
    key_hash = F.xxhash64(F.lit(seed), *keys)
    sample_size = F.ceil(F.col("group_size") / downsample_factor)
    sampled_series = materialize_to_parquet(
        rank_within_groups(get_distinct_series(panel, keys), strata, [key_hash, *keys])
        .filter(F.col("rank") <= sample_size)
        .select(*keys, (F.col("group_size") / sample_size).alias("weight")),
        "sampled-series",
    )
    sampled_totals = filter_series(
        aggregate_daily(panel, keys), sampled_series.select(*keys)
    )
    return sampled_totals.join(sampled_series, list(keys), "left")
