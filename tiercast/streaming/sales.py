"""Streaming jobs for raw daily sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiercast.functions.node_ids import ROOT_LABEL, path_ids
from tiercast.functions.numbers import finite_or_null, sum_where
from tiercast.operators.panel import DEFAULT_PERIODS
from tiercast.operators.quality import arrival_delay, find_reporting_gaps
from tiercast.operators.sales import (
    PERIOD_COLUMN,
    get_rejected_sales,
    get_sales_calendar,
    clean_sales,
)
from tiercast.operators.series import (
    NODE_KEYS,
    PAIR_KEYS,
    Calendar,
    filter_series,
    disable_broadcast,
    stack,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint, materialize_to_parquet
from tiercast.sources.stored_table import (
    COMPACT_AFTER_APPENDS,
    BatchId,
    VersionedTable,
    load_table,
)
from tiercast.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
    start_small_aggregation,
)

LATE_AFTER_DAYS = 2


def start_ingest(
    raw: DataFrame, path: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append cleaned, deduplicated rows to the ``sales`` table and invalid rows to ``quarantine``.

    A row that matches an existing row on every column except ``received_at`` is dropped as a
    duplicate, however late it arrives. Only the partitions affected by the batch are checked.
    """
    spark = raw.sparkSession
    sales = VersionedTable(spark, f"{path}/sales", "ds")
    quarantine = VersionedTable(spark, f"{path}/quarantine")

    def append_new_sales(batch: DataFrame, batch_id: BatchId) -> None:
        measures = [
            finite_or_null(name).alias(name) for name in ("item_price", "item_cnt_day")
        ]
        incoming = checkpoint(
            clean_sales(batch)
            .select("ds", PERIOD_COLUMN, *PAIR_KEYS, *measures)
            .distinct()
        )
        existing = sales.read_or_empty(incoming)
        join_condition = [
            incoming[name].eqNullSafe(existing[name]) for name in incoming.columns
        ]
        sales.append(
            incoming.join(disable_broadcast(existing), join_condition, "left_anti"),
            batch_id,
        )

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        run_concurrently(
            spark,
            lambda: append_new_sales(batch, batch_id),
            lambda: quarantine.append(get_rejected_sales(batch), batch_id),
        )

    return start_foreach_batch(raw, path, process_batch, trigger)


def start_node_totals(
    raw: DataFrame,
    path: str,
    late_after_days: int = LATE_AFTER_DAYS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``totals`` table: daily shop and overall sales, with and without late rows."""
    table = VersionedTable(raw.sparkSession, f"{path}/totals")
    is_late = arrival_delay() > late_after_days
    totals = (
        clean_sales(raw)
        .withColumn("unique_id", F.explode(path_ids(F.lit(ROOT_LABEL), "shop_id")))
        .groupBy("unique_id", "ds")
        .agg(
            F.sum("y").alias("y"),
            F.count("*").alias("n_rows"),
            F.count_if(is_late).alias("late_rows"),
            sum_where(~is_late, "y").alias("y_on_time"),
        )
    )

    def write_batch(updated_totals: DataFrame) -> None:
        table.upsert(updated_totals, ["unique_id", "ds"])

    return start_small_aggregation(
        totals, path, write_batch, trigger, output_mode="update"
    )


def start_shop_sales_gaps(
    raw: DataFrame,
    path: str,
    min_days: int = 3,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Maintain the ``silences`` table of reporting gaps per shop.

    A late-arriving row can shorten, split or remove a gap. The state holds one row per shop and
    day, regardless of sales volume.
    """
    table = VersionedTable(raw.sparkSession, f"{path}/silences")

    def write_batch(report_days: DataFrame) -> None:
        table.replace(find_reporting_gaps(checkpoint(report_days), min_days))

    report_days = clean_sales(raw).groupBy("shop_id", "ds").count()
    return start_small_aggregation(
        report_days, path, write_batch, trigger, output_mode="complete"
    )


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*PAIR_KEYS, PERIOD_COLUMN).agg(
        F.min("seen_at").alias("seen_at")
    )


def _merge_completeness_states(assessments: DataFrame) -> DataFrame:
    """Merge completeness states into one row per pair.

    The merge is order-independent, since new rows can only add periods or move ``qualified_at``
    earlier.
    """
    return assessments.groupBy(*PAIR_KEYS).agg(
        F.max("periods").alias("periods"),
        F.min("qualified_at").alias("qualified_at"),
        F.bool_and("is_complete").alias("is_complete"),
    )


def start_completeness(
    raw: DataFrame,
    path: str,
    periods: int = DEFAULT_PERIODS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Track which pairs appear in at least ``periods`` periods; see :func:`read_qualified_pairs`.

    Each batch shuffles only the existing first-seen records for its own pairs. It writes only
    records with a new period or an earlier timestamp, and updates the completeness state of just
    those pairs.
    """
    first_seen_table = VersionedTable(raw.sparkSession, f"{path}/sightings")
    qualified_table = VersionedTable(raw.sparkSession, f"{path}/qualified")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        sales = clean_sales(batch).select(
            *PAIR_KEYS, PERIOD_COLUMN, F.col("received_at").alias("seen_at")
        )
        incoming = materialize_to_parquet(
            _aggregate_first_seen(sales.dropna(subset=PERIOD_COLUMN)), "sightings"
        )
        existing = filter_series(
            first_seen_table.read_or_empty(incoming), incoming.select(*PAIR_KEYS)
        )
        existing_seen_at = F.min(F.when(F.col("origin") == "known", F.col("seen_at")))
        merged = checkpoint(
            stack({"known": existing, "seen": incoming}, "origin")
            .groupBy(*PAIR_KEYS, PERIOD_COLUMN)
            .agg(F.min("seen_at").alias("seen_at"), existing_seen_at.alias("known_at"))
        )
        is_changed = ~F.col("seen_at").eqNullSafe(F.col("known_at"))
        seen_times = F.col("times")
        updated_states = (
            merged.groupBy(*PAIR_KEYS)
            .agg(
                F.collect_list("seen_at").alias("times"),
                F.bool_or(is_changed).alias("has_news"),
            )
            .filter(F.col("has_news") & (F.size(seen_times) >= periods))
            .select(
                *PAIR_KEYS,
                F.size(seen_times).alias("periods"),
                F.element_at(F.sort_array(seen_times), periods).alias("qualified_at"),
                (F.size(seen_times) == periods).alias("is_complete"),
            )
        )
        # Commit the first-seen records last so that a replayed batch detects the same changes.
        qualified_table.append(updated_states, batch_id)
        first_seen_table.append(merged.filter(is_changed).drop("known_at"), batch_id)
        qualified_table.compact(_merge_completeness_states, COMPACT_AFTER_APPENDS)
        first_seen_table.compact(_aggregate_first_seen, COMPACT_AFTER_APPENDS)

    return start_foreach_batch(raw, path, process_batch, trigger)


def read_qualified_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Return the pairs that have reached the required number of periods and when they qualified.

    ``is_complete`` is true for pairs with exactly the required number.
    """
    return _merge_completeness_states(load_table(spark, f"{path}/qualified"))


def _sum_with_decay(
    terms: DataFrame, last_ds: Column, keys: Sequence[str] = NODE_KEYS
) -> DataFrame:
    """Sum ``y_hat`` per series, exponentially decaying each term from its date to ``last_ds``."""
    decay_factor = F.pow(1 - F.col("alpha"), F.datediff(last_ds, "last_ds"))
    return terms.groupBy(*keys, "alpha").agg(
        last_ds.alias("last_ds"), F.sum(F.col("y_hat") * decay_factor).alias("y_hat")
    )


def _compute_current_levels(terms: DataFrame) -> DataFrame:
    return _sum_with_decay(terms, Calendar.of(terms, "last_ds").last_ds)


def start_smoothed_levels(
    raw: DataFrame,
    path: str,
    alpha: float = 0.1,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Track exponentially smoothed daily sales per node; see :func:`read_smoothed_levels`.

    With an initial level of 0, the smoothed level is a sum of all sales, each decayed by its age.
    Each batch therefore appends one dated term per affected node, and late rows need no replay.
    """
    table = VersionedTable(raw.sparkSession, f"{path}/levels")

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        last_ds = get_sales_calendar(batch).last_ds
        terms = clean_sales(batch).withColumns(
            {"alpha": F.lit(alpha), "last_ds": F.col("ds"), "y_hat": alpha * F.col("y")}
        )
        node_ids = F.explode(path_ids(F.lit(ROOT_LABEL), *PAIR_KEYS))
        pair_terms = _sum_with_decay(terms, last_ds, PAIR_KEYS).withColumn(
            "unique_id", node_ids
        )
        table.append(_sum_with_decay(pair_terms, last_ds), batch_id)
        table.compact(_compute_current_levels, COMPACT_AFTER_APPENDS)

    return start_foreach_batch(raw, path, process_batch, trigger)


def read_smoothed_levels(spark: SparkSession, path: str) -> DataFrame:
    """Return each node's smoothed level ``y_hat`` as of ``last_ds``, the latest date with sales."""
    return _compute_current_levels(load_table(spark, f"{path}/levels")).drop("alpha")
