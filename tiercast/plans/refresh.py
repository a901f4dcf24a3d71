"""Incrementally update the node series of the complete pairs as sales batches arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.stretches import chunk_start_date, sum_into_chunk
from tiercast.operators.hierarchy import aggregate_levels, hierarchy_rollup
from tiercast.operators.panel import DEFAULT_PERIODS, add_total_level
from tiercast.operators.sales import PERIOD_COLUMN, clean_sales
from tiercast.operators.series import (
    PAIR_KEYS,
    PAIR_DAY_KEYS,
    ROWS_PER_TASK,
    Calendar,
    aggregate_daily,
    filter_series,
    spread,
    estimate_aggregation_partitions,
)
from tiercast.operators.skew import hash_bucket
from tiercast.runtime.workspace import materialize_to_parquet
from tiercast.sources.bundle import DEFAULT_LEVELS
from tiercast.sources.stored_table import COMPACT_AFTER_APPENDS, BatchId, VersionedTable

# Daily rows are sorted by their pair's hash bucket, so a scan for a few pairs skips most pages.
PAIR_BUCKETS = 1024


class HierarchyStore:
    """Three versioned tables under one path, each updated incrementally from the previous one.

    ``pair_days`` holds each batch's daily totals, since any pair may qualify later and need a full
    backfill. ``pairs`` gets a new row for each pair in a batch, with its periods and its current and
    previous date ranges. ``node_series`` holds the zero-filled series and is updated with each
    batch's delta. Each table tracks its committed batches, and a raw batch is read exactly once.
    """

    def __init__(self, spark: SparkSession, path: str, periods: int = DEFAULT_PERIODS):
        self.periods = periods
        self.pair_days = VersionedTable(spark, f"{path}/pair_days")
        self.pairs = VersionedTable(spark, f"{path}/pairs")
        self.node_series = VersionedTable(spark, f"{path}/node_series", "ds")

    def load(self, batch: str, raw: DataFrame) -> None:
        """Ingest a named batch of raw sales, skipping it if it has already been loaded."""
        self._catch_up()
        daily = aggregate_daily(
            clean_sales(raw),
            [*PAIR_KEYS, PERIOD_COLUMN],
            estimate_aggregation_partitions(raw),
        )
        daily = daily.select(*PAIR_DAY_KEYS, PERIOD_COLUMN, "y")
        bucketed = daily.withColumns(
            {"batch": F.lit(batch), "bucket": hash_bucket(PAIR_BUCKETS, *PAIR_KEYS)}
        )
        self.pair_days.append(
            bucketed.sortWithinPartitions("bucket", *PAIR_DAY_KEYS), BatchId(batch)
        )
        self._catch_up()
        self.pairs.compact(_get_latest_states, COMPACT_AFTER_APPENDS)

    def read(self) -> DataFrame:
        """Read the series of every complete pair, its shop and the total, on a shared calendar."""
        return self.node_series.read()

    def _catch_up(self) -> None:
        """Process any batch committed to ``pair_days`` but not yet to ``node_series``."""
        for batch in self.pair_days.loads().keys() - self.node_series.loads().keys():
            self._update_pairs(batch)
            self.node_series.merge(self._changes(batch), _apply_changes, BatchId(batch))

    def _update_pairs(self, batch: str) -> None:
        incoming = (
            self.pair_days.read()
            .filter(F.col("batch") == batch)
            .groupBy(*PAIR_KEYS, PERIOD_COLUMN)
            .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
            .withColumn("periods", F.array_compact(F.array(PERIOD_COLUMN)))
            .select(
                *PAIR_KEYS,
                "periods",
                "first_ds",
                "last_ds",
                F.lit(False).alias("is_leaf"),
            )
        )
        revision = F.lit(len(self.pairs.loads()))
        incoming = materialize_to_parquet(
            incoming.withColumn("revision", revision), "arrived"
        )
        stored_states = filter_series(
            self.pairs.read_or_empty(incoming), incoming.select(*PAIR_KEYS)
        )
        latest_states = _get_latest_states(stored_states.select(*incoming.columns))
        was_leaf = F.col("is_leaf")
        merged = (
            latest_states.unionByName(incoming)
            .groupBy(*PAIR_KEYS)
            .agg(
                F.array_distinct(F.flatten(F.collect_list("periods"))).alias("periods"),
                F.min("first_ds").alias("first_ds"),
                F.max("last_ds").alias("last_ds"),
                F.bool_or(was_leaf).alias("was_leaf"),
                F.min(F.when(was_leaf, F.col("first_ds"))).alias("old_first_ds"),
                F.max(F.when(was_leaf, F.col("last_ds"))).alias("old_last_ds"),
            )
            .withColumns(
                {"is_leaf": F.size("periods") == self.periods, "revision": revision}
            )
        )
        self.pairs.append(merged, BatchId(batch))

    def _leaves(self) -> DataFrame:
        """Return pairs that are leaves before or after the last batch; the scan skips all others."""
        is_or_was_leaf = F.col("is_leaf") | F.col("was_leaf")
        in_last_batch = F.col("revision") == len(self.pairs.loads()) - 1
        column_pairs = [
            ("was_leaf", "is_leaf"),
            ("old_first_ds", "first_ds"),
            ("old_last_ds", "last_ds"),
        ]
        previous_values = {
            old: F.when(in_last_batch, F.col(old)).otherwise(F.col(new))
            for old, new in column_pairs
        }
        states = _get_latest_states(
            self.pairs.read().filter(is_or_was_leaf).drop("periods")
        )
        return materialize_to_parquet(
            add_total_level(states.withColumns(previous_values).filter(is_or_was_leaf)),
            "leaves",
        )

    def _changes(self, batch: str) -> DataFrame:
        """Compute the batch's delta per node and day, plus rows to insert or delete (``is_gone``)."""
        is_leaf = F.col("is_leaf")
        was_leaf = F.col("was_leaf")
        leaves = self._leaves()
        *bounds, changed_buckets, leaf_count = leaves.agg(
            F.min("old_first_ds"),
            F.max("old_last_ds"),
            F.min(F.when(is_leaf, F.col("first_ds"))),
            F.max(F.when(is_leaf, F.col("last_ds"))),
            F.collect_set(
                F.when(is_leaf != was_leaf, hash_bucket(PAIR_BUCKETS, *PAIR_KEYS))
            ),
            F.count("*"),
        ).first()

        # Add the full history of new leaves, and subtract the prior history of removed leaves.
        is_new = F.col("batch") == batch
        history = self.pair_days.read().filter(
            is_new | F.col("bucket").isin(changed_buckets)
        )
        sign = is_leaf.cast("int") - (was_leaf & ~is_new).cast("int")
        leaf_deltas = history.join(leaves, list(PAIR_KEYS)).filter(sign != 0)
        leaf_deltas = leaf_deltas.withColumn("y", sign * F.col("y"))
        node_deltas = hierarchy_rollup(leaf_deltas, DEFAULT_LEVELS).drop("depth")
        changed_days = _find_changed_node_days(
            leaves, Calendar(*bounds[:2]), Calendar(*bounds[2:]), leaf_count
        )
        return node_deltas.withColumn("is_gone", F.lit(False)).unionByName(changed_days)


def _get_latest_states(pairs: DataFrame) -> DataFrame:
    value_columns = [name for name in pairs.columns if name not in PAIR_KEYS]
    return pairs.groupBy(*PAIR_KEYS).agg(
        *[F.max_by(name, "revision").alias(name) for name in value_columns]
    )


def _find_changed_node_days(
    leaves: DataFrame, old: Calendar, new: Calendar, leaf_count: int
) -> DataFrame:
    """Return a zero-valued row for each node and day in the old or the new table, but not both."""
    nodes = aggregate_levels(
        leaves,
        DEFAULT_LEVELS,
        [],
        F.bool_or("was_leaf").alias("was_node"),
        F.bool_or("is_leaf").alias("is_node"),
    )

    def subtract_calendar(calendar: Calendar, other: Calendar) -> Column:
        return F.array_except(calendar.all_days(), other.all_days())

    days = (
        F.when(~F.col("was_node"), new.all_days())
        .when(~F.col("is_node"), old.all_days())
        .otherwise(F.concat(subtract_calendar(old, new), subtract_calendar(new, old)))
    )
    is_deleted = ~(F.col("is_node") & new.contains())
    num_partitions = 1 + leaf_count * max(old.days, new.days) // ROWS_PER_TASK
    node_days = spread(nodes, "unique_id", tasks=num_partitions).withColumn(
        "ds", F.explode(days)
    )
    return node_days.select(
        "unique_id", "ds", F.lit(0.0).alias("y"), is_deleted.alias("is_gone")
    )


def _apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply deltas and deletes to the stored series, shuffling multi-day chunks, not daily rows."""
    position = F.col("position")
    deletion_bitmask = F.bit_or(F.expr("shiftleft(CAST(is_gone AS BIGINT), position)"))
    return (
        stored.withColumn("is_gone", F.lit(False))
        .unionByName(changes)
        .withColumn("start", chunk_start_date("ds"))
        .withColumn("position", F.datediff("ds", "start"))
        .groupBy("unique_id", "start")
        .agg(
            sum_into_chunk("y", "position").alias("y"),
            deletion_bitmask.alias("gone_days"),
        )
        .select(
            "unique_id", "start", "gone_days", F.posexplode("y").alias("position", "y")
        )
        .filter(F.col("y").isNotNull() & (F.getbit("gone_days", position) == 0))
        .select("unique_id", F.date_add("start", position).alias("ds"), "y")
    )
