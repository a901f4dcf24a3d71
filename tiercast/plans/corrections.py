"""Apply late-arriving corrections to the stored daily quantities and node series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.node_ids import depth_of
from tiercast.operators.corrections import (
    to_uncorrected_rows,
    get_invalid_corrections,
    to_leaf_corrections,
    compute_node_patches,
    get_valid_corrections,
    keep_latest_corrections,
)
from tiercast.operators.hierarchy import hierarchy_rollup
from tiercast.operators.panel import add_total_level
from tiercast.operators.series import (
    PAIR_DAY_KEYS,
    aggregate_daily,
    filter_series,
    estimate_aggregation_partitions,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.bundle import DEFAULT_LEVELS
from tiercast.sources.stored_table import VersionedTable


def store_quantities(sales: DataFrame, path: str) -> None:
    """Write the table of daily quantities per pair that corrections are merged into."""
    daily = aggregate_daily(sales, tasks=estimate_aggregation_partitions(sales))
    VersionedTable(sales.sparkSession, path, "ds").replace(to_uncorrected_rows(daily))


def quarantine_corrections(corrections: DataFrame, path: str) -> None:
    """Append invalid corrections to the quarantine table, skipping ids it already contains."""
    table = VersionedTable(corrections.sparkSession, path)
    invalid = get_invalid_corrections(corrections)
    table.append(
        invalid.join(table.read_or_empty(invalid), "correction_id", "left_anti")
    )


def merge_corrections(corrections: DataFrame, path: str, quarantine_path: str) -> None:
    """Merge corrections into the stored quantities, rewriting only the affected partitions.

    The merge is atomic and the highest ``correction_id`` takes precedence, so corrections can be
    applied out of order, replayed, or retried after a failure.
    """

    def apply_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
        keys = updates.select(*PAIR_DAY_KEYS)
        resolved = keep_latest_corrections(
            filter_series(stored, keys).unionByName(updates)
        )
        return stored.join(keys, list(PAIR_DAY_KEYS), "left_anti").unionByName(resolved)

    spark = corrections.sparkSession
    table = VersionedTable(spark, path, "ds")
    run_concurrently(
        spark,
        lambda: table.merge(
            keep_latest_corrections(get_valid_corrections(corrections)), apply_updates
        ),
        lambda: quarantine_corrections(corrections, quarantine_path),
    )


def read_current_quantities(spark: SparkSession, path: str) -> DataFrame:
    """Read the quantities, excluding soft-deleted rows; ``correction_id`` is null if uncorrected."""
    stored = VersionedTable(spark, path).read()
    return stored.filter(~F.col("is_deleted")).select(
        *PAIR_DAY_KEYS, "y", "correction_id"
    )


def store_node_totals(sales: DataFrame, path: str) -> None:
    """Write the daily totals of every pair, every shop and the whole chain."""
    totals = hierarchy_rollup(add_total_level(sales), DEFAULT_LEVELS)
    uncorrected = totals.withColumn("correction_id", F.lit(None).cast("bigint"))
    VersionedTable(sales.sparkSession, path, "ds").replace(uncorrected)


def patch_node_totals(corrections: DataFrame, path: str) -> DataFrame:
    """Propagate corrections to the stored node totals; return affected values before and after.

    Each leaf row stores the highest ``correction_id`` applied, so batches can arrive out of order
    or be replayed. Superseded corrections are ignored.
    """
    table = VersionedTable(corrections.sparkSession, path, "ds")
    keys = ["unique_id", "ds"]
    incoming = checkpoint(
        to_leaf_corrections(keep_latest_corrections(get_valid_corrections(corrections)))
    )
    is_leaf = F.col("depth") == len(DEFAULT_LEVELS)
    leaves = table.read(around=incoming).filter(is_leaf)
    applied = leaves.select(*keys, F.col("correction_id").alias("applied_id")).dropna()
    is_current = F.coalesce(F.col("correction_id") >= F.col("applied_id"), F.lit(True))
    updates = checkpoint(incoming.join(applied, keys, "left").filter(is_current))
    patches = checkpoint(
        compute_node_patches(leaves.select(*keys, "y"), updates.select(*keys, "new_y"))
    )
    patched = patches.join(updates, keys, "left").select(
        *keys,
        depth_of("unique_id").alias("depth"),
        F.col("y_after").alias("y"),
        "correction_id"
    )
    table.upsert(patched, keys)
    return patches
