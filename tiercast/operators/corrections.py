"""Apply late-arriving corrections to a pair's daily totals.

A correction upserts or deletes a daily total. For each pair and day, the highest ``correction_id``
takes precedence regardless of arrival order. Deletions are kept as tombstones (``is_deleted``), so
an older correction that arrives out of order cannot restore the row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import ROOT_LABEL, ancestor_at, node_id
from tiercast.functions.numbers import is_finite, null_to_zero
from tiercast.operators.series import PAIR_KEYS, PAIR_DAY_KEYS


def _rejection_reason() -> Column:
    change_type = F.col("change_type")
    has_null_key = (
        F.col("shop_id").isNull() | F.col("item_id").isNull() | F.col("ds").isNull()
    )
    return (
        F.when(has_null_key, "missing_key")
        .when(
            change_type.isNull() | ~change_type.isin("set", "delete"),
            "unknown_change_type",
        )
        .when((change_type == "set") & ~is_finite("item_cnt_day"), "bad_quantity")
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that fail validation, with a rejection ``reason``."""
    return corrections.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return valid corrections: keys, ``correction_id``, ``is_deleted`` and new ``y`` (null if deleted)."""
    is_deleted = F.col("change_type") == "delete"
    return corrections.filter(_rejection_reason().isNull()).select(
        *PAIR_DAY_KEYS,
        "correction_id",
        is_deleted.alias("is_deleted"),
        F.when(~is_deleted, F.col("item_cnt_day")).alias("y"),
    )


def to_uncorrected_rows(daily_totals: DataFrame) -> DataFrame:
    """Convert daily totals to the :func:`get_valid_corrections` schema; any correction overrides them."""
    null_id = F.lit(None).cast("bigint").alias("correction_id")
    return daily_totals.select(
        *PAIR_DAY_KEYS, null_id, F.lit(False).alias("is_deleted"), "y"
    )


def keep_latest_corrections(corrections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the row with the highest ``correction_id`` per pair and day, plus ``extra_aggs``."""
    latest_id = F.max("correction_id")
    y = F.when(latest_id.isNull(), F.max("y")).otherwise(F.max_by("y", "correction_id"))
    return corrections.groupBy(*PAIR_DAY_KEYS).agg(
        latest_id.alias("correction_id"),
        y.isNull().alias("is_deleted"),
        y.alias("y"),
        *extra_aggs,
    )


def to_leaf_corrections(latest_corrections: DataFrame) -> DataFrame:
    """Key the latest corrections by leaf ``unique_id``, setting ``new_y`` to 0 for deletions."""
    leaf_id = node_id(F.lit(ROOT_LABEL), *PAIR_KEYS).alias("unique_id")
    return latest_corrections.select(
        leaf_id, "ds", "correction_id", null_to_zero("y").alias("new_y")
    )


def compute_node_patches(
    leaf_series: DataFrame, leaf_corrections: DataFrame
) -> DataFrame:
    """Compute ``y_before`` and ``y_after`` for each node and day affected by a leaf's ``new_y``.

    ``leaf_series`` contains the stored leaves, keyed by ``unique_id``, for at least the corrected
    days. Parents are recomputed from their leaves, so repeated patches accumulate no rounding error.
    """
    is_corrected = F.col("new_y").isNotNull()
    # Uncorrected leaves only contribute to their parents, which are pre-aggregated before the shuffle.
    max_depth = F.when(is_corrected, len(PAIR_KEYS) + 1).otherwise(len(PAIR_KEYS))
    stored = leaf_series.join(
        leaf_corrections, ["unique_id", "ds"], "left"
    ).withColumns(
        {
            "y_after": F.when(is_corrected, 0.0).otherwise(F.col("y")),
            "corrections": F.lit(0),
        }
    )
    updates = leaf_corrections.withColumns(
        {"y": F.lit(0.0), "y_after": F.col("new_y"), "corrections": F.lit(1)}
    )
    return (
        stored.unionByName(updates)
        .withColumn("depth", F.explode(F.sequence(F.lit(1), max_depth)))
        .groupBy(ancestor_at("unique_id", F.col("depth")).alias("unique_id"), "ds")
        .agg(
            F.sum("y").alias("y_before"),
            F.sum("y_after").alias("y_after"),
            F.sum("corrections").alias("corrections"),
        )
        .filter(F.col("corrections") > 0)
    )
