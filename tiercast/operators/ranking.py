"""Exact ranks within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName
from tiercast.runtime.workspace import checkpoint


def rank_within_groups(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``rank`` by ``order``, and ``group_size``. Group keys must be non-null.

    A window would sort each group in a single task. Instead, range partitioning spreads a large
    group over many tasks, which number their rows independently. Only the per-partition counts go
    through a window, to compute the rank offsets.
    """
    slice_keys = [*group_keys, "slice"]
    numbered = checkpoint(
        df.repartitionByRange(*group_keys, *order)
        .sortWithinPartitions(*group_keys, *order)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_keys)
    offsets = (
        numbered.groupBy(*slice_keys)
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .select(
            *slice_keys,
            (
                F.sum("size").over(group_window.orderBy("slice"))
                - F.col("last_position")
            ).alias("offset"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    rank = (F.col("position") + F.col("offset")).alias("rank")
    return numbered.join(offsets, slice_keys).select(*df.columns, rank, "group_size")
