"""Build the forecast tree used in each day's reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import ancestor_at, depth_of
from tiercast.functions.numbers import is_finite

DAY_KEYS = ("ds",)


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the finite ``y_hat`` with the highest ``forecast_id`` for each node and day."""
    return (
        forecasts.filter(is_finite("y_hat"))
        .groupBy("unique_id", "ds")
        .agg(
            F.max("forecast_id").alias("forecast_id"),
            F.max_by("y_hat", "forecast_id").alias("y_hat"),
        )
    )


def flag_leaves_at_depth(forecasts: DataFrame, depth: int = 3) -> DataFrame:
    """Add ``is_leaf`` for a tree whose leaves all have ids of ``depth`` segments."""
    return forecasts.withColumn("is_leaf", depth_of("unique_id") == depth)


def get_ancestor_ids(nodes: DataFrame) -> DataFrame:
    """Return the distinct ids of all ancestors of ``nodes``."""
    depth = depth_of("unique_id")
    return (
        nodes.select("unique_id")
        .distinct()
        .withColumn(
            "depth", F.explode(F.when(depth > 1, F.sequence(F.lit(1), depth - 1)))
        )
        .select(ancestor_at("unique_id", F.col("depth")).alias("unique_id"))
        .distinct()
    )


def flag_childless_leaves(forecasts: DataFrame, known_nodes: DataFrame) -> DataFrame:
    """Add ``is_leaf`` for a ragged hierarchy: a leaf has no descendants in ``known_nodes``."""
    parents = get_ancestor_ids(known_nodes).withColumn("is_leaf", F.lit(False))
    return forecasts.join(parents, "unique_id", "left").fillna({"is_leaf": True})


def build_forecast_tree(
    forecasts: DataFrame,
    by: Sequence[str] = DAY_KEYS,
    leaf_sums: Mapping[str, Column] | None = None,
    shuffle_leaves: bool = True,
) -> DataFrame:
    """Return the leaves and all their ancestors for each ``by`` group, dropping other ids.

    ``forecasts`` must have one row per group and ``unique_id``, with ``is_leaf``. Its other columns
    pass through, and are null for an ancestor with no input row. Adds ``depth``, the number of
    ``leaves`` at or below the node, and each of ``leaf_sums`` summed over those leaves.

    If ``shuffle_leaves`` is false, leaf rows bypass the shuffle and ``forecasts`` is read twice.
    Use this for rows that are wide but cheap to compute.
    """
    passthrough_cols = [
        name for name in forecasts.columns if name not in (*by, "unique_id", "is_leaf")
    ]
    is_leaf = F.col("is_leaf")
    own_depth = F.col("own_depth")
    is_self = F.col("depth") == own_depth
    start_depth = F.when(is_leaf, 1).otherwise(own_depth)
    leaf_values = {
        name: F.when(is_leaf, value) for name, value in (leaf_sums or {}).items()
    }
    paths = (
        forecasts.withColumn("own_depth", depth_of("unique_id"))
        .withColumn("depth", F.explode(F.sequence(start_depth, own_depth)))
        .withColumns(
            {name: F.when(is_self, F.col(name)) for name in passthrough_cols}
            | leaf_values
        )
    )
    nodes = (
        (
            paths
            if shuffle_leaves
            else paths.filter(~(is_self & is_leaf.eqNullSafe(True)))
        )
        .groupBy(
            ancestor_at("unique_id", F.col("depth")).alias("unique_id"), *by, "depth"
        )
        .agg(
            *[F.first(name, True).alias(name) for name in passthrough_cols],
            F.bool_or(is_self & is_leaf).alias("is_leaf"),
            F.count_if(is_leaf).alias("leaves"),
            *[F.sum(name).alias(name) for name in leaf_values],
        )
        .filter(F.col("leaves") > 0)
    )
    if shuffle_leaves:
        return nodes
    leaf_columns = {"depth": depth_of("unique_id"), "leaves": F.lit(1), **leaf_values}
    return nodes.unionByName(forecasts.filter(is_leaf).withColumns(leaf_columns))
