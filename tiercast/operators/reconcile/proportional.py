"""Single-level reconciliation methods: bottom-up, top-down and middle-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import ancestor_at
from tiercast.functions.numbers import finite_or_zero, floor_at_zero, null_to_zero
from tiercast.operators.reconcile.tree import build_forecast_tree
from tiercast.operators.skew import salted_lookup
from tiercast.runtime.workspace import checkpoint


def bottom_up(forecasts: DataFrame) -> DataFrame:
    """Sum leaf forecasts, floored at 0, up the hierarchy. ``gap`` is ``y_hat - y_rec``."""
    tree = build_forecast_tree(forecasts, leaf_sums={"y_rec": floor_at_zero("y_hat")})
    return tree.withColumn("gap", F.col("y_hat") - F.col("y_rec"))


def _disaggregate(tree: DataFrame, depth: int, amount: Column) -> DataFrame:
    """Allocate the ``amount`` at ``depth`` to the nodes at or below it in proportion to ``weight``.

    If all the weights under a node are 0, its amount is split equally among its leaves.
    """
    sources = tree.filter(F.col("depth") == depth).select(
        "ds",
        F.col("unique_id").alias("source_id"),
        amount.alias("amount"),
        F.col("weight").alias("all_weight"),
        F.col("leaves").alias("all_leaves"),
    )
    share = F.coalesce(
        F.try_divide("weight", "all_weight"), F.col("leaves") / F.col("all_leaves")
    )
    nodes = tree.filter(F.col("depth") >= depth)
    nodes = nodes.withColumn("source_id", ancestor_at("unique_id", depth))
    joined = salted_lookup(nodes, sources, ["ds", "source_id"], "unique_id", "inner")
    return joined.select(*tree.columns, (F.col("amount") * share).alias("y_rec"))


def top_down(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Disaggregate the root forecast in proportion to the leaves' historical sales.

    ``y_rec`` is null if the root has no forecast.
    """
    sales_totals = history.groupBy("unique_id").agg(
        F.sum(finite_or_zero("y")).alias("sold")
    )
    weighted = forecasts.join(sales_totals, "unique_id", "left")
    tree = build_forecast_tree(
        weighted, leaf_sums={"weight": floor_at_zero(null_to_zero("sold"))}
    )
    return _disaggregate(checkpoint(tree.drop("sold")), 1, floor_at_zero("y_hat"))


def middle_out(forecasts: DataFrame, depth: int = 2) -> DataFrame:
    """Disaggregate the forecasts at ``depth`` by leaf forecast proportions, and sum them upwards.

    Leaves under a node without a forecast keep their own forecasts, floored at 0.
    """
    tree = checkpoint(
        build_forecast_tree(forecasts, leaf_sums={"weight": floor_at_zero("y_hat")})
    )
    amount = F.coalesce(floor_at_zero("y_hat"), "weight")
    upper_tree = tree.filter(F.col("depth") <= depth).select(
        "unique_id", "ds", "y_hat", "weight", (F.col("depth") == depth).alias("is_leaf")
    )
    ancestors = build_forecast_tree(upper_tree, leaf_sums={"y_rec": amount}).filter(
        F.col("depth") < depth
    )
    columns = ["unique_id", "ds", "y_hat", "y_rec"]
    return (
        _disaggregate(tree, depth, amount)
        .select(*columns)
        .unionByName(ancestors.select(*columns))
    )
