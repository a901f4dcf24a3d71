"""Coherent integer rounding of forecasts using the largest remainder method."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import parent_of
from tiercast.functions.numbers import finite_or_zero
from tiercast.operators.hierarchy import aggregate_levels
from tiercast.operators.ranking import rank_within_groups
from tiercast.runtime.workspace import checkpoint

DEMAND_DECIMALS = 4


def round_coherently(
    forecasts: DataFrame, levels: Sequence[str], value_col: str = "y_rec"
) -> DataFrame:
    """Return each node's total ``demand`` and the integer ``units`` allocated to it.

    A root's demand is rounded half up. Each child gets its demand rounded down, and the parent's
    remaining units go to the children with the largest remainders; ties go to the lower key.
    Decimal arithmetic keeps the result independent of summation order.
    """
    exact_sum = F.sum(finite_or_zero(value_col).cast("decimal(38,16)"))
    leaves = forecasts.groupBy(*levels).agg(
        F.round(F.greatest(exact_sum, F.lit(0)), DEMAND_DECIMALS).alias("demand")
    )
    nodes = aggregate_levels(
        leaves, levels, [], F.sum("demand").alias("demand")
    ).withColumns(
        {"parent_id": parent_of("unique_id"), "whole": F.floor("demand").cast("bigint")}
    )
    nodes = checkpoint(nodes)
    children = nodes.filter(F.col("depth") > 1)
    allocated_units = children.groupBy("parent_id").agg(
        F.sum("whole").alias("handed_out")
    )
    remainder = F.col("demand") - F.col("whole")
    ranked = rank_within_groups(children, ["parent_id"], [remainder.desc(), *levels])

    roots = nodes.filter(F.col("depth") == 1)
    rounded = [
        roots.select(
            "unique_id", "demand", F.round("demand").cast("bigint").alias("units")
        )
    ]
    for depth in range(2, len(levels) + 1):
        remaining_units = (
            rounded[-1]
            .withColumnRenamed("unique_id", "parent_id")
            .join(allocated_units, "parent_id")
            .select("parent_id", (F.col("units") - F.col("handed_out")).alias("spare"))
        )
        units = F.col("whole") + (F.col("rank") <= F.col("spare")).cast("bigint")
        level_nodes = ranked.filter(F.col("depth") == depth).join(
            remaining_units, "parent_id"
        )
        rounded.append(level_nodes.select("unique_id", "demand", units.alias("units")))
    all_levels = reduce(DataFrame.unionByName, rounded)
    return all_levels.withColumn("demand", F.col("demand").cast("double"))
