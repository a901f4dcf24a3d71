"""Least-squares reconciliation of trees of any depth, with an optional non-negativity constraint.

Each day's leaf values minimise the sum of ``(target - y_rec)^2 / variance`` over the nodes that
have a forecast (Hyndman et al., 2011; Wickramasuriya, Turlach and Hyndman, 2020). All variants
share the exact solver in :mod:`tiercast.operators.reconcile.passes`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.numbers import finite_or_null, floor_at_zero
from tiercast.operators.reconcile.passes import solve_trees
from tiercast.operators.reconcile.tree import DAY_KEYS


def reconcile_least_squares(
    tree: DataFrame,
    target: Column,
    variance: Column | None = None,
    nonnegative: bool = False,
    by: Sequence[str] = DAY_KEYS,
) -> DataFrame:
    """Add ``y_rec`` to a forecast tree. An ancestor with a null ``target`` just sums its leaves.

    ``variance`` defaults to 1 and must be positive, except that 0 fixes a root at its target.
    """
    variance = F.lit(1.0) if variance is None else variance.cast("double")
    nodes = tree.withColumns({"targets": F.array(target), "variance": variance})
    reconciled = solve_trees(nodes, by, nonnegative)
    return reconciled.select(*tree.columns, F.col("values")[0].alias("y_rec"))


def ordinary(tree: DataFrame) -> DataFrame:
    """Reconcile by ordinary least squares, weighting all nodes equally. Results may be negative."""
    return reconcile_least_squares(tree, F.col("y_hat"))


def nonnegative(
    tree: DataFrame, by: Sequence[str] = DAY_KEYS, clip_base: bool = True
) -> DataFrame:
    """Reconcile by non-negative least squares, which differs from clipping negative results.

    With ``clip_base``, negative base forecasts are treated as 0; ``y_hat`` itself is unchanged.
    """
    target = floor_at_zero("y_hat") if clip_base else F.col("y_hat")
    return reconcile_least_squares(tree, target, nonnegative=True, by=by)


def structural_weights(tree: DataFrame) -> DataFrame:
    """Reconcile by non-negative least squares with structural scaling.

    Each node's variance is its leaf count, so no level dominates.
    """
    return reconcile_least_squares(
        tree, floor_at_zero("y_hat"), F.col("leaves"), nonnegative=True
    )


def fixed_total(tree: DataFrame) -> DataFrame:
    """Reconcile by non-negative least squares, fixing each root at its forecast if it has one."""
    variance = F.when(F.col("depth") == 1, 0.0).otherwise(1.0)
    return reconcile_least_squares(
        tree, floor_at_zero("y_hat"), variance, nonnegative=True
    )


def variance_weights(tree: DataFrame, models: DataFrame) -> DataFrame:
    """Reconcile with inverse-variance weights, so the noisiest nodes are adjusted most.

    ``models`` has one row per node. ``error_variance`` is on the scale of the data, and falls back
    to the leaf count when a node has no finite, positive variance.
    """
    scale = F.when(F.col("error_type") == "M", F.pow("level_state", 2)).otherwise(1.0)
    valid_variances = models.select(
        "unique_id", finite_or_null(F.col("sigma2") * scale).alias("error_variance")
    ).filter(F.col("error_variance") > 0)
    weighted = tree.join(valid_variances, "unique_id", "left").withColumn(
        "error_variance", F.coalesce("error_variance", "leaves")
    )
    return reconcile_least_squares(weighted, F.col("y_hat"), F.col("error_variance"))


def reconcile_nonnegative_draws(tree: DataFrame, num_draws: int) -> DataFrame:
    """Apply :func:`nonnegative` reconciliation independently to each index of the ``draws`` arrays.

    A leaf's draws stay in one array and are stored without repartitioning. Siblings should be
    co-located in the input, so that each iteration shuffles only a few partial sums per parent and
    draw instead of one from every task.
    """
    null_targets = F.array_repeat(F.lit(None).cast("double"), num_draws)
    targets = F.coalesce(F.transform("draws", floor_at_zero), null_targets)
    nodes = tree.withColumns({"targets": targets, "variance": F.lit(1.0)}).drop("draws")
    reconciled = solve_trees(nodes, DAY_KEYS, nonnegative=True)
    return reconciled.withColumnRenamed("values", "draws").select(*tree.columns)
