"""Least squares reconciliation for hierarchies of any size, using built-in aggregations.

At the optimum every parent has a *shift*, and a leaf's value is its target plus its variance times
its parent's shift. The sum under a parent is therefore linear in the shift:
``total + slope * shift``. In a bottom-up pass, each parent weights that sum against its target,
giving a shift of ``gain * (its parent's shift) + offset``. Above the roots the shift is 0.

With the non-negativity constraint, leaves whose value would be negative are clamped to 0 and the
pass repeats until the active set is stable. This is Newton's method on a convex, piecewise linear
system: it converges to the exact optimum, usually within ten iterations.

The nodes are materialized once. Each iteration is a single action that reads them and partially
aggregates the leaves per parent before the shuffle, so no task receives all the leaves of a day or
shop. Only parents are written. As long as their shifts fit within the broadcast threshold they are
broadcast, and no iteration shuffles the leaves.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.node_ids import ancestor_at, depth_of, parent_of
from tiercast.functions.numbers import floor_at_zero, null_to_zero, sum_where
from tiercast.operators.skew import (
    NUM_SALTS,
    hash_bucket,
    explode_salts,
    collect_salt_bitmask,
)
from tiercast.runtime.workspace import materialize_with_metrics

MAX_REPEATS = 100
# Relative tolerance within which a leaf that crosses zero is treated as on the constraint boundary.
BOUNDARY_TOLERANCE = 1e-12
# Each parent's leaves get one additional salt per this many values in the largest tree.
VALUES_PER_SALT = 1_000_000
MAX_BROADCAST_SHIFT_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 128

# On a small tree, building expressions costs as much as running them, so iterations reuse steps.
Step = Callable[[DataFrame], DataFrame]


def solve_trees(nodes: DataFrame, by: Sequence[str], nonnegative: bool) -> DataFrame:
    """Add the reconciled ``values`` array to a forecast tree with ``targets`` and ``variance``.

    The arrays must have equal length. Each position in each ``by`` group is solved independently.
    A parent without a forecast has null targets. Variances must be positive, except that a variance
    of 0 fixes a root at its target.
    """
    is_leaf = F.col("is_leaf")
    # Give a parent's own row the same grouping key as its leaves.
    family_id = F.when(is_leaf, parent_of("unique_id")).otherwise(F.col("unique_id"))
    materialized, (max_depth, max_tree_values) = materialize_with_metrics(
        nodes.withColumn("family", family_id),
        "nodes",
        F.max("depth"),
        F.max(F.col("leaves") * F.size("targets")),
    )
    num_salts = min(NUM_SALTS, 1 + (max_tree_values or 0) // VALUES_PER_SALT)
    materialized = materialized.withColumn("salt", hash_bucket(num_salts, "unique_id"))
    sum_leaves = _make_linear_terms_step(by)
    solve_shifts = _make_shift_step(by, max((max_depth or 0) - 1, 1))
    salt = explode_salts("salts").alias("salt")

    def join_shifts(parents: DataFrame, use_broadcast: bool = False) -> DataFrame:
        if use_broadcast:
            shifts = F.broadcast(parents.select(*by, "family", "shifts", "sums"))
            return materialized.join(shifts, [*by, "family"], "left")
        replicated = parents.select(*by, "family", "shifts", "sums", salt)
        return materialized.join(replicated, [*by, "family", "salt"], "left")

    def compute_leaf_value(target: Column, position: Column) -> Column:
        return target + F.col("variance") * null_to_zero(F.get("shifts", position))

    values = F.when(is_leaf, F.transform("targets", compute_leaf_value)).otherwise(
        F.col("sums")
    )
    unshifted = materialized.withColumn("shifts", F.lit(None).cast("array<double>"))
    parents = solve_shifts(sum_leaves(unshifted))
    if not nonnegative:
        return join_shifts(parents).withColumn("values", values)
    metrics = F.count_if("leaf_changes_side"), F.sum(
        8 * F.size("shifts") + _ROW_OVERHEAD_BYTES
    )
    for _ in range(MAX_REPEATS):
        parents, (num_unconverged, shift_bytes) = materialize_with_metrics(
            parents, "shifts", *metrics
        )
        with_shifts = join_shifts(
            parents, use_broadcast=(shift_bytes or 0) <= MAX_BROADCAST_SHIFT_BYTES
        )
        if not num_unconverged:
            return with_shifts.withColumn("values", F.transform(values, floor_at_zero))
        parents = solve_shifts(sum_leaves(with_shifts))
    raise RuntimeError(f"reconciliation did not settle in {MAX_REPEATS} repeats")


def _make_linear_terms_step(by: Sequence[str]) -> Step:
    """Build a step that sums the linear terms of unclamped leaves per parent and position.

    The step also computes the range of shifts over which the active set stays the same.
    """
    is_leaf = F.col("is_leaf")
    zero_crossing = -F.try_divide("at.target", "variance")
    is_clamped = F.coalesce(F.col("at.shift") < zero_crossing, F.lit(False))
    is_free = is_leaf & ~is_clamped
    target_shift_pairs = F.arrays_zip(
        F.col("targets").alias("target"), F.coalesce("shifts", F.array()).alias("shift")
    )
    positions = F.posexplode(target_shift_pairs).alias("position", "at")
    aggregates = (
        F.max(F.when(~is_leaf, F.col("at.target"))).alias("target"),
        F.max(F.when(~is_leaf, F.col("variance"))).alias("variance"),
        sum_where(is_free, "at.target").alias("total"),
        sum_where(is_free, "variance").alias("slope"),
        F.max(F.when(is_free, zero_crossing)).alias("lowest_shift"),
        F.min(F.when(is_leaf & is_clamped, zero_crossing)).alias("highest_shift"),
        collect_salt_bitmask("salt").alias("salts"),
    )

    def step(nodes: DataFrame) -> DataFrame:
        exploded = nodes.dropna(subset="family").select("*", positions)
        return exploded.groupBy(*by, "family", "position").agg(*aggregates)

    return step


def _make_shift_step(by: Sequence[str], parent_depth: int) -> Step:
    """Build a step that computes each parent's ``shifts``, ``sums`` and active set change flag.

    Each parent tracks its shift as ``gain * (the shift above the current level) + shift``, so no
    top-down pass is needed once the root has been processed.
    """
    tree_keys = [*by, "root"]
    initial_columns = {
        "root": ancestor_at("family", 1),
        "depth": depth_of("family"),
        "gain": F.lit(1.0),
        "shift": F.lit(0.0),
        "line": F.struct("total", "slope"),
        **{
            name: ancestor_at("family", depth)
            for depth, name in _ancestor_columns(parent_depth - 1).items()
        },
    }
    level_exprs = [
        (
            _subtree_terms(tree_keys, depth, is_lowest=depth == parent_depth),
            _weight_subtree_terms(depth),
        )
        for depth in range(parent_depth, 0, -1)
    ]
    shift = F.col("shift")
    total = F.col("line.total")
    slope = F.col("line.slope")
    tolerance = BOUNDARY_TOLERANCE * (1 + F.abs(shift))
    active_set_changed = (shift + tolerance < F.col("lowest_shift")) | (
        shift - tolerance > F.col("highest_shift")
    )
    subtree_sum = F.when(slope > 0, total + slope * shift).otherwise(total).alias("sum")
    sorted_results = F.sort_array(
        F.collect_list(F.struct("position", "shift", subtree_sum))
    )
    aggregates = (
        sorted_results["shift"].alias("shifts"),
        sorted_results["sum"].alias("sums"),
        F.bool_or(active_set_changed).alias("leaf_changes_side"),
    )

    def step(linear_terms: DataFrame) -> DataFrame:
        parents = linear_terms.withColumns(initial_columns).repartition(*tree_keys)
        for subtree_terms, weighted_terms in level_exprs:
            parents = parents.withColumn("top", subtree_terms).withColumns(
                weighted_terms
            )
        return parents.groupBy(*tree_keys, "family", "salts").agg(*aggregates)

    return step


def _ancestor_columns(depth: int) -> dict[int, str]:
    """Map each level below the root, down to ``depth``, to its ancestor column name.

    Each level's window keys are a prefix of those of the level below, so all levels share one sort.
    """
    return {level: f"ancestor_{level}" for level in range(2, depth + 1)}


def _subtree_terms(tree: Sequence[str], depth: int, is_lowest: bool) -> Column:
    """Return the subtree's linear terms, target and variance for the ancestor at ``depth``."""
    is_subtree_root = F.col("depth") == depth
    if is_lowest:
        return F.when(is_subtree_root, F.struct("total", "slope", "target", "variance"))
    subtree_window = Window.partitionBy(
        *tree, "position", *_ancestor_columns(depth).values()
    )
    return F.struct(
        F.sum(F.col("total") + F.col("slope") * F.col("shift"))
        .over(subtree_window)
        .alias("total"),
        F.sum(F.col("slope") * F.col("gain")).over(subtree_window).alias("slope"),
        F.max(F.when(is_subtree_root, F.col("target")))
        .over(subtree_window)
        .alias("target"),
        F.max(F.when(is_subtree_root, F.col("variance")))
        .over(subtree_window)
        .alias("variance"),
    )


def _weight_subtree_terms(depth: int) -> dict[str, Column]:
    """Return column updates that weight each subtree's linear terms against its root's target.

    If a fixed root has no free leaves, all of its leaves stay clamped.
    """
    subtree = F.col("top")
    is_subtree_root = F.col("depth") == depth
    no_forecast = subtree["target"].isNull()
    total_variance = subtree["variance"] + subtree["slope"]
    gain = F.when(no_forecast, 1.0).otherwise(
        null_to_zero(F.try_divide(subtree["variance"], total_variance))
    )
    offset = F.coalesce(
        F.try_divide(subtree["target"] - subtree["total"], total_variance),
        F.lit(-math.inf),
    )
    return {
        "shift": F.col("shift")
        + F.when(no_forecast, 0.0).otherwise(F.col("gain") * offset),
        "gain": F.col("gain") * gain,
        "line": F.when(is_subtree_root, F.struct("top.total", "top.slope")).otherwise(
            F.col("line")
        ),
    }
