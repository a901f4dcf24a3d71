"""Non-negative least squares where every leaf rolls up to both its shop and its item.

Shops and items don't form a single tree. But for fixed shop and root shifts, each item is a small
independent subproblem with at most one leaf per shop, and can be solved exactly. The leaves are
therefore materialized once, as one row per day and item, and Newton's method finds the few
remaining shifts with one aggregation per step. See :mod:`tiercast.kernels.crossed` for the
numerical routines.
"""

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import (
    ROOT_LABEL,
    SEPARATOR,
    depth_of,
    last_segment,
    node_id,
    parent_of,
)
from tiercast.functions.numbers import floor_at_zero, null_to_zero
from tiercast.kernels.arrow import lookup_indices, to_vector
from tiercast.kernels.crossed import (
    NewtonSolver,
    leaf_values,
    newton_step,
    shop_responses,
)
from tiercast.runtime.workspace import materialize_to_parquet

ITEM_LABEL = "Item"
MAX_STEPS = 200
# A gradient norm below this fraction of a day's largest forecast is floating-point noise.
RELATIVE_NOISE_TOLERANCE = 1e-11
# Every task receives the shifts for all shops and days, and holds a shops-by-shops matrix.
MAX_SHOPS = 5_000
MAX_SHOP_DAYS = 2_000_000

_MATRIX_CELLS = 1 << 21

SearchesByDay = dict[dt.date, NewtonSolver]


def _item_node_id() -> Column:
    return node_id(F.lit(ITEM_LABEL), last_segment("unique_id"))


def _leaf_group_ids() -> Column:
    return F.array(
        "unique_id", parent_of("unique_id"), _item_node_id(), F.lit(ROOT_LABEL)
    )


def _build_crossed_nodes(forecasts: DataFrame) -> DataFrame:
    """Return each day's leaves and the groups that contain them, with a ``target`` column."""
    unique_id = F.col("unique_id")
    is_leaf = F.col("is_leaf")
    is_under_root = unique_id.startswith(ROOT_LABEL + SEPARATOR)
    return (
        forecasts.withColumn("is_leaf", is_under_root & (depth_of(unique_id) == 3))
        .withColumn(
            "group",
            F.explode(F.when(is_leaf, _leaf_group_ids()).otherwise(F.array(unique_id))),
        )
        .groupBy("group", "ds")
        .agg(
            F.max(F.when(F.col("group") == unique_id, F.col("y_hat"))).alias("y_hat"),
            F.bool_or(is_leaf).alias("has_leaf"),
        )
        .filter("has_leaf")
        .select(F.col("group").alias("unique_id"), "ds", "y_hat")
        .withColumn("target", floor_at_zero("y_hat"))
    )


def _build_item_rows(nodes: DataFrame) -> DataFrame:
    """Materialize one row per day and item.

    Each row holds the item's ``target`` and the ``shops`` and ``targets`` arrays of its leaves.
    """
    is_leaf = depth_of("unique_id") == 3
    leaf = F.struct(parent_of("unique_id").alias("shop"), "target")
    leaves = F.collect_list(F.when(is_leaf, leaf))
    items = nodes.groupBy("ds", last_segment("unique_id").alias("item")).agg(
        F.max(F.when(~is_leaf, F.col("target"))).alias("target"),
        leaves["shop"].alias("shops"),
        leaves["target"].alias("targets"),
    )
    return materialize_to_parquet(items.repartitionByRange("ds", "item"), "items")


def _init_searches(upper_nodes: DataFrame) -> tuple[pa.Array, SearchesByDay]:
    """Return the sorted shop ids and a Newton solver for each day."""
    rows = (
        upper_nodes.select("ds", "unique_id", "target")
        .limit(MAX_SHOP_DAYS + 1)
        .collect()
    )
    shop_ids = sorted({row.unique_id for row in rows} - {ROOT_LABEL})
    if len(rows) > MAX_SHOP_DAYS or len(shop_ids) > MAX_SHOPS:
        raise ValueError(
            f"at most {MAX_SHOPS} shops and {MAX_SHOP_DAYS} shop days can be crossed"
        )
    index_by_id = {
        unique_id: index for index, unique_id in enumerate([*shop_ids, ROOT_LABEL])
    }
    solvers = {
        ds: NewtonSolver(np.full(len(index_by_id), np.nan))
        for ds in {row.ds for row in rows}
    }
    for ds, unique_id, target in rows:
        solvers[ds].targets[index_by_id[unique_id]] = target
    return pa.array(shop_ids, pa.string()), solvers


def _solve_item_blocks(
    batches: Iterator[pa.RecordBatch], shop_ids: pa.Array, solvers: SearchesByDay
) -> Iterator[tuple[dt.date, pa.RecordBatch, np.ndarray]]:
    """Yield single-day blocks of items, each with its item-by-shop matrix of leaf values."""
    block_size = max(1, _MATRIX_CELLS // max(len(shop_ids), 1))
    for batch in batches:
        for ds in pc.unique(batch["ds"]).to_pylist():
            day_batch = batch.filter(pc.equal(batch["ds"], ds))
            for start in range(0, len(day_batch), block_size):
                items = day_batch.slice(start, block_size)
                item_indices = np.repeat(
                    np.arange(len(items)), to_vector(items["shops"].value_lengths())
                )
                targets = np.full((len(items), len(shop_ids)), -np.inf)
                shop_indices = lookup_indices(items["shops"].flatten(), shop_ids)
                targets[item_indices, shop_indices] = to_vector(
                    items["targets"].flatten()
                )
                values = leaf_values(
                    targets, to_vector(items["target"]), solvers[ds].shifts
                )
                yield ds, items, values


def _compute_newton_steps(
    items: DataFrame, shop_ids: pa.Array, solvers: SearchesByDay
) -> list[tuple]:
    """Return ``(ds, gradient, step)`` for each day in ``solvers``."""

    def sum_partition_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_day: dict[dt.date, np.ndarray] = {}
        for ds, block, values in _solve_item_blocks(batches, shop_ids, solvers):
            sums_by_day[ds] = sums_by_day.get(ds, 0.0) + shop_responses(
                values, to_vector(block["target"])
            )
        for ds, responses in sums_by_day.items():
            yield pa.record_batch({"ds": [ds], "responses": [responses.tobytes()]})

    def compute_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = 0.0
        for batch in batches:
            ds = batch["ds"][0].as_py()
            responses = sum(
                map(np.frombuffer, batch["responses"].to_pylist()), responses
            )
        solver = solvers[ds]
        responses = responses.reshape(-1, len(shop_ids))
        gradient, step = newton_step(responses, solver.targets, solver.shifts)
        yield pa.record_batch({"ds": [ds], "gradient": [gradient], "step": [step]})

    return (
        items.filter(F.col("ds").isin(list(solvers)))
        .mapInArrow(sum_partition_responses, "ds date, responses binary")
        .groupBy("ds")
        .applyInArrow(
            compute_step, "ds date, gradient array<double>, step array<double>"
        )
        .collect()
    )


def _iterate_until_converged(
    items: DataFrame, shop_ids: pa.Array, solvers: SearchesByDay, tolerance: float
) -> None:
    """Advance all solvers until their gradients are within tolerance, skipping converged days."""
    active_solvers = dict(solvers)
    for _ in range(MAX_STEPS):
        if not active_solvers:
            return
        for ds, gradient, step in _compute_newton_steps(
            items, shop_ids, active_solvers
        ):
            solver = active_solvers[ds]
            noise_floor = RELATIVE_NOISE_TOLERANCE * np.nanmax(
                np.abs([solver.targets, solver.shifts])
            )
            if np.linalg.norm(gradient) <= tolerance + noise_floor:
                del active_solvers[ds]
            else:
                solver.advance(np.array(gradient), np.array(step))
    raise RuntimeError(f"reconciliation did not settle in {MAX_STEPS} steps")


def crossed_groups(forecasts: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Reconcile leaves ``Total/shop/item`` with ``Total/shop``, ``Item/item`` and ``Total``.

    Results are always coherent and non-negative. A day converges when its gradient norm is below
    ``tolerance`` units, which bounds every node's distance from the optimum. The number of items
    is unlimited, but more than ``MAX_SHOPS`` shops raise ``ValueError``.
    """
    nodes = materialize_to_parquet(_build_crossed_nodes(forecasts), "nodes")
    unique_id = F.col("unique_id")
    is_root_or_shop = unique_id.startswith(ROOT_LABEL) & (depth_of(unique_id) < 3)
    items = _build_item_rows(nodes.filter(~is_root_or_shop))
    shop_ids, solvers = _init_searches(nodes.filter(is_root_or_shop))
    _iterate_until_converged(items, shop_ids, solvers, tolerance)

    def emit_positive_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block, values in _solve_item_blocks(batches, shop_ids, solvers):
            item_indices, shop_indices = np.nonzero(values)
            leaves = block.select(["ds", "item"]).take(item_indices)
            leaves = leaves.append_column("shop", shop_ids.take(shop_indices))
            yield leaves.append_column(
                "y_rec", pa.array(values[item_indices, shop_indices])
            )

    node_totals = (
        items.mapInArrow(
            emit_positive_leaves, "ds date, item string, shop string, y_rec double"
        )
        .withColumn("unique_id", node_id("shop", "item"))
        .select(F.explode(_leaf_group_ids()).alias("unique_id"), "ds", "y_rec")
        .groupBy("unique_id", "ds")
        .agg(F.sum("y_rec").alias("y_rec"))
    )
    reconciled = nodes.join(node_totals, ["unique_id", "ds"], "left")
    return reconciled.select(
        "unique_id", "ds", "y_hat", null_to_zero("y_rec").alias("y_rec")
    )
