"""Minimum-trace reconciliation with a shrunk error covariance (Wickramasuriya et al., 2019).

The covariance matrix has an entry for every pair of nodes, so it is never materialized. It is
represented as ``diag(variance) + loadings @ loadings.T``, where a node's loadings are its scaled
historical errors. The optimum is then ordinary weighted reconciliation of
``y_hat - loadings . z``. The factor vector ``z`` solves a small ridge regression for each day,
which regresses the parent-child forecast residuals on the corresponding residuals of the loadings.

Time and memory scale with nodes times historical days, never quadratically with the node count.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.node_ids import parent_of
from tiercast.functions.numbers import null_to_zero
from tiercast.kernels.arrow import lookup_indices, to_lists, to_matrix, to_vector
from tiercast.operators.blocks import map_blocks
from tiercast.operators.reconcile.least_squares import reconcile_least_squares
from tiercast.operators.series import Calendar, pack_series
from tiercast.runtime.workspace import checkpoint

# Target number of nodes per bucket; a task multiplies one bucket's loadings at a time.
BUCKET_NODES = 5_000
# Maximum number of salts for pre-aggregating a parent's children or a day's parents.
MAX_SALTS = 1_024

_LINEAR_TERMS_SCHEMA = "parent_id string, days array<date>, totals array<double>, slope double, loadings array<double>"


def _fit_error_model(history: DataFrame, shrinkage: float) -> DataFrame:
    """Estimate each node's ``loadings`` and idiosyncratic ``variance`` from first differences."""

    def fit_block(y: np.ndarray, block: pa.RecordBatch) -> Mapping[str, np.ndarray]:
        errors = np.diff(y, axis=0)
        return {
            "loadings": errors * math.sqrt((1 - shrinkage) / len(errors)),
            "variance": shrinkage * (errors**2).mean(axis=0),
        }

    packed = pack_series(history).select("unique_id", "y")
    return map_blocks(packed, fit_block, "loadings array<double>, variance double")


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("unique_id"), F.lit(num_buckets))


def _sum_linear_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the linear terms of one parent's children by day. An input row may cover many days."""
    sums_by_day: dict[np.datetime64, np.ndarray] = {}
    for batch in batches:
        parent_id = batch["parent_id"][0]
        days, day_indices = np.unique(
            to_vector(pc.list_flatten(batch["days"])), return_inverse=True
        )
        day_mask = np.zeros((len(days), len(batch)))
        day_mask[day_indices, to_vector(pc.list_parent_indices(batch["days"]))] = 1.0
        totals = np.bincount(day_indices, to_vector(pc.list_flatten(batch["totals"])))
        coefficients = np.column_stack(
            [to_vector(batch["slope"]), to_matrix(batch["loadings"])]
        )
        for day, terms in zip(days, np.column_stack([totals, day_mask @ coefficients])):
            sums_by_day[day] = sums_by_day.get(day, 0.0) + terms
    summed_terms = np.stack(list(sums_by_day.values()))
    yield pa.record_batch(
        {
            "parent_id": pa.repeat(parent_id, len(sums_by_day)),
            "days": to_lists(np.array(list(sums_by_day))[:, None]),
            "totals": to_lists(summed_terms[:, :1]),
            "slope": summed_terms[:, 1],
            "loadings": to_lists(summed_terms[:, 2:]),
        }
    )


def _compute_parent_residuals(
    child_terms: DataFrame, parents: DataFrame, num_salts: int
) -> DataFrame:
    """Sum the children's linear terms per parent and day, and compute the parent's residuals."""
    if num_salts > 1:
        salted = child_terms.withColumn("salt", _hash_bucket(num_salts)).groupBy(
            "parent_id", "salt"
        )
        child_terms = salted.applyInArrow(_sum_linear_terms, _LINEAR_TERMS_SCHEMA)
    child_sums = (
        child_terms.groupBy("parent_id")
        .applyInArrow(_sum_linear_terms, _LINEAR_TERMS_SCHEMA)
        .select(
            F.col("parent_id").alias("unique_id"),
            F.col("days")[0].alias("ds"),
            F.col("totals")[0].alias("total"),
            "slope",
            F.col("loadings").alias("summed_loadings"),
        )
    )
    y_hat = F.element_at(F.map_from_arrays("days", "totals"), F.col("ds"))
    return child_sums.join(parents, "unique_id").select(
        *child_sums.columns,
        (y_hat - F.col("total")).alias("gap"),
        F.zip_with(
            "loadings", "summed_loadings", lambda parent, child_sum: parent - child_sum
        ).alias("gaps"),
        (F.col("variance") + F.col("slope")).alias("spread"),
    )


def _compute_parent_linear_terms(level: DataFrame) -> DataFrame:
    """Compute each parent's linear terms by weighting its children's with its forecast, if any."""
    weight = F.col("pull")
    parent_weight = F.when(
        F.col("gap").isNotNull(), F.col("slope") / F.col("spread")
    ).otherwise(0.0)
    loadings = F.zip_with(
        "summed_loadings",
        "gaps",
        lambda child_sum, residual: child_sum + weight * residual,
    )
    return level.withColumn("pull", parent_weight).select(
        "unique_id",
        parent_of("unique_id").alias("parent_id"),
        F.array("ds").alias("days"),
        F.array(F.col("total") + weight * null_to_zero("gap")).alias("totals"),
        (F.col("slope") * (1 - weight)).alias("slope"),
        loadings.alias("loadings"),
    )


def _compress_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress one day's equations by QR decomposition, preserving the least-squares solution.

    The result has at most as many rows as columns.
    """
    compressed = []
    for batch in batches:
        day = batch["ds"][0]
        rows = np.vstack([*compressed, to_matrix(batch["equation"])])
        compressed = [
            np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows
        ]
    yield pa.record_batch(
        {"ds": pa.repeat(day, len(compressed[0])), "equation": to_lists(compressed[0])}
    )


def _solve_ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for day_batch in _compress_equations(batches):
        equations = to_matrix(day_batch["equation"])
        lhs, rhs = equations[:, :-1], equations[:, -1]
        z = lhs.T @ np.linalg.solve(lhs @ lhs.T + np.eye(len(lhs)), rhs)
        yield pa.record_batch({"ds": day_batch["ds"][:1], "z": to_lists(z[None])})


def _solve_common_factors(
    nodes: DataFrame, max_depth: int, num_salts: int
) -> DataFrame:
    """Solve for each day's common factor vector ``z``."""
    leaf_terms = nodes.filter("is_leaf").select(
        "unique_id",
        "depth",
        parent_of("unique_id").alias("parent_id"),
        "days",
        "totals",
        F.col("variance").alias("slope"),
        "loadings",
    )
    levels: list[DataFrame] = []
    for child_depth in range(max_depth, 1, -1):
        child_terms = leaf_terms.filter(F.col("depth") == child_depth).drop("depth")
        if levels:
            child_terms = child_terms.unionByName(
                _compute_parent_linear_terms(levels[-1])
            )
        parents = nodes.filter(~F.col("is_leaf") & (F.col("depth") == child_depth - 1))
        levels.append(
            checkpoint(_compute_parent_residuals(child_terms, parents, num_salts))
        )

    augmented_row = F.concat("gaps", F.array("gap"))
    equation = F.transform(augmented_row, lambda value: value / F.sqrt("spread")).alias(
        "equation"
    )
    with_forecast = reduce(DataFrame.unionByName, levels).filter(
        F.col("gap").isNotNull()
    )
    equations = with_forecast.select(
        "ds", _hash_bucket(num_salts).alias("salt"), equation
    )
    if num_salts > 1:
        salted = equations.groupBy("ds", "salt")
        equations = salted.applyInArrow(
            _compress_equations, "ds date, equation array<double>"
        )
    return equations.groupBy("ds").applyInArrow(
        _solve_ridge, "ds date, z array<double>"
    )


def _apply_factor_loadings(nodes: pa.Table, shared: pa.Table) -> pa.Table:
    """Return one row per node and day with the dot product of its loadings and that day's ``z``."""
    node_indices = pc.list_parent_indices(nodes["days"].combine_chunks())
    days = pc.list_flatten(nodes["days"])
    # Days on which no parent has a forecast have no z and map to the extra column of zeros.
    products = np.zeros((len(nodes), len(shared) + 1))
    if len(nodes) and len(shared):
        products[:, :-1] = to_matrix(nodes["loadings"]) @ to_matrix(shared["z"]).T
    node_columns = {
        name: nodes[name].take(node_indices)
        for name in ("unique_id", "depth", "is_leaf")
    }
    return pa.table(
        {
            **node_columns,
            "ds": days,
            "y_hat": pc.list_flatten(nodes["totals"]),
            "unshared": nodes["variance"].take(node_indices),
            "explained": products[
                to_vector(node_indices), lookup_indices(days, shared["ds"])
            ],
        }
    )


def shrunk_covariance(
    tree: DataFrame,
    history: DataFrame,
    shrinkage: float = 0.5,
    ridge: float = 0.1,
    bucket_nodes: int = BUCKET_NODES,
) -> DataFrame:
    """Reconcile forecasts using a shrinkage estimate of the error covariance in ``history``.

    A node's errors are those of the naive forecast, i.e. its first differences. Off-diagonal
    entries of their uncentred covariance are scaled by ``1 - shrinkage``, and ``ridge`` is added
    to the diagonal. Results may be negative.
    """
    output_cols = ["unique_id", "ds", "y_hat", "y_rec"]
    num_error_days = Calendar.of(history).days - 1
    if num_error_days < 1:
        return reconcile_least_squares(tree, F.col("y_hat")).select(*output_cols)
    nodes = checkpoint(
        tree.groupBy("unique_id", "depth", "is_leaf")
        .agg(F.collect_list(F.struct("ds", "y_hat")).alias("forecasts"))
        .join(_fit_error_model(history, shrinkage), "unique_id", "left")
        .select(
            "unique_id",
            "depth",
            "is_leaf",
            F.col("forecasts.ds").alias("days"),
            F.col("forecasts.y_hat").alias("totals"),
            (null_to_zero("variance") + ridge).alias("variance"),
            F.coalesce("loadings", F.array_repeat(F.lit(0.0), num_error_days)).alias(
                "loadings"
            ),
        )
    )
    node_count, max_depth = nodes.agg(
        F.count("*"), null_to_zero(F.max("depth"))
    ).first()
    if max_depth < 2:
        return tree.withColumn("y_rec", F.col("y_hat")).select(*output_cols)

    num_buckets = math.ceil(node_count / bucket_nodes)
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    common_factors = _solve_common_factors(
        nodes, max_depth, min(num_buckets, MAX_SALTS)
    )
    adjusted = (
        nodes.withColumn("bucket", _hash_bucket(num_buckets))
        .groupBy("bucket")
        .cogroup(common_factors.withColumn("bucket", bucket_ids).groupBy("bucket"))
        .applyInArrow(
            _apply_factor_loadings,
            "unique_id string, depth int, is_leaf boolean, ds date, y_hat double, "
            "unshared double, explained double",
        )
    )
    target = F.col("y_hat") - F.col("explained")
    variance = F.col("unshared")
    # The solver only uses the leaf count to choose the number of salts, so an upper bound suffices.
    adjusted = adjusted.withColumn("leaves", F.lit(node_count).cast("long"))
    return reconcile_least_squares(adjusted, target, variance).select(*output_cols)
