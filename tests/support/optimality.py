"""Slow reference checks for reconciliation, using explicit summing matrices."""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
import pandas as pd

GroupsOf = Callable[[str], list[str]]


def hierarchy_groups_of(leaf: str) -> list[str]:
    """Return the IDs of a leaf and its ancestors, root first."""
    segments = leaf.split("/")
    return ["/".join(segments[:depth]) for depth in range(1, len(segments) + 1)]


def crossed_groups_of(leaf: str) -> list[str]:
    """Return the IDs of a leaf, its ancestors and its item's aggregate across all shops."""
    return [*hierarchy_groups_of(leaf), f"Item/{leaf.rpartition('/')[2]}"]


def summing_matrix(
    nodes: Sequence[str], leaves: Sequence[str], groups_of: GroupsOf
) -> np.ndarray:
    """Build the node-by-leaf summing matrix; ``nodes`` must be exactly the leaves' groups."""
    groups = [set(groups_of(leaf)) for leaf in leaves]
    assert sorted(nodes) == sorted(set().union(*groups))
    return np.array(
        [[node in group for group in groups] for node in nodes], dtype=float
    )


def exhaustive_optimum(
    matrix: np.ndarray, target: np.ndarray, variance: np.ndarray, nonnegative: bool
) -> np.ndarray:
    """Return the weighted least-squares solution for all nodes.

    If ``nonnegative`` is set, try every active set of leaves fixed at zero.
    """
    has_target = ~np.isnan(target)
    weights = variance[has_target] ** -0.5
    lhs = matrix[has_target] * weights[:, None]
    rhs = target[has_target] * weights
    best = (np.inf, None)
    for free_mask in product(
        [True, False] if nonnegative else [True], repeat=matrix.shape[1]
    ):
        leaf_values = np.linalg.lstsq(lhs * free_mask, rhs)[0] * free_mask
        loss = ((lhs @ leaf_values - rhs) ** 2).sum()
        if loss < best[0] and (leaf_values.min() >= 0 or not nonnegative):
            best = (loss, leaf_values)
    return matrix @ best[1]


def assert_nonnegative_optimum(
    forecasts: pd.DataFrame,
    is_leaf: Callable[[str], bool],
    groups_of: GroupsOf = hierarchy_groups_of,
    variance: str | None = None,
    fixed_roots: bool = False,
    tolerance: float = 1e-6,
) -> None:
    """Assert that each day's forecasts are coherent and meet the Karush-Kuhn-Tucker optimality conditions."""
    for _, nodes in forecasts.groupby("ds"):
        nodes = nodes.set_index("unique_id")
        leaves = [node for node in nodes.index if is_leaf(node)]
        matrix = summing_matrix(nodes.index, leaves, groups_of)
        leaf_values = nodes.y_rec[leaves]
        assert nodes.y_rec.min() >= 0
        np.testing.assert_allclose(
            matrix @ leaf_values, nodes.y_rec, rtol=1e-12, atol=1e-7
        )
        residual = (nodes.y_hat.clip(lower=0) - nodes.y_rec).fillna(0)
        neg_gradient = pd.Series(
            matrix.T @ (residual / nodes[variance] if variance else residual), leaves
        )
        if fixed_roots:
            roots = [hierarchy_groups_of(leaf)[0] for leaf in leaves]
            assert residual[roots].abs().max() <= tolerance
            neg_gradient -= (
                neg_gradient.groupby(roots).transform("max")
                * nodes.y_hat[roots].notna().to_numpy()
            )
        assert neg_gradient.max() <= tolerance
        assert (neg_gradient[leaf_values > tolerance] >= -tolerance).all()
