"""Kernels for reconciling leaf forecasts with both shop and item totals.

A leaf's value is ``max(0, target + shop adjustment + root adjustment + item adjustment)``. At the
optimum, each node's adjustment equals its target minus the sum of its leaves. A NaN target marks a
missing forecast and fixes the adjustment at 0. Vectors indexed by shop store the root last.
"""

import numpy as np


def leaf_values(
    targets: np.ndarray, item_targets: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Compute each item's optimal leaf values given the shop and root adjustments in ``shifts``.

    Missing leaves have a target of -inf.
    """
    shifted_targets = targets + shifts[:-1] + shifts[-1]
    top_k_sums = np.cumsum(np.sort(shifted_targets, axis=1)[:, ::-1], axis=1)
    candidates = (item_targets[:, None] - top_k_sums) / np.arange(2, len(shifts) + 1)
    item_shifts = np.nan_to_num(np.minimum(item_targets, candidates.min(axis=1)))
    return np.maximum(shifted_targets + item_shifts[:, None], 0.0)


def shop_responses(values: np.ndarray, item_targets: np.ndarray) -> np.ndarray:
    """Return per-shop leaf totals in row 0, then their Jacobian with respect to the shop shifts."""
    positive_mask = (values > 0).astype(float)
    item_sensitivity = ~np.isnan(item_targets) / (1 + positive_mask.sum(axis=1))
    jacobian = (
        np.diag(positive_mask.sum(axis=0))
        - (positive_mask.T * item_sensitivity) @ positive_mask
    )
    return np.vstack([values.sum(axis=0), jacobian])


def newton_step(
    responses: np.ndarray, targets: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dual objective's gradient and Newton step for the shop and root shifts."""
    num_shops = len(shifts) - 1
    has_forecast = ~np.isnan(targets)
    summing_matrix = (
        np.vstack([np.eye(num_shops), np.ones(num_shops)]) * has_forecast[:, None]
    )
    gradient = np.where(
        has_forecast, summing_matrix @ responses[0] + shifts - targets, 0.0
    )
    hessian = summing_matrix @ responses[1:] @ summing_matrix.T + np.eye(num_shops + 1)
    return gradient, -np.linalg.solve(hessian, gradient)


class NewtonSolver:
    """Newton solver for one day, with backtracking for non-smooth points where leaves reach zero."""

    def __init__(self, targets: np.ndarray) -> None:
        self.targets = targets
        self.shifts = self._step = np.zeros(len(targets))
        self._smallest = np.inf

    def advance(self, gradient: np.ndarray, step: np.ndarray) -> None:
        """Take ``step`` if the current iterate is accepted; otherwise halve the previous step.

        An iterate is accepted if the objective is still decreasing there, or if its gradient norm
        is at least 10% below the best so far. Neither test evaluates the objective, whose
        differences are dominated by rounding error.
        """
        gradient_norm = np.linalg.norm(gradient)
        if gradient @ self._step <= 0 or gradient_norm <= 0.9 * self._smallest:
            self._smallest, self._step = min(self._smallest, gradient_norm), step
            self.shifts = self.shifts + step
        else:
            self._step = self._step / 2
            self.shifts = self.shifts - self._step
