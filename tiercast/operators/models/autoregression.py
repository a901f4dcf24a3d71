"""A linear autoregressive model pooled across all series."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_mean, last_values, mean_at_offsets
from tiercast.functions.dates import check_horizon
from tiercast.operators.series import series_keys

# Eigenvalues below this fraction of the largest are treated as exact linear dependencies.
RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Autoregression:
    """A linear model of daily values with an intercept, lagged values and a rolling mean.

    ``coefficients`` holds the intercept, one weight per lag, and the weight of the rolling mean.
    """

    lags: Sequence[int]
    window: int
    coefficients: Sequence[float]

    def forecast(self, packed_series: DataFrame, horizon: int = 30) -> DataFrame:
        """Forecast ``y_hat`` recursively, using earlier forecasts in place of unobserved values."""
        check_horizon(horizon)
        lookback = max(*self.lags, self.window)
        intercept, *weights, mean_weight = self.coefficients

        def append_forecast(history: Column, step: Column) -> Column:
            lagged = sum(
                w * F.element_at(history, -lag) for w, lag in zip(weights, self.lags)
            )
            mean = array_mean(F.slice(history, -self.window, self.window))
            return F.array_append(history, intercept + lagged + mean_weight * mean)

        recent = last_values("y", lookback).cast("array<double>")
        extended = F.aggregate(
            F.sequence(F.lit(1), F.lit(horizon)), recent, append_forecast
        )
        keys = series_keys(packed_series)
        forecasts = F.slice(extended, lookback + 1, horizon)
        return (
            packed_series.filter(F.size("y") > lookback)
            .select(*keys, "last_ds", F.posexplode(forecasts).alias("ahead", "y_hat"))
            .select(
                *keys, F.date_add("last_ds", F.col("ahead") + 1).alias("ds"), "y_hat"
            )
        )


def _solve_min_norm(means: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least-squares intercept and weights. The target is the last term."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-1, :-1])
    rounding_noise = (RANK_TOLERANCE * np.abs(means).max()) ** 2
    is_nonzero = eigenvalues > RANK_TOLERANCE * eigenvalues.max() + rounding_noise
    basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    weights = basis @ (basis.T @ covariance[:-1, -1] / eigenvalues[is_nonzero])
    solution = np.append(means[-1] - means[:-1] @ weights, weights)
    # Null-space components, offset by the intercept, don't affect the fit, so project them out.
    design_null_basis, _ = np.linalg.qr(
        np.vstack([-means[:-1] @ null_basis, null_basis])
    )
    return solution - design_null_basis @ (design_null_basis.T @ solution)


def fit_autoregression(
    packed_series: DataFrame, lags: Sequence[int] = (1, 7, 30), window: int = 30
) -> Autoregression:
    """Fit by least squares over all series and all days with enough history.

    A single aggregation computes the means and covariances; its output size is independent of
    the data volume.
    """
    lookback, day = max(*lags, window), F.col("day")
    terms = [
        *[F.get("y", day - lag) for lag in lags],
        mean_at_offsets("y", "day", range(-window, 0)),
        F.get("y", day),
    ]
    names = [f"term_{i}" for i in range(len(terms))]
    upper_indices = list(combinations_with_replacement(range(len(terms)), 2))
    num_samples, means, upper_triangle = (
        packed_series.filter(F.size("y") > lookback)
        .select(
            "y", F.explode(F.sequence(F.lit(lookback), F.size("y") - 1)).alias("day")
        )
        .select(*[term.alias(name) for term, name in zip(terms, names)])
        .agg(
            F.count("*"),
            F.array(*[F.avg(name) for name in names]),
            F.array(
                *[
                    F.covar_pop(names[row], names[column])
                    for row, column in upper_indices
                ]
            ),
        )
        .first()
    )
    if not num_samples:
        return Autoregression(lags, window, [0.0] * len(terms))
    covariance = np.empty((len(terms), len(terms)))
    for (row, column), value in zip(upper_indices, upper_triangle):
        covariance[row, column] = covariance[column, row] = value
    return Autoregression(
        lags, window, _solve_min_norm(np.array(means), covariance).tolist()
    )
