"""Exponential smoothing with user-supplied weights: cheaper than optimization, and deterministic."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.kernels.smoothing import Smoother
from tiercast.operators.blocks import map_blocks
from tiercast.operators.ets.fit import STATE_SCHEMA

GRID_ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.8)
GRID_BETAS = (0.0, 0.01, 0.04)
TIE_TOLERANCE = 1e-9


def tune_damped_trend(
    packed: DataFrame,
    alphas: Sequence[float] = GRID_ALPHAS,
    betas: Sequence[float] = GRID_BETAS,
    phi: float = 0.9,
) -> DataFrame:
    """Grid-search alpha and beta per series by one-step SSE; return the best pair and final states.

    The initial level is the first value and the initial trend is zero. Ties are broken by lowest
    alpha, then lowest beta.
    """
    alpha, beta = np.array(sorted(product(alphas, betas)), dtype=float).T

    def tune_block(y: np.ndarray, block: pa.RecordBatch) -> Mapping[str, np.ndarray]:
        level = np.tile(y[0], (len(alpha), 1))
        initial = Smoother(
            level, alpha[:, None], np.zeros_like(level), beta[:, None], phi
        )
        forecasts, final = initial.observe(y[1:])
        sse = ((y[1:, None] - forecasts) ** 2).sum(axis=0)
        grid_indices = (sse <= sse.min(axis=0) * (1 + TIE_TOLERANCE)).argmax(axis=0)
        best_indices = grid_indices, np.arange(len(block))
        return {
            "alpha": alpha[grid_indices],
            "beta": beta[grid_indices],
            "sse": sse[best_indices],
            "level_state": final.level[best_indices],
            "trend_state": final.trend[best_indices],
        }

    output_ddl = (
        "alpha double, beta double, sse double, level_state double, trend_state double"
    )
    return map_blocks(packed.drop("first_ds", "last_ds"), tune_block, output_ddl)


def fit_holt_winters(
    packed: DataFrame,
    season_length: int = 30,
    alpha: float = 0.2,
    beta: float = 0.01,
    gamma: float = 0.1,
    phi: float = 0.95,
) -> DataFrame:
    """Fit a damped additive Holt-Winters model to each series using the given weights.

    The level and seasonal states are initialized from the first cycle. A series with fewer than
    two cycles falls back to a naive model that repeats its last value.
    """

    def smooth_block(
        y: np.ndarray, block: pa.RecordBatch
    ) -> Mapping[str, np.ndarray | None]:
        final = Smoother(y[-1], alpha)
        if len(y) >= 2 * season_length:
            level = y[:season_length].mean(axis=0)
            trend = np.zeros(len(block))
            season = y[:season_length] - level
            initial = Smoother(level, alpha, trend, beta, phi, season, gamma)
            _, final = initial.observe(y[season_length:])
        return {
            "level_state": final.level,
            "trend_state": final.trend,
            "season_states": final.season,
        }

    is_seasonal = F.col("season_states").isNotNull()
    return map_blocks(packed.drop("first_ds"), smooth_block, STATE_SCHEMA).withColumns(
        {
            "error_type": F.lit("A"),
            "trend_type": F.when(is_seasonal, "Ad").otherwise("N"),
            "season_type": F.when(is_seasonal, "A").otherwise("N"),
            "alpha": F.lit(alpha),
            "beta": F.when(is_seasonal, beta),
            "gamma": F.when(is_seasonal, gamma),
            "phi": F.when(is_seasonal, phi).otherwise(1.0),
        }
    )
