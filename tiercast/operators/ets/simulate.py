"""Simulate sample paths from fitted models by bootstrapping their residuals."""

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.dates import explode_horizon
from tiercast.functions.ets import point_forecast
from tiercast.operators.blocks import map_blocks
from tiercast.operators.ets.fit import count_parameters
from tiercast.operators.ets.update import build_block_smoother, model_structure_columns


def simulate_sample_paths(
    models: DataFrame, horizon: int, num_draws: int, seed: int = 0
) -> DataFrame:
    """Return the point forecast ``y_hat`` and an array of simulated ``draws`` per node and future day.

    ``models`` must be fitted with ``keep_errors`` over the same dates. Sampling uses a circular
    block bootstrap: each draw picks a start day and replays every model's centred residuals from
    that day on, which preserves autocorrelation. All nodes share the start day, which preserves
    cross-node correlation. In-sample residuals understate out-of-sample errors, so they are
    inflated using Akaike's final prediction error (FPE).
    """
    if num_draws < 1:
        raise ValueError(f"at least one draw is needed, not {num_draws}")
    steps = explode_horizon(horizon)

    def simulate_block(
        residuals: np.ndarray, block: pa.RecordBatch
    ) -> Mapping[str, np.ndarray]:
        start_indices = np.resize(
            np.random.default_rng(seed).permutation(len(residuals)), num_draws
        )
        day_indices = (start_indices + np.arange(horizon)[:, None]) % len(residuals)
        trend_type = block["trend_type"][0].as_py()
        season_type = block["season_type"][0].as_py()
        season_length = len(block["season_states"][0].as_py() or ())
        num_days = len(residuals)
        num_params = count_parameters(trend_type, season_type, season_length) - 1
        fpe_scale = (
            np.sqrt((num_days + num_params) / (num_days - num_params))
            if num_days > num_params
            else 1.0
        )
        shocks = np.nan_to_num(fpe_scale * (residuals - residuals.mean(axis=0)))[
            day_indices
        ]
        is_multiplicative = block["error_type"][0].as_py() == "M"

        def compute_error(day: int | slice, forecast: np.ndarray) -> np.ndarray:
            return shocks[day] * forecast if is_multiplicative else shocks[day]

        model = build_block_smoother(block)
        season = None if model.season is None else model.season[:, None]
        initial = replace(
            model, level=np.tile(model.level, (num_draws, 1)), season=season
        )
        forecasts, _ = initial.advance(horizon, compute_error)
        return {
            "paths": (forecasts + compute_error(slice(None), forecasts)).reshape(
                -1, len(block)
            )
        }

    simulated = map_blocks(
        models.withColumnRenamed("errors", "y"),
        simulate_block,
        "paths array<double>",
        alike=["error_type", *model_structure_columns()],
    )
    step = F.col("step")
    return simulated.withColumn("step", steps).select(
        "unique_id",
        F.date_add("last_ds", step).alias("ds"),
        point_forecast(step).alias("y_hat"),
        F.slice("paths", (step - 1) * num_draws + 1, num_draws).alias("draws"),
    )
