"""Update the states of saved models with new observations, without refitting their parameters."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.arrays import array_mean, lagged_product_sum, sum_of_squares
from tiercast.functions.columns import evaluate_once
from tiercast.functions.numbers import is_finite
from tiercast.functions.stretches import concat_chunks, chunk_start_date
from tiercast.kernels.arrow import to_matrix, to_vector
from tiercast.kernels.smoothing import Smoother
from tiercast.operators.blocks import map_blocks
from tiercast.operators.ets.fit import STATE_SCHEMA
from tiercast.operators.ets.forecast import has_valid_weights
from tiercast.operators.series import (
    NODE_KEYS,
    Calendar,
    collect_sorted_chunks,
    aggregate_chunks,
)

LJUNG_BOX_LAGS = 7
MIN_ERROR_VARIANCE = 1e-9


def build_block_smoother(block: pa.RecordBatch) -> Smoother:
    """Build a smoother for a block of valid models with equal :func:`model_structure_columns`."""
    trend_type = block["trend_type"][0].as_py()
    season_type = block["season_type"][0].as_py()
    return Smoother(
        to_vector(block["level_state"]),
        to_vector(block["alpha"]),
        trend=None if trend_type == "N" else to_vector(block["trend_state"]),
        beta=to_vector(block["beta"]),
        phi=to_vector(block["phi"]) if trend_type == "Ad" else None,
        season=None if season_type == "N" else to_matrix(block["season_states"]).T,
        gamma=to_vector(block["gamma"]),
        multiplicative_season=season_type == "M",
    )


def model_structure_columns() -> list[Column]:
    """Return the columns that must match for models to be updated in the same block."""
    return [F.col("trend_type"), F.col("season_type"), F.size("season_states")]


def _has_finite_states() -> Column:
    return (
        is_finite("level_state")
        & ((F.col("trend_type") == "N") | is_finite("trend_state"))
        & ((F.col("season_type") == "N") | F.forall("season_states", is_finite))
    )


def _update_block_states(
    y: np.ndarray, block: pa.RecordBatch
) -> Mapping[str, np.ndarray | None]:
    if block["problem"][0].is_valid:
        return dict.fromkeys(("level_state", "trend_state", "season_states", "errors"))
    forecasts, final_state = build_block_smoother(block).observe(y)
    return {
        "level_state": final_state.level,
        "trend_state": final_state.trend,
        "season_states": final_state.season,
        "errors": y - forecasts,
    }


def roll_forward(models: DataFrame, history: DataFrame) -> DataFrame:
    """Update each series' model with the days after its ``last_ds``, to the end of ``history``.

    ``models`` has one row per node. The result has one row per series in ``history``: the updated
    model, the number of ``days`` processed and their one-step ``errors`` in units. If the update
    fails, ``problem`` is 'no_model', 'unusable_model' or 'diverged'; otherwise it is null.
    """
    last_day = Calendar.of(history).last_ds
    earliest_cutoff = Calendar.of(models, "last_ds").first_ds
    # Null out dates that every model has processed, so those rows are combined before the shuffle.
    masked_history = history.withColumn(
        "ds", F.when(F.col("ds") > earliest_cutoff, F.col("ds"))
    )
    series = (
        aggregate_chunks(masked_history, NODE_KEYS)
        .groupBy(*NODE_KEYS)
        .agg(collect_sorted_chunks().alias("stretches"))
    )

    problem = F.when(F.col("last_ds").isNull(), "no_model").when(
        ~(has_valid_weights() & _has_finite_states()), "unusable_model"
    )
    next_day = F.date_add("last_ds", 1)
    new_chunks = F.filter(
        "stretches", lambda chunk: chunk["start"] >= chunk_start_date(next_day)
    )
    new_values = concat_chunks("stretches", next_day, last_day)
    inputs = (
        series.join(models, "unique_id", "left")
        .withColumn("stretches", evaluate_once(new_chunks))
        .withColumns({"problem": problem, "y": F.coalesce(new_values, F.array())})
        .withColumns(
            {"days": F.size("y"), "last_ds": F.date_add("last_ds", F.size("y"))}
        )
        .drop("stretches")
    )
    output_schema = f"{STATE_SCHEMA}, errors array<double>"
    updated = map_blocks(
        inputs,
        _update_block_states,
        output_schema,
        alike=["problem", *model_structure_columns()],
    )
    diverged = F.when(~_has_finite_states(), "diverged")
    return updated.withColumn("problem", F.coalesce("problem", diverged))


def compute_residual_diagnostics(
    updated_models: DataFrame, lags: int = LJUNG_BOX_LAGS
) -> DataFrame:
    """Compute the bias, RMSE and autocorrelation of the residuals from :func:`roll_forward`.

    A large ``ljung_box`` statistic indicates a pattern that the model does not capture. It requires
    more days than ``lags``, and is null when the residuals have near-zero variance.
    """
    n = F.col("n")
    bias = F.col("bias")
    sum_squares = F.col("spread")
    weighted_squares = sum(
        F.pow(lagged_product_sum("centred", lag) / sum_squares, 2) / (n - lag)
        for lag in range(1, lags + 1)
    )
    ljung_box = F.when(
        sum_squares / n >= MIN_ERROR_VARIANCE, n * (n + 2.0) * weighted_squares
    )
    return (
        updated_models.filter(F.col("problem").isNull() & (F.col("days") > lags))
        .withColumnRenamed("days", "n")
        .withColumn("bias", array_mean("errors"))
        .withColumn("centred", F.transform("errors", lambda error: error - bias))
        .withColumn("spread", sum_of_squares("centred"))
        .select(
            "unique_id",
            n,
            bias,
            F.sqrt(sum_of_squares("errors") / n).alias("rmse"),
            ljung_box.alias("ljung_box"),
        )
    )
