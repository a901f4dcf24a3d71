"""Automatic model selection, following Hyndman and Khandakar (2008).

Each series is exploded into its eligible model families, each family is fitted to whole blocks of
series, and the fit with the lowest AICc is selected.
"""

from collections.abc import Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.numbers import finite_or_null, is_finite
from tiercast.kernels.likelihood import fit_family
from tiercast.operators.blocks import map_blocks
from tiercast.operators.series import series_keys

TYPE_COLUMNS = ("error_type", "trend_type", "season_type")
WEIGHT_COLUMNS = ("alpha", "beta", "gamma", "phi")
STATE_COLUMNS = ("level_state", "trend_state", "season_states")
MODEL_COLUMNS = ("last_ds", *TYPE_COLUMNS, *WEIGHT_COLUMNS, *STATE_COLUMNS, "sigma2")
STATE_SCHEMA = "level_state double, trend_state double, season_states array<double>"

# Listed in tie-break order. Additive errors with multiplicative seasonality are unstable.
FAMILIES = tuple(
    (error, trend, season)
    for error, season, trend in product("AM", "NAM", ("N", "A", "Ad"))
    if (error, season) != ("A", "M")
)

# Relative tolerance for treating a series as constant, since summation order affects rounding.
ROUNDING_NOISE = 1e-14

_FIT_SCHEMA = (
    f"alpha double, beta double, gamma double, phi double, {STATE_SCHEMA}, "
    "sse double, deviance double, error_squares double, converged boolean"
)


def count_parameters(trend_type: str, season_type: str, season_length: int) -> int:
    """Count a family's estimated parameters: weights, free initial states and the variance."""
    return (
        3
        + {"N": 0, "A": 2, "Ad": 3}[trend_type]
        + (0 if season_type == "N" else season_length)
    )


def _explode_families(season_length: int) -> Column:
    """Generate one row per family, with its ``preference`` and number of ``parameters``."""
    rows = ", ".join(
        f"({rank}, '{error}', '{trend}', '{season}', "
        f"{count_parameters(trend, season, season_length)})"
        for rank, (error, trend, season) in enumerate(FAMILIES)
        if season == "N" or season_length > 1
    )
    return F.inline(F.expr(f"array({rows})")).alias(
        "preference", *TYPE_COLUMNS, "parameters"
    )


def _apply_naive_fallback(fit: dict, y: np.ndarray) -> dict:
    """Replace a level-only fit with the naive model for series that are too short or overflow."""
    too_short = len(y) <= count_parameters("N", "N", 1) + 1
    failed = (
        too_short | ~np.isfinite(fit["deviance"]) | ~np.isfinite(fit["level_state"])
    )
    diffs = np.diff(y, axis=0, prepend=y[:1])
    naive = {
        "alpha": 1.0,
        "level_state": y[-1],
        "errors": diffs,
        "sse": (diffs**2).sum(axis=0),
        "deviance": np.nan,
    }
    return fit | {
        name: np.where(failed, value, fit[name]) for name, value in naive.items()
    }


def fit_candidates(
    packed: DataFrame, season_length: int, keep_errors: bool = False
) -> DataFrame:
    """Fit every eligible family to each series and compute its ``aicc`` (null if the fit failed).

    Multiplicative families require positive values and seasonal families require two full cycles.
    The level-only family is always fitted, and is the only candidate for a constant series.
    """
    num_days = F.col("days")
    num_params = F.col("parameters")
    y_min, y_max = F.array_min("y"), F.array_max("y")
    is_eligible = (
        F.col("varies")
        & (num_days > num_params + 1)
        & ((F.col("error_type") == "A") | F.col("is_positive"))
        & ((F.col("season_type") == "N") | (num_days >= 2 * season_length))
    )
    candidates = (
        packed.withColumns(
            {
                "days": F.size("y"),
                "is_positive": y_min > 0,
                "varies": y_max - y_min > ROUNDING_NOISE * F.abs(y_max),
            }
        )
        .select("*", _explode_families(season_length))
        .filter((F.col("preference") == 0) | is_eligible)
        .drop("first_ds", "is_positive", "varies")
    )

    def fit_block(
        y: np.ndarray, block: pa.RecordBatch
    ) -> Mapping[str, np.ndarray | None]:
        family = tuple(block[name][0].as_py() for name in TYPE_COLUMNS)
        fit = fit_family(y, *family, season_length)
        if family == FAMILIES[0]:
            fit = _apply_naive_fallback(fit, y)
        return {**fit, "error_squares": (fit["errors"] ** 2).sum(axis=0)}

    output_ddl = _FIT_SCHEMA + (", errors array<double>" if keep_errors else "")
    penalty = F.when(
        num_days > num_params + 1,
        2.0 * num_params * num_days / (num_days - num_params - 1),
    )
    aicc = F.when(is_finite("level_state"), F.col("deviance") + penalty)
    return map_blocks(
        candidates, fit_block, output_ddl, alike=TYPE_COLUMNS
    ).withColumns(
        {
            "aicc": finite_or_null(aicc),
            "sigma2": F.col("error_squares")
            / F.greatest(num_days - num_params + 1, F.lit(1)),
        }
    )


def fit_auto_ets(
    packed: DataFrame, season_length: int, keep_errors: bool = False
) -> DataFrame:
    """Return the model with the lowest AICc for each packed series, with its ``sse`` and ``aicc``.

    A series shorter than five days, or for which every fit fails, falls back to the naive model:
    alpha 1, first differences as errors, and a null ``aicc``. ``converged`` is false if the
    optimizer hit its safety limit for any of a series' candidates. ``keep_errors`` adds the
    one-step ``errors``.
    """
    keys = series_keys(packed)
    columns = [*MODEL_COLUMNS, "sse", "aicc", *(["errors"] if keep_errors else [])]
    sort_key = F.struct(F.col("aicc").isNull(), "aicc", "preference")
    return (
        fit_candidates(packed, season_length, keep_errors)
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*columns), sort_key).alias("best"),
            F.bool_and("converged").alias("converged"),
        )
        .select(*keys, "best.*", "converged")
    )
