"""Maximum likelihood estimation of one ETS model family over a block of series.

Both error types reduce to least squares: the likelihood of relative errors equals that of the same
errors scaled by the geometric mean of the forecasts. Damped Gauss-Newton steps are therefore
vectorised across series, starting from the best of a few initial points. Damping and convergence
are tracked per series, so each result is independent of the other series in the block.
"""

from collections.abc import Callable
from operator import isub

import numpy as np

from tiercast.kernels.smoothing import Smoother

# Indices of the optimised parameters. Expressing beta as a fraction of alpha and gamma as a
# fraction of 1 - alpha turns the usual restrictions into box constraints.
ALPHA, BETA_SHARE, GAMMA_SHARE, PHI, LEVEL, TREND = range(6)
BOUND_MARGIN = 1e-4
LOWER_BOUNDS = np.array(
    [BOUND_MARGIN, BOUND_MARGIN, BOUND_MARGIN, 0.8, -np.inf, -np.inf]
)
UPPER_BOUNDS = np.array(
    [1 - BOUND_MARGIN, 1 - BOUND_MARGIN, 1 - BOUND_MARGIN, 0.98, np.inf, np.inf]
)

# Starting points as (alpha, beta share, gamma share).
INITIAL_WEIGHTS = (
    *[
        (alpha, BOUND_MARGIN, BOUND_MARGIN)
        for alpha in (BOUND_MARGIN, 0.01, 0.03, 0.08, 0.2, 0.5, 0.9)
    ],
    (0.05, 0.1, 0.1),
    (0.3, 0.1, 0.3),
)
# Iteration limit to guarantee termination; series that reach it are marked as not converged.
MAX_STEPS = 2000
DEVIANCE_TOLERANCE = 0.02
DIFFERENCE_STEP = 1e-6
# A mean squared error below this threshold, in units of the series' range, is a perfect fit.
PERFECT_FIT = 1e-18

Residuals = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _initial_season(
    y: np.ndarray, period: int, multiplicative: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return initial seasonal states and the deseasonalised series, by classical decomposition.

    A moving average removes additive seasonality exactly but multiplicative seasonality only
    approximately, so the latter is re-estimated from the trend of the adjusted series.
    """
    remove_component = np.divide if multiplicative else np.subtract
    half_period = period // 2
    adjusted = y
    for _ in range(4 if multiplicative else 1):
        prefix_sums = np.concatenate([np.zeros_like(y[:1]), adjusted.cumsum(axis=0)])
        trend = (prefix_sums[period:] - prefix_sums[:-period]) / period
        if period % 2 == 0:
            trend = (trend[1:] + trend[:-1]) / 2
        detrended = remove_component(y[half_period : half_period + len(trend)], trend)
        season = np.stack(
            [
                detrended[(i - half_period) % period :: period].mean(0)
                for i in range(period)
            ]
        )
        season = remove_component(season, season.mean(axis=0))
        adjusted = remove_component(y, season[np.arange(len(y)) % period])
    return season, adjusted


def _starting_points(
    y: np.ndarray, estimate_slope: bool, level_only: bool
) -> np.ndarray:
    """Build initial parameters for deseasonalised series, with shape (parameter, start, series).

    The initial level is an exponentially weighted mean whose weights decay by ``1 - alpha`` from
    the first day. Level-only models also try simple exponential smoothing initialised at the first
    observation, so they never fit worse than that baseline.
    """
    days = np.arange(1.0, len(y) + 1)[:, None]
    slope = np.zeros(y.shape[1])
    if estimate_slope:
        centred = days - days.mean()
        slope = (centred * y).sum(axis=0) / (centred**2).sum()
    detrended = y - days * slope
    points = []
    for alpha, beta_share, gamma_share in INITIAL_WEIGHTS:
        decay_weights = (1 - alpha) ** days
        level = (decay_weights * detrended).sum(axis=0) / decay_weights.sum()
        points.append((alpha, beta_share, gamma_share, UPPER_BOUNDS[PHI], level, slope))
    if level_only:
        points += [
            (tenths / 10, BOUND_MARGIN, BOUND_MARGIN, UPPER_BOUNDS[PHI], y[0], slope)
            for tenths in range(1, 10)
        ]
    return np.stack([np.broadcast_arrays(*point) for point in points], axis=1)


def _inner_products(columns: np.ndarray) -> np.ndarray:
    """Compute each series' Gram matrix from an array of shape (day, column, series)."""
    _, num_columns, num_series = columns.shape
    gram = np.empty((num_columns, num_columns, num_series))
    for i in range(num_columns):
        row = np.einsum("ts,tcs->cs", columns[:, i], columns[:, i:])
        gram[i, i:] = gram[i:, i] = row
    return gram.T


def _minimise(
    residual_fn: Residuals,
    initial_params: np.ndarray,
    free_indices: list[int],
    num_days: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run box-constrained Levenberg-Marquardt on the parameters in ``free_indices``.

    ``initial_params`` has shape (parameter, series). A series converges once its predicted deviance
    reduction falls below ``DEVIANCE_TOLERANCE``. Returns the fitted parameters and a convergence
    flag per series.
    """
    num_free = len(free_indices)
    num_series = initial_params.shape[1]
    perturbations = np.zeros((len(initial_params), num_free + 1, 1))
    perturbations[free_indices, range(1, num_free + 1)] = DIFFERENCE_STEP
    best_params = initial_params.copy()
    trial_params = initial_params.copy()
    # Per-series Gram matrix of the residuals and their derivatives at the best parameters so far.
    gram = np.zeros((num_series, num_free + 1, num_free + 1))
    gram[:, 0, 0] = np.inf
    damping = np.full(num_series, 1e-2)
    active = np.arange(num_series)
    for _ in range(MAX_STEPS):
        columns = residual_fn(trial_params[:, None, active] + perturbations, active)
        columns[:, 1:] -= columns[:, :1]
        trial_gram = _inner_products(columns)
        improved = (trial_gram[:, 0, 0] < gram[active, 0, 0]) & np.isfinite(
            trial_gram
        ).all(axis=(1, 2))
        gram[active[improved]] = trial_gram[improved]
        best_params[:, active[improved]] = trial_params[:, active[improved]]
        damping[active] = np.where(
            improved, damping[active] / 4, 0.5 + damping[active] * 4
        )

        params = best_params[free_indices][:, active].T
        gradient = gram[active, 0, 1:]
        at_bound = ((params <= LOWER_BOUNDS[free_indices]) & (gradient > 0)) | (
            (params >= UPPER_BOUNDS[free_indices]) & (gradient < 0)
        )
        gradient = np.where(at_bound, 0.0, gradient)
        hessian = np.where(
            at_bound[:, :, None] | at_bound[:, None, :], 0.0, gram[active, 1:, 1:]
        )
        hessian += np.eye(num_free) * (hessian * damping[active, None, None] + 1e-30)
        step = -np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        next_params = np.clip(
            params + step * DIFFERENCE_STEP,
            LOWER_BOUNDS[free_indices],
            UPPER_BOUNDS[free_indices],
        )
        trial_params[np.ix_(free_indices, active)] = next_params.T
        predicted_reduction = (
            -num_days * (gradient * step).sum(axis=1) / gram[active, 0, 0]
        )
        has_residual_error = gram[active, 0, 0] > num_days * PERFECT_FIT
        active = active[(predicted_reduction > DEVIANCE_TOLERANCE) & has_residual_error]
        if not len(active):
            break
    return best_params, ~np.isin(np.arange(num_series), active)


def fit_family(
    y: np.ndarray,
    error_type: str,
    trend_type: str,
    season_type: str,
    season_length: int,
) -> dict[str, np.ndarray | None]:
    """Fit one model family to every column of ``y``; a failed fit has a non-finite ``deviance``.

    Returns the smoothing parameters, final states, convergence flags, sum of squared errors on the
    original scale, deviance (-2 times the log-likelihood, up to a constant) and one-step errors,
    which are relative for error type M.
    """
    num_days = len(y)
    all_series = np.arange(y.shape[1])
    has_trend = trend_type != "N"
    has_season = season_type != "N"
    multiplicative = season_type == "M"
    # Scaling by a power of two is lossless and lets all series use the same step sizes.
    scale = np.ldexp(1.0, np.frexp(np.ptp(y, axis=0))[1])
    y = y / scale
    season, adjusted = (
        _initial_season(y, season_length, multiplicative) if has_season else (None, y)
    )

    def run_smoother(
        params: np.ndarray, series_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, Smoother]:
        alpha, beta_share, gamma_share, phi, level, trend = np.ascontiguousarray(params)
        errors = y.take(series_indices, axis=1)[:, None].repeat(len(level), axis=1)
        forecasts, final_state = Smoother(
            level,
            alpha,
            trend=trend if has_trend else None,
            beta=alpha * beta_share,
            phi=phi if trend_type == "Ad" else None,
            season=season[:, None, series_indices] if has_season else None,
            gamma=(1 - alpha) * gamma_share,
            multiplicative_season=multiplicative,
        ).advance(num_days, lambda day, forecast: isub(errors[day], forecast))
        return errors, forecasts, final_state

    def weight_errors(errors: np.ndarray, forecasts: np.ndarray) -> np.ndarray:
        if error_type == "A":
            return errors
        return errors / forecasts * np.exp(np.log(forecasts).mean(axis=0))

    def compute_residuals(params: np.ndarray, series_indices: np.ndarray) -> np.ndarray:
        return weight_errors(*run_smoother(params, series_indices)[:2])

    candidates = _starting_points(
        adjusted, trend_type == "A", not has_trend and not has_season
    )
    losses = np.nan_to_num(
        (compute_residuals(candidates, all_series) ** 2).sum(axis=0), nan=np.inf
    )
    is_free = {
        BETA_SHARE: has_trend,
        TREND: has_trend,
        GAMMA_SHARE: has_season,
        PHI: trend_type == "Ad",
    }
    free_indices = [
        index for index in range(len(candidates)) if is_free.get(index, True)
    ]
    best_params, converged = _minimise(
        compute_residuals,
        candidates[:, losses.argmin(axis=0), all_series],
        free_indices,
        num_days,
    )

    errors, forecasts, final_state = run_smoother(best_params[:, None], all_series)
    loss = np.maximum(
        (weight_errors(errors, forecasts) ** 2).sum(axis=(0, 1)), num_days * PERFECT_FIT
    )
    return {
        "alpha": final_state.alpha[0],
        "beta": final_state.beta[0] if has_trend else None,
        "gamma": final_state.gamma[0] if has_season else None,
        "phi": final_state.phi[0] if trend_type == "Ad" else np.ones(len(all_series)),
        "level_state": final_state.level[0] * scale,
        "trend_state": final_state.trend[0] * scale if has_trend else None,
        "season_states": (
            final_state.season[:, 0] * (1 if multiplicative else scale)
            if has_season
            else None
        ),
        "converged": converged,
        "sse": (errors**2).sum(axis=(0, 1)) * scale**2,
        "deviance": num_days * (np.log(loss) + 2 * np.log(scale)),
        "errors": (errors * scale if error_type == "A" else errors / forecasts)[:, 0],
    }
