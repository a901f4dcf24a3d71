"""Tests for exponential smoothing: recursion, model selection, state updates and simulation."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.frames import (
    day,
    query_dense_series,
    frame,
    make_node_history,
    to_sorted_tuples,
    pivot_wide,
)
from tiercast.kernels.likelihood import fit_family
from tiercast.kernels.smoothing import Smoother
from tiercast.operators.ets.fit import FAMILIES, fit_candidates, fit_auto_ets
from tiercast.operators.ets.forecast import forecast_ets
from tiercast.operators.ets.simulate import simulate_sample_paths
from tiercast.operators.ets.update import roll_forward
from tiercast.operators.series import pack_series
from tiercast.queries import forecasting
from tiercast.queries.common_sql import DENSE_NODES_CTE

DAYS = 300
TIME = np.arange(DAYS + 30)
CYCLE = np.random.default_rng(1).integers(0, 20, 30)[TIME % 30]
SIGNALS = {
    "zeros": (0 * TIME, 0),
    "sevens": (0 * TIME + 7, 0),
    "tenths": (0 * TIME - 0.1, 0),
    "exact_cycle": (CYCLE, 0),
    "positive_cycle": (CYCLE + 1000.1, 0),
    "line": (5 + 0.5 * TIME, 0.3),
    "wave": (20 + 5 * np.sin(2 * np.pi * TIME / 30), 0.3),
    "swelling": ((20 + TIME) * (1 + 0.4 * np.sin(2 * np.pi * TIME / 30)), 0.3),
}


def reference_smoothing_sse(y):
    """Return the lowest simple exponential smoothing (SES) SSE over nine alphas, seeded at y[0]."""
    alphas = np.arange(1, 10) / 10
    level, sse = np.full(9, float(y[0])), np.zeros(9)
    for value in y[1:]:
        sse += (value - level) ** 2
        level += alphas * (value - level)
    return sse.min()


@pytest.fixture(scope="module")
def fitted(spark):
    noise = np.random.default_rng(2).normal(size=DAYS)
    series = {
        name: signal[:DAYS] + sigma * noise for name, (signal, sigma) in SIGNALS.items()
    }
    series["sparse"] = np.where(noise > 1.8, 3.0, np.where(noise < -2.3, -1.0, 0.0))
    series["summed"] = np.where(CYCLE[:DAYS] > 9, 0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1)
    series["overflowing"] = np.where(noise > 0, 1.5e308, -1.5e308)
    models = fit_auto_ets(
        pack_series(make_node_history(spark, series)), 30
    ).checkpoint()
    forecasts = pivot_wide(forecast_ets(models).toPandas(), "y_hat")
    return models.toPandas().set_index("unique_id"), forecasts, series


def test_level_only_recursion_matches_known_values():
    forecasts, final_state = Smoother(np.array([2.0]), 0.5).observe(
        np.array([[2.0], [4.0], [6.0]])
    )
    assert forecasts.ravel().tolist() == [2, 2, 3]
    assert final_state.level.tolist() == [4.5]


@pytest.mark.parametrize(
    ("phi", "expected"),
    [
        (0.9, [11.8, 13.42, 14.878]),
        (1.0, [12, 14, 16]),
        (0.0, [10, 10, 10]),
        (-1.0, [8, 10, 8]),
    ],
)
def test_damped_forecast_matches_known_values(spark, phi, expected):
    model = (1, "a", day(0), "A", "Ad", "N", 0.5, 0.1, None, phi, 10.0, 2.0, None, 1.0)
    forecasts = to_sorted_tuples(
        forecast_ets(frame(spark, "ets_states", [model]), 3), "ds", "y_hat"
    )
    assert forecasts == [(day(i + 1), pytest.approx(y)) for i, y in enumerate(expected)]


def test_horizon_below_one_is_rejected(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast_ets(frame(spark, "ets_states", []), 0)


@pytest.mark.parametrize("name", ["zeros", "sevens", "tenths"])
def test_selects_simplest_model_for_constant_series(fitted, name):
    models, forecasts, series = fitted
    assert tuple(models.loc[name, "error_type":"season_type"]) == ("A", "N", "N")
    assert (forecasts[name] == series[name][0]).all()


def test_floating_point_error_is_not_detected_as_seasonality(fitted):
    models, forecasts, _ = fitted
    assert tuple(models.loc["summed", "error_type":"season_type"]) == ("A", "N", "N")
    np.testing.assert_allclose(forecasts["summed"], 0.6)


@pytest.mark.parametrize("name", ["exact_cycle", "positive_cycle"])
def test_noise_free_seasonal_series_are_forecast_exactly(fitted, name):
    models, forecasts, _ = fitted
    assert tuple(models.loc[name, "error_type":"season_type"]) == ("A", "N", "A")
    np.testing.assert_allclose(forecasts[name], SIGNALS[name][0][DAYS:], atol=1e-8)


def test_detects_and_forecasts_trend_and_seasonality_in_noisy_series(fitted):
    models, forecasts, _ = fitted
    assert models.trend_type["line"] == "A"
    assert models.season_type["wave"] != "N"
    assert models.season_type["swelling"] == "M"
    for name in ("line", "wave", "swelling"):
        np.testing.assert_allclose(forecasts[name], SIGNALS[name][0][DAYS:], rtol=0.02)


def test_series_with_zeros_use_additive_errors(fitted):
    models, forecasts, _ = fitted
    assert models.error_type["sparse"] == "A"
    assert np.isfinite(forecasts["sparse"]).all()


def test_failed_fit_falls_back_to_naive_forecast(fitted):
    models, forecasts, series = fitted
    assert np.isnan(models.aicc["overflowing"])
    assert (forecasts["overflowing"] == series["overflowing"][-1]).all()


@pytest.mark.parametrize("values", [[3], [1, 9], [5, 0, 8, 2]])
def test_short_series_falls_back_to_naive_forecast(spark, values):
    models = fit_auto_ets(pack_series(make_node_history(spark, {"a": values})), 30)
    assert to_sorted_tuples(forecast_ets(models, 2), "y_hat") == [(values[-1],)] * 2
    assert to_sorted_tuples(models, "alpha", "sse", "aicc") == [
        (1, (np.diff(values) ** 2).sum(), None)
    ]


def test_fit_reports_convergence_status(data, monkeypatch):
    series = query_dense_series(DENSE_NODES_CTE, data["plain"], "unique_id")
    y = series.loc[:, series.nunique() > 1].to_numpy()
    with np.errstate(all="ignore"):
        assert fit_family(y, "A", "Ad", "A", 30)["converged"].all()
        monkeypatch.setattr("tiercast.kernels.likelihood.MAX_STEPS", 3)
        assert not fit_family(y, "A", "Ad", "A", 30)["converged"].all()


def test_candidates_depend_on_length_and_sign(spark):
    def count_candidates(days):
        packed_df = pack_series(
            make_node_history(
                spark, {"positive": CYCLE[:days] + 1, "any": -CYCLE[:days]}
            )
        )
        return to_sorted_tuples(
            fit_candidates(packed_df, 30).groupBy("unique_id").count()
        )

    assert count_candidates(59) == [("any", 3), ("positive", 6)]
    assert count_candidates(60) == [("any", 6), ("positive", 15)]


@pytest.mark.parametrize("family", FAMILIES, ids="".join)
def test_fit_is_independent_of_other_series_in_batch(family):
    y = (
        np.random.default_rng(4)
        .poisson(30 + 3 * CYCLE[:90, None], (90, 6))
        .astype(float)
    )
    full_fit = fit_family(y, *family, 7)
    subset_fit = fit_family(y[:, 2:4], *family, 7)
    for name, values in subset_fit.items():
        if values is not None:
            np.testing.assert_allclose(
                values, full_fit[name][..., 2:4], rtol=1e-6, atol=1e-9
            )


def test_recovers_smoothing_parameters_from_simulated_process():
    innovations = np.random.default_rng(6).normal(size=(1500, 20))
    true_model = Smoother(np.full(20, 50.0), 0.35, season=np.zeros((7, 20)), gamma=0.15)
    y = (
        true_model.advance(len(innovations), lambda t, forecast: innovations[t])[0]
        + innovations
    )
    fit = fit_family(y, "A", "N", "A", 7)
    assert fit["alpha"].mean() == pytest.approx(0.35, abs=0.03)
    assert fit["gamma"].mean() == pytest.approx(0.15, abs=0.03)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 7, -3, 500]), min_size=5, max_size=60))
def test_level_only_fit_is_no_worse_than_ses_baseline(values):
    with np.errstate(all="ignore"):
        fit = fit_family(np.array(values, dtype=float)[:, None], "A", "N", "N", 30)
    assert fit["sse"][0] <= reference_smoothing_sse(values) * (1 + 1e-9)


@pytest.mark.parametrize("folder", ["plain", "odd", "short"])
def test_fitted_models_are_valid_and_no_worse_than_ses_baseline(spark, data, folder):
    series = query_dense_series(DENSE_NODES_CTE, data[folder], "unique_id")
    models = forecasting.auto_ets_fit(spark, data[folder]).collect()
    assert sorted(model.unique_id for model in models) == list(series.columns)
    for model in models:
        y = series[model.unique_id].to_numpy()
        assert (model.error_type, model.trend_type, model.season_type) in FAMILIES
        assert model.last_ds == series.index[-1]
        assert np.isfinite([model.level_state, model.sse, model.aicc]).all()
        assert 0 < model.alpha < 1
        assert 0.8 <= model.phi <= 0.98 if model.trend_type == "Ad" else model.phi == 1
        if model.trend_type == "N":
            assert model.beta is None and model.trend_state is None
        else:
            assert 0 < model.beta < model.alpha
        if model.season_type == "N":
            assert model.gamma is None and model.season_states is None
        else:
            assert 0 < model.gamma < 1 - model.alpha and len(model.season_states) == 30
        if model.error_type == "A":
            assert model.sse <= reference_smoothing_sse(y) * (1 + 1e-9)
        else:
            assert y.min() > 0


def test_incremental_updates_match_single_update(spark):
    season = [0.8, 1.0, 1.2]
    model = (
        1,
        "a",
        day(-3),
        "M",
        "Ad",
        "M",
        0.3,
        0.1,
        0.2,
        0.9,
        10.0,
        0.5,
        season,
        0.1,
    )
    models = frame(spark, "ets_states", [model])
    history_df = make_node_history(spark, {"a": CYCLE[:20] + 5})
    intermediate_models = roll_forward(
        models, history_df.where(history_df.ds <= day(7))
    ).select(*models.columns)
    single, incremental = (
        roll_forward(df, history_df).first() for df in (models, intermediate_models)
    )
    assert (single.days, incremental.days, incremental.last_ds) == (22, 12, day(19))
    for state in ("level_state", "trend_state", "season_states"):
        assert incremental[state] == pytest.approx(single[state])


def test_sample_paths_preserve_residual_correlation_across_nodes(spark):
    noise = np.random.default_rng(8).normal(size=200)
    packed_df = pack_series(make_node_history(spark, {"a": noise, "b": -2 * noise}))
    sample_paths = simulate_sample_paths(
        fit_auto_ets(packed_df, 7, keep_errors=True), 1, 500
    ).toPandas()
    draws = pd.DataFrame(dict(zip(sample_paths.unique_id, sample_paths.draws)))
    assert draws.a.corr(draws.b) < -0.99
    assert draws.a.std() == pytest.approx(noise.std(), rel=0.15)
