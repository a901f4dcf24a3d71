"""Models trained across series: pooled autoregression, the global model and weekday clustering."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.frames import (
    query_dense_series,
    frame,
    make_node_history,
    to_sorted_tuples,
    pivot_wide,
)
from tiercast.operators.clustering import cluster_profiles
from tiercast.operators.models.autoregression import fit_autoregression
from tiercast.operators.models.global_model import predict_global_model
from tiercast.operators.series import pack_series
from tiercast.plans.backtest import backtest_global_model, load_global_model
from tiercast.queries import forecasting, patterns
from tiercast.queries.common_sql import DENSE_LEAVES_CTE

SERIES_KEYS = ["shop_id", "item_id"]
PROFILES_SCHEMA = "id int, profile array<double>"


def next_day_features(y):
    return np.column_stack(
        [np.ones(y.shape[1]), y[-1], y[-7], y[-30], y[-30:].mean(axis=0)]
    )


def reference_coefficients(y):
    design_matrix = np.vstack(
        [next_day_features(y[:cutoff]) for cutoff in range(30, len(y))]
    )
    return np.linalg.lstsq(design_matrix, y[30:].ravel(), rcond=1e-12)[0]


@pytest.mark.parametrize("folder", ["plain", "odd", "short"])
def test_autoregression_matches_dense_least_squares(spark, data, folder):
    y = query_dense_series(DENSE_LEAVES_CTE, data[folder], SERIES_KEYS).to_numpy()
    coefficients = reference_coefficients(y)
    for _ in range(30):
        y = np.vstack([y, next_day_features(y) @ coefficients])
    forecasts = forecasting.pooled_autoregression(spark, data[folder]).toPandas()
    np.testing.assert_allclose(
        pivot_wide(forecasts, "y_hat", SERIES_KEYS), y[-30:], rtol=1e-8, atol=1e-8
    )


@pytest.mark.parametrize(
    "values",
    [[0.0] * 40, [0.7] * 40, [0.1, 0.5, 0.3] * 20, list(range(40)), [5, *[1] * 29, 3]],
    ids=["zeros", "constant", "short_cycle", "line", "one_case"],
)
def test_autoregression_returns_minimum_norm_solution_when_rank_deficient(
    spark, values
):
    model = fit_autoregression(pack_series(make_node_history(spark, {"a": values})))
    expected = reference_coefficients(np.array(values, dtype=float)[:, None])
    np.testing.assert_allclose(model.coefficients, expected, atol=1e-8)


@pytest.mark.parametrize("folder", ["one_day", "empty"])
def test_insufficient_history_returns_no_rows(spark, data, folder):
    assert forecasting.pooled_autoregression(spark, data[folder]).count() == 0
    assert forecasting.global_demand_model(spark, data[folder]).count() == 0


@pytest.mark.parametrize("folder", ["plain", "small"])
def test_global_model_outperforms_trailing_mean_baseline(spark, data, folder):
    series = query_dense_series(DENSE_LEAVES_CTE, data[folder], SERIES_KEYS)
    scored = forecasting.global_demand_model(spark, data[folder]).toPandas()
    pd.testing.assert_frame_equal(
        pivot_wide(scored, "y", SERIES_KEYS), series.iloc[-30:]
    )
    np.testing.assert_allclose(
        pivot_wide(scored, "y_naive", SERIES_KEYS).iloc[0], series.iloc[-60:-30].mean()
    )
    assert (scored.y_hat >= 0).all()
    assert ((scored.y_hat - scored.y) ** 2).sum() < (
        (scored.y_naive - scored.y) ** 2
    ).sum()


def test_global_model_predictions_are_unaffected_by_holdout_data_or_reload(spark, path):
    def make_labelled_series(y):
        packed = pack_series(make_node_history(spark, dict(zip("abc", y.T))))
        return packed.withColumn("kind", F.nullif("unique_id", F.lit("a")))

    y = np.random.default_rng(3).poisson(5 + np.arange(180)[:, None] % 7, (180, 3))
    y_perturbed = np.vstack([y[:150], y[150:] * 50])
    original = backtest_global_model(make_labelled_series(y), ["kind"], path).toPandas()
    perturbed = backtest_global_model(
        make_labelled_series(y_perturbed), ["kind"], path
    ).toPandas()
    reloaded = predict_global_model(
        load_global_model(spark, path), make_labelled_series(y[:150])
    ).toPandas()
    assert len(original) == 90
    for predictions in (perturbed, reloaded):
        pd.testing.assert_frame_equal(
            pivot_wide(predictions, "y_hat"), pivot_wide(original, "y_hat")
        )


@pytest.mark.parametrize("folder", ["plain", "odd", "one_day"])
def test_weekday_clustering_converges(spark, data, folder):
    series = query_dense_series(DENSE_LEAVES_CTE, data[folder], SERIES_KEYS).clip(
        lower=0
    )
    profiles = (series.groupby(lambda ds: ds.weekday()).sum() / series.sum()).T.dropna()
    result = (
        patterns.cluster_weekly_profiles(spark, data[folder])
        .toPandas()
        .set_index(SERIES_KEYS)
    )
    assert len(result) == series.shape[1]
    assert result.drop(profiles.index).isna().all(axis=None)
    result = result.loc[profiles.index]
    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == list(range(min(5, len(profiles.drop_duplicates()))))
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = distances[
        np.arange(len(result)), result.cluster_id.astype(int)
    ]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99


def test_clustering_is_independent_of_partitioning_and_groups_identical_profiles(spark):
    shares = np.random.default_rng(4).dirichlet(np.ones(7), 20).tolist()
    profiles = frame(spark, PROFILES_SCHEMA, enumerate(shares * 2))
    first, second = (
        to_sorted_tuples(
            cluster_profiles(profiles.repartition(num_partitions))[0],
            "id",
            "cluster_id",
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert [cluster for _, cluster in first[:20]] == [
        cluster for _, cluster in first[20:]
    ]


def test_series_without_sales_are_not_clustered(spark):
    clustered, centroids = cluster_profiles(frame(spark, PROFILES_SCHEMA, [(1, None)]))
    assert (to_sorted_tuples(clustered), centroids) == ([(1, None, None)], [])
