"""Check reconciliation against hand-computed results, exhaustive search and optimality conditions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import run_sql
from tests.support.frames import (
    day,
    query_dense_series,
    frame,
    make_node_history,
    to_sorted_tuples,
)
from tests.support.optimality import (
    assert_nonnegative_optimum,
    crossed_groups_of,
    exhaustive_optimum,
    hierarchy_groups_of,
    summing_matrix,
)
from tiercast.operators.reconcile import least_squares, passes
from tiercast.operators.reconcile.covariance import shrunk_covariance
from tiercast.operators.reconcile.crossed import crossed_groups
from tiercast.operators.reconcile.rounding import round_coherently
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.queries import reconciliation
from tiercast.queries.common_sql import DENSE_NODES_CTE, latest_forecasts_cte

FORECASTS_SCHEMA = "unique_id string, ds date, y_hat double"
NODES = ("Total", "Total/2", "Total/10", "Total/2/10", "Total/2/11", "Total/10/10")
CASES = (
    (10, 7, 3, 4, 3, 3),
    (23, 7, 3, 4, 3, 3),
    (4, 1, 3, 6, 0, 3),
    (10, 7, 3, 4, -1, 3),
)


def is_third_level(node):
    return node.count("/") == 2


def make_small_tree(spark, cases=CASES):
    rows = [
        (node, day(offset), y)
        for offset, case in enumerate(cases)
        for node, y in zip(NODES, case)
    ]
    return build_forecast_tree(
        flag_leaves_at_depth(frame(spark, FORECASTS_SCHEMA, rows).dropna())
    )


def leaf_values(reconciled):
    values = reconciled.toPandas().pivot(
        index="ds", columns="unique_id", values="y_rec"
    )
    return values[list(NODES[3:])].sort_index().to_numpy()


def make_random_forests(spark, num_days, seed):
    """Build a small, unbalanced random forest per day; about 25% of parents have no forecast."""
    rng, rows = np.random.default_rng(seed), []
    for offset in range(num_days):
        paths = {"/".join(rng.choice(["a", "b"], rng.integers(1, 5))) for _ in range(8)}
        parents = {node for path in paths for node in hierarchy_groups_of(path)[:-1]}
        for node in sorted(paths | parents):
            if node not in parents or rng.random() < 0.75:
                rows.append(
                    (node, day(offset), float(rng.integers(-3, 9)), node not in parents)
                )
    return build_forecast_tree(
        frame(spark, f"{FORECASTS_SCHEMA}, is_leaf boolean", rows)
    )


def test_ols_matches_hand_computed_values(spark):
    expected = [
        (4, 3, 3),
        (6, 5, 6),
        np.divide((53, -25, 34), 13),
        np.divide((72, 7, 43), 13),
    ]
    reconciled = least_squares.ordinary(make_small_tree(spark))
    np.testing.assert_allclose(leaf_values(reconciled), expected)


def test_nonnegative_differs_from_clipped_ols(spark):
    expected = [(4, 3, 3), (6, 5, 6), (2.875, 0, 2.375), np.divide((67, 15, 42), 13)]
    reconciled = least_squares.nonnegative(make_small_tree(spark))
    np.testing.assert_allclose(leaf_values(reconciled), expected)


def test_negative_base_forecasts_are_used_when_clipping_is_disabled(spark):
    reconciled = least_squares.nonnegative(make_small_tree(spark), clip_base=False)
    np.testing.assert_allclose(leaf_values(reconciled)[3], np.divide((72, 7, 43), 13))


@pytest.mark.parametrize("nonnegative", [False, True])
def test_weighted_unbalanced_forests_match_exhaustive_search(spark, nonnegative):
    weight = F.pmod(F.hash("unique_id", "ds"), F.lit(7)) + 0.5
    tree = make_random_forests(spark, 40, seed=1).withColumn("weight", weight)
    reconciled = least_squares.reconcile_least_squares(
        tree, F.col("y_hat"), F.col("weight"), nonnegative
    ).toPandas()
    assert reconciled.ds.nunique() == 40
    for _, nodes in reconciled.groupby("ds"):
        matrix = summing_matrix(
            nodes.unique_id, nodes.unique_id[nodes.is_leaf], hierarchy_groups_of
        )
        expected = exhaustive_optimum(
            matrix, nodes.y_hat.values, nodes.weight.values, nonnegative
        )
        np.testing.assert_allclose(nodes.y_rec, expected, atol=1e-9)


def test_fixed_total_enforces_zero_totals_and_leaves_missing_root_unconstrained(spark):
    cases = [
        *CASES,
        (0, 7, 3, 4, 3, 3),
        (-2, 0.3, 0.7, 0.1, 0.2, 0.9),
        (None, 1, None, 6, 0, 3),
    ]
    reconciled = least_squares.fixed_total(make_small_tree(spark, cases)).toPandas()
    assert len(reconciled) == len(cases) * len(NODES)
    assert_nonnegative_optimum(reconciled, is_third_level, fixed_roots=True)


@pytest.mark.parametrize("values_per_salt", [10**6, 1], ids=["unsalted", "salted"])
def test_each_draw_matches_point_forecast_reconciliation(
    spark, monkeypatch, values_per_salt
):
    monkeypatch.setattr(passes, "VALUES_PER_SALT", values_per_salt)
    rows = [
        (node, day(0), ys * 10)
        for node, ys in zip(NODES, zip(*CASES))
        if node != "Total/10"
    ]
    draws_df = frame(spark, "unique_id string, ds date, draws array<double>", rows)
    reconciled = least_squares.reconcile_nonnegative_draws(
        build_forecast_tree(flag_leaves_at_depth(draws_df)), 40
    )
    reconciled = dict(to_sorted_tuples(reconciled, "unique_id", "draws"))
    point_forecasts = least_squares.nonnegative(
        make_small_tree(spark, [(*c[:2], None, *c[3:]) for c in CASES])
    )
    expected = np.tile(leaf_values(point_forecasts).T, 10)
    np.testing.assert_allclose([reconciled[leaf] for leaf in NODES[3:]], expected)
    np.testing.assert_allclose(reconciled["Total/10"], reconciled["Total/10/10"])


def test_crossed_groups_match_exhaustive_search(spark):
    rng = np.random.default_rng(3)
    leaves = [f"Total/{shop}/{item}" for shop in "12" for item in "abc"]
    groups = sorted({group for leaf in leaves for group in crossed_groups_of(leaf)})
    missing_nodes = [None, "Total", "Total/1", "Item/b", "Total/2/c"]
    rows = [
        (node, day(offset), float(rng.integers(-2, 12)))
        for offset, missing_node in enumerate(missing_nodes)
        for node in [*groups, "Item/unsold", "total/1/a"]
        if node != missing_node
    ]
    reconciled = crossed_groups(frame(spark, FORECASTS_SCHEMA, rows)).toPandas()
    assert reconciled.ds.nunique() == len(missing_nodes)
    for _, nodes in reconciled.groupby("ds"):
        present_leaves = list(filter(is_third_level, nodes.unique_id))
        matrix = summing_matrix(nodes.unique_id, present_leaves, crossed_groups_of)
        expected = exhaustive_optimum(
            matrix, nodes.y_hat.clip(0).values, np.ones(len(nodes)), True
        )
        np.testing.assert_allclose(nodes.y_rec, expected, atol=1e-6)


def assert_minimum_trace(reconciled, series):
    """Assert that the forecasts match generalised least squares on the full covariance matrix."""
    first_diffs = series.diff().iloc[1:]
    for _, nodes in reconciled.groupby("ds"):
        parents = {
            parent
            for node in nodes.unique_id
            for parent in hierarchy_groups_of(node)[:-1]
        }
        leaves = [node for node in nodes.unique_id if node not in parents]
        matrix = summing_matrix(nodes.unique_id, leaves, hierarchy_groups_of)
        has_forecast = nodes.y_hat.notna()
        errors = first_diffs.reindex(
            columns=nodes.unique_id[has_forecast], fill_value=0.0
        ).to_numpy()
        second_moments = errors.T @ errors / max(len(errors), 1)
        covariance = second_moments / 2 + np.diag(np.diag(second_moments) / 2 + 0.1)
        weighted = np.linalg.solve(covariance, matrix[has_forecast]).T
        expected = matrix @ np.linalg.solve(
            weighted @ matrix[has_forecast], weighted @ nodes.y_hat[has_forecast]
        )
        np.testing.assert_allclose(nodes.y_rec, expected, rtol=1e-7, atol=1e-5)


@pytest.mark.parametrize("bucket_nodes", [1000, 4], ids=["one_bucket", "salted"])
def test_shrunk_covariance_on_unbalanced_trees(spark, bucket_nodes):
    rng = np.random.default_rng(5)
    leaves = [
        "T/a/1/x",
        "T/a/1/y",
        "T/a/2",
        "T/b/1",
        "T/b/2",
        "T/c",
        "U/a/1",
        "U/a/2",
        "alone",
    ]
    nodes = sorted({node for leaf in leaves for node in hierarchy_groups_of(leaf)})
    series = pd.DataFrame(
        rng.poisson(5, (4, len(nodes) - 2)).astype(float), columns=nodes[2:]
    )
    rows = [
        (node, day(offset), rng.normal(5, 4), node in leaves)
        for offset in range(6)
        for node in nodes
        if rng.random() < 0.85
    ]
    rows += [("T/b/1", day(6), 2.0, True), ("alone", day(7), 1.0, True)]
    tree = build_forecast_tree(
        frame(spark, f"{FORECASTS_SCHEMA}, is_leaf boolean", rows)
    )
    reconciled = shrunk_covariance(
        tree, make_node_history(spark, series), bucket_nodes=bucket_nodes
    ).toPandas()
    assert reconciled.ds.nunique() == 8
    assert_minimum_trace(reconciled, series)


def test_shrunk_covariance_preserves_leaves_without_parent_forecasts(spark):
    tree = make_small_tree(spark, [(None, None, None, 4, -1, 3)])
    reconciled = shrunk_covariance(
        tree, make_node_history(spark, {node: [1, 5, 2] for node in NODES})
    )
    np.testing.assert_allclose(leaf_values(reconciled), [(4, -1, 3)])


@pytest.mark.parametrize("folder", ["plain", "one_day", "empty"])
def test_shrunk_covariance_on_base_forecasts(spark, data, folder):
    reconciled = reconciliation.reconcile_shrunk_covariance(
        spark, data[folder]
    ).toPandas()
    assert_complete_with_latest_forecasts(
        reconciled, latest("base_forecasts", data[folder]), is_third_level
    )
    assert_minimum_trace(
        reconciled, query_dense_series(DENSE_NODES_CTE, data[folder], "unique_id")
    )


def latest(table, data_dir):
    return run_sql(
        f"WITH {latest_forecasts_cte(table)} SELECT * FROM latest", data_dir
    ).to_pandas()


def assert_complete_with_latest_forecasts(reconciled, latest_forecasts, is_leaf):
    """Assert that every leaf is reconciled and every output node has its latest base forecast."""
    merged = reconciled.merge(
        latest_forecasts, "outer", ["unique_id", "ds"], suffixes=("", "_taken")
    )
    assert not any(map(is_leaf, merged.unique_id[merged.y_rec.isna()]))
    merged = merged[merged.y_rec.notna()]
    np.testing.assert_array_equal(merged.y_hat, merged.y_hat_taken)


@pytest.mark.parametrize("folder", ["plain", "odd", "empty"])
class TestQueriesAreOptimal:
    def test_structural_weights(self, spark, data, folder):
        reconciled = reconciliation.reconcile_structural_weights(
            spark, data[folder]
        ).toPandas()
        assert_complete_with_latest_forecasts(
            reconciled, latest("base_forecasts", data[folder]), is_third_level
        )
        assert_nonnegative_optimum(reconciled, is_third_level, variance="leaves")
        assert reconciled.leaves.sum() == 3 * sum(
            map(is_third_level, reconciled.unique_id)
        )

    def test_fixed_total(self, spark, data, folder):
        reconciled = reconciliation.reconcile_fixed_total(
            spark, data[folder]
        ).toPandas()
        assert_complete_with_latest_forecasts(
            reconciled, latest("base_forecasts", data[folder]), is_third_level
        )
        assert_nonnegative_optimum(reconciled, is_third_level, fixed_roots=True)

    def test_deep_hierarchy(self, spark, data, folder):
        ids = run_sql(
            "SELECT DISTINCT unique_id FROM regional_forecasts", data[folder]
        )[0]
        parents = {
            parent
            for node in ids.to_pylist()
            for parent in hierarchy_groups_of(node)[:-1]
        }

        def is_leaf(node):
            return node not in parents

        reconciled = reconciliation.reconcile_deep_hierarchy(
            spark, data[folder]
        ).toPandas()
        assert_complete_with_latest_forecasts(
            reconciled, latest("regional_forecasts", data[folder]), is_leaf
        )
        assert_nonnegative_optimum(reconciled, is_leaf)

    def test_crossed_groups(self, spark, data, folder):
        def is_leaf(node):
            return node.startswith("Total/") and is_third_level(node)

        reconciled = reconciliation.reconcile_crossed_groups(
            spark, data[folder]
        ).toPandas()
        assert_complete_with_latest_forecasts(
            reconciled, latest("base_forecasts", data[folder]), is_leaf
        )
        assert_nonnegative_optimum(
            reconciled, is_leaf, crossed_groups_of, tolerance=1e-4
        )


def test_rounding_breaks_remainder_ties_by_lowest_numeric_key(spark):
    rows = [("T", 10, 1, 0.5), ("T", 9, 10, 0.25), ("T", 9, 2, 0.25), ("T", 9, 3, -4.0)]
    forecasts = frame(
        spark, "total string, shop_id bigint, item_id bigint, y_rec double", rows
    )
    rounded = round_coherently(forecasts, ["total", "shop_id", "item_id"])
    allocated_rows = to_sorted_tuples(rounded.where("units > 0"))
    assert allocated_rows == [("T", 1.0, 1), ("T/9", 0.5, 1), ("T/9/2", 0.25, 1)]
