"""Tests for forecast shape, coherence and holdout accuracy on the full input tables."""

import datetime as dt
import re
from pathlib import Path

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
    pivot_wide,
)
from tests.support.optimality import (
    assert_nonnegative_optimum,
    hierarchy_groups_of,
    summing_matrix,
)
from tests.support.variants import write_dataset_variant
from tiercast.operators.ets.fit import fit_auto_ets
from tiercast.operators.ets.forecast import forecast_ets
from tiercast.operators.series import pack_series
from tiercast.plans.assortment import forecast_assortment
from tiercast.plans.backtest import compare_reconciliations, rolling_backtest
from tiercast.plans.end_to_end import run_end_to_end
from tiercast.plans.quantiles import (
    simulate_reconciled_paths,
    compute_stock_levels,
    summarise_sample_paths,
)
from tiercast.queries import evaluation, forecasting, preparation_sql
from tiercast.queries.common_sql import (
    DENSE_LEAVES_CTE,
    DENSE_NODES_CTE,
    PAIR_NODE_IDS_EXPR,
    CLEAN_SALES_CTE,
)
from tiercast.sources.bundle import load_bundle
from tiercast.sources.tables import read_table

SERIES_KEYS = ["shop_id", "item_id"]
LEAF_ID = re.compile(r"Total/(0|[1-9][0-9]{0,17})/(0|[1-9][0-9]{0,17})")


def squared_error(forecast, actual):
    return ((actual - forecast) ** 2).sum()


def assert_one_shift_per_shop_and_day(export):
    assert np.isfinite(export.y_hat).all() and (export.y_rec >= 0).all()
    base = export.y_hat.clip(lower=0)
    shift = (export.y_rec - base).groupby([export.shop_id, export.ds]).transform("min")
    np.testing.assert_allclose(export.y_rec, (base + shift).clip(lower=0), atol=1e-7)


def write_truncated_dataset(data_dir, target, cutoff):
    def filter_to_cutoff(table, rows):
        if table == "daily_sales":
            dates = pd.to_datetime(
                [row["date"] for row in rows], format="%d.%m.%Y", errors="coerce"
            )
            return [
                row
                for row, after_cutoff in zip(rows, dates > pd.Timestamp(cutoff))
                if not after_cutoff
            ]
        return [row for row in rows if "y" not in row or row["ds"] <= cutoff]

    return write_dataset_variant(Path(data_dir), target, filter_to_cutoff)


def assert_accurate_and_reconciled(spark, export, series, train_series):
    """Check leaf accuracy on the last 30 days of ``series`` and reconciliation against refitted ancestors."""
    export["unique_id"] = [
        f"Total/{row.shop_id}/{row.item_id}" for row in export.itertuples()
    ]
    forecast = pivot_wide(export, "y_hat")
    leaves = series[forecast.columns]
    actual = leaves.iloc[-30:]
    baseline = leaves.iloc[-60:-30].mean()
    assert forecast.index.equals(actual.index)
    assert (
        squared_error(forecast, actual) <= 1.1 * squared_error(baseline, actual)
    ).mean() > 0.7

    ancestors = export.assign(
        unique_id=[hierarchy_groups_of(leaf)[:-1] for leaf in export.unique_id]
    )
    ancestors = ancestors.explode("unique_id")
    ancestor_history_df = make_node_history(
        spark, train_series[train_series.columns.intersection(ancestors.unique_id)]
    )
    ancestor_forecasts = forecast_ets(
        fit_auto_ets(pack_series(ancestor_history_df), 30)
    ).toPandas()
    ancestor_forecasts["ds"] = actual.index[ancestor_forecasts.step - 1]

    def assert_optimal(get_values):
        sums = (
            get_values(ancestors)
            .groupby([ancestors.unique_id, ancestors.ds])
            .sum()
            .rename("y_rec")
            .reset_index()
        )
        nodes = [
            export.assign(y_rec=get_values(export)),
            sums.merge(ancestor_forecasts, "left"),
        ]
        assert_nonnegative_optimum(pd.concat(nodes), LEAF_ID.fullmatch, tolerance=1e-3)

    assert_optimal(lambda pdf: pdf.y_rec)
    with pytest.raises(AssertionError):
        assert_optimal(lambda pdf: pdf.y_hat.clip(lower=0))


def test_end_to_end_is_reconciled_and_accurate_on_holdout(spark, data, tmp_path, path):
    sql = f"WITH {CLEAN_SALES_CTE} SELECT ({PAIR_NODE_IDS_EXPR})[3] AS unique_id, ds, sum(y) AS y FROM sold"
    sales = run_sql(f"{sql} GROUP BY ALL", data["plain"]).to_pandas()
    dates = pd.date_range(sales.ds.min(), sales.ds.max()).date
    train_dir = write_truncated_dataset(data["plain"], tmp_path, dates[-31])
    # Only one day of the last month remains and few pairs sell on it, so require one period fewer.
    sales_path = f"{train_dir}/daily_sales.parquet"
    export = run_end_to_end(
        spark, sales_path, f"{path}/work", path, periods=33
    ).toPandas()
    train_series = pivot_wide(
        load_bundle(spark, f"{path}/work/bundle").series.toPandas(), "y"
    )
    series = (
        pivot_wide(sales[sales.unique_id.isin(train_series.columns)], "y")
        .reindex(dates)
        .fillna(0)
    )
    assert len(export) == 30 * len(series.columns)
    assert_accurate_and_reconciled(spark, export, series, train_series)


def test_batch_forecast_is_reconciled_and_accurate_on_holdout(spark, data, tmp_path):
    series = query_dense_series(DENSE_NODES_CTE, data["plain"], "unique_id")
    train_dir = write_truncated_dataset(data["plain"], tmp_path, series.index[-31])
    export = forecasting.batch_forecast(spark, train_dir).toPandas()
    assert_accurate_and_reconciled(spark, export, series, series.iloc[:-30])


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_end_to_end_covers_every_complete_pair(spark, data, folder):
    export = forecasting.end_to_end(spark, data[folder]).toPandas()
    complete_keys = run_sql(
        preparation_sql.COMPLETE_SERIES_KEYS, data[folder]
    ).to_pandas()
    assert len(
        export.merge(complete_keys).drop_duplicates([*SERIES_KEYS, "ds"])
    ) == len(export)
    assert len(export) == 30 * len(complete_keys)
    assert_one_shift_per_shop_and_day(export)


@pytest.mark.parametrize("folder", ["odd", "one_day", "empty"])
def test_batch_forecast_covers_every_well_formed_leaf(spark, data, folder):
    series = query_dense_series(DENSE_NODES_CTE, data[folder], "unique_id")
    export = forecasting.batch_forecast(spark, data[folder]).toPandas()
    leaf_ids = [
        f"{row.total}/{row.shop_id}/{row.item_id}" for row in export.itertuples()
    ]
    assert sorted(leaf_ids) == sorted(
        30 * list(filter(LEAF_ID.fullmatch, series.columns))
    )
    assert all(1 <= (ds - series.index[-1]).days <= 30 for ds in export.ds)
    assert_one_shift_per_shop_and_day(export)


def test_all_levels_forecast_beats_seasonal_naive_baseline(spark, data, tmp_path):
    leaves = query_dense_series(DENSE_LEAVES_CTE, data["plain"], SERIES_KEYS)
    train_dir = write_truncated_dataset(data["plain"], tmp_path, leaves.index[-57])
    export = forecasting.forecast_all_levels(spark, train_dir).toPandas()
    assert_nonnegative_optimum(export, lambda node: node.count("/") == 3)
    forecast = pivot_wide(export, "y_hat")
    leaf_ids = [node for node in forecast.columns if node.count("/") == 3]
    pairs = [tuple(map(int, node.split("/")[2:])) for node in leaf_ids]
    series = (
        leaves[pairs].to_numpy()
        @ summing_matrix(forecast.columns, leaf_ids, hierarchy_groups_of).T
    )
    actual = pd.DataFrame(series[-56:])
    baseline = np.tile(series[-63:-56], (8, 1))
    assert (
        squared_error(forecast.values, actual) <= squared_error(baseline, actual)
    ).mean() > 0.7


def test_rolling_backtest_is_competitive_with_moving_average_baseline(spark, data):
    series = query_dense_series(DENSE_NODES_CTE, data["plain"], "unique_id")
    result = evaluation.rolling_backtest(spark, data["plain"]).toPandas()
    assert sorted(result.cutoff.unique()) == list(series.index[[-91, -61, -31]])
    actual = pivot_wide(result, "y")
    nodes = {
        node
        for leaf in series.columns
        if leaf.count("/") == 2
        for node in hierarchy_groups_of(leaf)
    }
    pd.testing.assert_frame_equal(
        actual, series[sorted(nodes & set(series.columns))].iloc[-90:]
    )
    baseline = (
        series[actual.columns].rolling(30).mean().iloc[np.repeat([-91, -61, -31], 30)]
    )
    model_error = squared_error(pivot_wide(result, "y_hat"), actual)
    assert (
        model_error <= 1.1 * squared_error(baseline.to_numpy(), actual)
    ).mean() > 0.7


def test_backtest_is_reconciled_and_does_not_leak_future_data(spark):
    rng = np.random.default_rng(1)
    series = {
        node: rng.poisson(3, 70) for node in ["T", "T/1", "T/1/a", "T/1/b", "T/2/a/x"]
    }
    perturbed_series = {
        node: np.append(y[:40], y[40:] * 9) for node, y in series.items()
    }
    original, perturbed = (
        rolling_backtest(make_node_history(spark, s)).toPandas()
        for s in (series, perturbed_series)
    )
    assert (original.cutoff.nunique(), len(original)) == (2, 2 * 4 * 30)
    assert_nonnegative_optimum(original, lambda node: node.count("/") == 2)
    pd.testing.assert_frame_equal(
        pivot_wide(original, "y_rec"), pivot_wide(perturbed, "y_rec")
    )


def test_sample_paths_are_coherent_and_quantiles_cover_holdout(spark, data):
    series = query_dense_series(DENSE_NODES_CTE, data["plain"], "unique_id")
    train_df = read_table(spark, data["plain"], "node_history").where(
        F.col("ds") <= series.index[-31]
    )
    sample_paths_df = simulate_reconciled_paths(train_df).checkpoint()
    for _, nodes in sample_paths_df.toPandas().groupby("ds"):
        draws = np.stack(nodes.draws)
        is_leaf = nodes.unique_id.str.count("/") == 2
        matrix = summing_matrix(
            nodes.unique_id, nodes.unique_id[is_leaf], hierarchy_groups_of
        )
        assert draws.min() >= 0
        np.testing.assert_allclose(matrix @ draws[is_leaf], draws, atol=1e-8)
    quantiles = summarise_sample_paths(sample_paths_df).toPandas()
    scored = quantiles.merge(series.stack().rename("y").reset_index())
    # Sales are integer counts, so widen the interval by half a unit on each side.
    assert 0.85 < scored.y.between(scored.p05 - 0.5, scored.p95 + 0.5).mean() < 0.98


@pytest.mark.parametrize("folder", ["odd", "one_day", "empty"])
def test_quantiles_are_ordered_and_non_negative(spark, data, folder):
    series = query_dense_series(DENSE_NODES_CTE, data[folder], "unique_id")
    nodes = {
        node
        for leaf in series.columns
        if leaf.count("/") == 2
        for node in hierarchy_groups_of(leaf)
    }
    result = forecasting.reconciled_forecast_quantiles(spark, data[folder]).toPandas()
    assert sorted(result.unique_id) == sorted(30 * list(nodes))
    assert (np.diff(result.loc[:, "p05":"p95"], prepend=0) >= 0).all()


def test_stock_levels_use_summed_sample_paths_not_summed_quantiles(spark):
    rows = [
        ("a", day(0), [0, 1, 9]),
        ("a", day(1), [9.0, 1.5, 0.5]),
        ("b", day(0), [0.0] * 3),
    ]
    sample_paths_df = frame(
        spark, "unique_id string, ds date, draws array<double>", rows
    )
    assert to_sorted_tuples(compute_stock_levels(sample_paths_df, 1.0)) == [
        ("a", 2, 7.0, 10, 3.0),
        ("b", 1, 0.0, 0, 0.0),
    ]


def test_stock_levels_cover_holdout_demand_over_three_windows(spark, data):
    series = query_dense_series(DENSE_NODES_CTE, data["plain"], "unique_id")
    history_df = read_table(spark, data["plain"], "node_history")

    def backtest_window(days_back):
        train_df = history_df.where(F.col("ds") <= series.index[-days_back - 1])
        stock_levels = (
            compute_stock_levels(simulate_reconciled_paths(train_df, 14))
            .toPandas()
            .set_index("unique_id")
        )
        return stock_levels.assign(
            sold=series.iloc[-days_back:].iloc[:14].sum()
        ).dropna()

    scored = pd.concat(
        {days_back: backtest_window(days_back) for days_back in (14, 28, 42)}
    )
    coverage = (scored.sold <= scored.order_up_to).groupby(level=0).mean()
    assert coverage[14] > 0.88 and coverage.mean() > 0.88
    assert scored.order_up_to.sum() < 1.5 * scored.sold.sum()


def test_reconciliation_methods_are_scored_on_holdout(spark):
    levels = {"T": (23, 17), "T/2": (7, 11), "T/10": (3, 6)}
    levels |= {"T/2/10": (4, 6), "T/2/11": (3, 5), "T/10/10": (3, 6)}
    history_df = make_node_history(
        spark,
        {node: [train] * 9 + [holdout] for node, (train, holdout) in levels.items()},
    )
    scores = compare_reconciliations(history_df, horizon=1).toPandas()
    mae = scores.pivot(index="method", columns="depth", values="mae")
    assert mae.shape == (7, 3)
    np.testing.assert_allclose(mae.loc[["ols", "nonnegative"]], 0, atol=1e-9)
    np.testing.assert_allclose(mae.loc["bottom_up"], [7, 3.5, 7 / 3])
    assert mae.loc["top_down", 1] == pytest.approx(6)


@pytest.mark.parametrize(("days_back", "periods"), [(31, 33), (61, 32), (92, 31)])
def test_assortment_forecast_is_coherent_and_beats_naive_baseline(
    spark, data, tmp_path, days_back, periods
):
    sql = f"WITH {CLEAN_SALES_CTE} SELECT unnest({PAIR_NODE_IDS_EXPR}) AS unique_id, ds, y FROM sold"
    sales = run_sql(sql, data["plain"]).to_pandas()
    cutoff = sales.ds.max() - dt.timedelta(days_back)
    train_df = read_table(
        spark, write_truncated_dataset(data["plain"], tmp_path, cutoff), "daily_sales"
    )
    nodes = (
        forecast_assortment(train_df, periods=periods).toPandas().set_index("unique_id")
    )
    pairs = nodes.index[
        (nodes.index.str.count("/") == 2) & (nodes.method != "launches")
    ]
    assert set(nodes.index[nodes.method != "launches"]) == set(
        sales.unique_id[sales.ds <= cutoff]
    )
    assert nodes.y_rec.min() >= 0
    child_sums = (
        nodes.y_rec.drop("Total").groupby(lambda node: node.rpartition("/")[0]).sum()
    )
    np.testing.assert_allclose(child_sums, nodes.y_rec[child_sums.index], atol=1e-7)

    def sum_monthly_units(start_offset):
        in_month = sales.ds.map(
            lambda ds: start_offset <= (ds - cutoff).days < start_offset + 30
        )
        return (
            sales[in_month]
            .groupby("unique_id")
            .y.sum()
            .reindex(nodes.index, fill_value=0)
        )

    actual = sum_monthly_units(1)
    last_month = sum_monthly_units(-29)
    model_error = squared_error(nodes.y_rec[pairs], actual[pairs])
    assert model_error < squared_error(last_month[pairs], actual[pairs])
    assert nodes.y_rec["Total"] == pytest.approx(actual["Total"], rel=0.15)


@pytest.mark.parametrize("folder", ["odd", "one_day", "empty"])
def test_assortment_forecast_covers_every_pair(spark, data, folder):
    nodes = forecasting.next_month_demand(spark, data[folder]).toPandas()
    pairs = run_sql(preparation_sql.DISTINCT_SERIES, data[folder])
    assert sum(bool(LEAF_ID.fullmatch(node)) for node in nodes.unique_id) == len(pairs)
    assert nodes.unique_id.is_unique and (nodes.y_rec >= 0).all()
