"""Tests that sketches stay within their error bounds and that samples and ranks are exact."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import run_sql
from tests.support.frames import day, to_sorted_tuples
from tiercast.operators.coverage import estimate_series_counts, stratified_sample
from tiercast.operators.ranking import rank_within_groups
from tiercast.queries import evaluation, evaluation_sql, preparation, preparation_sql


@pytest.mark.parametrize("folder", ["plain", "odd", "empty"])
def test_approx_series_counts_are_within_tolerance(spark, data, folder):
    keys = ["unique_id", "date_block_num", "n_rows"]
    exact = run_sql(preparation_sql.EXACT_SERIES_COUNTS, data[folder]).to_pandas()
    estimated = preparation.approx_series_counts(spark, data[folder]).toPandas()
    exact, estimated = (
        counts.set_index(keys).sort_index() for counts in (exact, estimated)
    )
    assert list(estimated.index) == list(exact.index)
    assert ((estimated - exact).abs() <= (0.05 * exact).clip(lower=3)).all(axis=None)


def test_high_cardinality_sketches_are_accurate_and_ignore_order_and_duplicates(spark):
    sales_df = spark.range(900_000).selectExpr(
        "id % 2 AS shop_id",
        "id % 400001 AS item_id",
        "int(id / 300000) AS date_block_num",
    )
    total_df = estimate_series_counts(sales_df).where("unique_id = 'Total'")
    for period, active, seen in to_sorted_tuples(
        total_df, "date_block_num", "active_series", "seen_series"
    ):
        assert active == pytest.approx(300_000, rel=0.03)
        assert seen == pytest.approx([300_000, 600_000, 800_002][period], rel=0.03)
    with_duplicates_df = estimate_series_counts(sales_df.union(sales_df).repartition(3))
    columns = ("unique_id", "active_series", "seen_series")
    assert to_sorted_tuples(with_duplicates_df, *columns) == to_sorted_tuples(
        estimate_series_counts(sales_df), *columns
    )


@pytest.mark.parametrize("folder", ["plain", "odd", "empty"])
def test_error_quantiles_are_within_their_rank_bounds(spark, data, folder):
    exact = run_sql(evaluation_sql.SORTED_ERRORS, data[folder]).to_pydict()
    errors = dict(zip(exact["horizon"], exact["errors"]))
    estimates = to_sorted_tuples(evaluation.approx_error_quantiles(spark, data[folder]))
    assert [row[:2] for row in estimates] == sorted(
        (h, len(e)) for h, e in errors.items()
    )
    for horizon, n, *quantiles in estimates:
        for probability, quantile in zip(
            (0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            low = math.floor((probability - 0.002) * n)
            high = math.ceil((probability + 0.002) * n)
            assert (
                errors[horizon][max(low, 1) - 1]
                <= quantile
                <= errors[horizon][min(high, n) - 1]
            )


@pytest.mark.parametrize("folder", ["plain", "odd", "empty"])
def test_sample_keeps_full_history_for_ten_percent_of_series_per_shop(
    spark, data, folder
):
    sql = """SELECT shop_id, item_id, ds, coalesce(sum(y) FILTER (isfinite(y)), 0) AS y
             FROM leaf_panel GROUP BY ALL"""
    daily = run_sql(sql, data[folder]).to_pandas()
    sample = preparation.sample_series(spark, data[folder]).toPandas()
    series_counts = daily.groupby("shop_id").item_id.nunique().to_dict()
    quotas = {shop: math.ceil(count / 10) for shop, count in series_counts.items()}
    assert sample.groupby("shop_id").item_id.nunique().to_dict() == quotas
    assert sample.weight.tolist() == [
        series_counts[shop] / quotas[shop] for shop in sample.shop_id
    ]
    expected = daily.merge(sample[["shop_id", "item_id", "weight"]].drop_duplicates())
    keys = ["shop_id", "item_id", "ds"]
    sample, expected = (
        pdf.sort_values(keys, ignore_index=True) for pdf in (sample, expected)
    )
    pd.testing.assert_frame_equal(sample, expected)


def test_sample_depends_on_seed_but_not_on_order_duplicates_or_values(spark):
    panel_df = spark.range(2000).select(
        F.lit(1).alias("shop_id"),
        F.col("id").alias("item_id"),
        F.lit(day(0)).alias("ds"),
    )

    def sample_item_ids(df, y, seed):
        sample_df = stratified_sample(df.withColumn("y", F.lit(y)), seed=seed)
        return {item_id for (item_id,) in to_sorted_tuples(sample_df, "item_id")}

    baseline_ids = sample_item_ids(panel_df, 1.0, seed=0)
    assert (
        sample_item_ids(panel_df.union(panel_df.limit(50)).repartition(3), 7.0, seed=0)
        == baseline_ids
    )
    assert len(baseline_ids & sample_item_ids(panel_df, 1.0, seed=1)) < 50
    assert 70 < sum(item_id < 1000 for item_id in baseline_ids) < 130


def test_ranks_are_exact_when_a_group_spans_multiple_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 0) AS g", "id % 5 AS v"
    )
    ranked = rank_within_groups(df, ["g"], [F.desc("v"), "id"]).toPandas()
    groups = ranked.sort_values(["v", "id"], ascending=[False, True]).groupby("g")
    assert ranked["rank"].eq(groups.cumcount() + 1).all()
    assert ranked.group_size.eq(groups.id.transform("size")).all()
