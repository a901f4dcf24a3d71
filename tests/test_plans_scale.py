"""Check that physical plans scale to large and skewed inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support.activity import capture_spark_activity
from tests.support.frames import day, frame, make_sale_row
from tiercast.operators.hierarchy import hierarchy_rollup, with_labels
from tiercast.operators.quality import profile_sales
from tiercast.operators.reconcile.least_squares import (
    reconcile_nonnegative_draws,
    ordinary,
)
from tiercast.operators.reconcile.tree import build_forecast_tree, flag_leaves_at_depth
from tiercast.operators.series import PAIR_KEYS, pack_series, spread
from tiercast.operators.skew import NUM_SALTS, explode_salts, with_group_aggregates
from tiercast.plans.assortment import _build_demand_segments
from tiercast.plans.quantiles import simulate_reconciled_paths
from tiercast.plans.refresh import HierarchyStore
from tiercast.queries import (
    evaluation,
    forecasting,
    hierarchies,
    patterns,
    preparation,
    quality,
    reconciliation,
)
from tiercast.sources.bundle import DEFAULT_LEVELS


@pytest.fixture
def plan_of(spark, data, capsys):
    def explain(query):
        query(spark, data["small"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (preparation.select_model_columns, 0),
        (preparation.series_calendar_grid, 1),
        (preparation.zero_fill, 2),
        (preparation.series_completeness, 2),
        (hierarchies.summing_matrix, 1),
        (hierarchies.calendar_rollup, 2),
        (forecasting.ets_forecast_uncertainty, 1),
        (forecasting.baseline_forecasts, 2),
        (forecasting.intermittent_forecast, 2),
        (evaluation.baseline_backtest, 2),
        (patterns.seasonal_decomposition, 2),
        (patterns.level_shifts, 2),
        (patterns.zero_sales_runs, 2),
        (quality.validate_leaf_panel, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_one_scan_expected_shuffles_and_no_joins_or_python_udfs(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, shuffles)
    assert not re.search("Join|CartesianProduct|SinglePartition|Python|Arrow", plan)


def test_scan_prunes_unused_columns(plan_of):
    plan = plan_of(preparation.complete_series_keys)
    assert (
        "struct<date:string,date_block_num:int,shop_id:bigint,item_id:bigint>" in plan
    )
    assert "IsNotNull(shop_id), IsNotNull(item_id)" in plan


def test_date_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(ds,", plan_of(evaluation.month_end_outlook)
    )


def test_each_sales_date_is_parsed_once(plan_of):
    assert plan_of(preparation.add_total_level).count("RLIKE") == 1


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(evaluation.most_biased_series)
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: pack_series(df, PAIR_KEYS),
        lambda df: hierarchy_rollup(df, DEFAULT_LEVELS),
    ],
    ids=["pack_series", "hierarchy_rollup"],
)
def test_hot_key_is_partially_aggregated_before_shuffle(spark, capsys, operator):
    skewed_df = spark.range(0, 400_000, numPartitions=4).select(
        F.lit("Total").alias("total"),
        (F.col("id") % 1).alias("shop_id"),
        F.when(F.col("id") < 10, F.col("id")).otherwise(0).alias("item_id"),
        F.date_add(F.lit(day(0)), (F.col("id") % 320).cast("int")).alias("ds"),
        F.lit(1.0).alias("y"),
    )
    result = operator(skewed_df)
    result.collect()
    result.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 200


@pytest.mark.parametrize(
    ("query", "jobs"),
    [(reconciliation.reconcile_ols, 10), (reconciliation.reconcile_nonnegative, 25)],
    ids=["ordinary", "nonnegative"],
)
def test_reconciliation_has_bounded_job_count_and_no_python_udfs(
    spark, data, query, jobs
):
    with capture_spark_activity(spark) as activity:
        query(spark, data["plain"]).collect()
    assert 0 < activity.jobs < jobs
    assert activity.queries_with("Python|Arrow|SinglePartition") == 0


def test_deep_tree_windows_share_one_sort(spark, capsys):
    leaf = frame(
        spark, "unique_id string, ds date, y_hat double", [("a/b/c/d/e/f", day(0), 1.0)]
    )
    ordinary(build_forecast_tree(flag_leaves_at_depth(leaf, 6))).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Window ") == 4
    assert len(re.findall(r"- Sort \[.*position#", plan)) == 1


def test_single_large_file_is_repartitioned_by_size(spark, path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    session.range(1000).coalesce(1).write.parquet(path)
    [file] = Path(path).glob("*.parquet")
    monkeypatch.setattr("tiercast.operators.series.INPUT_BYTES_PER_TASK", 10)
    num_partitions = spread(session.read.parquet(path), "id").rdd.getNumPartitions()
    assert num_partitions == 1 + file.stat().st_size // 10


def test_validation_scans_sales_twice(spark, data):
    with capture_spark_activity(spark) as activity:
        quality.validate_daily_sales(spark, data["small"]).collect()
    # AQE lists each scan in both the initial and final plans with the same output, so deduplicate.
    scan_pattern = re.compile(r"Output .*\n.*\nLocation: .*daily_sales")
    assert sum(len(set(scan_pattern.findall(plan))) for plan in activity.plans) == 2


def test_hot_key_within_one_day_uses_all_salts(spark):
    sales = frame(
        spark,
        "daily_sales",
        [make_sale_row(0, 0, 7, item, 1.0) for item in range(2000)],
    )
    assert (
        profile_sales(sales)
        .filter("shop_id = 7")
        .select(explode_salts("salts"))
        .count()
        == NUM_SALTS
    )


def test_salted_joins_match_unsalted_joins(spark, monkeypatch):
    skewed_df = spark.range(300).select(
        "id", F.greatest(F.col("id") - 290, F.lit(0)).alias("key")
    )
    salted = with_group_aggregates(skewed_df, "key", "id", F.count("*").alias("count"))
    unsalted = skewed_df.join(skewed_df.groupBy("key").count(), "key")
    assert sorted(salted.collect()) == sorted(unsalted.collect())
    lookup_df = frame(spark, "key bigint, region string", [(0, "north"), (3, None)])
    broadcast_result = with_labels(skewed_df, lookup_df, "key", ["region"]).collect()
    monkeypatch.setattr("tiercast.operators.hierarchy.MAX_BROADCAST_BYTES", 0)
    assert sorted(
        with_labels(skewed_df, lookup_df, "key", ["region"]).collect()
    ) == sorted(broadcast_result)


def test_simulated_paths_are_reconciled_without_shuffling_targets(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (f"Total/1/{item}", day(offset), offset * item)
        for item in range(50)
        for offset in range(3)
    ]
    with capture_spark_activity(spark) as activity:
        sample_paths = simulate_reconciled_paths(
            frame(spark, "node_history", rows), horizon=2, draws=3
        )
        assert len(sample_paths.collect()) == 2 * 52
    assert activity.queries_with(r"\btargets#") > 1
    assert activity.queries_with(r"\) Exchange\nInput .*\btargets#") == 0


def test_tree_results_are_independent_of_shuffle_and_join_strategy(spark, monkeypatch):
    draws = {
        "a": [1, 9],
        "a/1/1": [5, 2],
        "a/1/2": [0, 3],
        "a/2": [4, 4],
        "a/3/1/1": [7, 7],
    }
    rows = [(node, day(0), values) for node, values in draws.items()]
    draws_df = flag_leaves_at_depth(
        frame(spark, "unique_id string, ds date, draws array<double>", rows)
    )
    leaf_sums = {"first_draw": F.col("draws")[0]}
    tree = build_forecast_tree(draws_df, leaf_sums=leaf_sums, shuffle_leaves=False)
    assert sorted(tree.collect()) == sorted(
        build_forecast_tree(draws_df, leaf_sums=leaf_sums).collect()
    )
    broadcast_result = sorted(reconcile_nonnegative_draws(tree, 2).collect())
    monkeypatch.setattr(
        "tiercast.operators.reconcile.passes.MAX_BROADCAST_SHIFT_BYTES", 0
    )
    monkeypatch.setattr("tiercast.operators.reconcile.passes.VALUES_PER_SALT", 1)
    assert sorted(reconcile_nonnegative_draws(tree, 2).collect()) == broadcast_result


@pytest.fixture
def many_tasks(data, monkeypatch):
    """Lower the bytes per task so the small sales table needs more partitions than the session default."""
    file_size = Path(data["small"], "daily_sales.parquet").stat().st_size
    monkeypatch.setattr(
        "tiercast.operators.series.SUMMED_BYTES_PER_TASK", file_size // 70
    )
    return 1 + file_size // (file_size // 70)


def shuffle_partition_counts(plan):
    return [
        int(count)
        for count in re.findall(r"Arguments: hashpartitioning\(.*, (\d+)\)", plan)
    ]


def aggregates_before_shuffle(plan):
    return (
        re.search(r"^\(\d+\) (Exchange|HashAggregate)", plan, re.MULTILINE)[1]
        != "Exchange"
    )


def test_panel_aggregation_partition_count_depends_on_input_size(
    spark, data, many_tasks
):
    with capture_spark_activity(spark) as activity:
        preparation.prepare_panel_as_of(spark, data["small"])
    [plan] = [plan for plan in activity.plans if "daily_sales" in plan]
    assert set(shuffle_partition_counts(plan)) == {many_tasks}
    assert not aggregates_before_shuffle(plan)


def test_scaled_errors_partition_count_depends_on_input_size(plan_of, many_tasks):
    plan = plan_of(evaluation.scaled_forecast_errors)
    # Only the errors, with one row per run and pair, use the session's default partition count.
    assert [
        count for count in shuffle_partition_counts(plan) if count != many_tasks
    ] == [8]
    assert not aggregates_before_shuffle(plan)


def test_refresh_shuffles_daily_rows_only_on_write(spark, path):
    store = HierarchyStore(spark, path, periods=2)
    batch = frame(
        spark,
        "daily_sales",
        [make_sale_row(0, 0, 1, 1, 2.0), make_sale_row(999, 1, 1, 1, 3.0)],
    )
    with capture_spark_activity(spark) as activity:
        store.load("first", batch)
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", "".join(activity.plans)
    )
    assert (
        [count for count in map(float, shuffle_row_counts) if count > 300]
        == [store.read().count()]
        == [3000]
    )


def test_demand_segments_use_adjacent_windows_without_array_scans(spark):
    rows = [
        (1, 1, day(39), 1.0),
        (1, 1, day(15), 3.0),
        (1, 1, day(11), 5.0),
        (1, 2, day(0), -2.0),
    ]
    daily_sales = frame(
        spark, "shop_id bigint, item_id bigint, ds date, y double", rows
    )
    with capture_spark_activity(spark) as activity:
        segments = (
            _build_demand_segments(daily_sales, F.lit(day(39)), 10, 3)
            .drop("shop_id")
            .collect()
        )
    assert sorted(segments) == [
        (1, 0, [4, 0, 1], 0.0),
        (1, 1, [4, 3, 0], 1.0),
        (1, 2, [3, 2, 3], 0.0),
        (1, 3, None, 8.0),
        (2, 0, [5, 5, 0], 0.0),
        (2, 1, [4, 4, 0], 0.0),
        (2, 2, [4, 4, 0], 0.0),
        (2, 3, [3, 3, 0], 0.0),
    ]
    assert activity.plans and activity.queries_with("lambdafunction|collect_list") == 0


@pytest.mark.parametrize(
    "query", [patterns.demand_pattern_classes, preparation.add_total_level]
)
def test_daily_aggregation_partition_count_depends_on_input_size(
    plan_of, many_tasks, query
):
    plan = plan_of(query)
    assert shuffle_partition_counts(plan)[0] == many_tasks
    assert not aggregates_before_shuffle(plan)
