"""Queries that profile and clean time series before model fitting."""

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import patterns
from tiercast.operators.clustering import cluster_profiles, compute_weekday_profiles
from tiercast.operators.models.sparse_demand import classify_demand
from tiercast.operators.sales import clean_sales
from tiercast.operators.series import (
    PAIR_KEYS,
    aggregate_daily,
    pack_series,
    estimate_aggregation_partitions,
)
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.stored_table import save_table
from tiercast.sources.tables import read_table
from tiercast.sources.versions import save_record


def _read_node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_series(read_table(spark, data_dir, "node_history"))


def _read_leaf_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_series(read_table(spark, data_dir, "leaf_panel"), PAIR_KEYS)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each node's series into trend, 30-day seasonality and remainder."""
    return patterns.decompose(_read_node_series(spark, data_dir))


def select_season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each node's dominant seasonal period, for comparison with the default season length."""
    return patterns.detect_season_length(_read_node_series(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each node's history."""
    return patterns.detect_level_shift(_read_node_series(spark, data_dir))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shop-item pair's demand as smooth, erratic, intermittent or lumpy."""
    sales_df = clean_sales(read_table(spark, data_dir, "daily_sales"))
    return classify_demand(
        aggregate_daily(sales_df, tasks=estimate_aggregation_partitions(sales_df))
    )


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 14 or more days without sales (likely stock-outs) and estimate the lost units."""
    return patterns.find_zero_runs(_read_leaf_series(spark, data_dir))


def cap_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers in the leaf panel and save the result."""
    capped_df = patterns.cap_outliers(_read_leaf_series(spark, data_dir))
    return save_table(capped_df, new_scratch_path(spark, "cleaned-panel"))


def cluster_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the leaves into five clusters by weekday profile and save the centroids."""
    profiles_df = compute_weekday_profiles(read_table(spark, data_dir, "leaf_panel"))
    clustered_df, centroids = cluster_profiles(profiles_df)
    save_record(
        spark, new_scratch_path(spark, "weekday-clusters"), {"centres": centroids}
    )
    return clustered_df
