"""Queries that build hierarchies from the prepared series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiercast.functions import node_ids
from tiercast.operators import hierarchy
from tiercast.operators.panel import add_total_level, build_complete_chunks
from tiercast.operators.patterns import aggregate_calendar_periods
from tiercast.operators.sales import clean_sales
from tiercast.operators.series import NODE_KEYS, get_distinct_series, zero_fill_chunks
from tiercast.plans import aggregate
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.bundle import DEFAULT_LEVEL_TYPES, DEFAULT_LEVELS
from tiercast.sources.tables import read_table


def _read_valid_leaf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df, _ = hierarchy.split_by_key_validity(
        read_table(spark, data_dir, "leaf_panel"), DEFAULT_LEVELS
    )
    return valid_df


def _build_bundle_series(panel_df: DataFrame, levels: Sequence[str]) -> DataFrame:
    spark = panel_df.sparkSession
    bundle = aggregate.build_hierarchy(
        spark, panel_df, new_scratch_path(spark, "bundle"), levels
    )
    return bundle.series.select(
        "unique_id", "ds", node_ids.depth_of(*NODE_KEYS).alias("depth"), "y"
    )


def build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bundle of total, shop and item series, and return its series."""
    return _build_bundle_series(
        read_table(spark, data_dir, "leaf_panel"), DEFAULT_LEVELS
    ).drop("depth")


def build_regional_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a bundle with region and city levels above the shops, and return its series."""
    shops_df = read_table(spark, data_dir, "shop_directory")
    panel_df = add_total_level(read_table(spark, data_dir, "leaf_panel"))
    regional_df = hierarchy.with_labels(
        panel_df, shops_df, "shop_id", ["region", "city"]
    )
    return _build_bundle_series(
        regional_df, ["total", "region", "city", "shop_id", "item_id"]
    )


def build_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a category/item bundle summed across shops for purchasing, and return its series."""
    sales_df = clean_sales(read_table(spark, data_dir, "daily_sales"))
    catalog_df = read_table(spark, data_dir, "item_catalog")
    item_chunks_df = build_complete_chunks(sales_df, ["item_id"], at_least=True)
    labelled_df = hierarchy.with_labels(
        item_chunks_df, catalog_df, "item_id", ["category"]
    )
    panel_df = add_total_level(zero_fill_chunks(labelled_df, ["item_id", "category"]))
    return _build_bundle_series(panel_df, ["total", "category", "item_id"])


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily series at the total, shop and leaf levels without saving them."""
    return hierarchy.hierarchy_rollup(
        _read_valid_leaf_rows(spark, data_dir), DEFAULT_LEVELS
    )


def summing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which leaves make up each node."""
    return hierarchy.summing_matrix(
        _read_valid_leaf_rows(spark, data_dir), DEFAULT_LEVELS
    )


def level_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's level, parent, typed keys and leaf count."""
    return hierarchy.level_tags(_read_valid_leaf_rows(spark, data_dir), DEFAULT_LEVELS)


def node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaf's keys and the node ID built from them."""
    leaves_df = get_distinct_series(
        _read_valid_leaf_rows(spark, data_dir), DEFAULT_LEVELS
    )
    return leaves_df.withColumn("unique_id", node_ids.node_id(*DEFAULT_LEVELS))


def split_node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of nodes with valid IDs, replacing each ID with typed key columns."""
    history_df = read_table(spark, data_dir, "node_history")
    valid_df = history_df.filter(node_ids.is_numbered_path("unique_id", min_depth=1))
    return hierarchy.restore_keys(valid_df, StructType.fromDDL(DEFAULT_LEVEL_TYPES))


def filter_leaf_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the node series to the leaf level using the level tags."""
    series_df = hierarchy_rollup(spark, data_dir)
    tags_df = level_tags(spark, data_dir)
    return hierarchy.filter_level(series_df, tags_df, DEFAULT_LEVELS).drop("depth")


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each node's series by week and by month."""
    return aggregate_calendar_periods(read_table(spark, data_dir, "node_history"))
