"""Data quality checks for the sales, the panel and the saved hierarchy."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import quality
from tiercast.operators.sales import clean_sales
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.stored_table import save_table
from tiercast.sources.tables import read_table

# The month that corresponds to date_block_num 0.
FIRST_MONTH = dt.date(2022, 1, 1)


def validate_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales that fail validation and count violations by rule and arrival date."""
    raw_sales = read_table(spark, data_dir, "daily_sales")
    shops = read_table(spark, data_dir, "shop_directory")
    items = read_table(spark, data_dir, "item_catalog")
    sales_profile = quality.profile_sales(raw_sales)
    violations = quality.find_rule_violations(
        raw_sales, sales_profile, shops, items, FIRST_MONTH
    )
    saved_violations = save_table(violations, new_scratch_path(spark, "offences"))
    return quality.count_daily_violations(sales_profile, saved_violations)


def repeated_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (shop, item, date) keys, whose rows are silently summed in the panel."""
    return quality.repeated_days(
        clean_sales(read_table(spark, data_dir, "daily_sales"))
    )


def late_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per shop, to decide when a missing day can be treated as zero."""
    return quality.compute_delay_distribution(
        clean_sales(read_table(spark, data_dir, "daily_sales"))
    )


def validate_leaf_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series in the panel has exactly one finite value per day."""
    return quality.check_panel_readiness(read_table(spark, data_dir, "leaf_panel"))


def validate_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report structural errors in the node hierarchy and mismatches with the saved models."""
    models = read_table(spark, data_dir, "ets_states")
    return quality.validate_hierarchy(
        read_table(spark, data_dir, "node_history"), models
    )


def history_coherence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a saved parent series differs from the sum of its children."""
    return quality.find_incoherent_days(read_table(spark, data_dir, "node_history"))
