"""Queries that build daily series from raw sales and check their eligibility for forecasting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators import coverage, panel, series
from tiercast.operators.deliveries import LINE_KEYS, STATUS_OK, COLUMN_TYPES
from tiercast.operators.sales import clean_sales, with_sales_date
from tiercast.plans import prepare
from tiercast.plans.ingest import ingest_deliveries
from tiercast.runtime.workspace import new_scratch_path
from tiercast.sources.csv_files import write_panel_csv
from tiercast.sources.stored_table import load_table
from tiercast.sources.tables import read_table

RAGGED_MIN_PERIODS = 24
# Point-in-time cutoff for backtests, and the number of complete months of history at that cutoff.
AS_OF = dt.datetime(2024, 7, 1, 12)
PERIODS_AS_OF = 30


def _read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "daily_sales"))


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write zero-filled daily series for the shop-item pairs with rows in all 34 months."""
    raw_sales = read_table(spark, data_dir, "daily_sales")
    return prepare.prepare_panel(spark, raw_sales, new_scratch_path(spark, "panel"))


def prepare_ragged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series with rows in at least 24 months, each starting at its own first sale."""
    ragged_df = panel.ragged_panel(
        _read_valid_sales(spark, data_dir), RAGGED_MIN_PERIODS
    )
    write_panel_csv(ragged_df, new_scratch_path(spark, "ragged-panel"))
    return ragged_df


def prepare_panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel as of ``AS_OF``, alongside final values that include late-arriving rows."""
    return panel.build_panel_as_of(
        _read_valid_sales(spark, data_dir), AS_OF, PERIODS_AS_OF
    )


def ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines and return each with its status and typed values."""
    output_dir = new_scratch_path(spark, "deliveries")
    sales_path = f"{output_dir}/sales"
    quarantine_path = f"{output_dir}/quarantine"
    ingest_deliveries(
        read_table(spark, data_dir, "sales_file_lines"), sales_path, quarantine_path
    )
    valid_lines = load_table(spark, sales_path).withColumn("status", F.lit(STATUS_OK))
    all_lines = valid_lines.unionByName(
        load_table(spark, quarantine_path), allowMissingColumns=True
    )
    return all_lines.select(*LINE_KEYS, "status", *COLUMN_TYPES)


def parse_sales_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each raw sale's date string with a parsed date, or null if it is invalid."""
    return with_sales_date(read_table(spark, data_dir, "daily_sales"))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, date and quantity columns from the valid sales."""
    return panel.select_model_columns(_read_valid_sales(spark, data_dir))


def add_total_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by shop, item and day, and add the root level label."""
    sales = _read_valid_sales(spark, data_dir)
    return panel.add_total_level(
        series.aggregate_daily(
            sales, tasks=series.estimate_aggregation_partitions(sales)
        )
    )


def distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shop-item pairs with at least one valid sale."""
    return series.get_distinct_series(_read_valid_sales(spark, data_dir))


def complete_series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop-item pairs with rows in exactly 34 months."""
    return panel.get_complete_series_keys(_read_valid_sales(spark, data_dir))


def keep_complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the valid sales to shop-item pairs with rows in exactly 34 months."""
    return panel.keep_complete_series(_read_valid_sales(spark, data_dir)).drop("y")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sales date across all complete series."""
    complete_series = series_completeness(spark, data_dir).filter("is_complete")
    return series.get_date_bounds(complete_series, "first_ds", "last_ds")


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar spanning the date range of the complete series."""
    return series.build_daily_calendar(date_bounds(spark, data_dir))


def series_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of the leaf panel's series keys and calendar days."""
    leaf_panel = read_table(spark, data_dir, "leaf_panel")
    return series.build_calendar_grid(
        series.get_distinct_series(leaf_panel), series.Calendar.of(leaf_panel)
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf panel with duplicate days summed and missing days and values set to 0."""
    return series.zero_fill(read_table(spark, data_dir, "leaf_panel"))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' month count, date range, units and eligibility for forecasting."""
    return coverage.compute_completeness(_read_valid_sales(spark, data_dir))


def completeness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series, shops and units retained at each minimum-months threshold."""
    return coverage.sweep_period_thresholds(_read_valid_sales(spark, data_dir))


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that gain or lose rolling 12-month eligibility, per shop and month."""
    return coverage.compute_churn(_read_valid_sales(spark, data_dir))


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active and cumulative distinct series counts, per shop and overall."""
    return coverage.estimate_series_counts(_read_valid_sales(spark, data_dir))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of whole series per shop, for tuning before a full run."""
    return coverage.stratified_sample(read_table(spark, data_dir, "leaf_panel"))
