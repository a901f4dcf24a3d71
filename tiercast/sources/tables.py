"""Schemas and readers for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.functions.dates import timestamp_ntz_literal

SCHEMAS = {
    "daily_sales": (
        "date string, date_block_num int, shop_id bigint, item_id bigint, item_price double, "
        "item_cnt_day double, received_at timestamp_ntz"
    ),
    "sales_file_lines": "file_name string, line_no bigint, line string",
    "sales_corrections": (
        "correction_id bigint, change_type string, shop_id bigint, item_id bigint, ds date, "
        "item_cnt_day double, received_at timestamp_ntz"
    ),
    "shop_directory": "shop_id bigint, shop_name string, region string, city string",
    "item_catalog": "item_id bigint, item_name string, category string",
    "leaf_panel": "shop_id bigint, item_id bigint, ds date, y double, total string",
    "node_history": "unique_id string, ds date, y double",
    "base_forecasts": "forecast_id bigint, unique_id string, ds date, y_hat double",
    "regional_forecasts": "forecast_id bigint, unique_id string, ds date, y_hat double",
    "ets_states": (
        "model_id bigint, unique_id string, last_ds date, error_type string, trend_type string, "
        "season_type string, alpha double, beta double, gamma double, phi double, "
        "level_state double, trend_state double, season_states array<double>, sigma2 double"
    ),
    "forecast_archive": (
        "run_at timestamp_ntz, last_ds date, ds date, y_hat double, y_rec double, total string, "
        "shop_id bigint, item_id bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, either a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, resolving columns by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def split_by_time(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of equal duration by a ``timestamp_ntz`` column."""
    start, end = df.agg(F.min(column), F.max(column)).first()
    if start is None:
        return [df] * num_batches
    batches = []
    for i in range(1, num_batches):
        is_before_cutoff = F.col(column) < timestamp_ntz_literal(
            start + (end - start) * i / num_batches
        )
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
