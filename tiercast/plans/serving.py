"""Maintain the serving table, which holds the latest valid forecast for each pair and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.operators.archive import to_serving_rows, get_latest_serving_rows
from tiercast.sources.stored_table import VersionedTable


def upsert_runs(exports: DataFrame, path: str) -> None:
    """Upsert exported runs into the serving table. The merge is idempotent and order-independent."""
    VersionedTable(exports.sparkSession, path, "ds").merge(
        to_serving_rows(exports),
        lambda stored, updates: get_latest_serving_rows(stored.unionByName(updates)),
    )


def read_serving_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read the serving table, adding the number of ``versions`` of each forecast."""
    version_count = F.size("runs").cast("bigint")
    return (
        VersionedTable(spark, path)
        .read()
        .withColumn("versions", version_count)
        .drop("runs")
    )
