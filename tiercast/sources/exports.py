"""Timestamped CSV exports of forecasts for downstream consumers."""

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame

from tiercast.sources import files
from tiercast.sources.csv_files import write_csv

# Downstream consumers expect folders named predictions_YYYYmmdd_HHMMSS.
PREDICTIONS = "predictions"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

_log = logging.getLogger(__name__)


def export_path(
    output_path: str, run_time: dt.datetime, name: str = PREDICTIONS
) -> str:
    """Return the timestamped output folder for a run's export or an accompanying report."""
    return f"{output_path}/{name}_{run_time.strftime(TIMESTAMP_FORMAT)}"


def write_predictions(
    df: DataFrame, output_path: str, run_time: dt.datetime | None = None
) -> str:
    """Export ``df`` as CSV with headers to a timestamped folder and return its path.

    ``run_time`` defaults to now. Files are written to a staging folder that is renamed once
    complete. Existing exports are never overwritten: reusing a run time raises ``FileExistsError``.
    """
    spark = df.sparkSession
    target_path = export_path(output_path, run_time or dt.datetime.now())
    if files.exists(spark, target_path):
        raise FileExistsError(target_path)
    staging_path = f"{output_path}/_writing-{uuid.uuid4().hex}"
    write_csv(df, staging_path)
    files.rename(spark, staging_path, target_path)
    _log.info("exported %s", target_path)
    return target_path
