"""Ingest delivered sales files into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.operators.deliveries import (
    LINE_KEYS,
    STATUS_OK,
    COLUMN_TYPES,
    parse_deliveries,
)
from tiercast.runtime.actions import run_concurrently
from tiercast.runtime.workspace import checkpoint
from tiercast.sources.stored_table import VersionedTable


def _append_new_files(df: DataFrame, path: str) -> None:
    table = VersionedTable(df.sparkSession, path)
    loaded_files = table.read_or_empty(df).select("file_name").distinct()
    table.append(df.join(loaded_files, "file_name", "left_anti"))


def ingest_deliveries(lines: DataFrame, sales_path: str, quarantine_path: str) -> None:
    """Append valid lines to the sales table and quarantine the rest with their raw text and status.

    ``lines`` must contain whole files, as from :func:`tiercast.sources.csv_files.read_file_lines`.
    Each table skips files it has already loaded, so ingestion is idempotent, and a load that failed
    after writing only one table can be completed by rerunning it.
    """
    parsed = checkpoint(parse_deliveries(lines))
    is_valid = F.col("status") == STATUS_OK
    valid = parsed.filter(is_valid).select(*LINE_KEYS, *COLUMN_TYPES)
    invalid = parsed.filter(~is_valid).select(*LINE_KEYS, "line", "status")
    run_concurrently(
        lines.sparkSession,
        lambda: _append_new_files(valid, sales_path),
        lambda: _append_new_files(invalid, quarantine_path),
    )
