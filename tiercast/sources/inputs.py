"""Load job inputs from a DataFrame, a versioned table, a ``.parquet`` table or CSV files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.runtime.workspace import materialize_to_parquet
from tiercast.sources import files
from tiercast.sources.csv_files import read_csv_as_strings, read_panel_csv
from tiercast.sources.stored_table import VersionedTable

Source = DataFrame | str


def _try_read_table(spark: SparkSession, source: Source) -> DataFrame | None:
    """Return ``source`` as a DataFrame, or None if it should be read as CSV."""
    if isinstance(source, DataFrame):
        return source
    table = VersionedTable(spark, source)
    if table.exists():
        return table.read()
    return (
        spark.read.parquet(source) if source.rstrip("/").endswith(".parquet") else None
    )


def get_source_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every input file for change detection."""
    df = _try_read_table(spark, path)
    paths = (
        files.list_data_files(spark, path)
        if df is None
        else map(unquote, df.inputFiles())
    )
    listing = spark.read.format("binaryFile").load(
        [files.escape_glob(file) for file in paths]
    )
    return str(
        listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def open_sales(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> DataFrame:
    """Load raw sales in a form that is cheap to read repeatedly.

    CSV files are parsed once and ``columns`` are materialized to Parquet. Values remain strings so
    that rejected rows show the original input.
    """
    df = _try_read_table(spark, source)
    return (
        materialize_to_parquet(read_csv_as_strings(spark, source, columns), "sales")
        if df is None
        else df
    )


def open_panel(spark: SparkSession, source: Source, levels: Sequence[str]) -> DataFrame:
    """Load a panel. For external CSV files, ``*_id`` levels are bigint and the rest are strings."""
    df = _try_read_table(spark, source)
    if df is not None:
        return df
    level_fields = [
        f"`{name}` {'bigint' if name.endswith('_id') else 'string'}" for name in levels
    ]
    return read_panel_csv(
        spark, source, ", ".join([*level_fields, "ds date", "y double"])
    )
