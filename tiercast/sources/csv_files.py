"""Read and write CSV files with headers, resolving columns by name rather than position."""

import csv
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.columns import require_columns
from tiercast.functions.text_values import parse_value
from tiercast.runtime.workspace import checkpoint
from tiercast.sources import files
from tiercast.sources.tables import SCHEMAS
from tiercast.sources.versions import get_current_version, write_version

SALES_SCHEMA = "date string, date_block_num int, shop_id bigint, item_id bigint, item_cnt_day double"

# Standard CSV: embedded quotes are escaped by doubling and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILES = "part-*.csv"
# Gzip files aren't splittable, so the file size determines how much a single task has to read.
ROWS_PER_GZIP_FILE = 250_000


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV part files with headers, optionally gzipped. Fails if ``path`` exists."""
    gzip_options = (
        {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_GZIP_FILE} if gzip else {}
    )
    df.write.options(**gzip_options).csv(path, **_DIALECT)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` using the schema of the original DataFrame."""
    # Use a null marker that never occurs in the data, so only unquoted empty fields are null.
    options = {
        "enforceSchema": False,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return spark.read.csv(files.escape_glob(path), schema, **options, **_DIALECT)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the files under ``path`` by header, reading only the header line of each."""
    paths = files.list_data_files(spark, path)
    paths_by_header: dict[str, list[str]] = {}
    for file, header in zip(paths, files.read_first_lines(spark, paths)):
        if header is not None:
            paths_by_header.setdefault(header, []).append(files.escape_glob(file))
    return paths_by_header


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings from CSV files that may have reordered or extra columns.

    Raises ``ValueError`` before parsing any rows if a file is missing a required column. Multiline
    records are not supported, which keeps large files splittable. Empty fields are read as null.
    """
    dfs = []
    for header, paths in _group_files_by_header(spark, path).items():
        header_columns = next(csv.reader([header]))
        require_columns(header_columns, columns, paths[0])
        raw_schema = ", ".join(
            f"_c{position} string" for position in range(len(header_columns))
        )
        projection = [
            F.col(f"_c{header_columns.index(name)}").alias(name) for name in columns
        ]
        dfs.append(spark.read.csv(paths, raw_schema, **_DIALECT).select(*projection))
    if not dfs:
        raise ValueError(f"{path} holds no CSV file with a header")
    return reduce(DataFrame.unionByName, dfs)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with :func:`read_csv_as_strings` and cast the columns to ``schema``.

    Missing or invalid values become null.
    """
    fields = StructType.fromDDL(schema)
    raw_df = read_csv_as_strings(spark, path, fields.names)
    dtypes = {field.name: field.dataType.simpleString() for field in fields}
    return raw_df.withColumns(
        {name: parse_value(name, dtype) for name, dtype in dtypes.items()}
    )


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw daily sales from CSV files, selecting the five columns used for forecasting."""
    return read_csv(spark, path, SALES_SCHEMA)


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write a panel as CSV part files directly under ``path``, replacing any previous panel.

    CSV readers see only the current panel, since all other entries start with ``_``. New files are
    staged in a ``_previous`` folder and then swapped with the existing files, which are retained.
    Raises ``FileExistsError`` if ``path`` contains anything but a panel written by this function.
    """
    spark = panel.sparkSession
    old_files = (
        files.list_matching_names(spark, path, _PART_FILES)
        if get_current_version(spark, path)
        else []
    )
    if files.list_matching_names(spark, path, "[^_.]*") != old_files:
        raise FileExistsError(f"{path} holds files that are not an earlier panel")
    swap_dir = f"{path}/_previous-{uuid.uuid4().hex[:12]}"
    write_csv(panel, swap_dir)
    new_files = files.list_matching_names(spark, swap_dir, _PART_FILES)
    # Until the second commit, the null schema tells readers that the swap is incomplete.
    with write_version(spark, path) as version:
        version.details["schema"] = None
    with write_version(spark, path) as version:
        files.rename_all(
            spark, {f"{path}/{name}": f"{swap_dir}/{name}" for name in old_files}
        )
        files.rename_all(
            spark, {f"{swap_dir}/{name}": f"{path}/{name}" for name in new_files}
        )
        version.details["schema"] = panel.schema.jsonValue()


def read_panel_csv(
    spark: SparkSession, path: str, schema: str = SCHEMAS["leaf_panel"]
) -> DataFrame:
    """Read the latest panel at ``path``. ``schema`` applies only to external CSV files."""
    version = get_current_version(spark, path)
    if version is None:
        return read_csv(spark, path, schema)
    if version.details["schema"] is None:
        raise RuntimeError(f"the panel at {path} was not finished; write it again")
    return read_written_csv(spark, path, StructType.fromJson(version.details["schema"]))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line`` columns.

    Large files are still read in splits: lines are numbered within each block and then offset
    using the cumulative line counts of the file's blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines = checkpoint(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
    )
    window = Window.partitionBy("file_name").orderBy("block_start")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            *block_keys,
            (F.sum("lines").over(window) - F.col("last_position")).alias("offset"),
        )
    )
    line_no = F.col("position") + F.col("offset")
    return lines.join(offsets, block_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )
