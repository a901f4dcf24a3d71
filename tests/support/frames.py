"""Build small DataFrames from Python values and collect them for assertions."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import run_sql
from tiercast.sources.tables import SCHEMAS
from tiercast.sources.versions import require_version

START = dt.date(2023, 1, 1)


def day(number: int) -> dt.date:
    """Return the date ``number`` days after ``START``."""
    return START + dt.timedelta(number)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_node_history(
    spark: SparkSession, series: Mapping[str, Iterable[float]]
) -> DataFrame:
    """Build a ``node_history`` DataFrame from daily values starting on ``START``."""
    rows = [
        (node, day(offset), float(y))
        for node, values in series.items()
        for offset, y in enumerate(values)
    ]
    return frame(spark, "node_history", rows)


def make_sale_row(
    day_offset: int,
    period: int | None,
    shop_id: int,
    item_id: int,
    units: float,
    delay: int = 1,
) -> tuple:
    """Build a raw sales row dated ``day_offset`` days after ``START`` and received ``delay`` days later."""
    received_at = dt.datetime.combine(day(day_offset + delay), dt.time(6))
    return (
        day(day_offset).strftime("%d.%m.%Y"),
        period,
        shop_id,
        item_id,
        9.99,
        units,
        received_at,
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, selecting only ``columns`` if given."""
    table = df.select(*columns or df.columns).toArrow()
    tuples = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def read_last_commit(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by the latest commit to the table at ``path``."""
    return spark.read.parquet(require_version(spark, path).folder)


def pivot_wide(
    pdf: pd.DataFrame, value_col: str, keys: str | list[str] = "unique_id"
) -> pd.DataFrame:
    """Pivot to wide format, with one row per day and one column per series."""
    return (
        pdf.pivot(index="ds", columns=keys, values=value_col)
        .sort_index()
        .sort_index(axis=1)
    )


def query_dense_series(ctes: str, data_dir: str, keys: str | list[str]) -> pd.DataFrame:
    """Query the ``dense`` CTE defined in ``ctes`` and reshape it with :func:`pivot_wide`."""
    pdf = run_sql(f"WITH {ctes} SELECT * FROM dense", data_dir).to_pandas()
    return pivot_wide(pdf, "y", keys)
