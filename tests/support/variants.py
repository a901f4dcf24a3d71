"""Generate variants of the input tables. All data corruption here is synthetic and test-only."""

import datetime as dt
import math
import random
from collections.abc import Callable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from tiercast.sources.tables import SCHEMAS

Rows = list[dict[str, Any]]

NON_NULLABLE_COLUMNS = {
    "daily_sales": {"received_at"},
    "sales_file_lines": {"file_name", "line_no", "line"},
    "sales_corrections": {"correction_id", "received_at"},
    "shop_directory": {"shop_id"},
    "item_catalog": {"item_id"},
    "leaf_panel": {"shop_id", "item_id", "ds", "total"},
    "node_history": {"unique_id", "ds"},
    "base_forecasts": {"forecast_id", "unique_id", "ds"},
    "regional_forecasts": {"forecast_id", "unique_id", "ds"},
    "ets_states": {"model_id", "unique_id", "last_ds"},
    "forecast_archive": {"run_at", "last_ds", "ds", "total", "shop_id", "item_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "daily_sales",
    "sales_file_lines",
    "leaf_panel",
    "node_history",
    "forecast_archive",
}
EDGE_CASE_VALUES = {
    "date": [
        "",
        "31.02.2023",
        " 1.1.2023",
        "1.1.2023\n",
        "1.1.23",
        "١.1.2023",
        "2023-01-01",
    ],
    "total": ["", "total", "Total/web", " Total"],
    "unique_id": [
        "",
        "/",
        "//",
        "Total/",
        "Total//",
        "Item/",
        "Total/0/0",
        "Total/07/1",
        "é/ü/ß",
    ],
    "line": [
        '"',
        ",,,,",
        '1.11.2024,34,1,"2""",3.0,1',
        '"1.11.2024","34","1","2","","-1.5"',
        " ",
    ],
    "region": ["", " ", " North/East ", 'the "west", too'],
    "trend_type": ["ad", ""],
    "season_states": [[], [1.0, None], [0.0, 1.0], [math.nan]],
}
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -0.0, -2.5, 0.125, 1e6]
EDGE_CASE_FRACTION = 0.02
LARGE_ID_OFFSET = 10**17


def odd(table: str, rows: Rows) -> Rows:
    """Inject edge cases into the rows and randomize their order.

    Adds nulls, non-finite and fractional numbers, malformed strings, large IDs and duplicates.
    """
    rng = random.Random(table)
    for row in rows:
        for column, value in row.items():
            if (
                column not in NON_NULLABLE_COLUMNS[table]
                and rng.random() < EDGE_CASE_FRACTION
            ):
                row[column] = None
            elif column in EDGE_CASE_VALUES and rng.random() < EDGE_CASE_FRACTION:
                row[column] = rng.choice(EDGE_CASE_VALUES[column])
            elif (
                column.startswith(("y", "item_cnt"))
                and rng.random() < EDGE_CASE_FRACTION
            ):
                row[column] = rng.choice(EDGE_CASE_NUMBERS)
            elif column == "item_id" and value is not None and value % 2:
                row[column] += LARGE_ID_OFFSET
    if table in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def keep_last_days(days: int) -> Callable[[str, Rows], Rows]:
    """Return a transform that keeps only the last ``days`` days of each history table."""

    def filter_recent_rows(table: str, rows: Rows) -> Rows:
        time_col = {
            "daily_sales": "received_at",
            "leaf_panel": "ds",
            "node_history": "ds",
        }.get(table)
        if time_col is None:
            return rows
        cutoff = max(row[time_col] for row in rows) - dt.timedelta(days)
        return [row for row in rows if row[time_col] > cutoff]

    return filter_recent_rows


VARIANT_TRANSFORMS = {
    "odd": odd,
    "short": keep_last_days(45),
    "one_day": keep_last_days(1),
    "empty": lambda table, rows: [],
}


def write_dataset_variant(
    source: Path, target: Path, transform: Callable[[str, Rows], Rows]
) -> str:
    """Apply ``transform`` to every input table in ``source`` and write the results to ``target``."""
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        transformed = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed, target / f"{name}.parquet")
    return str(target)
