"""Parse the lines of delivered sales files, whose columns may come in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.columns import evaluate_once
from tiercast.functions.csv_lines import split_fields, unquote
from tiercast.functions.dates import parse_sales_date
from tiercast.operators.sales import PERIOD_COLUMN, SALES_COLUMNS

STATUS_OK = "ok"
LINE_KEYS = ("file_name", "line_no")
COLUMN_TYPES = {
    "ds": "date",
    PERIOD_COLUMN: "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_cnt_day": "double",
}

BLOCK_LINES = 20_000

_QUANTITY_PATTERN = r"\A(?:-?[0-9]+(?:\.[0-9]+)?)?\z"


def _is_digits(name: str, max_digits: int) -> Column:
    return F.col(name).rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column count (``width``) and sales column positions per file with a valid header."""
    positions = [F.array_position("names", name).cast("int") for name in SALES_COLUMNS]
    return (
        lines.filter(F.col("line_no") == 1)
        .distinct()
        .withColumn("names", evaluate_once(F.transform(split_fields("line"), unquote)))
        .select(
            "file_name",
            F.size("names").alias("width"),
            F.array(*positions).alias("positions"),
        )
        .filter(F.array_min("positions") > 0)
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse non-empty data lines, adding a ``status`` and, if 'ok', typed values.

    The status is the first failed check: 'header' (absent, malformed or missing a sales column),
    'shape' (malformed, or field count differs from the header), 'date', 'key' or 'quantity'.
    The header is replicated per block of lines, so the join spreads large files across tasks.
    """
    lines = lines.select(*LINE_KEYS, "line")
    raw_columns = {
        name: unquote(F.try_element_at("fields", F.col("positions")[index]))
        for index, name in enumerate(SALES_COLUMNS)
    }
    has_valid_keys = (
        _is_digits("shop_id", 18)
        & _is_digits("item_id", 18)
        & _is_digits(PERIOD_COLUMN, 9)
    )
    status = (
        F.when(F.col("width").isNull(), "header")
        .when(F.col("fields").isNull() | (F.size("fields") != F.col("width")), "shape")
        .when(F.col("ds").isNull(), "date")
        .when(~has_valid_keys, "key")
        .when(~F.col("item_cnt_day").rlike(_QUANTITY_PATTERN), "quantity")
        .otherwise(STATUS_OK)
    )
    typed_columns = [
        F.when(F.col("status") == STATUS_OK, F.col(name).try_cast(data_type)).alias(
            name
        )
        for name, data_type in COLUMN_TYPES.items()
    ]
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    block_headers = (
        lines.select("file_name", block)
        .distinct()
        .join(_parse_headers(lines), "file_name")
    )
    return (
        lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
        .distinct()
        .select("*", block)
        .join(block_headers, ["file_name", "block"], "left")
        .withColumn("fields", split_fields("line"))
        .withColumns(raw_columns)
        .withColumn("ds", parse_sales_date("date"))
        .withColumn("status", status)
        .select(*LINE_KEYS, "line", "status", *typed_columns)
    )
