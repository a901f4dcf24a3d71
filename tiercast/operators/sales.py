"""Validate raw sales and separate clean rows from rejected ones.

Raw sales have a string ``date``, ``date_block_num``, ``item_cnt_day`` and the series keys, by
default ``shop_id`` and ``item_id``. Numeric columns may already be typed or may still be strings,
as read from CSV files. Sales written by an ingest job, which have the date column ``ds`` instead of
``date``, are also accepted.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.columns import evaluate_once, require_columns
from tiercast.functions.dates import parse_sales_date
from tiercast.functions.numbers import finite_or_zero
from tiercast.functions.text_values import is_missing, parse_value
from tiercast.operators.series import PAIR_KEYS, Calendar

PERIOD_COLUMN = "date_block_num"

_NUMERIC_COLUMN_TYPES = {
    PERIOD_COLUMN: "int",
    "shop_id": "bigint",
    "item_id": "bigint",
    "item_cnt_day": "double",
}
SALES_COLUMNS = ("date", *_NUMERIC_COLUMN_TYPES)


def required_columns(keys: Sequence[str], date: str = "date") -> list[str]:
    """Return the required sales columns for series identified by ``keys``."""
    return [date, PERIOD_COLUMN, *keys, "item_cnt_day"]


def _date_column(raw_df: DataFrame) -> str:
    return (
        "ds"
        if "date" not in raw_df.columns and ("ds", "date") in raw_df.dtypes
        else "date"
    )


def _ensure_sales_date(raw_df: DataFrame) -> DataFrame:
    return raw_df if _date_column(raw_df) == "ds" else with_sales_date(raw_df)


def _numeric_casts(raw_df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Return casts for the required numeric columns that don't have their target type yet."""
    required = required_columns(keys, _date_column(raw_df))
    dtypes = dict(raw_df.dtypes)
    require_columns(raw_df.columns, required, "the sales input")
    return {
        name: (
            parse_value(name, target_type)
            if dtypes[name] == "string"
            else F.col(name).try_cast(target_type)
        )
        for name, target_type in _NUMERIC_COLUMN_TYPES.items()
        if name in required and dtypes[name] != target_type
    }


def _has_invalid_number(raw_df: DataFrame, keys: Sequence[str]) -> Column:
    cast_failures = [
        cast.isNull() & ~is_missing(F.col(name).cast("string"))
        for name, cast in _numeric_casts(raw_df, keys).items()
    ]
    return reduce(or_, cast_failures, F.lit(False))


def _cast_and_drop_null_keys(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    typed_df = raw_df.filter(~_has_invalid_number(raw_df, keys)).withColumns(
        _numeric_casts(raw_df, keys)
    )
    return typed_df.filter(~has_missing_key(keys))


def has_missing_key(keys: Sequence[Column | str] = PAIR_KEYS) -> Column:
    """Return a predicate that is true when any of ``keys`` is null."""
    return reduce(or_, map(F.isnull, keys))


def with_sales_date(
    raw_df: DataFrame, date_col: str = "date", strict: bool = False
) -> DataFrame:
    """Replace a ``day.month.year`` string column with the date ``ds``, null if unparseable."""
    other_cols = [name for name in raw_df.columns if name not in (date_col, "ds")]
    return raw_df.select(
        *other_cols, evaluate_once(parse_sales_date(date_col, strict)).alias("ds")
    )


def clean_sales(raw_df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return typed rows with non-null ``keys`` and a valid date, with ``ds`` replacing ``date``.

    Adds the quantity as ``y``, or 0 if it is missing or not finite. Rows with a missing period are
    also kept. Rows are dropped if a numeric column holds a string that is neither a number nor a
    missing-value marker.
    """
    valid_df = _ensure_sales_date(_cast_and_drop_null_keys(raw_df, keys)).filter(
        F.col("ds").isNotNull()
    )
    return valid_df.withColumn("y", finite_or_zero("item_cnt_day"))


def get_rejected_sales(raw_df: DataFrame, keys: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the rows :func:`clean_sales` drops, unchanged, with the first matching ``reason``."""
    sale_date = (
        F.col("ds") if _date_column(raw_df) == "ds" else parse_sales_date("date")
    )
    casts = _numeric_casts(raw_df, keys)
    reason = (
        F.when(sale_date.isNull(), "bad_date")
        .when(_has_invalid_number(raw_df, keys), "bad_number")
        .when(has_missing_key([casts.get(key, key) for key in keys]), "missing_id")
    )
    return raw_df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def get_sales_calendar(raw_df: DataFrame) -> Calendar:
    """Return the calendar spanning the valid sales, parsing each distinct date string only once."""
    return Calendar.of(
        _ensure_sales_date(
            _cast_and_drop_null_keys(raw_df, PAIR_KEYS)
            .select(_date_column(raw_df))
            .distinct()
        )
    )
