"""Time series chunks: short, fixed-length arrays of consecutive daily values from one series.

Shuffling a chunk costs little more than shuffling a single day. The fixed length lets chunks be
summed with built-in aggregates, which support code generation and partial aggregation before the
shuffle. Days with no rows are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName
from tiercast.functions.dates import days_inclusive, period_start

CHUNK_DAYS = 16


def _build_daily_array(sql_template: str) -> Column:
    """Build an array by substituting each day offset for ``{at}`` in ``sql_template``."""
    return F.expr(
        f"array({', '.join(sql_template.format(at=offset) for offset in range(CHUNK_DAYS))})"
    )


def chunk_start_date(date: ColumnOrName) -> Column:
    """Return the start date of the chunk containing ``date``."""
    return period_start(date, CHUNK_DAYS)


def sum_into_chunk(value_col: str, offset_col: str) -> Column:
    """Aggregate rows into a chunk by summing ``value_col`` per day offset in ``offset_col``."""
    return _build_daily_array(f"sum(if(`{offset_col}` = {{at}}, `{value_col}`, NULL))")


def sum_chunks(chunk_col: str) -> Column:
    """Aggregate chunks into their element-wise sum."""
    return _build_daily_array(f"sum(`{chunk_col}`[{{at}}])")


def zero_fill_chunk(chunk_col: str) -> Column:
    """Fill the missing days in a chunk with 0."""
    return _build_daily_array(f"coalesce(`{chunk_col}`[{{at}}], 0)")


def concat_chunks(chunks: ColumnOrName, first_ds: Column, last_ds: Column) -> Column:
    """Concatenate chunks into a daily array from ``first_ds`` through ``last_ds``, zero-filling gaps.

    ``chunks`` must be a sorted array of ``(start, y)`` structs, none ending before ``first_ds``.
    """
    origin = chunk_start_date(first_ds)

    def fill_gap(previous_chunk: Column, next_start: Column) -> Column:
        gap_start = F.coalesce(F.date_add(previous_chunk["start"], CHUNK_DAYS), origin)
        return F.array_repeat(F.lit(0.0), F.datediff(next_start, gap_start))

    def left_pad_chunk(chunk: Column, index: Column) -> Column:
        return F.concat(fill_gap(F.get(chunks, index - 1), chunk["start"]), chunk["y"])

    trailing_zeros = fill_gap(
        F.try_element_at(chunks, F.lit(-1)), F.date_add(last_ds, 1)
    )
    values = F.concat(F.flatten(F.transform(chunks, left_pad_chunk)), trailing_zeros)
    num_days = F.greatest(days_inclusive(first_ds, last_ds), F.lit(0))
    return F.slice(values, days_inclusive(origin, first_ds), num_days)
