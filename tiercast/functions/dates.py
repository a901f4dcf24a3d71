"""Column expressions for sales dates and forecast horizons."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName, as_column

# day.month.year with 1-2, 1-2 and 4 digits; year 0000 is not a valid calendar year.
SALES_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def _date_from_parts(day: Column, month: Column, year: Column) -> Column:
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_sales_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a ``day.month.year`` date; invalid input returns null, or raises if ``strict``.

    Date parsing dominates the cost of reading sales, so the common ``dd.mm.yyyy`` format takes a
    fast path that uses fixed byte offsets instead of the regex. The cast validates the digits, but
    would accept a day ending in a space or 'T', so that character is checked separately.
    """
    text = as_column(text)
    text_bytes = text.cast("binary")

    def slice_bytes(start: int, length: int = 1) -> Column:
        return F.substring(text_bytes, start, length).cast("string")

    is_fixed_width = (
        (F.octet_length(text) == 10) & (slice_bytes(3) == ".") & (slice_bytes(6) == ".")
    )
    use_fast_path = (
        is_fixed_width & slice_bytes(2).between("0", "9") & ~text.endswith("0000")
    )
    day = F.substring_index(text, ".", 1)
    year = F.substring_index(text, ".", -1)
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    parsed = F.when(
        use_fast_path,
        _date_from_parts(slice_bytes(1, 2), slice_bytes(4, 2), slice_bytes(7, 4)),
    ).when(text.rlike(SALES_DATE_PATTERN), _date_from_parts(day, month, year))
    if not strict:
        return parsed
    return F.coalesce(
        parsed, F.raise_error(F.format_string("bad sales date: %s", text))
    )


def months_since(date: ColumnOrName, origin: dt.date) -> Column:
    """Return the month index of ``date``, where the month of ``origin`` is 0."""
    return (F.year(date) - origin.year) * 12 + F.month(date) - origin.month


def period_start(date: ColumnOrName, period_days: int) -> Column:
    """Truncate ``date`` to the start of its ``period_days``-day period, aligned to the Unix epoch."""
    return F.date_sub(date, F.pmod(F.unix_date(date), F.lit(period_days)))


def days_inclusive(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def check_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than one day."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1 day, not {horizon}")


def explode_horizon(horizon: int) -> Column:
    """Generate one row per forecast step from 1 to ``horizon``."""
    check_horizon(horizon)
    return F.explode(F.sequence(F.lit(1), F.lit(horizon)))


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of time zone settings."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
