"""Parse typed values from text exported by dataframe tools and spreadsheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName, as_column

# Missing-value markers written by these tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

_WHOLE_TYPES = ("int", "bigint")


def is_missing(text: ColumnOrName) -> Column:
    """Check whether a field is null or one of ``MISSING_MARKERS``."""
    return F.coalesce(as_column(text).isin(*MISSING_MARKERS), F.lit(True))


def parse_value(text: ColumnOrName, data_type: str) -> Column:
    """Cast a field to the SQL type ``data_type``; return null if it is missing or the cast fails.

    Integers may have a zero fractional part, as in ``389.0``. It is stripped from the text because
    casting via double would lose precision on large ids. A ``string`` is returned unchanged, since
    ``NA`` can be a valid label.
    """
    text = as_column(text)
    if data_type == "string":
        return text
    cleaned = text
    if data_type in _WHOLE_TYPES:
        without_zero_fraction = F.regexp_replace(text, r"(?<=\d)\.0*\s*\z", "")
        cleaned = F.when(text.contains("."), without_zero_fraction).otherwise(text)
    return F.when(~is_missing(text), cleaned.try_cast(data_type))
