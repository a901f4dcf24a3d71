"""Strict CSV line parsing.

Spark's CSV reader silently repairs stray and unclosed quotes. Ingestion needs to detect malformed
lines instead, so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName, as_column

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching at linear time and constant stack depth for lines of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes; return null if the line is malformed."""
    line = as_column(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from :func:`split_fields`."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
