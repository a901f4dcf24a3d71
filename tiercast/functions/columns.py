"""Helpers for resolving, validating and evaluating columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters and lambdas don't re-evaluate it.

    Use this in a ``select``. Catalyst inlines a plain projection into every filter and lambda that
    references it, which repeats expensive expressions. It never inlines generator output.
    """
    return F.explode(F.array(expr))


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
