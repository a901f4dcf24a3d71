"""Numeric expressions for keeping NaN and infinite values out of aggregations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Replace null, NaN and infinities with 0."""
    return finite_or_null(value).otherwise(0.0)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with a 0 of the value's type."""
    return F.coalesce(value, F.lit(0))


def floor_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; return 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, as_column(value))))


def root_mean_square(value: Column) -> Column:
    """Aggregate ``value`` to its root mean square."""
    return F.sqrt(F.avg(value * value))
