"""Column expressions for time series stored as arrays of daily values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))


def mean_at_offsets(values_col: str, index_col: str, offsets: Sequence[int]) -> Column:
    """Return the mean of the elements at fixed offsets from a zero-based index.

    Unlike ``aggregate`` over a ``slice``, this supports whole-stage codegen and avoids copying the
    array, which matters when it is evaluated for every day of every series.
    """
    sum_expr = " + ".join(
        f"`{values_col}`[`{index_col}` + {offset}]" for offset in offsets
    )
    return F.expr(sum_expr) / len(offsets)


def sum_of_squares(values: ColumnOrName) -> Column:
    """Return the sum of squares of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)


def lagged_product_sum(values: ColumnOrName, lag: int) -> Column:
    """Return the sum of ``values[i] * values[i - lag]`` over all ``i >= lag``."""
    overlap = F.greatest(F.size(values) - lag, F.lit(0))
    lagged = F.slice(values, 1, overlap)
    current = F.slice(values, lag + 1, overlap)
    return array_sum(F.zip_with(lagged, current, lambda x, y: x * y))


def sorted_quantile(sorted_values: ColumnOrName, probability: float) -> Column:
    """Return the linearly interpolated quantile of an array sorted in ascending order."""
    position = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def last_values(values: ColumnOrName, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def cycle_at(values: ColumnOrName, index: Column) -> Column:
    """Return the element at a zero-based index modulo the array size; null for an empty array."""
    return F.get(values, F.try_mod(index, F.size(values)))
