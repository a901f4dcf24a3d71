"""Salted joins that distribute skewed keys across tasks.

Each row is assigned one of 64 salts. An aggregation records which salts each key uses, and the
matching row on the other side is replicated only for those, so small keys add no overhead. The
result is a regular shuffle join, which adaptive query execution can split further.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.functions.columns import ColumnOrName

# Each salt takes one bit of a 64-bit mask.
NUM_SALTS = 64


def hash_bucket(num_buckets: Column | int, *columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a bucket number in ``[0, num_buckets)``."""
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("int")


def collect_salt_bitmask(salt_col: str) -> Column:
    """Aggregate a group's salts into a bitmask."""
    return F.bit_or(F.expr(f"shiftleft(1L, `{salt_col}`)"))


def explode_salts(bitmask_col: str) -> Column:
    """Explode a bitmask from :func:`collect_salt_bitmask` into one row per salt."""
    salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    return F.explode(F.filter(salts, lambda salt: F.getbit(bitmask_col, salt) == 1))


def _salted_join(
    df: DataFrame,
    key: str | Sequence[str],
    salt_by: ColumnOrName,
    aggregates: Sequence[Column],
    transform_groups: Callable[[DataFrame], DataFrame],
    how: str,
) -> DataFrame:
    join_keys = [key] if isinstance(key, str) else list(key)
    salted = df.withColumn("_salt", hash_bucket(NUM_SALTS, salt_by))
    groups = transform_groups(
        salted.groupBy(*join_keys).agg(
            collect_salt_bitmask("_salt").alias("_used"), *aggregates
        )
    )
    replicated = groups.withColumn("_salt", explode_salts("_used")).drop("_used")
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str | list[str],
    salt_by: ColumnOrName,
    *aggregates: Column,
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to its ``aggregates`` per ``key``, for the groups that satisfy ``having``.

    Unlike a window, this doesn't force a whole group into one task. Rows are salted by a hash of
    ``salt_by``.
    """
    condition = F.lit(True) if having is None else having
    return _salted_join(
        df, key, salt_by, aggregates, lambda groups: groups.filter(condition), how
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str],
    salt_by: ColumnOrName,
    how: str,
) -> DataFrame:
    """Join ``df``, salted by a hash of ``salt_by``, to a ``lookup_df`` with one row per ``key``."""
    return _salted_join(
        df, key, salt_by, (), lambda groups: groups.join(lookup_df, key), how
    )
