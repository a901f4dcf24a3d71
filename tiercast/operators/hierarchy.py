"""Aggregate leaf series into a hierarchy and describe its structure.

``levels`` lists the key columns from the root down. Each prefix of the list is one level, so items
nest inside shops: the same item in two shops is two leaves.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.columns import require_columns
from tiercast.functions.node_ids import (
    SEPARATOR,
    UNKNOWN_LABEL,
    as_trimmed_segment,
    depth_of,
    node_id,
    parent_of,
    path_ids,
    split_node_id,
)
from tiercast.functions.stretches import sum_chunks
from tiercast.operators.series import explode_observed_days, aggregate_chunks
from tiercast.operators.skew import salted_lookup

MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def level_prefixes(levels: Sequence[str]) -> list[list[str]]:
    """Return the key columns of each level, from the root down."""
    return [list(levels[:depth]) for depth in range(1, len(levels) + 1)]


def level_name(keys: Sequence[str]) -> str:
    """The name of the level with these key columns, such as ``total/shop_id``."""
    return SEPARATOR.join(keys)


def split_by_key_validity(
    panel: DataFrame, levels: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose keys form a valid node id and rejected rows with a ``reason``."""
    require_columns(panel.columns, [*levels, "ds", "y"], "the panel")
    dtypes = dict(panel.dtypes)
    null_checks = [F.col(name).isNull() for name in (*levels, "ds")]
    separator_checks = [
        F.col(name).contains(SEPARATOR) for name in levels if dtypes[name] == "string"
    ]
    has_null_key = reduce(or_, null_checks)
    has_separator = reduce(or_, separator_checks, F.lit(False))
    reason = F.when(has_null_key, "missing_key").otherwise("separator_in_key")
    is_rejected = has_null_key | has_separator
    return panel.filter(~is_rejected), panel.filter(is_rejected).withColumn(
        "reason", reason
    )


def with_labels(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    labels: Sequence[str],
    clean: Callable[[str], Column] = as_trimmed_segment,
) -> DataFrame:
    """Add level columns from a lookup table with one row per ``join_key``, defaulting to 'unknown'.

    Uses a broadcast join if the lookup table's measured size is small, and a salted join otherwise.
    """
    cleaned = lookup.select(join_key, *[clean(name).alias(name) for name in labels])
    row_bytes = F.octet_length(F.concat_ws("", *cleaned.columns)) + _ROW_OVERHEAD_BYTES
    if (cleaned.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        labelled = df.join(F.broadcast(cleaned), join_key, "left")
    else:
        labelled = salted_lookup(df, cleaned, join_key, F.struct(*df.columns), "left")
    return labelled.fillna(UNKNOWN_LABEL, subset=list(labels))


def aggregate_levels(
    df: DataFrame, levels: Sequence[str], by: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate at every hierarchy level in a single shuffle.

    Returns ``unique_id``, ``depth``, the keys, ``by`` and the measures. Every row contributes to
    the root, but partial aggregation combines each task's rows before the shuffle.
    """
    prefixes = level_prefixes(levels)
    depth = len(levels) - F.bit_count(F.grouping_id())
    grouped = df.groupingSets([[*keys, *by] for keys in prefixes], *levels, *by)
    unique_id = F.concat_ws(SEPARATOR, *levels).alias("unique_id")
    return grouped.agg(depth.alias("depth"), *measures).select(unique_id, "*")


def hierarchy_rollup(panel: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each node's daily totals for the dates on which any of its leaves has a row.

    The panel is shuffled once to aggregate leaves. Parents are summed from those, mostly map-side.
    """
    leaves = aggregate_chunks(panel, levels)
    totals = leaves.select(node_id(*levels).alias("unique_id"), "start", "y")
    if len(levels) > 1:
        ancestor_chunks = leaves.select(
            F.explode(path_ids(*levels[:-1])).alias("unique_id"), "start", "y"
        )
        parents = ancestor_chunks.groupBy("unique_id", "start").agg(
            sum_chunks("y").alias("y")
        )
        totals = totals.unionByName(parents)
    daily_totals = explode_observed_days(
        totals.withColumn("depth", depth_of("unique_id")), ["unique_id", "depth"]
    )
    return daily_totals.select("unique_id", "ds", "depth", "y")


def summing_matrix(panel: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return the summing matrix's non-zero entries: each ``leaf_id`` with each node on its path."""
    leaves = panel.select(*levels).distinct()
    return leaves.select(
        F.explode(path_ids(*levels)).alias("unique_id"),
        node_id(*levels).alias("leaf_id"),
    )


def level_tags(panel: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return every node with its level, depth, parent, typed keys and leaf count."""
    leaves = panel.select(*levels).distinct()
    names = F.lit([level_name(keys) for keys in level_prefixes(levels)])
    return aggregate_levels(leaves, levels, [], F.count("*").alias("leaves")).select(
        "unique_id",
        F.element_at(names, F.col("depth")).alias("level"),
        "depth",
        parent_of("unique_id").alias("parent_id"),
        *levels,
        "leaves",
    )


def filter_level(df: DataFrame, tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to the nodes that :func:`level_tags` assigns to the level defined by ``keys``."""
    return df.join(
        tags.filter(F.col("level") == level_name(keys)), "unique_id", "left_semi"
    )


def restore_keys(df: DataFrame, level_schema: StructType) -> DataFrame:
    """Replace ``unique_id`` with one typed column per level, appended after the other columns."""
    return df.select("*", *split_node_id("unique_id", level_schema)).drop("unique_id")
