"""Build similarity edges within groups of any size, preserving connectivity without listing pairs.

Members are compared in tiles (block pairs) of bounded weight, and each task emits only a spanning
forest. A small group fits in one tile. In a multi-block group, every member is first compared with
the pivot. Matching members are connected through it and need no pairwise comparison, so a huge
group of near-duplicates takes linear work. Unmatched members are compared with all members, block
by block. That stays linear while they fill only a few blocks; beyond that the group is a *large
group*, which the caller may split.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.components import EDGES_SCHEMA, contract_to_stars
from tiercast.operators.skew import hash_bucket, with_group_aggregates
from tiercast.runtime.workspace import materialize_to_parquet

# Maps a tile's payloads and two index arrays into them to a boolean matrix of similar pairs.
SimilarityPredicate = Callable[[Sequence[bytes], np.ndarray, np.ndarray], np.ndarray]

# A group is large if the members that don't match its pivot fill more than this many blocks.
LARGE_GROUP_BLOCKS = 8

_TILE_KEYS = ["group", "left_block", "right_block"]
_MEMBER_COLUMNS = ["group", "node", "weight", "load", "pivot"]
_MARKED_SCHEMA = (
    "group long, node long, weight long, load long, pivot long, is_settled boolean"
)


def find_multi_member_groups(members: DataFrame, pivot: Column) -> DataFrame:
    """Materialize the ``group, node, weight`` rows of all groups with more than one member.

    Adds each group's ``size``, ``load`` (total weight) and ``pivot``. The ``pivot`` argument must
    be an aggregate expression that picks a node deterministically.
    """
    aggs = (
        F.count("*").alias("size"),
        F.sum("weight").alias("load"),
        pivot.alias("pivot"),
    )
    groups_df = with_group_aggregates(
        members, "group", "node", *aggs, having=F.col("size") > 1
    )
    return materialize_to_parquet(groups_df, "groups")


def build_similarity_edges(
    groups: DataFrame,
    payloads: DataFrame,
    similar: SimilarityPredicate,
    block_weight: int,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node, parent`` edges that connect all similar members within each group.

    ``groups`` comes from :func:`find_multi_member_groups`, and ``payloads`` has one binary
    ``payload`` per ``node``. If given, ``link_crowds`` replaces the block comparison for large
    groups: it receives their members, excluding pivots, and returns their edges.
    """
    is_single_block = F.col("load") <= block_weight
    tiles_df = _replicate_to_tiles(
        groups.filter(is_single_block), F.lit(0), F.lit(0), F.lit(0)
    )
    multi_block_df = groups.filter(~is_single_block)
    if multi_block_df.isEmpty():
        return _build_tile_edges(tiles_df, payloads, similar)

    # The pivot is block 0 and is compared with every other block, so later stages can drop it.
    is_pivot = F.col("node") == F.col("pivot")
    num_blocks = F.ceil(F.col("load") / block_weight).cast("int")
    pivot_tiles_df = _replicate_to_tiles(
        multi_block_df,
        F.when(is_pivot, 0).otherwise(1 + hash_bucket(num_blocks, "node")),
        is_pivot.cast("int"),
        F.when(is_pivot, num_blocks).otherwise(0),
    )
    marked_df = _partition_tiles(pivot_tiles_df, payloads).mapInArrow(
        partial(_mark_settled, similar=similar), _MARKED_SCHEMA
    )
    marked_df = materialize_to_parquet(marked_df, "settled")

    matches_pivot = F.col("is_settled")
    unmatched_load = F.sum(F.when(matches_pivot, 0).otherwise(F.col("weight"))).alias(
        "open_load"
    )
    remaining_df = with_group_aggregates(
        marked_df, "group", "node", unmatched_load, having=F.col("open_load") > 0
    )
    edges_df = build_pivot_edges(marked_df.filter(matches_pivot))
    is_large = F.col("open_load") > LARGE_GROUP_BLOCKS * block_weight
    large_groups_df = remaining_df.filter(is_large).select(*_MEMBER_COLUMNS)
    if link_crowds is not None and not large_groups_df.isEmpty():
        edges_df = edges_df.unionByName(link_crowds(large_groups_df))
        remaining_df = remaining_df.filter(~is_large)

    # Blocks of unmatched members are numbered first, and each is compared with every block.
    unmatched_blocks = F.ceil(F.col("open_load") / block_weight).cast("int")
    matched_blocks = F.ceil((F.col("load") - F.col("open_load")) / block_weight).cast(
        "int"
    )
    pairwise_tiles_df = _replicate_to_tiles(
        remaining_df,
        F.when(
            matches_pivot, unmatched_blocks + hash_bucket(matched_blocks, "node")
        ).otherwise(hash_bucket(unmatched_blocks, "node")),
        F.lit(0),
        unmatched_blocks - 1 + F.when(matches_pivot, 0).otherwise(matched_blocks),
    )
    return _build_tile_edges(
        tiles_df.unionByName(pairwise_tiles_df), payloads, similar
    ).unionByName(edges_df)


def build_pivot_edges(members: DataFrame) -> DataFrame:
    """Return a ``node, parent`` edge between each member and its group's pivot."""
    endpoints = "node", "pivot"
    return members.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )


def _replicate_to_tiles(
    members: DataFrame, block: Column, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its block with each block in an inclusive range."""
    other_block = F.explode(F.sequence(first_block, last_block)).alias("other")
    return members.select(*_MEMBER_COLUMNS, block.alias("block"), other_block).select(
        *_MEMBER_COLUMNS,
        "block",
        F.least("block", "other").alias("left_block"),
        F.greatest("block", "other").alias("right_block"),
    )


def _partition_tiles(tiles_df: DataFrame, payloads: DataFrame) -> DataFrame:
    return (
        tiles_df.join(payloads, "node")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], similar: SimilarityPredicate
) -> Iterator[tuple[list[dict], list[dict], np.ndarray]]:
    """Yield each tile's left block rows, right block rows and boolean similarity matrix."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, left_block, right_block), members in groupby(
        rows, key=itemgetter(*_TILE_KEYS)
    ):
        tile = list(members)
        blocks = np.array([row["block"] for row in tile])
        left_idx, right_idx = np.flatnonzero(blocks == left_block), np.flatnonzero(
            blocks == right_block
        )
        matrix = similar([row["payload"] for row in tile], left_idx, right_idx)
        yield [tile[i] for i in left_idx], [tile[i] for i in right_idx], matrix


def _mark_settled(
    batches: Iterator[pa.RecordBatch], similar: SimilarityPredicate
) -> Iterator[pa.RecordBatch]:
    for _, members, matrix in _compare_tiles(batches, similar):
        columns = {name: _column_to_array(members, name) for name in _MEMBER_COLUMNS}
        yield pa.record_batch(columns | {"is_settled": matrix[0]})


def _build_tile_edges(
    tiles_df: DataFrame, payloads: DataFrame, similar: SimilarityPredicate
) -> DataFrame:
    def find_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for left_rows, right_rows, matrix in _compare_tiles(batches, similar):
            left_idx, right_idx = np.nonzero(matrix)
            yield _column_to_array(left_rows, "node")[left_idx], _column_to_array(
                right_rows, "node"
            )[right_idx]

    partitioned_df = _partition_tiles(
        tiles_df.select(*_TILE_KEYS, "block", "node"), payloads
    )
    return partitioned_df.mapInArrow(
        lambda batches: contract_to_stars(find_similar_pairs(batches)), EDGES_SCHEMA
    )


def _column_to_array(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows], np.int64)
