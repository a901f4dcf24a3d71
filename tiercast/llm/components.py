"""Local and distributed connected components for graphs with integer node ids."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.operators.skew import salted_lookup, with_group_aggregates
from tiercast.runtime.workspace import materialize_to_parquet

EDGES_SCHEMA = "node long, parent long"
# Approximate number of edges a task contracts at a time, using roughly 100 MB of memory.
EDGES_PER_BLOCK = 1_000_000


def local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots; a root is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def contract_to_stars(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    block_links: int = EDGES_PER_BLOCK,
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges to one star per block and component, preserving connectivity."""

    def contract_block(block: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(local_roots(*np.hstack(block))), names=["node", "parent"]
        )

    block, num_edges = [], 0
    for src, dst in edge_batches:
        if len(src):
            block.append(np.array([src, dst]))
            num_edges += len(src)
        if num_edges >= block_links:
            yield contract_block(block)
            block, num_edges = [], 0
    if block:
        yield contract_block(block)


def connected_components(
    edges_df: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node, root`` for every node in the ``node, parent`` edges.

    The root is the smallest node in the component. Each iteration contracts blocks of edges to
    stars. The loop ends when all stars agree on every node's root; otherwise edges are shortcut
    across blocks. The edge count never grows, and a chain converges in a logarithmic number of
    iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_batches = (
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )
        return contract_to_stars(edge_batches, block_links)

    while True:
        edges_df = materialize_to_parquet(edges_df, "links")
        num_partitions = max(1, math.ceil(edges_df.count() / block_links))
        stars_df = materialize_to_parquet(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_partition, EDGES_SCHEMA
            ),
            "stars",
        )
        roots_df = (
            stars_df.select(
                F.explode(F.array("node", "parent")).alias("node"), "parent"
            )
            .groupBy("node")
            .agg(F.min("parent").alias("root"), F.max("parent").alias("rival"))
        )
        if not roots_df.filter(F.col("root") != F.col("rival")).count():
            return roots_df.drop("rival")
        edges_df = _shortcut_edges(stars_df)


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """Shortcut each edge towards its root (Liu and Tarjan, 2019), salting joins for skewed roots.

    The edge from a node to its smallest parent is redirected to the grandparent. Its other edges
    are replaced by edges between the parents of both endpoints.
    """
    min_parent = F.min("parent")
    grandparents_df = (
        edges_df.groupBy("node")
        .agg(min_parent.alias("above"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = with_group_aggregates(
        edges_df, "node", "parent", min_parent.alias("own")
    )
    joined_df = salted_lookup(joined_df, grandparents_df, "parent", "node", "left")
    is_min_parent = F.col("parent") == F.col("own")
    endpoints = F.when(is_min_parent, F.col("node")).otherwise(
        F.col("own")
    ), F.coalesce("above", "parent")
    shortcut_df = joined_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    return shortcut_df.filter(F.col("node") != F.col("parent")).distinct()
