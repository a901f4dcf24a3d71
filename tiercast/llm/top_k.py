"""Exact inner-product search with impact-ordered postings (Anh and Moffat, 2006)."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.frames import with_stable_row_id
from tiercast.operators.skew import hash_bucket

# The inner product of two vectors within this squared norm cannot overflow a long.
MAX_SQUARED_NORM = 2.0**62

# Impacts are quantised on a log scale, so a few large components don't cost the rest precision.
_IMPACTS_PER_DOUBLING = 6
# Fractions of a query's postings after which the search checks whether it can terminate early.
_EARLY_TERMINATION_CHECKPOINTS = (0.25, 0.5, 0.625, 0.75, 0.875, 1.0)
# Rescoring this fraction of a block is cheaper than reading more postings.
_RESCORE_FRACTION = 1 / 8


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its scores could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm <= MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's exact top ``k`` by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by :func:`quantise`. They are
    hash-partitioned into blocks, and each tile (one candidate block paired with one query block) is
    indexed and searched separately, so neither side is broadcast or has to fit in memory. Each tile
    emits at most ``k`` rows per query.

    Ties are broken by the smaller id, and a query never matches its own id. Rows with a null id or
    vector are dropped, and shorter vectors are zero-padded. Duplicate candidates are ranked
    separately, identical queries are deduplicated, and queries that share an id share a ranking.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, num_query_blocks = _assign_blocks(
        _select_valid_vectors(queries).distinct(), block_queries, "query_block"
    )
    candidate_df, num_index_blocks = _assign_blocks(
        _select_valid_vectors(candidates), block_rows, "index_block"
    )

    def replicate_rows(
        df: DataFrame, block_col: str, num_blocks: int, is_query: bool
    ) -> DataFrame:
        block_id = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return df.select(
            "*", block_id.alias(block_col), F.lit(is_query).alias("is_query")
        )

    tiles = replicate_rows(query_df, "index_block", num_index_blocks, True).unionByName(
        replicate_rows(candidate_df, "query_block", num_query_blocks, False)
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = (
        tiles.repartition(num_partitions, "index_block", "query_block")
        .groupBy("index_block", "query_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class ImpactIndex:
    """Inverted index of a block's non-zero values, segmented by dimension and quantised impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.postings_read = 0
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        impacts = np.sign(values) * np.ceil(
            _IMPACTS_PER_DOUBLING * np.log2(1 + np.abs(values))
        )
        segment_keys = (2 * dimensions + 1) * (
            np.abs(impacts).max(initial=0) + 1
        ) + impacts
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(np.diff(segment_keys[order], prepend=-1))
        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(starts, append=len(order))
        self._dimension = dimensions[order[starts]]
        self._dimension_starts = np.flatnonzero(np.diff(self._dimension, prepend=-1))
        self._lowest = np.minimum.reduceat(values[order], starts).astype(float)
        self._highest = np.maximum.reduceat(values[order], starts).astype(float)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows, excluding ``query_id``."""
        candidate_rows = self._possible_members(
            query, np.flatnonzero(self.ids != query_id), k
        )
        ids = self.ids[candidate_rows]
        scores = self.vectors[candidate_rows] @ query
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]

    def _possible_members(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> np.ndarray:
        """Prune ``rows`` to the candidates that could still be in the top ``k``.

        Segments are read in descending order of impact on this query, each adding the maximum
        contribution of any of its postings. A row's accumulator plus the largest unread gain of
        every dimension is therefore an upper bound on its score. The minimum exact score of any
        ``k`` rows is a lower bound on the k-th best score.
        """
        weights = query[self._dimension]
        gains = np.maximum(weights * self._lowest, weights * self._highest)
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        if len(rows) <= k or not len(order):
            return rows
        cum_sizes = np.cumsum(self._sizes[order])
        checkpoints = np.unique(
            np.searchsorted(
                cum_sizes, np.multiply(_EARLY_TERMINATION_CHECKPOINTS, cum_sizes[-1])
            )
            + 1
        )
        epsilon = 1e-9 * np.abs(gains).sum()
        accumulators = np.zeros(len(self.ids))
        unread_gains = np.maximum(gains, 0)
        for segments in np.split(order, checkpoints[:-1]):
            postings = np.concatenate([self._postings[s] for s in segments.tolist()])
            np.add.at(
                accumulators,
                postings,
                np.repeat(gains[segments], self._sizes[segments]),
            )
            self.postings_read += len(postings)
            unread_gains[segments] = 0
            max_remaining_gain = np.maximum.reduceat(
                unread_gains, self._dimension_starts
            ).sum()
            top_rows = rows[np.argpartition(accumulators[rows], -k)[-k:]]
            threshold = (self.vectors[top_rows] @ query).min()
            rows = rows[
                accumulators[rows] + (max_remaining_gain + epsilon) >= threshold
            ]
            if len(rows) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
        return rows


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _assign_blocks(
    df: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    with_row_ids = with_stable_row_id(df, "vectors")
    num_blocks = max(1, math.ceil(with_row_ids.count() / block_size))
    return (
        with_row_ids.select(
            "vec_id", "vector", hash_bucket(num_blocks, "row").alias(block_col)
        ),
        num_blocks,
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    list_array = tile["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    search = partial(ImpactIndex(ids[~is_query], vectors[~is_query]).search, k=k)
    matches = [
        (query_id, vec_id, score)
        for query_id, query in zip(ids[is_query], vectors[is_query])
        for vec_id, score in zip(*search(query, query_id))
    ]
    columns = np.array(matches, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])
