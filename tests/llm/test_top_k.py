"""Tests that top-k search matches brute force and terminates early when the result is provably exact."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import in_order, table
from tiercast.llm.top_k import ImpactIndex, quantise, top_k_search

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize("spread", [0, 1, 3, 200, 10**8])
def test_index_matches_brute_force(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (400, 12)) * (
        rng.random((400, 12)) < 0.7
    )
    index = ImpactIndex(np.arange(400), vectors)
    rows = list(enumerate(vectors.tolist()))
    for query_id in range(30):
        expected = [row[2:] for row in brute_force_top_k([rows[query_id]], rows, 5)]
        assert list(zip(*index.search(vectors[query_id], query_id, 5))) == expected


def test_search_skips_most_postings_when_impacts_are_skewed():
    vectors = (
        np.random.default_rng(0).lognormal(2, 1.5, (2000, 32)).astype(np.int64) + 1
    )
    index = ImpactIndex(np.arange(2000), vectors)
    for query_id in range(20):
        index.search(vectors[query_id], query_id, 5)
    assert index.postings_read < 0.5 * 20 * vectors.size


def test_blockwise_search_handles_edge_case_rows(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (150, 6)).tolist()))
    rows += [(200, [9] * 6), (200, [9] * 6), (210, []), (220, [5, 5]), (230, [0] * 6)]
    invalid_rows = [(None, [9] * 6), (240, None)]
    df = table(spark, rows + invalid_rows, VECTORS_SCHEMA).withColumn("score", F.lit(0))
    result_df = top_k_search(
        df.filter("vec_id % 10 = 0"), df, 5, block_rows=40, block_queries=8
    )
    queries = [
        (vec_id, vector) for vec_id, vector in dict(rows).items() if vec_id % 10 == 0
    ]
    assert in_order(result_df.collect()) == in_order(
        brute_force_top_k(queries, rows, 5)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_candidates_than_k(spark, count):
    rows = [(vec_id, [vec_id, -1]) for vec_id in range(count)]
    df = table(spark, rows, VECTORS_SCHEMA)
    actual = top_k_search(df, df, 5, block_rows=1).collect()
    assert in_order(actual) == in_order(brute_force_top_k(rows, rows, 5))


def test_quantise_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    df = table(spark, [(vector,) for vector in vectors], "embedding array<float>")
    actual = [row[0] for row in df.select(quantise(F.col("embedding"))).collect()]
    assert actual == [[128, -1], [], None, None, None, None, None]
