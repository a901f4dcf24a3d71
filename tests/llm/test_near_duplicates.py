"""Test weighted Jaccard estimates and near-duplicate clusters against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, in_order, prose, table, words
from tiercast.llm.components import connected_components, local_roots
from tiercast.llm.darts import WeightedSets, shingle_sets, signatures
from tiercast.llm.group_links import (
    build_similarity_edges,
    build_pivot_edges,
    find_multi_member_groups,
)
from tiercast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tiercast.llm.prefix_filter import possible_links


def shingle_counts(text: str | None) -> Counter:
    tokens = (text or "").encode().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def reference_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    multisets = [shingle_counts(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(multisets):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    posting_lists = set(map(tuple, inverted_index.values()))
    similar_pairs = [
        (a, b)
        for a, b in {
            pair for postings in posting_lists for pair in combinations(postings, 2)
        }
        if 5 * (multisets[a] & multisets[b]).total()
        >= 4 * (multisets[a] | multisets[b]).total()
    ]
    roots = reference_component_roots(len(rows), similar_pairs)
    ids_by_root = defaultdict(list)
    for root, (doc_id, _) in zip(roots, rows):
        ids_by_root[root] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, min(ids_by_root[root], default=None))
        for root, (doc_id, _) in zip(roots, rows)
    ]


def make_corpus() -> list[tuple]:
    """Build a synthetic corpus for the deduplication tests.

    Includes edited copies above and below the similarity threshold, a chain of overlapping
    documents, documents that share a passage, and edge-case rows.
    """
    rng, texts = random.Random(0), []
    for seed, num_copies in enumerate([2, 3, 5, 40]):
        texts.append(prose(seed, 120))
        for copy_index in range(num_copies):
            edited_tokens = words(seed, 120)
            for pos in rng.sample(range(120), rng.randrange(5)):
                edited_tokens[pos] = f"edit{copy_index}"
            texts.append(" ".join(edited_tokens))
    texts += [
        " ".join(words("chain", 400)[start : start + 94]) for start in range(0, 200, 10)
    ]
    texts += [f"{prose('passage', 100)} {prose(f'own {i}', 15)}" for i in range(30)]
    texts += ["ho " * 100 + prose("same set"), "ho " * 10 + prose("same set")]
    texts += [
        prose("long", 30_000),
        prose("long", 29_000),
        None,
        "",
        " \n",
        "a b",
        "a\tb",
        "A b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[3],
        (None, prose(0, 120)),
        (None, prose("unnamed")),
        (5, prose("same id")),
    ]


@pytest.mark.parametrize("size", [1, 20, 5000])
def test_signature_match_rate_estimates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**63, size).astype(np.uint64)
    weights = rng.gamma(1.0, 4.0, (2, size)) + 0.1
    weighted_sets = WeightedSets(
        np.repeat([0, 1], size), np.tile(elements, 2), weights.ravel()
    )
    left_signature, right_signature = signatures(weighted_sets, 4096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_shingles_and_signatures_are_independent_of_batching():
    texts = [text or "" for _, text in make_corpus()] + [
        "x" * 17 + " \x00 é",
        "x" * 16 + "y \x00 é",
    ]
    weighted_sets = shingle_sets(pa.array(texts), 5)
    batch_signatures = signatures(weighted_sets, 64)
    assert len(set(weighted_sets.elements)) == len(
        {shingle for text in texts for shingle in shingle_counts(text)}
    )
    for i, text in enumerate(texts):
        assert sorted(weighted_sets.weights[weighted_sets.owners == i]) == sorted(
            shingle_counts(text).values()
        )
        assert (
            signatures(shingle_sets(pa.array([text]), 5), 64) == batch_signatures[i]
        ).all()


@pytest.mark.parametrize("block_rows", [1024, 4, 1], ids=["light", "heavy", "crowded"])
def test_clusters_match_brute_force(spark, block_rows):
    documents_df = table(spark, make_corpus(), TEXTS_SCHEMA).withColumn(
        "content", F.lit(0)
    )
    actual = cluster_near_duplicates(
        documents_df, SimilarityConfig(block_rows=block_rows)
    ).collect()
    assert in_order(actual) == in_order(brute_force_classes(make_corpus()))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    unique_rows = [(1, prose(0, 100)), (1, prose(1)), (None, prose(2)), (7, None)]
    duplicate_rows = [
        unique_rows[0],
        unique_rows[2],
        (2, prose(0, 99)),
        (None, prose(0, 98)),
        (8, ""),
    ]
    documents_df = table(spark, duplicate_rows + unique_rows, TEXTS_SCHEMA).withColumn(
        "identity", F.lit(0)
    )
    assert in_order(drop_near_duplicates(documents_df).collect()) == in_order(
        (*row, 0) for row in unique_rows
    )


def test_clustering_handles_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [], TEXTS_SCHEMA)).isEmpty()


def test_large_group_is_compared_in_bounded_blocks(spark):
    def match_equal_payloads(payloads, left, right):
        assert len(payloads) < 150
        values = np.array(payloads)
        return values[left, None] == values[right]

    # The first 600 nodes match the pivot. The rest only match in pairs, 100 node IDs apart.
    rows = [
        (node, b"hot" if node < 600 else b"%d" % (node % 100)) for node in range(800)
    ]
    payloads_df = table(spark, rows, "node long, payload binary")
    members_df = payloads_df.selectExpr("0L AS group", "node", "1 AS weight")
    edges = build_similarity_edges(
        find_multi_member_groups(members_df, F.min("node")),
        payloads_df,
        match_equal_payloads,
        40,
    ).collect()
    assert dict(edges) == {node: 0 for node in range(1, 600)} | {
        node: node - 100 for node in range(700, 800)
    }


def test_oversized_group_is_compared_only_with_pivot(spark):
    def match_nothing(payloads, left, right):
        assert len(left) == 1
        return np.zeros((1, len(right)), bool)

    payloads_df = table(
        spark, [(node, b"") for node in range(400)], "node long, payload binary"
    )
    groups_df = find_multi_member_groups(
        payloads_df.selectExpr("0L AS group", "node", "1 AS weight"), F.min("node")
    )
    edges = build_similarity_edges(
        groups_df, payloads_df, match_nothing, 20, link_crowds=build_pivot_edges
    ).collect()
    assert dict(edges) == dict.fromkeys(range(1, 400), 0)


def test_prefix_filter_prunes_templated_pages_without_splitting_clusters(spark):
    # These synthetic pages all share one passage and have a pairwise similarity of 0.76.
    pages = [
        f"{prose('template', 100)} page{i} {prose(f'page {i}', 14)}" for i in range(200)
    ]
    texts = pages + [text or "" for _, text in make_corpus()]
    payloads_df = table(
        spark, enumerate(map(str.encode, texts)), "node long, payload binary"
    )
    candidate_edges = possible_links(payloads_df, 5, 0.8).collect()
    assert min(min(edge) for edge in candidate_edges) >= len(pages)
    roots = reference_component_roots(len(texts), candidate_edges)
    for node, cluster_id in brute_force_classes(list(enumerate(texts))):
        assert roots[node] == roots[cluster_id]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, node) for node in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(70)]
    roots = reference_component_roots(300, edges)
    expected = {node: roots[node] for edge in edges for node in edge}
    edges_df = table(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    actual = connected_components(edges_df.repartition(8), block_links=10).collect()
    assert in_order(actual) == in_order(expected.items())
    actual_local = dict(zip(*local_roots(*np.array(edges).T)))
    assert actual_local == {
        node: root for node, root in expected.items() if node != root
    }
