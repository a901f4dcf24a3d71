"""Cluster near-duplicate texts using DartMinHash signatures and LSH banding.

Similarity is the weighted Jaccard index of word shingles, each weighted by its count. The steps:

1. Collapse exact duplicates into one node, with a signature of one byte per coordinate.
2. Bucket nodes by signature band, then link those with similar full signatures into candidate
   groups. This avoids fetching texts that only share a passage.
3. Compute exact similarities within each group. The connected components are the clusters.

Boilerplate-heavy pages can produce oversized buckets without being duplicates. To avoid a quadratic
comparison, each such bucket becomes one candidate group, which an exact prefix filter then splits.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import binary_array, split_row_ranges
from tiercast.llm.components import connected_components
from tiercast.llm.darts import (
    required_dart_count,
    shingle_sets,
    shingle_occurrences,
    signatures,
)
from tiercast.llm.frames import (
    pack_record,
    fingerprint,
    with_stable_row_id,
    split_by_bloom_filter,
    text_or_empty,
    unpack_record,
)
from tiercast.llm.group_links import (
    build_similarity_edges,
    build_pivot_edges,
    find_multi_member_groups,
)
from tiercast.llm.prefix_filter import possible_links
from tiercast.operators.skew import salted_lookup, with_group_aggregates
from tiercast.runtime.workspace import materialize_to_parquet

# Pairs remain candidates with signature similarity this many standard deviations below threshold.
_SIGNATURE_MARGIN = 4.5
_DARTS_PER_BATCH = 1 << 16
_MATRIX_CELLS = 1 << 22


class SimilarityConfig(NamedTuple):
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is below 1 in 10,000 at the threshold and below 1 in
    a million at a similarity of 0.85. Pairs below the threshold are never linked. A block holds
    about ``block_rows`` texts or ``block_bytes`` bytes; block size does not affect recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_width


def cluster_near_duplicates(
    documents: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id`` for every ``doc_id, text`` row.

    A cluster contains all texts transitively connected by similar pairs, and ``class_id`` is its
    smallest ``doc_id``. Words are split on ASCII whitespace and compared without normalization. A
    text shorter than a shingle only matches texts with the same words, so null, empty and blank
    texts form one cluster. Duplicate rows are preserved, ``class_id`` is null if all ids in the
    cluster are null, and other columns are ignored.
    """
    class_id = F.col("leader.doc_id").alias("class_id")
    clusters = _build_clusters(documents, settings).select("content", class_id)
    rows = documents.select("doc_id", _content_fingerprint())
    return salted_lookup(rows, clusters, "content", "doc_id", "inner").select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last.
    """
    clusters = materialize_to_parquet(_build_clusters(documents, settings), "classes")
    duplicate_clusters = clusters.filter(F.col("class_rows") > 1)
    candidates, unique_rows = split_by_bloom_filter(
        documents.select(pack_record(), "doc_id", _content_fingerprint()),
        duplicate_clusters,
        "content",
    )
    representatives = clusters.filter(F.col("identity") == F.col("leader.identity"))
    deduplicated = _select_deduplicated_rows(
        candidates.select("record", _row_fingerprint(F.col("content"))), representatives
    )
    return unpack_record(
        unique_rows.select("record").union(deduplicated.select("record")), []
    )


def _content_fingerprint() -> Column:
    return fingerprint(text_or_empty()).alias("content")


def _row_fingerprint(content: Column | None = None) -> Column:
    """Hash the id and text together, so heavily duplicated texts don't skew joins on this key."""
    content = _content_fingerprint() if content is None else content
    return fingerprint(content, F.col("doc_id")).alias("identity")


def _select_deduplicated_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    return df.dropDuplicates(["identity"]).join(keys, "identity", "left_semi")


def _build_clusters(documents: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``content``, first-row ``identity`` and cluster ``leader``."""
    nodes = _build_signature_nodes(documents, settings)
    components = connected_components(
        _build_verified_edges(
            documents, _find_candidate_groups(nodes, settings), settings
        )
    )
    members = nodes.drop("payload").join(components, "node", "left")
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "identity")
    )
    clustered = members.withColumn("root", F.coalesce("root", "node"))
    aggregates = representative.alias("leader"), F.sum("copies").alias("class_rows")
    return with_group_aggregates(clustered, "root", "node", *aggregates)


def _build_signature_nodes(
    documents: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Materialize one row per distinct text, computing signatures first to avoid shuffling text."""
    text = text_or_empty().cast("binary")
    texts = documents.select(
        "doc_id",
        _content_fingerprint(),
        F.length(text).alias("bytes"),
        text.alias("payload"),
    )
    with_signatures = texts.mapInArrow(
        partial(_compute_signatures, settings=settings), texts.schema
    )
    nodes = with_signatures.groupBy("content", "bytes", "payload").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return with_stable_row_id(
        nodes.withColumn("identity", _row_fingerprint(F.col("content"))),
        "signatures",
        "node",
    )


def _find_candidate_groups(nodes: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Find candidate pairs with LSH and group their nodes by connected component."""
    width = settings.band_width
    band_hashes = [
        F.xxhash64(F.lit(band), F.substring("payload", band * width + 1, width))
        for band in range(settings.bands)
    ]
    bucket = F.explode(F.array(*band_hashes)).alias("group")
    banded = nodes.select(bucket, "node", F.lit(1).alias("weight"))
    buckets = find_multi_member_groups(banded, F.min("node"))
    candidate_edges = build_similarity_edges(
        buckets,
        nodes.select("node", "payload"),
        partial(_signatures_match, settings=settings),
        settings.block_rows,
        link_crowds=build_pivot_edges,
    )
    neighbor_counts = buckets.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("mates")
    )
    members = (
        connected_components(candidate_edges)
        .join(neighbor_counts, "node")
        .join(nodes, "node")
    )
    # Clamp each text's weight between one row's share of a block and a full block.
    min_weight = max(1, settings.block_bytes // settings.block_rows)
    weight = F.least(
        F.greatest("bytes", F.lit(min_weight)), F.lit(settings.block_bytes)
    )
    members = members.withColumns({"group": F.col("root"), "weight": weight})
    members = members.select("group", "node", "weight", "mates", "identity")
    return find_multi_member_groups(members, _most_connected_node())


def _build_verified_edges(
    documents: DataFrame, candidate_groups: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    texts = documents.select(
        _row_fingerprint(), text_or_empty().cast("binary").alias("payload")
    )
    texts, _ = split_by_bloom_filter(texts, candidate_groups, "identity")
    candidate_texts = _select_deduplicated_rows(texts, candidate_groups).join(
        candidate_groups.select("identity", "node"), "identity"
    )
    payloads = materialize_to_parquet(
        candidate_texts.select("node", "payload"), "texts"
    )
    build_edges = partial(
        build_similarity_edges,
        payloads=payloads,
        similar=partial(_texts_are_similar, settings=settings),
        block_weight=settings.block_bytes,
    )
    return build_edges(
        candidate_groups,
        link_crowds=lambda large_groups: build_edges(
            _split_large_groups(large_groups, payloads, settings)
        ),
    )


def _split_large_groups(
    large_groups: DataFrame, payloads: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Split oversized groups with a prefix filter, keeping every similar pair in the same group."""
    texts = payloads.join(large_groups, "node", "left_semi")
    edges = possible_links(texts, settings.shingle_words, settings.threshold)
    edges = materialize_to_parquet(edges, "possible-links")
    in_degrees = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("mates")
    )
    members = (
        connected_components(edges)
        .withColumnRenamed("root", "group")
        .join(large_groups.select("node", "weight"), "node")
        .join(in_degrees, "node", "left")
    )
    return find_multi_member_groups(members, _most_connected_node())


def _most_connected_node() -> Column:
    """Aggregate to the node with the most neighbors (``mates``), the likeliest to match others."""
    return F.max(F.struct("mates", "node"))["node"]


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its signature, in small chunks so the darts fit in CPU cache."""
    signature_length = settings.coordinates
    for batch in batches:
        texts = batch["payload"]
        low_bytes = np.empty((len(batch), signature_length), np.uint8)
        row_costs = pc.binary_length(texts).to_numpy() // 4 + int(
            required_dart_count(signature_length)
        )
        for start, stop in split_row_ranges(row_costs, _DARTS_PER_BATCH):
            shingles = shingle_sets(texts[start:stop], settings.shingle_words)
            low_bytes[start:stop] = signatures(shingles, signature_length).astype(
                np.uint8
            )
        payload = binary_array(
            low_bytes.reshape(-1), np.arange(len(batch) + 1) * signature_length
        )
        yield batch.drop_columns("payload").append_column("payload", payload)


def _signatures_match(
    payloads: Sequence[bytes],
    left: np.ndarray,
    right: np.ndarray,
    settings: SimilarityConfig,
) -> np.ndarray:
    expected_matches = settings.coordinates * settings.threshold
    min_matches = expected_matches - _SIGNATURE_MARGIN * math.sqrt(
        expected_matches * (1 - settings.threshold)
    )
    matrix = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    right_signatures = matrix[right]
    match_counts = np.empty((len(left), len(right)), np.uint16)
    chunk_size = max(1, _MATRIX_CELLS // matrix.size)
    for start in range(0, len(left), chunk_size):
        is_equal = matrix[left[start : start + chunk_size], None] == right_signatures
        match_counts[start : start + chunk_size] = is_equal.sum(axis=2, dtype=np.uint16)
    return match_counts >= min_matches


def _texts_are_similar(
    texts: Sequence[bytes],
    left: np.ndarray,
    right: np.ndarray,
    settings: SimilarityConfig,
) -> np.ndarray:
    """Return whether each pair's exact weighted Jaccard similarity meets the threshold.

    Intersection sizes are a product of matrices with one column per shared shingle occurrence.
    """
    text_indices, occurrences = shingle_occurrences(
        pa.array(texts, pa.binary()), settings.shingle_words
    )
    order = np.argsort(occurrences)
    occurrences = occurrences[order]
    text_indices = text_indices[order]
    sizes = np.bincount(text_indices)

    is_boundary = np.concatenate([[True], occurrences[1:] != occurrences[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    text_indices = text_indices[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    column_count = columns.max(initial=-1) + 1
    chunk_size = max(1, min(column_count, _MATRIX_CELLS // len(texts)))
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, column_count, chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((len(texts), chunk_size), np.float32)
        matrix[text_indices[entries], columns[entries] - start] = 1
        intersection += matrix[left] @ matrix[right].T
    return (
        intersection / (sizes[left, None] + sizes[right] - intersection)
        >= settings.threshold
    )
