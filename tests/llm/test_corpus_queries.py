"""Check the standard queries and pipeline on the test datasets against pure-Python references."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import in_order, prose, table
from tests.llm.test_bpe import reference_token_ids, pack_token_ids
from tests.llm.test_licenses import reference_base_summary
from tests.llm.test_near_duplicates import brute_force_classes
from tests.llm.test_quality import reference_base_counts
from tests.llm.test_top_k import brute_force_top_k
from tiercast.llm import html_text, packing, queries, sharding, warc
from tiercast.llm.bpe import tokenizer_file
from tiercast.llm.warc_records import sha1_base32
from tiercast.runtime.workspace import materialize_to_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    values_by_column = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values_by_column.values()))


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(read_table_rows(folder, "documents", "doc_id", "text"))


def test_archive_pages(spark, folder):
    pages = [
        (page_id, page.encode())
        for page_id, page in read_table_rows(folder, "pages", "page_id", "html")
    ]
    actual = [row[:3] for row in queries.archive_pages(spark, folder).collect()]
    assert in_order(actual) == in_order(
        (page_id, len(page), sha1_base32(page)) for page_id, page in pages
    )


def test_quality_verdicts(spark, folder, texts):
    actual = queries.quality_verdicts(spark, folder).collect()
    assert {row[0]: row[1:7] for row in actual} == {
        doc_id: reference_base_counts(text) for doc_id, text in texts.items()
    }
    labels = dict(read_table_rows(folder, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in actual if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_token_round_trips(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    actual = queries.token_round_trips(spark, folder).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for doc_id, *values in actual:
        ids = reference_token_ids(tokenizer, texts[doc_id])
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert values == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]


def test_page_texts(spark, folder):
    def extract_article_text(page):
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        return "\n\n".join(filter(None, blocks))

    actual = queries.page_texts(spark, folder).select("page_id", "text").collect()
    pages = read_table_rows(folder, "pages", "page_id", "html")
    assert dict(actual) == {
        page_id: extract_article_text(page) for page_id, page in pages
    }


def test_duplicate_classes(spark, folder, texts):
    actual = queries.duplicate_classes(spark, folder).collect()
    assert in_order(actual) == in_order(brute_force_classes(list(texts.items())))


def test_document_licenses(spark, folder, texts):
    actual = queries.document_licenses(spark, folder).collect()
    assert {row[0]: row[1:6] for row in actual} == {
        doc_id: reference_base_summary(text) for doc_id, text in texts.items()
    }
    for row in actual:
        assert ("cc-by-nc" in row.labels) == ("CC BY-NC 4.0" in texts[row.doc_id])


def test_document_shards(spark, folder, texts):
    actual = queries.document_shards(spark, folder).collect()
    shard_sizes = Counter()
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == expected
    for row in actual:
        shard_sizes[row.shard] += row.size
    assert shard_sizes.keys() == set(range(24))
    assert max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 24


def test_packing_plan(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = [*reference_token_ids(tokenizer, text), 0]
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(pack_token_ids(piece)), len(ids))
            )
    actual = queries.packing_plan(spark, folder).collect()
    assert in_order(row[:5] for row in actual) == in_order(expected)
    assert sum(row.length for row in actual) > 0.98 * 1024 * len(
        {row.sequence_id for row in actual}
    )


def test_detect_document_languages(spark, folder):
    expected_langs = dict(read_table_rows(folder, "documents", "doc_id", "lang"))
    actual = queries.detect_document_languages(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in expected_langs
    }
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_nearest_embeddings(spark, folder):
    embeddings = read_table_rows(folder, "embeddings", "vec_id", "embedding")
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k(
        [row for row in quantized_rows if row[0] % 50 == 0], quantized_rows, 5
    )
    assert in_order(queries.nearest_embeddings(spark, folder).collect()) == in_order(
        expected
    )


def test_each_stage_drops_expected_documents(spark, folder, texts):
    # Add synthetic documents for each filter stage to drop, plus one that must pass every stage.
    clean_text = max(
        (
            text
            for text in texts.values()
            if reference_base_counts(text)[2:5] == (0, 0, 0)
        ),
        key=len,
    )
    reversed_text = " ".join(reversed(clean_text.split()))
    injected_rows = {
        "language_id": [(-1, None, "en"), (-2, "1 2 3 4 5 6 7 8 9 10 11", None)],
        "quality_rules": [(-3, prose(0).replace(" ", "$$$ "), "en")],
        "near_dedup": [(-4, reversed_text + " the", "en")],
        "kept": [(-5, reversed_text, None), (-5, reversed_text, None)],
    }
    injected_df = table(
        spark,
        [row for rows in injected_rows.values() for row in rows],
        DOCUMENTS_SCHEMA,
    )
    documents_df = queries.read_corpus_table(spark, folder, "documents").unionByName(
        injected_df
    )
    documents_df = documents_df.withColumns(
        {column: F.lit(0) for column in ("score", "kept", "record", "ids")}
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    rows_before = Counter(documents_df.collect())
    for stage_name, stage in filter_stages:
        documents_df = materialize_to_parquet(
            stage(spark, documents_df, folder), stage_name
        )
        rows_after = Counter(documents_df.collect())
        assert (
            rows_after <= rows_before and rows_after.total() > 0.8 * rows_before.total()
        )
        dropped_ids = {
            row.doc_id
            for row in rows_before.keys() - rows_after.keys()
            if row.doc_id < 0
        }
        assert dropped_ids == {row[0] for row in injected_rows[stage_name]}
        rows_before = rows_after
    first_pieces = (
        packing_stage(spark, documents_df, folder)
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in first_pieces) == sorted(
        {row.doc_id for row in rows_before}
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_warc_to_training_shards_preserves_tokens(spark, folder, path):
    warc.write_archives(
        queries.read_corpus_table(spark, folder, "pages"), f"{path}/crawl"
    )
    records_df, gaps_df = warc.salvage_archives(
        spark, f"{path}/crawl", f"{path}/records"
    )
    pages_df = records_df.withColumn("html", F.col("payload").cast("string"))
    documents_df = html_text.extract_main_text(pages_df).withColumnRenamed(
        "page_id", "doc_id"
    )
    packed_df = packing.pack_pieces(
        queries.document_pieces(documents_df), 1024, groups=2
    )
    sequences_df = packing.assemble_sequences(packed_df, 1024, pad_id=0)
    sharded_df = sharding.assign_shards(
        sequences_df, F.xxhash64("sequence_id"), F.length("ids"), 3
    )
    sharding.write_shards(sharded_df, f"{path}/training")

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    expected_ids = [
        token_id
        for row in documents_df.collect()
        for token_id in reference_token_ids(tokenizer, row.text)
        if token_id
    ]
    written_ids = np.frombuffer(
        b"".join(pq.read_table(f"{path}/training")["ids"].to_pylist()), "<u4"
    )
    assert gaps_df.isEmpty() and sorted(
        written_ids[written_ids > 0].tolist()
    ) == sorted(expected_ids)
