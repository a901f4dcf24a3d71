"""Test that tree concatenation and word caching match the ``tokenizers`` library's token IDs."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import TEXTS_SCHEMA, in_order, prose, table
from tiercast.llm.bpe import decode_ids, encode_texts, tokenizer_file
from tiercast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tiercast.llm.vocabulary import Vocabulary

TEXT_FRAGMENTS = [
    *[" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x1c", "\x85", " ", " ", "　"],
    *[
        "the",
        "a",
        "'s",
        "'",
        "ll",
        "!",
        "?!",
        "1",
        "23",
        "É",
        "e",
        "́",
        "ΑΣ",
        "İ",
        "語",
        "😀",
    ],
    *[".", ",", ";", ":", "..."],
    *["<|endoftext|>", "<|", "\x00", "\x7f", "ᄀ", "ᅡ", "—", "﻿"],
]
UNSPLITTABLE_TEXTS = [
    "a" * 3001,
    prose(0, 500).replace(" ", ""),
    "x" + " " * 900 + "y",
    "1234567890" * 120,
    "'s" * 500,
    "a" + "̖" * 700 + "́",
]


def make_edge_case_texts(num_texts: int, max_fragments: int) -> list[str]:
    rng = random.Random(num_texts)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(num_texts)
    ]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER, "prefixed"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(
        tokenizer_file(BYTE_TOKENIZER if name == "prefixed" else name)
    )
    if name == "prefixed":
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    vocabulary = Vocabulary(tokenizer.to_str())
    for texts in (
        make_edge_case_texts(1500, 20),
        make_edge_case_texts(300, 80),
        [""],
        ["", "a"],
        UNSPLITTABLE_TEXTS,
    ):
        actual = vocabulary.encode_batch(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert actual == [
            pack_token_ids(reference_token_ids(tokenizer, text)) for text in texts
        ]


@pytest.mark.parametrize("rows", [[[]], [[], [5, 49407, 320], [7]], [[5, 99_999, 6]]])
def test_decode_batch_without_decoder_matches_reference(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    actual = Vocabulary(tokenizer.to_str()).decode_batch(
        pa.array(map(pack_token_ids, rows), pa.binary())
    )
    assert actual.to_pylist() == [tokenizer.decode(ids, False) for ids in rows]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("tiercast.llm.vocabulary._REMEMBERED_BYTES", 10)
    vocabulary = Vocabulary(
        Path(tokenizer_file(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    for text in (prose(0), prose(0, 90)):
        [actual] = vocabulary.encode_batch(pa.array([text])).to_pylist()
        assert actual == pack_token_ids(vocabulary.encode(text))


@pytest.mark.parametrize("leaf_chars", [7, 200])
@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_tree_concatenation_matches_full_text_encoding(spark, name, leaf_chars):
    tokenizer_path = tokenizer_file(name)
    texts = [
        None,
        "",
        *make_edge_case_texts(40, 5 * leaf_chars),
        *UNSPLITTABLE_TEXTS,
        prose(1, 20 * leaf_chars),
    ]
    rows = [
        *enumerate(texts),
        *[(None, prose(2))] * 3,
        (None, prose(3)),
        (0, "same id"),
    ]
    documents_df = table(spark, rows, TEXTS_SCHEMA).withColumn("ids", F.lit(0))
    actual = encode_texts(
        documents_df, tokenizer_path, leaf_chars, decode=True
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoded = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    expected = [
        (doc_id, pack_token_ids(ids), tokenizer.decode(ids, False))
        for doc_id, ids in encoded
    ]
    assert in_order(actual) == in_order(expected)
    if name == BYTE_TOKENIZER:
        assert sorted(row.decoded for row in actual) == sorted(
            text or "" for _, text in rows
        )


def test_encodes_empty_input_and_decodes_stored_ids(spark):
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    assert encode_texts(table(spark, [], TEXTS_SCHEMA), tokenizer_path).isEmpty()
    encoded_df = table(
        spark,
        [(1, None), (2, pack_token_ids([15496, 50256]))],
        "doc_id long, ids binary",
    )
    assert dict(decode_ids(encoded_df, tokenizer_path).drop("ids").collect()) == {
        1: "",
        2: "Hello<|endoftext|>",
    }
