"""Test PPM code lengths against a reference, and language identification on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import ALPHABETS, in_order, prose, table
from tiercast.llm.language import fit_language_model, identify_language
from tiercast.llm.ppm import ContextTree, is_text, text_code_lengths, text_windows

LABELLED_SCHEMA = "text string, lang string"


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(sample):
        padded = b"\xff" * order + sample.encode()
        for pos in range(order, len(padded)):
            yield padded[pos], [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ]

    context_counts = defaultdict(Counter)
    for sample in training_texts:
        for byte, contexts in iter_contexts(sample):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for context in contexts:
            candidate_counts = {
                b: count
                for b, count in context_counts[context].items()
                if b not in excluded
            }
            if candidate_counts:
                total = sum(candidate_counts.values()) + len(candidate_counts)
                bits += math.log2(
                    total / candidate_counts.get(byte, len(candidate_counts))
                )
            if byte in candidate_counts:
                break
            excluded |= candidate_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(texts: list[str], order: int) -> ContextTree:
    [(windows, window_indices, _)] = text_windows(pa.array(texts), order)
    return ContextTree(
        windows[is_text(windows)], np.bincount(window_indices)[is_text(windows)], order
    )


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_ppm(order, monkeypatch):
    training_texts = [prose(seed, 80) for seed in range(3)] + ["abracadabra é"]
    texts = ["", prose(0, 30), "", prose(9, 30), prose(9, 30, "bb"), "a", "語\x00", ""]
    tree = build_context_tree(training_texts, order)
    monkeypatch.setattr("tiercast.llm.ppm._CHUNK_WINDOWS", 50)
    actual = text_code_lengths(pa.array(texts), [tree], order)[:, 0]
    assert actual == pytest.approx(
        [reference_code_length(training_texts, text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"zzz", b"xra"])
def test_next_byte_probabilities_sum_to_one(context):
    windows = (int.from_bytes(context, "big") << 8) + np.arange(255)
    probabilities = np.exp2(
        -build_context_tree(["abracadabra"], 3).code_lengths(windows)
    )
    # Byte 255 never occurs in UTF-8 text and has the same probability as the unseen byte 254.
    assert probabilities.sum() + probabilities[254] == pytest.approx(1)


def test_identifies_held_out_texts_and_handles_edge_cases(spark):
    training_rows = [
        (prose(seed, 40, lang), lang) for lang in ALPHABETS for seed in range(150)
    ]
    training_rows += [training_rows[0]] * 500 + [
        (None, "aa"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    model = fit_language_model(
        table(spark, training_rows, LABELLED_SCHEMA), texts_per_language=10
    )
    assert list(model.trees) == list(ALPHABETS)

    held_out_rows = [
        (prose(f"new {i}", 5, lang), lang) for lang in ALPHABETS for i in range(50)
    ]
    held_out_rows += [held_out_rows[0], (prose(0, 100_000, "bb"), "bb")]
    held_out_rows += [(None, "und"), ("", "und"), ("1 ?", "und")]
    predictions_df = identify_language(
        table(spark, held_out_rows, LABELLED_SCHEMA).withColumn("score", F.lit("x")),
        model,
    )
    assert predictions_df.columns == ["text", "lang", "lang_pred", "score"]
    predictions = predictions_df.collect()
    assert in_order((row.text, row.lang_pred) for row in predictions) == in_order(
        held_out_rows
    )
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_df = table(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    prediction = identify_language(tied_df, fit_language_model(tied_df)).first()
    assert (prediction.lang_pred, prediction.score) == ("x", 0.5)


def test_handles_empty_training_set(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_language(
        table(spark, [("text", None)], LABELLED_SCHEMA), model
    )
    assert predictions_df.first().lang_pred == "und"
    assert identify_language(table(spark, [], LABELLED_SCHEMA), model).isEmpty()
