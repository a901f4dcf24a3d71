"""Test that quality metrics match brute force and cutoffs bound the false rejection rate."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import in_order, get_physical_plan, prose, table, words
from tiercast.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tiercast.llm.quality import drop_low_quality, evaluate_quality

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def exact_cdf(successes: int, trials: int, probability: float) -> float:
    p = Fraction(probability).limit_denominator(10**9)
    terms = (
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(successes + 1)
    )
    return float(sum(terms))


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    """Generate a 40-word text with ``num_symbols`` symbols. More symbols mean lower quality."""
    suffixes = ["#" * len(range(pos, num_symbols, 40)) for pos in range(40)]
    return " ".join(word + suffix for word, suffix in zip(words(seed, 40), suffixes))


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \t", "é😀#", " ", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n \n", "a " * 6, prose(0, 20_000) + "\n" + prose(0, 3000)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, prose(1), "x")
    ] * 2
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA).withColumn(
        "n_words", F.lit("clash")
    )
    evaluated_df = evaluate_quality(
        documents_df, table(spark, [], LABELS_SCHEMA), documents_df.columns
    ).documents
    expected = [
        (doc_id, *reference_base_counts(text), not reference_base_counts(text)[-1])
        for doc_id, text, _ in rows
    ]
    assert in_order(
        evaluated_df.select("doc_id", *BASE_COLUMNS, "kept").collect()
    ) == in_order(expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(evaluated_df))


def test_binomial_cdf_and_upper_bound_match_reference(spark):
    cases_df = table(spark, [(0, 10), (3, 40), (5, 5), (20, 700)], "k long, n long")
    k, n = F.col("k"), F.col("n")
    actual = cases_df.select(
        k, n, binomial_cdf(k, n, F.lit(0.05)), clopper_pearson_upper_bound(k, n, 0.01)
    ).collect()
    for successes, trials, cdf, upper_bound in actual:
        assert cdf == pytest.approx(exact_cdf(successes, trials, 0.05))
        expected_cdf_at_bound = 0.01 if successes < trials else 1.0
        assert exact_cdf(successes, trials, upper_bound) == pytest.approx(
            expected_cdf_at_bound, rel=1e-5
        )
    cdf_at_median = binomial_cdf(F.lit(50_000), F.lit(100_001), F.lit(0.5))
    assert spark.range(1).select(cdf_at_median).first()[0] == pytest.approx(0.5)


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    # High- and low-quality "code" documents have overlapping symbol counts, so optimizing for
    # accuracy alone would cause too many false rejections.
    rng = random.Random(1)
    sample_specs = [
        ("prose", 1, 400, (0, 1)),
        ("prose", 0, 100, (20, 40)),
        ("code", 1, 1200, (0, 40)),
        ("code", 0, 2400, (20, 60)),
        ("rare", 1, 10, (0, 1)),
        ("rare", 0, 10, (20, 40)),
    ]
    samples = [
        (lang, label, rng.randint(*symbol_range))
        for lang, label, count, symbol_range in sample_specs
        for _ in range(count)
    ]
    rows = [
        (doc_id, make_text_with_symbols(doc_id, num_symbols), lang)
        for doc_id, (lang, _, num_symbols) in enumerate(samples)
    ]
    labels = [
        (doc_id, label) for doc_id, (_, label, _) in enumerate(samples) if doc_id % 2
    ] + [(None, 1), (0, None)]
    evaluation = evaluate_quality(
        table(spark, rows, DOCUMENTS_SCHEMA), table(spark, labels * 2, LABELS_SCHEMA)
    )

    cutoffs = {row.stratum: row for row in evaluation.cutoffs.collect()}
    assert cutoffs.keys() == {"prose", "code", None}
    assert cutoffs["prose"].symbols_per_word < 0.5 < cutoffs["code"].symbols_per_word
    assert cutoffs[None].level == -1
    for row in (cutoffs["prose"], cutoffs["code"]):
        assert row.risk_bound <= 0.05
        assert exact_cdf(row.good_rejected, row.n_good, 0.05) <= 0.05 / 3

    is_kept_by_id = dict(evaluation.documents.select("doc_id", "kept").collect())

    def rejection_rate(lang, label):
        held_out_outcomes = [
            is_kept_by_id[doc_id]
            for doc_id in range(0, len(samples), 2)
            if samples[doc_id][:2] == (lang, label)
        ]
        return 1 - sum(held_out_outcomes) / len(held_out_outcomes)

    assert rejection_rate("prose", 1) == 0 and rejection_rate("prose", 0) == 1
    assert rejection_rate("code", 1) <= 0.05 and rejection_rate("code", 0) > 0.3
    assert rejection_rate("rare", 0) == 0


def test_drop_low_quality_preserves_input_columns(spark):
    high_quality_rows = [(doc_id, prose(doc_id), None) for doc_id in range(80)] + [
        (None, prose("unnamed"), "x")
    ] * 2
    low_quality_rows = [
        (80, make_text_with_symbols(0, 120), None),
        (0, "too short", None),
        (81, None, None),
    ]
    documents_df = table(
        spark, high_quality_rows + low_quality_rows, DOCUMENTS_SCHEMA
    ).withColumn("identity", F.lit(1))
    labels_df = table(
        spark, [(doc_id, int(doc_id < 80)) for doc_id in range(81)], LABELS_SCHEMA
    )
    actual = drop_low_quality(documents_df, labels_df).collect()
    assert in_order(actual) == in_order((*row, 1) for row in high_quality_rows)
    assert drop_low_quality(table(spark, [], DOCUMENTS_SCHEMA), labels_df).isEmpty()
