"""Test license name matching against brute force, and fuzzy matching of edited notices."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, in_order, prose, table
from tiercast.llm.license_templates import NOTICES
from tiercast.llm.licenses import build_license_report, find_license_spans

BASE_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICE_BY_LABEL = {template.label: template.text for template in NOTICES}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_base_summary(text: str | None) -> tuple:
    tokens = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    first_start = min(starts, default=None)
    last_start = max(starts, default=None)
    return len(tokens), len(matches), first_start, last_start, ",".join(sorted(labels))


def test_base_license_names_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "license ",
        "License.",
        "apache_",
        "General\nPublic ",
        "é",
        "mİt ",
        "1",
        "-",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    texts += [None, "", "mit", "mit license " * 3000, prose(0, 50_000) + " MIT License"]
    rows = [
        *enumerate(texts),
        (None, "MIT license"),
        (None, "MIT license"),
        (0, "Apache License"),
    ]
    documents_df = table(spark, rows, TEXTS_SCHEMA).withColumns(
        {"label": F.lit(0), "identity": F.lit(0)}
    )
    report_df = build_license_report(documents_df, find_license_spans(documents_df))
    actual = report_df.select("doc_id", *BASE_COLUMNS, "labels", "score").collect()
    summaries = [(doc_id, reference_base_summary(text)) for doc_id, text in rows]
    expected = [
        (doc_id, *summary, summary[-1], float(summary[1] > 0))
        for doc_id, summary in summaries
    ]
    assert in_order(actual) == in_order(expected)


def test_notice_matching_tolerates_edits_but_not_reordering(spark):
    # The modified notices are synthetic test data.
    mit_tokens = tokenize_words(NOTICE_BY_LABEL["mit"])
    filler = prose(0, 10)
    edited_tokens = (
        mit_tokens[:20]
        + ["three", "added", "words"]
        + mit_tokens[20:45]
        + mit_tokens[47:]
    )
    phrases = [mit_tokens[start : start + 4] for start in range(0, len(mit_tokens), 4)]
    texts = {
        "edited": f"{filler} {' '.join(edited_tokens)} {filler}",
        "twice": NOTICE_BY_LABEL["isc"] * 2,
        "reversed": " ".join(word for phrase in reversed(phrases) for word in phrase),
        "fragment": " ".join(mit_tokens[:20]),
        "lesser": NOTICE_BY_LABEL["lgpl"],
        "two clauses": NOTICE_BY_LABEL["bsd-2-clause"],
        "three clauses": NOTICE_BY_LABEL["bsd-3-clause"],
        "short form": "Licensed under CC BY-NC 4.0.",
    }
    spans = find_license_spans(
        table(spark, texts.items(), "doc_id string, text string")
    ).collect()
    labels_by_doc = {
        doc_id: sorted(span.label for span in spans if span.doc_id == doc_id)
        for doc_id in texts
    }
    assert labels_by_doc == {
        "edited": ["mit"],
        "twice": ["isc", "isc"],
        "reversed": [],
        "fragment": [],
        "lesser": ["gpl", "lgpl", "lgpl"],
        "two clauses": ["bsd-2-clause"],
        "three clauses": ["bsd-3-clause"],
        "short form": ["cc-by-nc"],
    }
    [edited_span] = [span for span in spans if span.doc_id == "edited"]
    assert (edited_span.start, edited_span.stop) == (10, 10 + len(edited_tokens))
    assert edited_span.score == (len(mit_tokens) - 2) / len(edited_tokens)


def test_license_report_handles_empty_input(spark):
    documents_df = table(spark, [], TEXTS_SCHEMA)
    assert build_license_report(
        documents_df, find_license_spans(documents_df)
    ).isEmpty()
