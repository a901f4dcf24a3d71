"""Test that HTML extraction keeps the full article and removes boilerplate on synthetic pages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import in_order, prose, table
from tiercast.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = ["A headline", prose(1, 90), "Short.", prose(2, 70), prose(3, 50), "End."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><a href=/u>name</a><p>{prose(seed, 12)}</p></div>" for seed in range(4, 7)
)
BOILERPLATE_TEXT = prose(9, 300)

LAYOUTS = {
    "semantic": (
        f"<header><p>{BOILERPLATE_TEXT}</p></header><nav>{LINKS_HTML}</nav><div class='ad'>{BOILERPLATE_TEXT}</div>"
        f"<article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</p></aside><footer>{BOILERPLATE_TEXT}</footer>"
    ),
    "named classes": (
        f"<div id='cookieNotice'>{BOILERPLATE_TEXT}</div><div class='post has-sidebar'>{ARTICLE_HTML}"
        f"<div class='comment-list'><p>{BOILERPLATE_TEXT}</p></div></div><div class=sidebar>{BOILERPLATE_TEXT}</div>"
    ),
    "no hints": (
        f"<div>{LINKS_HTML}</div><div>We use small files.</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>"
        f"<div>{LINKS_HTML}</div><div>All rights reserved.</div>"
    ),
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "wrapped paragraphs": (
        f"<div>{LINKS_HTML}</div><div>{''.join(f'<div><p>{block}</p></div>' for block in BLOCKS)}</div>"
    ),
    "furniture inside": (
        f"<article>{ARTICLE_HTML.replace('<p>Short', '<div class=advert>Buy</div><p>Short')}{LINKS_HTML}"
        "<form><label>Mail</label><input><button>Send</button></form></article>"
    ),
    "unclosed tags": f"<nav>{LINKS_HTML}<form><article>{ARTICLE_HTML.replace('</p>', '<b><br>')}",
    "headline outside": f"{LINKS_HTML}<h1>{BLOCKS[0]}</h1><div>{ARTICLE_HTML.partition('</h1>')[2]}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = f"<head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><script>x='</p>'</script></head>"
    page = (
        f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\tb &amp; &eacute;&#65; <i>c</i>d<br>e </p>", "a b & éA cd e"),
        ("<div>one<br> <br>two</div>", "one\n\ntwo"),
        (
            "<p>See <a href=/>this</a> page<span class=ad> Buy</span>.</p>",
            "See this page.",
        ),
        ("plain text", "plain text"),
        ("<a name=top><p>after an open anchor", "after an open anchor"),
        ("<![odd]><p>text &#" + "9" * 5000 + ";", "text �"),
        (f"<nav>{LINKS_HTML}</nav><footer>Contact</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_cleans_text_blocks(html, text):
    assert main_text(html) == text


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from("<p> </p> <article> <h1> <nav> <a> </div> <li> <! & x".split())
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_smoothing_and_clustering_match_reference():
    values = np.random.default_rng(0).gamma(1.0, size=30)
    distance = np.arange(30)[:, None] - np.arange(30)
    weights = np.exp(-0.5 * distance**2) * (np.abs(distance) <= 3)
    assert gaussian_smooth(values, 1.0) == pytest.approx(
        weights @ values / weights.sum(axis=1)
    )

    def squared_error(threshold):
        clusters = (
            np.append(values[values < threshold], 0.0),
            values[values >= threshold],
        )
        return sum(len(cluster) * cluster.var() for cluster in clusters)

    assert cluster_threshold(values) == min(values, key=squared_error)


def test_extract_main_text_handles_edge_cases(spark):
    long_text = "\n\n".join([BOILERPLATE_TEXT] * 500)
    rows = [(1, "u", None), (None, None, ""), (2, "u", "<p>é😀"), (2, "u", "<p>é😀")]
    pages_df = table(
        spark, [*rows, (3, "u", f"<p>{BOILERPLATE_TEXT}" * 500)], PAGES_SCHEMA
    )
    expected = [
        (1, "u", "", 0),
        (None, None, "", 0),
        (2, "u", "é😀", 2),
        (2, "u", "é😀", 2),
    ]
    actual = extract_main_text(pages_df.withColumn("text", F.lit(0))).collect()
    assert in_order(actual) == in_order(
        [*expected, (3, "u", long_text, len(long_text))]
    )
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
