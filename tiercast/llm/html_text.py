"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import split_batches
from tiercast.llm.frames import text_or_empty
from tiercast.llm.html_lines import Element, Line, extract_lines

_REGION_TAGS = frozenset(
    {"", "article", "body", "div", "html", "main", "section", "td"}
)
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Minimum fraction of the best region's score that another region needs to count as content.
_MIN_REGION_SHARE = 0.3
# Score multiplier for text inside an <article> element.
_ARTICLE_WEIGHT = 4
# Used to truncate numeric character references: Python rejects integers with thousands of digits,
# and eight digits already exceed every code point.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_BATCH_BYTES = 4 << 20


def extract_main_text(pages_df: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Map each ``page_id, url, html`` row to ``page_id, url, text, n_chars`` without a shuffle.

    ``text`` contains the article's blocks in document order, separated by blank lines, with
    character references decoded and whitespace collapsed within each block. ``sigma`` is the
    standard deviation of the smoothing kernel, in lines.

    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis. IDs and URLs pass through even if null or duplicated; other columns are
    ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            texts = [main_text(html, sigma) for html in batch["text"].to_pylist()]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages_df.select("page_id", "url", text_or_empty("html").alias("text"))
    extracted_df = html_df.mapInArrow(extract, html_df.schema)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text of one page.

    Each line's text-to-tag ratio is smoothed over its neighbours, and the ratios are clustered into
    high and low. High-ratio lines select the content regions, which are kept whole so that short
    paragraphs are not dropped. Link text and boilerplate do not count towards a line's text length.
    """
    lines = extract_lines(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    char_counts = np.array(
        [0 if line.element.is_furniture else line.prose_chars for line in lines]
    )
    if not char_counts.any():
        return ""
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)
    dense_mask = smoothed >= min(
        cluster_threshold(smoothed), smoothed[char_counts > 0].max()
    )
    start, stop = _find_content_span(lines, char_counts * dense_mask)
    return "\n\n".join(
        line.text
        for line, is_dense in zip(lines[start:stop], dense_mask[start:stop])
        if not line.element.is_furniture and not _is_menu_entry(line, is_dense)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the two-cluster split with the least squared error.

    A zero is appended so that a content-only page is not split within its content.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_counts = np.arange(1, len(sorted_values))
    lower_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    separation = lower_sums**2 / (lower_counts * (len(sorted_values) - lower_counts))
    return float(sorted_values[1 + separation.argmax()])


def _find_content_span(lines: list[Line], char_counts: np.ndarray) -> tuple[int, int]:
    """Return the line range spanning all high-scoring regions and a directly preceding headline."""
    region_scores: Counter[Element] = Counter()
    for line, char_count in zip(lines, char_counts.tolist()):
        if char_count:
            weight = _ARTICLE_WEIGHT if line.element.article else 1
            region_scores[_find_enclosing_region(line.element)] += weight * char_count
    [(best_region, best_score)] = region_scores.most_common(1)
    regions = [
        region
        for region, score in region_scores.items()
        if score >= _MIN_REGION_SHARE * best_score
        and bool(region.article) == bool(best_region.article)
    ]
    start, stop = min(r.first for r in regions), max(r.stop for r in regions)
    has_headline = any(line.element.tag == "h1" for line in lines[start:stop])
    if start and not has_headline and lines[start - 1].element.tag == "h1":
        start -= 1
    return start, stop


def _find_enclosing_region(element: Element) -> Element:
    """Return the enclosing article, falling back to the nearest multi-line container."""
    if element.article:
        return element.article
    while element.parent and (
        element.tag not in _REGION_TAGS or element.stop - element.first < 2
    ):
        element = element.parent
    return element


def _is_menu_entry(line: Line, is_dense: bool) -> bool:
    """Return whether a line is mostly links and is neither a heading nor a content paragraph."""
    if 4 * line.prose_chars >= len(line.text) or line.element.tag in _HEADINGS:
        return False
    return not (line.element.tag == "p" and (is_dense or line.element.article))
