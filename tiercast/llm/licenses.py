"""Detect license names and notices in text using k-gram matching and diagonal voting.

A diagonal is the offset between a k-gram's position in the text and its position in the template.
The word k-grams of a true match cluster on nearby diagonals, while spurious matches are scattered.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.llm.frames import fingerprint, bind_once, split_words, text_or_empty
from tiercast.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"
_MAX_BROADCAST_GRAMS = 500_000
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "stop": pa.int64(), "matched": pa.int64()})
)


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id, identity, label, is_base, start, stop, score`` for each template match.

    ``start`` and ``stop`` are zero-based word offsets, with ``stop`` exclusive. Matching ignores
    case and ASCII punctuation. ``score`` is the number of matched words divided by the template
    length or the span length, whichever is greater. License names must score 1. Notices must score
    at least ``min_score``, with up to ``max_drift`` words inserted or deleted per gap. When notices
    overlap, the best match is kept.

    Null texts produce no spans. ``identity`` distinguishes rows with the same ``doc_id`` (including
    null), and duplicate rows are reported once. Other columns are ignored.
    """
    template_grams, gram_sizes = _build_template_grams(
        documents.sparkSession, templates, gram_words
    )
    matches = _extract_text_grams(documents, gram_sizes).join(template_grams, "hash")
    # Compare the actual words to rule out hash collisions.
    matches = matches.filter(F.slice("found", 1, F.size("words")) == F.col("words"))

    group_keys = ["doc_id", "identity", "template"]
    diagonal = (F.col("place") - F.col("position")).alias("diagonal")
    diagonals = matches.groupBy(*group_keys, diagonal).agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )

    is_notice = F.col("template.is_notice")
    template_length = F.col("template.length")
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    bands = (
        diagonals.withColumn(
            "is_apart", drift > F.when(is_notice, max_drift).otherwise(0)
        )
        .withColumn("band", F.count_if("is_apart").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum(F.size("positions")).alias("votes"),
            F.collect_list(F.struct("diagonal", "positions")).alias("diagonals"),
        )
    )

    @F.arrow_udf("array<struct<start long, stop long, matched long>>")
    def align_spans(diagonals: pa.Array, templates: pa.Array) -> pa.Array:
        rows = zip(diagonals.to_pylist(), templates.to_pylist())
        spans = [
            _chain_runs(
                _find_matching_runs(band, t["gram_words"]), t["length"], max_drift
            )
            for band, t in rows
        ]
        return pa.array(spans, _SPANS_TYPE)

    required_score = F.when(is_notice, min_score).otherwise(1.0)
    spans = (
        bands.filter(
            F.col("votes") * F.col("template.gram_words")
            >= required_score * template_length
        )
        .select(*group_keys, F.inline_outer(align_spans("diagonals", "template")))
        .withColumn(
            "score",
            F.col("matched")
            / F.greatest(template_length, F.col("stop") - F.col("start")),
        )
        .filter(F.col("score") >= required_score)
    )
    return _keep_best_matching_notices(spans).select(
        "doc_id",
        "identity",
        "template.label",
        "template.is_base",
        "start",
        "stop",
        "score",
    )


def build_license_report(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Summarize the output of :func:`find_license_spans` for every row of ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover matches of base license
    names only; ``labels`` and ``score`` (the maximum) cover all spans. Labels are deduplicated,
    sorted and comma-separated. Rows without spans get a count and score of 0, null positions and
    empty labels.
    """

    def when_base(column_name: str) -> Column:
        return F.when(F.col("is_base"), F.col(column_name))

    def concat_labels(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    span_stats = spans.groupBy("identity").agg(
        F.count_if("is_base").alias("n_base"),
        F.min(when_base("start")).alias("first_word"),
        F.max(when_base("start")).alias("last_word"),
        concat_labels(when_base("label")).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    word_counts = documents.select(
        "doc_id", _row_fingerprint(), n_words.alias("n_words")
    )
    report = word_counts.join(span_stats, "identity", "left").drop("identity")
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def _row_fingerprint() -> Column:
    return fingerprint(text_or_empty(), F.col("doc_id")).alias("identity")


def _gram_hash(words: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(len(words)), *words)


def _build_template_grams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return all template k-grams and their distinct sizes; a short template is a single gram."""
    rows = []
    for template_index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.lower())
        k = min(gram_words, len(words))
        if k < 1:
            raise ValueError(f"a template of {template.label} has no grams")
        metadata = {
            "number": template_index,
            "label": template.label,
            "is_notice": template.is_notice,
            "is_base": template.is_base,
            "length": len(words),
            "gram_words": k,
        }
        rows += [
            {
                "template": metadata,
                "position": position,
                "words": words[position : position + k],
            }
            for position in range(len(words) - k + 1)
        ]
    gram_sizes = sorted({len(row["words"]) for row in rows})
    hashes = [
        F.when(F.size("words") == k, _gram_hash([F.get("words", i) for i in range(k)]))
        for k in gram_sizes
    ]
    grams = spark.createDataFrame(pa.Table.from_pylist(rows))
    grams = grams.withColumn("hash", F.coalesce(*hashes))
    return (
        F.broadcast(grams) if len(rows) <= _MAX_BROADCAST_GRAMS else grams
    ), gram_sizes


def _extract_text_grams(documents: DataFrame, gram_sizes: list[int]) -> DataFrame:
    """Return the words (``found``) and a ``hash`` per gram size at each word offset (``place``)."""
    # Replace the Kelvin sign, the only non-ASCII character that lowercases to plain ASCII.
    normalized = F.lower(
        F.replace(text_or_empty(), F.lit("\N{KELVIN SIGN}"), F.lit("\ufffd"))
    )
    shifts = range(gram_sizes[-1])

    def sliding_windows(words: Column) -> Column:
        return F.arrays_zip(
            *(F.slice(words, shift + 1, F.size(words)) for shift in shifts)
        )

    windows = F.posexplode(
        bind_once(split_words(normalized, _WORD_PATTERN), sliding_windows)
    ).alias("place", "window")
    words = [F.col("window")[str(shift)] for shift in shifts]
    hashes = F.explode(F.array(*(_gram_hash(words[:k]) for k in gram_sizes))).alias(
        "hash"
    )
    exploded = documents.select("doc_id", _row_fingerprint(), "text").select(
        "doc_id", "identity", windows
    )
    return exploded.select(
        "doc_id", "identity", "place", hashes, F.array(*words).alias("found")
    )


def _find_matching_runs(
    diagonals: list[dict], gram_words: int
) -> list[tuple[int, int, int]]:
    """Return ``(start, stop, diagonal)`` for each contiguous run of matches, in text order."""
    runs = []
    for entry in diagonals:
        diagonal = entry["diagonal"]
        for start in (diagonal + position for position in entry["positions"]):
            extends_run = runs and runs[-1][2] == diagonal and start <= runs[-1][1]
            runs.append(
                (runs.pop()[0] if extends_run else start, start + gram_words, diagonal)
            )
    return sorted(runs)


def _chain_runs(
    runs: list[tuple[int, int, int]], template_length: int, max_drift: int
) -> list[dict]:
    """Chain runs in text and template order, and return the disjoint spans matching most words."""
    chains: list[dict] = []
    for index, (start, stop, diagonal) in enumerate(runs):
        best = {"start": start, "stop": stop, "matched": stop - start}
        for prev_index in reversed(range(index)):
            prev_start, prev_stop, prev_diagonal = runs[prev_index]
            if start - prev_start > template_length + max_drift:
                break
            drift = diagonal - prev_diagonal
            added = stop - max(start, prev_stop, prev_stop + drift)
            matched = chains[prev_index]["matched"] + added
            if abs(drift) <= max_drift and added > 0 and matched > best["matched"]:
                best = {
                    "start": chains[prev_index]["start"],
                    "stop": stop,
                    "matched": matched,
                }
        chains.append(best)
    spans, covered = [], set()
    for chain in sorted(chains, key=lambda chain: -chain["matched"]):
        if covered.isdisjoint(positions := range(chain["start"], chain["stop"])):
            spans.append(chain)
            covered.update(positions)
    return spans


def _keep_best_matching_notices(spans: DataFrame) -> DataFrame:
    """Drop notice spans that overlap a better-matching notice.

    Related licenses share most of their notice text, so one notice can match several templates.
    """
    is_notice = F.col("template.is_notice")
    match_quality = F.struct("matched", "score")
    notices = F.collect_list(
        F.when(is_notice, F.struct("start", "stop", match_quality.alias("merit")))
    )

    def is_better_overlapping_match(other: Column) -> Column:
        overlaps = (other["start"] < F.col("stop")) & (F.col("start") < other["stop"])
        return overlaps & (other["merit"] > match_quality)

    with_notices = spans.withColumn(
        "notices", notices.over(Window.partitionBy("identity"))
    )
    return with_notices.filter(
        ~(is_notice & F.exists("notices", is_better_overlapping_match))
    )
