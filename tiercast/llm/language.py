"""Identify a text's language as the one whose PPM model compresses it best."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.frames import pack_record, text_or_empty, unpack_record
from tiercast.llm.ppm import (
    MAX_ORDER,
    ContextTree,
    is_text,
    text_code_lengths,
    text_windows,
)

UNDETERMINED = "und"
# Limits on collected and broadcast data. A larger model raises an error and is never truncated.
MAX_LANGUAGES = 1000
MAX_WINDOWS = 10_000_000


class LanguageModel(NamedTuple):
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    labelled_df: DataFrame, order: int = 4, texts_per_language: int = 2000
) -> LanguageModel:
    """Fit a model by counting byte contexts in up to ``texts_per_language`` full texts per ``lang``.

    Texts are deduplicated and sampled deterministically by hash. Rows with a null ``lang`` or no
    letters are ignored. Empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    training_df = labelled_df.select(F.col("lang").cast("string"), "text")
    training_df = training_df.filter(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    counts = (
        _sample_per_language(training_df, texts_per_language)
        .mapInArrow(
            partial(_count_windows, order=order), "lang string, window long, count long"
        )
        .groupBy("lang", "window")
        .agg(F.sum("count").alias("count"))
        .limit(MAX_WINDOWS + 1)
        .toArrow()
    )
    if len(counts) > MAX_WINDOWS:
        raise ValueError("the model is too large; lower order or texts_per_language")
    windows = counts["window"].to_numpy()
    totals = counts["count"].to_numpy()
    trees = {
        language: ContextTree(windows[row_idx], totals[row_idx], order)
        for language, row_idx in _rows_by_language(counts["lang"].combine_chunks())
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full ``text`` without a shuffle.

    The score is the language's posterior probability under a uniform prior. Ties resolve to the
    first language by name. If the text is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0. Existing columns with the same names are replaced.
    """
    # Use cloudpickle, since default broadcast pickling would require this package on the executors.
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model)
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        order, trees = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            code_lengths = text_code_lengths(texts, list(trees.values()), order)
            posterior = 1 / np.exp2(
                code_lengths.min(axis=1, keepdims=True) - code_lengths
            ).sum(axis=1)
            languages = pa.array(list(trees)).take(code_lengths.argmin(axis=1))
            yield pa.StructArray.from_arrays(
                [languages, posterior], ["lang_pred", "score"]
            )

    fallback = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    # Marked non-deterministic only to stop a downstream filter from re-evaluating the UDF.
    best_match = (
        predict_language.asNondeterministic()(text_or_empty())
        if model.trees
        else fallback
    )
    prediction = F.when(_has_letter(F.col("text")), best_match).otherwise(fallback)
    scored_df = documents_df.select(pack_record(), prediction.alias("guess")).select(
        "record", "guess.*"
    )
    return unpack_record(scored_df, ["lang_pred", "score"])


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_per_language(texts_df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct texts with the smallest hashes for each language.

    Each language is prefiltered to about twice the sample size, so a dominant language is never
    shuffled or ranked in full. The sampling rate uses an approximate distinct count, since an exact
    count would only add cost.
    """
    hashed_df = texts_df.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53
    )
    lang_counts = hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    if not lang_counts:
        return texts_df
    sampling_rates = F.map_from_arrays(
        F.lit([language for language, _ in lang_counts]),
        F.lit([(2 * sample_size + 100) / max(count, 1) for _, count in lang_counts]),
    )
    candidates_df = hashed_df.filter(
        F.col("draw") < F.try_element_at(sampling_rates, "lang")
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        candidates_df.withColumn("rank", rank)
        .filter(F.col("rank") <= sample_size)
        .select("lang", "text")
    )


def _rows_by_language(languages: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    encoded = languages.dictionary_encode()
    for code, language in enumerate(encoded.dictionary.to_pylist()):
        yield language, np.flatnonzero(encoded.indices.to_numpy() == code)


def _count_windows(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, row_idx in _rows_by_language(batch["lang"]):
            for windows, window_idx, _ in text_windows(
                batch["text"].take(row_idx), order
            ):
                text_mask = is_text(windows)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, text_mask.sum()),
                        "window": windows[text_mask],
                        "count": np.bincount(window_idx)[text_mask],
                    }
                )
