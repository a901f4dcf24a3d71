"""Prefix filtering to prune pairs of texts that only share boilerplate (Xiao et al., 2008).

Shingles are sorted by ascending document frequency. Those before the first shingle two texts share
cannot contribute to their overlap. Define a text's *loss* at a shingle as its weight before that
shingle divided by its remaining weight, including that shingle. Two texts can reach similarity
``t`` only if their losses at their first shared shingle sum to at most ``1 / t - 1``. Boilerplate
is frequent and sorts last, by which point a text with enough unique content exceeds this bound.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.batches import split_batches
from tiercast.llm.darts import shingle_occurrences
from tiercast.operators.skew import with_group_aggregates
from tiercast.runtime.workspace import materialize_to_parquet

_BATCH_BYTES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def possible_links(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return candidate ``node, parent`` edges that connect all similar ``node, payload`` rows.

    The edges may include false positives. For each shingle, a text is linked only to the text with
    the minimum loss. Any two texts that satisfy the bound with each other also satisfy it with that
    text, so the number of edges never exceeds the number of shingle occurrences.
    """
    occurrences = texts.select("node", "payload").mapInArrow(
        partial(_explode_shingle_occurrences, shingle_words=shingle_words),
        "node long, size long, unit long",
    )
    doc_frequency = F.count("*").alias("holders")
    shared_shingles = with_group_aggregates(
        occurrences, "unit", "node", doc_frequency, having=F.col("holders") > 1
    )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "unit")
    losses = shared_shingles.withColumn(
        "loss", F.col("size") / F.row_number().over(frequency_window) - 1
    )
    max_loss = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    prefixes = losses.filter(F.col("loss") <= max_loss).select("node", "unit", "loss")

    anchor = F.min(F.struct("loss", "node")).alias("anchor")
    return (
        with_group_aggregates(
            materialize_to_parquet(prefixes, "prefixes"), "unit", "node", anchor
        )
        .filter(F.col("loss") + F.col("anchor.loss") <= max_loss)
        .select("node", F.col("anchor.node").alias("parent"))
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )


def _explode_shingle_occurrences(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "payload", _BATCH_BYTES):
        text_indices, occurrences = shingle_occurrences(batch["payload"], shingle_words)
        yield pa.record_batch(
            {
                "node": batch["node"].take(text_indices),
                "size": np.bincount(text_indices)[text_indices],
                "unit": occurrences.view(np.int64),
            }
        )
