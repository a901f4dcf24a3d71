"""Shared DataFrame helpers for corpus operators: tokenization, row IDs and column name isolation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.operators.skew import hash_bucket
from tiercast.runtime.workspace import materialize_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum size of the broadcast Bloom filter, in 64-bit words (one per row).
_BLOOM_FILTER_WORDS = 1 << 21


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``. The default tokenizes on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def fingerprint(content: Column, *labels: Column) -> Column:
    """Return a 128-bit hash of non-null text or bytes and any ``labels``, which may be null."""
    if labels:
        labels_json = F.to_json(F.array(*(label.cast("string") for label in labels)))
        content = F.concat(labels_json.cast("binary"), content.cast("binary"))
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_record() -> Column:
    """Pack all columns into a ``record`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("record")


def unpack_record(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Select the ``record`` fields, then ``output_cols``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(F.col("record")[name].alias(name) for name in names), *output_cols
    )


def with_stable_row_id(df: DataFrame, label: str, id_col: str = "row") -> DataFrame:
    """Add a unique row ID and materialize the result so recomputation cannot change the IDs."""
    return materialize_to_parquet(
        df.withColumn(id_col, F.monotonically_increasing_id()), label
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``keys_df`` and definite misses.

    Only possible matches need an exact join on ``key``, so most texts avoid a shuffle. The bitmap
    has a fixed size, so false positives become increasingly common beyond about ten million keys.
    """
    slot_cols = {
        "_word": hash_bucket(_BLOOM_FILTER_WORDS, key),
        "_bit": hash_bucket(64, key, F.lit("bit")),
    }
    bits = F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    bitmap_df = keys_df.select(key).withColumns(slot_cols).groupBy("_word").agg(bits)
    probed_df = df.withColumns(slot_cols).join(F.broadcast(bitmap_df), "_word", "left")
    is_set = F.getbit("_bits", "_bit").eqNullSafe(1)
    return probed_df.filter(is_set).select(df.columns), probed_df.filter(
        ~is_set
    ).select(df.columns)
