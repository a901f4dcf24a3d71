"""Byte-pair encoding and decoding of documents; long texts are chunked and merged in a tree."""

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import split_batches
from tiercast.llm.frames import fingerprint, text_or_empty
from tiercast.llm.vocabulary import ID_TYPE, Vocabulary

_INITIAL_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 8
_BATCH_BYTES = 4 << 20


class _EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded independently."""

    text: str
    ids: np.ndarray


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_count(ids: Column) -> Column:
    """Count the token ids in a packed binary value."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")


def encode_texts(
    documents_df: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    decode: bool = False,
) -> DataFrame:
    """Encode ``doc_id, text`` rows as ``doc_id, ids`` using the given ``tokenizers`` file.

    ``ids`` holds little-endian unsigned 32-bit integers that exactly match the library's output
    without added special tokens. Texts longer than ``leaf_chars`` are recursively bisected,
    regardless of token boundaries, until every chunk fits. The chunks are encoded by separate tasks
    and merged pairwise up the tree. Shorter texts are encoded directly, without a shuffle. The
    tokenizer is broadcast, so executors don't need the file. ``decode`` adds the same ``decoded``
    column as :func:`decode_ids`, without a second round trip to Python.

    Null or empty text produces no ids. Null and duplicate ``doc_id`` values pass through, duplicate
    rows are preserved, and other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be at least 1")
    definition = _broadcast_tokenizer(documents_df, tokenizer_path)
    placeholder_cols = {
        "ids": F.lit(None).cast("binary"),
        "decoded": F.lit(None).cast("string"),
    }
    output_cols = ["ids", "decoded"] if decode else ["ids"]

    def map_batches(batch_fn: Callable, df: DataFrame, names: list[str]) -> DataFrame:
        schema = df.withColumns(placeholder_cols).select(names).schema
        return df.mapInArrow(
            partial(batch_fn, definition=definition, names=names), schema
        )

    texts_df = documents_df.select("doc_id", text_or_empty().alias("text"))
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_encoded_df = map_batches(
        _encode_batches, texts_df.filter(~is_long), ["doc_id", *output_cols]
    )

    long_texts_df = texts_df.filter(is_long).withColumns(
        {"tree": fingerprint(F.col("text"), F.col("doc_id")), "leaf": F.lit(0)}
    )
    leaves_df = long_texts_df.mapInArrow(
        partial(_split_into_leaves, leaf_chars=leaf_chars), long_texts_df.schema
    )
    # The aggregation shuffles leaves across tasks and deduplicates them, so each is encoded once.
    leaves_df = leaves_df.groupBy(leaves_df.columns).agg(
        F.count("*").cast("int").alias("copies")
    )
    leaves_df = map_batches(_encode_batches, leaves_df, [*leaves_df.columns, "ids"])
    sorted_leaves_df = leaves_df.repartition("tree").sortWithinPartitions(
        "tree", "leaf"
    )
    merged_df = map_batches(
        _merge_trees, sorted_leaves_df, ["doc_id", "copies", *output_cols]
    )
    repeated_doc_id = F.explode(F.array_repeat("doc_id", "copies")).alias("doc_id")
    return short_encoded_df.unionByName(merged_df.select(repeated_doc_id, *output_cols))


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, ids, decoded``; null ids give an empty string.

    Uses the decoder defined in the tokenizer file and preserves special tokens.
    """
    definition = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition.value)
        for batch in split_batches(batches, "ids", _BATCH_BYTES):
            yield _select_output_columns(
                batch, ["doc_id", "ids", "decoded"], vocabulary
            )

    ids_df = encoded_df.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return ids_df.mapInArrow(
        decode_batches, ids_df.withColumn("decoded", F.lit(None).cast("string")).schema
    )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _select_output_columns(
    batch: pa.RecordBatch, names: list[str], vocabulary: Vocabulary
) -> pa.RecordBatch:
    if "decoded" in names:
        batch = batch.append_column("decoded", vocabulary.decode_batch(batch["ids"]))
    return batch.select(names)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(definition.value)
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        ids = vocabulary.encode_batch(batch["text"])
        yield _select_output_columns(batch.append_column("ids", ids), names, vocabulary)


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        leaves = [
            row | {"leaf": index, "text": chunk}
            for row in batch.to_pylist()
            for index, chunk in enumerate(_bisect_text(row["text"], leaf_chars))
        ]
        yield pa.RecordBatch.from_pylist(leaves, batch.schema)


def _merge_trees(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, names: list[str]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(definition.value)
    rows = (
        (batch.schema, row)
        for batch in split_batches(batches, "text", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for _, tree_rows in groupby(rows, key=lambda entry: entry[1]["tree"]):
        schemas, leaves = zip(*tree_rows)
        chunks = [
            _EncodedChunk(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
            for leaf in leaves
        ]
        merged_row = leaves[0] | {
            "ids": _merge_chunks(chunks, vocabulary).ids.tobytes()
        }
        yield _select_output_columns(
            pa.RecordBatch.from_pylist([merged_row], schemas[0]), names, vocabulary
        )


def _merge_chunks(chunks: list[_EncodedChunk], vocabulary: Vocabulary) -> _EncodedChunk:
    if len(chunks) == 1:
        return chunks[0]
    left = _merge_chunks(chunks[: len(chunks) // 2], vocabulary)
    right = _merge_chunks(chunks[len(chunks) // 2 :], vocabulary)
    return _EncodedChunk(
        left.text + right.text, _merge_adjacent_ids(left, right, vocabulary)
    )


def _merge_adjacent_ids(
    left: _EncodedChunk, right: _EncodedChunk, vocabulary: Vocabulary
) -> np.ndarray:
    """Merge the token ids of adjacent chunks by re-encoding a window around their boundary.

    Tokenization can change both at the chunk boundary and at the window's outer edges. The window
    doubles until each side has a run of tokens unaffected by either. In the worst case, it covers
    both chunks entirely.
    """
    window_chars = _INITIAL_WINDOW_CHARS
    while True:
        tail = left.text[-window_chars:]
        head = right.text[:window_chars]
        window_ids = np.array(vocabulary.encode(tail + head), ID_TYPE)
        tail_ids = np.array(vocabulary.encode(tail), ID_TYPE)
        head_ids = np.array(vocabulary.encode(head), ID_TYPE)
        prefix_len = _common_prefix_length(window_ids, tail_ids)
        suffix_len = _common_prefix_length(
            window_ids[prefix_len:][::-1], head_ids[::-1]
        )
        left_overlap = (
            prefix_len
            + _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            - len(tail_ids)
        )
        right_overlap = (
            suffix_len + _common_prefix_length(head_ids, right.ids) - len(head_ids)
        )
        if _has_stable_overlap(left.text, tail, left_overlap) and _has_stable_overlap(
            right.text, head, right_overlap
        ):
            return np.concatenate(
                [
                    left.ids[: len(left.ids) - len(tail_ids) + prefix_len],
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right.ids[len(head_ids) - suffix_len :],
                ]
            )
        window_chars *= 2


def _has_stable_overlap(
    chunk_text: str, window_text: str, matching_tokens: int
) -> bool:
    """Check whether the window covers the whole chunk or shares enough tokens with it.

    Unicode normalisation can span any number of combining marks, so a partial window must also
    contain a base character.
    """
    has_base_char = not all(map(unicodedata.combining, window_text))
    return len(window_text) == len(chunk_text) or (
        has_base_char and matching_tokens >= _MIN_MATCHING_TOKENS
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
