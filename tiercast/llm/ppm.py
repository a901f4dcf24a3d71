"""Compute code lengths with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

A *window* packs a byte and its preceding context into one integer, with the most recent byte in the
least significant position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.llm.batches import flatten_bytes

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_MARKER = 0xFF
_CHUNK_WINDOWS = 1 << 20


class _ContextLevel(NamedTuple):
    """Next-byte statistics for one context length. ``windows`` and ``contexts`` are sorted."""

    windows: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count of each context's symbols in the next shorter context, used for exclusion.
    excluded: np.ndarray


class ContextTree:
    """Static PPM model of one language, covering every context length up to ``order``."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                windows & _byte_mask(length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts)
            contexts, context_indices, symbols = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            lower_order_counts = np.zeros(len(ngrams))
            if length:
                lower_level = self._levels[-1]
                lower_order_counts = lower_level.counts[
                    np.searchsorted(lower_level.windows, ngrams & _byte_mask(length))
                ]
            totals = np.bincount(context_indices, ngram_counts)
            excluded = np.bincount(context_indices, lower_order_counts)
            self._levels.append(
                _ContextLevel(ngrams, ngram_counts, contexts, totals, symbols, excluded)
            )

    def code_lengths(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte.

        If the byte is unseen in a context, the model escapes to a shorter one, with an escape count
        equal to the number of distinct bytes the context predicts (method C). Those bytes are then
        excluded at lower orders. Below order 0, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(windows))
        pending = np.flatnonzero(is_text(windows))
        excluded_count = excluded_symbols = np.zeros(len(pending))
        for length, level in reversed(list(enumerate(self._levels))):
            ngrams = windows[pending] & _byte_mask(length + 1)
            context_indices, has_context = _search_sorted_keys(
                level.contexts, ngrams >> 8
            )
            ngram_indices, is_seen = _search_sorted_keys(level.windows, ngrams)
            escape_count = level.symbols[context_indices] - excluded_symbols
            total = level.totals[context_indices] - excluded_count + escape_count
            event_count = np.where(is_seen, level.counts[ngram_indices], escape_count)
            emits_code = has_context & (escape_count > 0)
            bits[pending[emits_code]] += np.log2(
                total[emits_code] / event_count[emits_code]
            )
            excluded_count = (level.excluded[context_indices] * has_context)[~is_seen]
            excluded_symbols = (level.symbols[context_indices] * has_context)[~is_seen]
            pending = pending[~is_seen]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


def text_windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the dictionary-encoded windows of non-null texts in bounded chunks.

    Each chunk holds the distinct windows, the dictionary index at each position, and each text's
    offsets into the positions. Texts are separated by padding, for which :func:`is_text` is false.
    """
    padded = pc.binary_join_element_wise(
        bytes([_START_MARKER] * 7), texts.cast(pa.binary()), b""
    )
    data, offsets = flatten_bytes(padded)
    sliding_view = np.ndarray(max(len(data) - 7, 0), ">i8", data, strides=(1,))
    for start in range(0, len(sliding_view), _CHUNK_WINDOWS):
        windows = sliding_view[start : start + _CHUNK_WINDOWS] & _byte_mask(order + 1)
        encoded = pa.array(windows).dictionary_encode()
        chunk_offsets = np.clip(offsets - start, 0, len(windows))
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), chunk_offsets


def is_text(windows: np.ndarray) -> np.ndarray:
    """Return whether each window ends in a text byte rather than padding."""
    return (windows & 0xFF) != _START_MARKER


def text_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return the total code length in bits of each text (rows) under each tree (columns)."""
    bits = np.zeros((len(texts), len(trees)))
    for windows, indices, offsets in text_windows(texts, order):
        rows = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            bits[rows, column] += np.add.reduceat(
                tree.code_lengths(windows)[indices], offsets[rows]
            )
    return bits


def _byte_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
