"""Encode batches of texts to packed token ids in a Spark task, using a ``tokenizers`` BPE model."""

import json
import os
from collections.abc import Iterable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tiercast.llm.batches import (
    binary_array,
    flatten_bytes,
    counts_to_offsets,
    split_row_ranges,
)

# Token ids are packed into a binary value as consecutive little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_CALL = 1 << 15
_WORDS_PER_RUN = 100

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[_UNICODE_SPACE_LEAD_BYTES] = False

# The most common trailing punctuation marks.
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))


class Vocabulary:
    """Caching tokenizer wrapper whose output matches the ``tokenizers`` library exactly.

    It does not add special tokens, truncate or pad. If the tokenizer definition shows that no token
    crosses a word boundary, texts are split into words and each distinct word is encoded only once,
    which saves about 90% of the work.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Parallelism is off by default because Spark already runs one task per core. The library's
        # word cache is disabled: it would never be hit here, and it outlives the tokenizer, so a
        # reused worker would leak memory with every task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spells_bytes(self) -> bool:
        """Whether this is plain byte-level BPE, whose tokens reproduce the text byte for byte."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = (
            json.loads(pre_tokenizer.__getstate__())
            if pre_tokenizer is not None
            else {}
        )
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return (
            self._tokenizer.normalizer is None
            and required_settings.items() <= settings.items()
        )

    @cached_property
    def _splits_at_words(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            t.lstrip or t.rstrip or t.content.split() != [t.content]
            for t in added_tokens
        ):
            return False
        drops_whitespace = not self.encode(" \n") and self.encode("a b") == self.encode(
            "a\n\nb"
        )
        return self._spells_bytes or (
            drops_whitespace and self.encode("a b") != self.encode("ab")
        )

    @cached_property
    def _splits_at_punctuation(self) -> bool:
        """Whether ``word,`` and ``word.`` can reuse the encoding of ``word``."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_split_safe = all(
            set(_PUNCTUATION).isdisjoint(token.content) for token in added_tokens
        )
        return self._spells_bytes and self._splits_at_words and is_split_safe

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        byte_lengths[list(vocab.values())] = list(map(len, vocab))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    @cached_property
    def _spellings(self) -> pa.Array:
        token_ids = range(self._tokenizer.get_vocab_size())
        return pa.array(map(self._tokenizer.id_to_token, token_ids), pa.string())

    def encode(self, text: str) -> list[int]:
        """Encode one text to token ids, bypassing the word cache."""
        return self._encode_each([text])[0]

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text to packed token ids. ``texts`` must not contain nulls."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[1:-2] = _word_boundary_mask(data)
        if self._splits_at_punctuation:
            is_boundary[_find_punctuation_after_lowercase(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(self._recall(binary_array(data, boundaries)))
        pa.default_memory_pool().release_unused()
        return binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def decode_batch(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text, including special tokens."""
        if self._tokenizer.decoder is None and not self._spellings.null_count:
            # Without a decoder, the library joins known tokens with spaces. Arrow does this faster.
            data, offsets = flatten_bytes(packed_ids)
            if (ids := data.view(ID_TYPE)).max(initial=0) < len(self._spellings):
                list_offsets = (offsets // ID_TYPE.itemsize).astype(np.int32)
                tokens = pa.ListArray.from_arrays(
                    list_offsets, self._spellings.take(ids)
                )
                return pc.binary_join(tokens, " ")
        id_lists = (
            np.frombuffer(ids, ID_TYPE).tolist() for ids in packed_ids.to_pylist()
        )
        decode = self._tokenizer.decode
        return pa.array(
            [decode(ids, skip_special_tokens=False) for ids in id_lists], pa.string()
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only the cache misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        can_concat = (
            _starts_at_token_boundary(dict_encoded.dictionary)[misses]
            & self._spells_bytes
        )
        strategies = (misses[can_concat], self._encode_in_runs), (
            misses[~can_concat],
            self._encode_apart,
        )
        for indices, encode in strategies:
            if len(indices):
                new_words = dict_encoded.dictionary.take(indices)
                cache_indices[indices] = len(self._words) + np.arange(len(indices))
                self._words = pa.concat_arrays([self._words, new_words])
                self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _encode_apart(self, texts: pa.Array) -> pa.Array:
        row_ranges = split_row_ranges(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        )
        strings = texts.cast(pa.string())
        chunks = [
            pack_token_ids(self._encode_each(strings[start:stop].to_pylist()))
            for start, stop in row_ranges
        ]
        return pa.concat_arrays(chunks)

    def _encode_in_runs(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words to halve the cost, then split the ids by word byte offsets."""
        data, offsets = flatten_bytes(words)
        runs = binary_array(data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1]))
        ids, _ = flatten_bytes(self._encode_apart(runs))
        token_offsets = counts_to_offsets(self._token_bytes[ids.view(ID_TYPE)])
        return binary_array(
            ids, np.searchsorted(token_offsets, offsets) * ID_TYPE.itemsize
        )


def pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack lists of token ids into an Arrow binary array, one value per list."""
    id_lists = list(id_lists)
    offsets = counts_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1])
    return binary_array(ids, offsets * ID_TYPE.itemsize)


def _starts_at_token_boundary(words: pa.Array) -> np.ndarray:
    """Return a mask of the non-empty ``words`` whose tokens cannot depend on preceding text."""
    data, offsets = flatten_bytes(words)
    second_byte_offsets = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
    return (data[offsets[:-1]] == 0x20) & _STARTS_WORD[data[second_byte_offsets]]


def _find_punctuation_after_lowercase(data: np.ndarray) -> np.ndarray:
    """Return the offsets of punctuation marks that follow a lowercase ASCII letter."""
    prev_offsets = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    return (
        prev_offsets[
            (data[prev_offsets] >= ord("a")) & (data[prev_offsets] <= ord("z"))
        ]
        + 1
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:-1]`` marking spaces before a word and newlines after one."""
    prev_byte = data[:-2]
    byte = data[1:-1]
    next_byte = data[2:]
    follows_word = (prev_byte > 0x20) & (prev_byte < 0x7F)
    return ((byte == 0x20) & _STARTS_WORD[next_byte]) | ((byte == 0x0A) & follows_word)
