"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quadrat.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    bytes_of,
    distinct,
    offsets_to_row_indices,
)
from quadrat.llm.corpus import map_texts, sanitize_text

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000
_OTHER, _BLANK, _MARK, _ALPHANUMERIC = range(4)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
_BYTE_KINDS[list(string.whitespace.encode())] = _BLANK
_BYTE_KINDS[list(string.punctuation.encode())] = _MARK
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length`` and ``ids`` (binary, little-endian uint32).
    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver.

    A null or empty text produces only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    tokenize_and_chunk = partial(
        _pieces, definition=definition, capacity=capacity, end_id=end_id
    )
    return map_texts(
        texts,
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _CachingEncoder:
    """Tokenizer wrapper that produces identical ids, but caches them per word if words are encoded independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        # Byte-level BPE represents each byte of a token as one character.
        self._token_bytes = np.array(
            [len(t.encode() if t in self._specials else t or "") for t in tokens]
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if not self._by_word:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text).astype(ID_TYPE), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = bytes_of(texts)
        word_offsets = _word_bounds(data, text_offsets)
        for special_token in self._specials:
            # Don't split a text that contains a special token, as a word boundary could fall inside the token.
            if (
                has_special := pc.match_substring(texts, special_token).to_numpy(
                    zero_copy_only=False
                )
            ).any():
                word_offsets = distinct(
                    text_offsets,
                    word_offsets[
                        ~np.append(
                            np.repeat(has_special, np.diff(text_offsets)), False
                        )[word_offsets]
                    ],
                )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_byte_offsets = bytes_of(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``.

        The cache retains the earliest words seen, which tend to be the most frequent.
        """
        self._words, self._ids = (
            self._words[:_MAX_CACHED_WORDS],
            self._ids[:_MAX_CACHED_WORDS],
        )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        word_batches = [
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, *map(self._ask_tokenizer, word_batches)]
        )
        return self._ids.take(cache_indices)

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoded,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE)
        return to_binary_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), bytes_of(words)[1]
            ),
        )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which covers every byte and never merges across words."""
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_by_regex = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return (
        splits_by_regex
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of byte-level BPE word boundaries detectable from the bytes alone."""
    is_boundary = np.zeros(len(data) + 1, bool)
    kinds = _BYTE_KINDS[data]
    # The characters À to ÿ, except × and ÷, are letters, so treat their second byte as alphanumeric.
    kinds[1:][
        (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ] = _ALPHANUMERIC
    previous_kind = kinds[:-2]
    current_kind = kinds[1:-1]
    next_kind = kinds[2:]
    starts_whitespace = (previous_kind >= _MARK) & (current_kind == _BLANK)
    is_boundary[1:-2] = starts_whitespace | (previous_kind == _ALPHANUMERIC) & (
        current_kind == _MARK
    )
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (next_kind == _ALPHANUMERIC)
    is_boundary[2:-1] |= (
        starts_whitespace
        & (data[1:-1] == ord("\n"))
        & ((next_kind == _ALPHANUMERIC) | (data[2:] == 0xC3))
    )
    # Clear any boundary at a text's last byte, because its lookahead came from the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pieces(
    batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _CachingEncoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
        chunk_offsets = sizes_to_offsets(full_chunks + 1)
        row = offsets_to_row_indices(chunk_offsets)
        chunk_index = np.arange(len(row)) - chunk_offsets[row]
        length = np.where(chunk_index == 0, remainder[row] + 1, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": chunk_index.astype(np.int32),
                "start": remainder[row] + 1 + chunk_index * capacity - length,
                "length": length,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], end_id), sizes_to_offsets(length)
                ),
            }
        )
