"""Tokenize a slice of texts. Words are dictionary-encoded so each distinct word is hashed or scored only once."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quadrat.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_ngrams,
    bytes_of,
    count_pairs,
    offsets_to_row_indices,
    splitmix64,
)

# Term separators are replaced with spaces. A lookup table handles ASCII, leaving few matches for the slower regex.
_ASCII_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_TERM_SEPARATOR_PATTERN = r"[^\pL\pM\pN ]+"


class Words(NamedTuple):
    """Dictionary-encoded tokens. Text i consists of the words ``vocabulary[index[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse bag-of-words counts as text indices, vocabulary indices and term frequencies."""
        return count_pairs(offsets_to_row_indices(self.bounds), self.index)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``size``-word shingle starting at each word, and a mask of full-length shingles.

        Shingles are truncated at the end of each text.
        """
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.index))
        word_hashes = np.concatenate([hashes[self.index], np.zeros(size, np.uint64)])
        shingle_hashes = np.zeros(len(remaining), np.uint64)
        for i in range(size):
            shingle_hashes = splitmix64(
                shingle_hashes + word_hashes[i : i + len(remaining)] * (remaining > i)
            )
        return shingle_hashes, remaining >= size

    def character_grams(
        self, sizes: Iterable[int], whole_words: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and hash of each UTF-8 byte n-gram, padding words with a space on both sides."""
        space, empty = (pa.scalar(text, self.vocabulary.type) for text in (" ", ""))
        data, offsets = bytes_of(
            pc.binary_join_element_wise(space, self.vocabulary, space, empty)
        )
        word_ids = offsets_to_row_indices(offsets).astype(np.int32)
        remaining = offsets[word_ids + 1] - np.arange(len(data))
        ngrams = [
            (word_ids[remaining >= n], splitmix64(byte_ngrams(data, n)[remaining >= n]))
            for n in sizes
        ]
        if whole_words:
            ngrams.append(
                (np.arange(len(self.vocabulary), dtype=np.int32), self.hashes())
            )
        return tuple(map(np.concatenate, zip(*ngrams)))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode_words(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array, lower_case: bool = True) -> Words:
    """Split texts into terms, which are runs of Unicode letters and digits."""
    data, offsets = bytes_of(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(_ASCII_TO_SPACES), np.uint8), offsets
    )
    normalized = pc.replace_substring_regex(
        normalized.view(pa.string()), _TERM_SEPARATOR_PATTERN, " "
    )
    return split_words(pc.utf8_lower(normalized) if lower_case else normalized)


def lowercase_words(words: Words) -> Words:
    """Lowercase all words, merging vocabulary entries that differ only by case."""
    encoded = pc.utf8_lower(words.vocabulary).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.index], words.bounds
    )


def feature_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to an index in a table of ``2**bits`` weights."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def _dictionary_encode_words(tokens: pa.ListArray) -> Words:
    encoded = tokens.flatten().dictionary_encode()
    index = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[index]
    return Words(
        encoded.dictionary,
        index[non_empty],
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )
