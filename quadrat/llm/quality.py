"""Score text quality with fixed rules and a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quadrat.llm.arrays import (
    sizes_to_offsets,
    bytes_of,
    count_pairs,
    offsets_to_row_indices,
    iter_text_slices,
)
from quadrat.llm.corpus import (
    SampleLimits,
    make_text_udf,
    sanitize_text,
    collect_training_sample,
    with_struct_fields,
)
from quadrat.llm.linear import SparseMatrix, minimize_adam, sigmoid
from quadrat.llm.words import Words, feature_slots, split_words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_HASH_BITS = 18
_NGRAM_SIZES = (1, 2, 3)
_CALIBRATION_STRIDE = 4
_SIGNALS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "quality_score double"
)


class QualityModel(NamedTuple):
    """A weight per hash bucket, plus the ``slope`` and ``intercept`` that map a raw margin to calibrated log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float


def fit_quality_model(
    labelled: DataFrame, limits: SampleLimits = SampleLimits(text_bytes=8 * 1024 * 1024)
) -> QualityModel:
    """Train on a sample, bounded by ``limits``, of rows with a ``text`` and a ``quality`` label of 1 (good) or 0.

    A quarter of the sample is held out for Platt scaling. Other labels are ignored, and duplicates count once. If
    either class is missing, the model predicts the smoothed positive rate for every text, or 0.5 for empty input.
    """
    rows = labelled.select(
        sanitize_text().alias("text"), col("quality").cast("double")
    ).filter("quality IN (0, 1)")
    sample = collect_training_sample(rows, limits)
    texts = sample["text"].combine_chunks()
    labels = sample["quality"].to_numpy()
    if len(set(labels)) < 2:
        return QualityModel(
            np.zeros(1 << _HASH_BITS),
            0,
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
        )

    holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    weights = _fit_weights(texts.filter(~holdout), labels[~holdout])
    if len(set(labels[holdout])) < 2:
        holdout = ~holdout
    margins = np.concatenate(
        [
            features.margins(weights)
            for _, features in _extract_ngram_features_by_slice(texts.filter(holdout))
        ]
    )
    return QualityModel(weights, *_fit_platt_scaling(margins, labels[holdout]))


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add quality signals and a filter decision for each full ``text``, replacing any columns with the same names.

    - ``n_words``: number of words, split on ASCII whitespace.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of ``SYMBOLS`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in five-word windows that occur more than once in the text.
    - ``base_failed``: whether the text has fewer than 10 words, or over 20% of them are in repeated windows.
    - ``quality_score``: predicted probability that the text is good.
    - ``kept``: whether the text passes all rules and scores at least ``threshold``.

    Null text is treated as empty and therefore fails. Identical texts get identical results, and all rows are
    preserved regardless of their other columns. Empty input gives empty output.
    """
    signals = with_struct_fields(
        docs,
        make_text_udf(partial(_compute_signals, model=model), _SIGNALS_SCHEMA)(
            sanitize_text()
        ),
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    return signals.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("quality_score") >= threshold)}
    )


class _NgramFeatures(NamedTuple):
    """N-gram counts normalised by each text's word count. Within-word n-grams are stored once per vocabulary entry."""

    words_in_texts: SparseMatrix
    slots_of_words: SparseMatrix
    pairs_in_texts: SparseMatrix

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self.words_in_texts.times(
            self.slots_of_words.times(weights)
        ) + self.pairs_in_texts.times(weights)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        words, buckets, bigrams = (matrix.transposed() for matrix in self)
        return buckets.times(words.times(errors)) + bigrams.times(errors)


def _extract_ngram_features(words: Words) -> _NgramFeatures:
    num_texts = len(words.counts)
    vocab_size = len(words.vocabulary)
    num_buckets = 1 << _HASH_BITS
    row_scale = (1 / np.maximum(words.counts, 1)).astype(np.float32)
    rows, word_ids, counts = words.bags()
    ngram_word_ids, ngram_hashes = words.character_grams(_NGRAM_SIZES, whole_words=True)

    bigrams, is_complete = words.shingles(words.hashes(), 2)
    # Map all bigrams of a repeated word to a single feature, regardless of the word.
    bigrams[:-1][words.index[:-1] == words.index[1:]] = 0
    bigram_rows = offsets_to_row_indices(words.bounds)[is_complete].astype(np.int32)
    return _NgramFeatures(
        SparseMatrix(rows, word_ids, counts * row_scale[rows], (num_texts, vocab_size)),
        SparseMatrix(
            ngram_word_ids,
            feature_slots(ngram_hashes, _HASH_BITS),
            1.0,
            (vocab_size, num_buckets),
        ),
        SparseMatrix(
            bigram_rows,
            feature_slots(bigrams[is_complete], _HASH_BITS),
            row_scale[bigram_rows],
            (num_texts, num_buckets),
        ),
    )


def _extract_ngram_features_by_slice(
    texts: pa.Array,
) -> list[tuple[slice, _NgramFeatures]]:
    return [
        (rows, _extract_ngram_features(split_words(texts[rows])))
        for rows in iter_text_slices(texts)
    ]


def _fit_weights(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression weights. The two spaces padding every word act as the bias term."""
    batches = _extract_ngram_features_by_slice(texts)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        loss_grad = sum(
            features.gradient(sigmoid(features.margins(weights)) - labels[rows])
            for rows, features in batches
        )
        return (loss_grad + 0.05 * weights) / len(labels)

    return minimize_adam(
        compute_gradient, np.zeros(1 << _HASH_BITS), steps=60, rate=0.5
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to labels smoothed according to their class size (Platt, 1999)."""
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / ((1 - labels).sum() + 2),
    )
    scale = np.abs(margins).mean() or 1.0
    inputs = np.stack([margins / scale, np.ones(len(margins))])
    slope, intercept = minimize_adam(
        lambda coef: inputs @ (sigmoid(coef @ inputs) - targets),
        np.zeros(2),
        1_000,
        0.1,
    )
    return slope / scale, intercept


def _compute_signals(texts: pa.Array, model: QualityModel) -> pa.Array:
    words = split_words(texts)
    text_bytes, offsets = bytes_of(texts)
    signals = {
        "n_words": words.counts,
        "word_chars": _sum_per_row(
            pc.utf8_length(words.vocabulary).to_numpy()[words.index], words.bounds
        ),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(np.isin(text_bytes, list(SYMBOLS))), offsets)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _sum_per_row(_in_repeated_window(words), words.bounds),
        "quality_score": sigmoid(
            model.slope * _extract_ngram_features(words).margins(model.weights)
            + model.intercept
        ),
    }
    return pc.make_struct(*signals.values(), field_names=list(signals))


def _sum_per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
            line_ids
        ]
        > 0
    )
    rows, _, counts = count_pairs(
        lines.value_parent_indices().to_numpy()[has_word], line_ids[has_word]
    )
    return np.bincount(rows, counts - 1, len(texts)).astype(np.int64)


def _in_repeated_window(words: Words) -> np.ndarray:
    window_hashes, is_complete = words.shingles(words.hashes(), REPEAT_WINDOW)
    row_window_keys = window_hashes + offsets_to_row_indices(words.bounds).astype(
        np.uint64
    )
    _, inverse, counts = np.unique(
        row_window_keys[is_complete], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(is_complete), bool)
    is_repeated[
        np.flatnonzero(is_complete)[counts[inverse] > 1, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return is_repeated
