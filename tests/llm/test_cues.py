"""Tests for cue matching across successive slices, checked against a brute-force count."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrat.llm import cues, toxicity
from quadrat.llm.cues import CueFinder, extract_candidate_cues
from quadrat.llm.words import Words, split_terms
from tests.llm.support import EDGE_CASE_TEXTS, prose

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    "«Ça—va», A_b x́y…½ 日本、語!",
    *(prose(n, 300) for n in range(12)),
    "",
    "?!",
]


@pytest.mark.parametrize("lower_case", [False, True])
def test_split_terms_extracts_runs_of_letters_marks_and_digits(lower_case):
    terms = split_terms(pa.array(["before", *TEXTS])[1:], lower_case)
    for text, indices in zip(
        TEXTS, np.split(terms.index, terms.bounds[1:-1]), strict=True
    ):
        chars = [
            char if unicodedata.category(char)[0] in "LMN" else " " for char in text
        ]
        normalized = "".join(char.lower()[0] if lower_case else char for char in chars)
        assert terms.vocabulary.take(indices).to_pylist() == normalized.split()


@pytest.mark.parametrize(
    ("memory_bits", "places"), [(20, 100_000), (3, 100_000), (20, 10)]
)
def test_hit_counts_match_brute_force_regardless_of_cache_size(
    monkeypatch, memory_bits, places
):
    monkeypatch.setattr(cues, "_MEMORY_BITS", memory_bits)
    monkeypatch.setattr(cues, "_REMEMBERED_PLACES", places)
    target_cues = extract_candidate_cues(split_terms(pa.array(TEXTS)))[::2]

    def count_expected_hits(text: str) -> list[int]:
        terms = filter(None, split_terms(pa.array([text])).vocabulary.to_pylist())
        cue_counts = Counter(
            cue
            for term in terms
            for cue in extract_candidate_cues(split_terms(pa.array([term])))
        )
        return [cue_counts[cue] for cue in target_cues]

    expected = np.array([count_expected_hits(text) for text in TEXTS])
    weights = np.arange(1, len(TEXTS) + 1) / 4
    assert expected.max() > 4
    finder = CueFinder(target_cues)
    totals = np.zeros(len(target_cues))
    actual = np.zeros_like(expected)
    for start in range(0, len(TEXTS), 2):
        texts = pa.array(TEXTS[start : start + 2])
        finder.add_hits(totals, texts, weights[start : start + 2])
        hits, _ = finder.hits(split_terms(texts))
        actual[start + hits.rows, hits.columns] = hits.values
    assert (actual == np.minimum(expected, 4)).all() and (
        totals == weights @ actual
    ).all()


def test_character_ngrams_are_cached_across_slices_within_a_task(monkeypatch):
    texts = pa.array(TEXTS)
    vocab_sizes = []
    original_character_grams = Words.character_grams
    terms = split_terms(texts)
    target_cues = extract_candidate_cues(terms)

    def spy_character_grams(words, *args, **kwargs):
        vocab_sizes.append(len(words.vocabulary))
        return original_character_grams(words, *args, **kwargs)

    monkeypatch.setattr(Words, "character_grams", spy_character_grams)
    (totals,) = toxicity._count_hits(
        [pa.record_batch({"text": texts, "weight": np.ones(len(texts))})] * 10,
        target_cues,
    )
    assert totals["hits"][-1].as_py() == 10 * len(texts) and sum(
        vocab_sizes
    ) < 1.1 * len(terms.vocabulary)
