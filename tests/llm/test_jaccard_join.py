"""Tests for the Jaccard similarity join on shingles, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from quadrat.llm import jaccard_join
from quadrat.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from quadrat.llm.queries import near_duplicates
from quadrat.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, prose, run_sample_sql
from tests.support import collect_sorted_rows, sample_data_path


def make_numbered_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def test_groups_match_reference_sql_on_sample_data(spark):
    assert collect_sorted_rows(
        near_duplicates(spark, sample_data_path("sf0.001"))
    ) == run_sample_sql(NEAR_DUPLICATE_GROUPS, "documents")


def test_grouping_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = [make_numbered_text(0, 100), make_numbered_text(0, 75)]
    below_threshold = [make_numbered_text(200, 100), make_numbered_text(200, 74)]
    chain = [make_numbered_text(start, 70) for start in (400, 410, 420)]
    long_text = prose(1, 100_000)
    short_texts = ["ONE", "É b", "é b", "a a a a a", "a a a a a a a", "a a a a"]
    texts = dict(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                *chain,
                *short_texts,
                *EDGE_CASE_TEXTS,
                "",
                long_text,
                f"{long_text} more",
            ],
            start=-2,
        )
    )
    rows = [*texts.items(), (0, below_threshold[0]), (1, None), (None, chain[0])]
    result = collect_sorted_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows, "n_shingles", "component_id", "rank")
        )
    )
    assert result == brute_force.near_duplicate_groups(texts)
    assert [group_id for _, _, group_id in result[:7]] == [-2, -2, 0, 1, 2, 2, 2]


@pytest.mark.usefixtures("small_buckets")
def test_large_near_duplicate_group_needs_about_one_comparison_per_member(
    spark, monkeypatch
):
    rng, texts = random.Random(0), {}
    for doc_id in range(300):
        words = prose(doc_id if doc_id % 3 == 0 else -1, 70).split()
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(70)] = f"edit{rng.randrange(50)}"
        texts[doc_id] = " ".join(words) + " all of these end in the very same line"

    pair_counts = []
    original_links_among = jaccard_join._SimilarityJoin.links_among

    def spy_links_among(join, pairs):
        pair_counts.append(pairs.count())
        return original_links_among(join, pairs)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "links_among", spy_links_among)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force.near_duplicate_groups(texts)
    assert (
        sum(pair_counts) < 3 * len(texts) < len(brute_force.jaccard_links(texts)) / 10
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets_at_custom_threshold(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("abcd", k=rng.randint(1, 9)))
        for doc_id in range(120)
    }
    shingle_sets = [brute_force.shingle_set(text, 2) for text in texts.values()]
    representatives = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs, members = find_similar_pairs(
        make_documents_df(spark, texts), threshold=0.6, shingle_words=2
    )
    overlaps = brute_force.jaccard_links(texts, "0.6", 2)
    assert collect_sorted_rows(members, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_rows(pairs.drop("jaccard")) == sorted(
        (*pair, n) for pair, n in overlaps.items() if set(pair) <= set(representatives)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, prose(1)),
        (3, prose(1).upper()),
        (3, prose(1).upper()),
        (7, None),
        (8, None),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows, "row", "place"))
    assert collect_sorted_rows(deduped_df, "doc_id", "row", "place") == [
        (doc_id, "extra", "extra") for doc_id in (3, 7, 8)
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
