"""Test passage deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.llm.queries import repeated_passages
from quadrat.llm.string_sort import sort_strings
from quadrat.llm.suffix_dedup import find_repeated_words, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_data_path


def collect_dedup_results(df) -> list[tuple]:
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefgh"]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(strings):
    order, lcp_lengths = sort_strings(pa.array(strings, pa.binary()))
    assert [strings[index] for index in order] == sorted(strings)
    assert list(lcp_lengths[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(strings))
    ]


def test_sample_report_matches_brute_force(spark):
    texts = read_sample_column("documents", "doc_id", "text")
    repeated_word_counts = dict.fromkeys(texts, 0)
    for doc_id, start, end in brute_force.repeated_words(texts):
        repeated_word_counts[doc_id] += end - start
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, size, spans, deduped in brute_force.repeated_passages(texts)
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, sample_data_path("sf0.001")))
        == expected
    )


def test_repeat_over_fifty_words_is_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit = prose(1, 51), prose(2, 50)
    assert len(over_limit) < 400
    texts = [
        f"one {over_limit} two",
        over_limit.replace(" ", "\n"),
        f"three {at_limit} four",
        at_limit,
        prose(3, 500),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = collect_sorted_rows(
        repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_repeated_words",
    )
    assert report == [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("width", [3, 40])
def test_finds_repeated_passages_across_bucket_boundaries(spark, width):
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("ab\0é", k=size)) for size in (5, 12, 20, 30, 31, 32, 33)
    ]
    texts = {
        n: "".join(
            rng.choice(fragments) + chr(rng.randrange(40, 900)) for _ in range(6)
        )
        for n in range(150)
    }
    result_df = remove_repeated_passages(make_documents_df(spark, texts), width)
    assert collect_dedup_results(result_df) == brute_force.repeated_passages(
        texts, width
    )


def test_dedup_handles_min_length_document_boundaries_overlaps_and_edge_case_rows(
    spark,
):
    at_limit = prose(1, 200)[:400]
    under_limit = prose(2, 200)[:399]
    split_text = prose(3, 200)[:500]
    texts = [
        f"1{at_limit}2",
        at_limit,
        f"3{under_limit}4",
        under_limit,
        split_text[:250],
        split_text[250:],
        split_text,
        "x" * 401,
        "y" * 400,
    ]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, "ha " * 50_000 + prose(4, 40_000)])
    )
    rows = [*texts.items(), (3, under_limit), (6, None), (None, split_text)]
    result = collect_dedup_results(
        remove_repeated_passages(
            make_documents_df(spark, rows, "lone", "spans", "kept")
        )
    )
    assert result == brute_force.repeated_passages(texts)
    assert [spans for _, _, spans, _ in result[:9]] == [
        [(1, 401)],
        [(0, 400)],
        *[[]] * 5,
        [(0, 401)],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


@pytest.mark.usefixtures("small_buckets")
@pytest.mark.parametrize("length", [1, 12])
def test_finds_repeated_words_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    fragments = [prose(size, size, "a é") for size in (2, 5, 10, 11, 12, 13, 30)]
    texts = {
        n: " ".join(f"{rng.choice(fragments)} {rng.randrange(900)}" for _ in range(6))
        for n in range(100)
    }
    assert collect_sorted_rows(
        find_repeated_words(make_documents_df(spark, texts), length)
    ) == brute_force.repeated_words(texts, length)


def test_find_repeated_words_handles_document_boundaries_overlaps_and_edge_case_rows(
    spark,
):
    first = prose(1, 51)
    second = prose(2, 51)
    split_words = prose(3, 80).split()
    texts = [
        f"{first}\t {second}",
        first,
        second,
        *map(" ".join, (split_words[:40], split_words[40:], split_words)),
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                "x " * 52,
                "y " * 51,
                *EDGE_CASE_TEXTS,
                f"{prose(4, 32_750)} {first} " + "ha " * 40_000,
            ]
        )
    )
    rows = [*texts.items(), (5, texts[5]), (1, None), (None, texts[5])]
    result = collect_sorted_rows(
        find_repeated_words(make_documents_df(spark, rows, "lone", "start", "span"))
    )
    assert result == brute_force.repeated_words(texts)
    assert result[:-1] == [(0, 0, 102), (1, 0, 51), (2, 0, 51), (6, 0, 52)]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: " "}])
def test_input_without_words_returns_no_spans(spark, texts):
    assert find_repeated_words(make_documents_df(spark, texts)).collect() == []
