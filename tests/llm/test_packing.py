"""Tests for sequence packing: bin completion against exhaustive search, and round trips of the tokenizer's IDs."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, chain, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quadrat.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from quadrat.llm.packing import assemble_sequences, pack_pieces
from quadrat.llm.queries import packed_sequences
from quadrat.llm.tokens import tokenize_documents
from quadrat.plans.frames import create_local_df
from tests.llm.brute_force import min_bin_count
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_column,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, sample_data_path


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=9))
def test_bin_completion_is_optimal_and_lower_bound_holds(sizes):
    bins = pack_sizes(sizes, 20, steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 20 for bin_items in bins
    )
    assert bin_count_lower_bound(sizes, 20) <= len(bins) == min_bin_count(sizes, 20)


def test_bin_completion_beats_best_fit_and_falls_back_without_search_budget():
    rng = random.Random(0)
    sizes = [rng.randint(400, 900) for _ in range(3_000)]
    best_fit_count = len(best_fit_decreasing(sizes, 2048))
    bins = pack_sizes(sizes, 2048, steps=200_000)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert (
        len(bins) < 0.98 * best_fit_count
        and len(pack_sizes(sizes, 2048, steps=0)) == best_fit_count
    )
    assert (
        len(pack_sizes([5, 4, 4, 3, 2, 2], 10, steps=100))
        == 2
        < len(best_fit_decreasing([5, 4, 4, 3, 2, 2], 10))
    )


def test_packs_each_sample_token_once_into_fewest_sequences(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in read_sample_column("documents", "doc_id", "text").items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = collect_sorted_rows(packed_sequences(spark, sample_data_path("sf0.001")))
    assert [row[:5] for row in packed] == sorted(expected)

    sequences = [
        list(rows)
        for _, rows in groupby(
            sorted(packed, key=lambda row: row[5:]), lambda row: row[5]
        )
    ]
    assert len(sequences) == bin_count_lower_bound([row[3] for row in packed], 2048)
    for rows in sequences:
        *offsets, end = accumulate((row[3] for row in rows), initial=0)
        assert [row[6] for row in rows] == offsets and end <= 2048


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        "\n",
        "a",
        "é",
        "'s",
        "'",
        "7",
        "!",
        " ",
        "\x85",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 50_000),
        *("".join(rng.choices(fragments, k=25)) for _ in range(500)),
    ]
    pieces = collect_sorted_rows(
        tokenize_documents(
            make_documents_df(spark, enumerate(texts), "ids", "piece"),
            tokenizer_file(name),
            16,
            9,
        )
    )
    actual = [
        b"".join(row[4] for row in rows)
        for _, rows in groupby(pieces, lambda row: row[0])
    ]
    encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    assert actual == [
        np.array([*encoding.ids, 9], "<u4").tobytes() for encoding in encodings
    ]
    assert all(
        length == 16 or piece_index == 0 for _, piece_index, _, length, _ in pieces
    )


def test_assembles_sequences_from_multiple_pools_with_null_and_duplicate_ids(spark):
    docs = make_documents_df(
        spark, [(n % 30 or None, prose(n % 30, n % 30)) for n in range(60)]
    )
    pieces = tokenize_documents(docs, tokenizer_file(), capacity=32)
    unpacked = []
    for row in assemble_sequences(
        pack_pieces(pieces, capacity=32, pool_pieces=30)
    ).collect():
        *offsets, end = accumulate(row.lengths, initial=0)
        assert len(row.ids) == 4 * end <= 4 * 32
        unpacked += [
            (doc_id or 0, row.ids[4 * i : 4 * (i + n)])
            for doc_id, i, n in zip(row.doc_ids, offsets, row.lengths)
        ]
    assert sorted(unpacked) == sorted(
        (doc_id or 0, ids)
        for doc_id, ids in collect_sorted_rows(pieces, "doc_id", "ids")
    )


def test_packing_leaves_invalid_length_pieces_unassigned_and_preserves_columns(spark):
    pieces = create_local_df(
        spark,
        [(1, 0, 4), (2, 0, 5), (3, 0, None), (4, 0, 0)],
        "doc_id bigint, piece int, length int",
    )
    packed = pack_pieces(
        with_extra_columns(pieces, "pool", "number", "offset"), capacity=4
    )
    assert collect_sorted_rows(packed, "doc_id", "pool", "offset") == [
        (1, "extra", 0),
        *[(n, "extra", None) for n in (2, 3, 4)],
    ]


def test_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_documents(make_documents_df(spark, []), tokenizer_file())
        ).collect()
        == []
    )
