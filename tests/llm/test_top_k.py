"""Test the top-k threshold algorithm against brute-force scoring of all candidates."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quadrat.llm.queries import nearest_embeddings
from quadrat.llm.queries_sql import TOP_INNER_PRODUCTS
from quadrat.llm.top_k import SortedLists, fixed_point_vectors, top_inner_products
from quadrat.plans.frames import create_local_df
from tests.llm.support import run_sample_sql, with_extra_columns
from tests.support import collect_sorted_rows, sample_data_path

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_sample_search_matches_sql(spark):
    result_df = nearest_embeddings(spark, sample_data_path("sf0.001"))
    assert collect_sorted_rows(result_df) == run_sample_sql(
        TOP_INNER_PRODUCTS, "embeddings"
    )


@pytest.mark.usefixtures("small_buckets")
def test_breaks_ties_by_smallest_id_across_shards_and_query_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (1_500, 4)).tolist())
    )
    queries = {n: vectors[n] for n in range(300)} | {9_999: [0, 0, 0, 0]}
    result_df = top_inner_products(
        *(
            create_local_df(spark, rows.items(), VECTOR_SCHEMA)
            for rows in (queries, vectors)
        ),
        k=7,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_search_terminates_early(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 1_000, (20_000, 2)).astype(np.int64)
    sorted_lists = SortedLists(np.arange(len(vectors)), vectors)
    scanned_rows = []

    def spy_sorted_access(requested_lists):
        for rows, frontier in SortedLists.sorted_access(sorted_lists, requested_lists):
            scanned_rows.extend(rows)
            yield rows, frontier

    monkeypatch.setattr(sorted_lists, "sorted_access", spy_sorted_access)
    result = sorted_lists.search(np.array([-1]), np.array([[3, -1]]), k=5)
    assert result["score"].to_pylist() == sorted(vectors @ [3, -1], reverse=True)[:5]
    assert len(scanned_rows) < len(vectors) / 20


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [-0.0001, 2.0],
        2: [1.0],
        3: [],
        4: [2.0**20, 1 / 1024, 5.0],
        5: [2.0**21, 1 / 1024],
    }
    bad_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0]),
        (2, [1.0]),
        (2, [0.5]),
    ]
    embeddings_df = create_local_df(
        spark,
        [*valid_vectors.items(), *bad_rows],
        "vec_id bigint, embedding array<float>",
    )
    vectors_df = with_extra_columns(
        fixed_point_vectors(with_extra_columns(embeddings_df, "vector", "x")),
        "score",
        "shard",
    )
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df)
    ) == brute_force_top_k(quantised, quantised, 10)


def test_returns_no_rows_without_candidates_or_queries(spark):
    df = create_local_df(spark, [(1, [1])], VECTOR_SCHEMA)
    for queries_df, candidates_df in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert top_inner_products(queries_df, candidates_df).collect() == []
