"""Tests for source mixing: raking against a NumPy reference, and the token shares of sampled documents."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from quadrat.llm.mixing import (
    CELLS_PER_TASK,
    mix_sources,
    rake_cells,
    with_token_count_and_topic,
)
from quadrat.llm.queries import MIX_TARGETS, MIX_TOKEN_SHARE, source_mix
from quadrat.plans.frames import create_local_df
from quadrat.session import temporary_settings
from tests.llm.support import make_documents_df, prose, with_extra_columns
from tests.support import recorded_plans, collect_sorted_rows, sample_data_path

DOCUMENT_SCHEMA = "doc_id bigint, source string, lang string, n_tokens bigint"


def test_raking_matches_dense_iterative_proportional_fitting(spark):
    tokens = np.array([[900, 100], [300, 300], [50, 400]])
    targets = (np.array([0.2, 0.5, 0.3]), np.array([0.5, 0.5]))
    fitted = tokens.astype(float)
    for _ in range(100):
        fitted *= (targets[0] / fitted.sum(axis=1))[:, None]
        fitted *= targets[1] / fitted.sum(axis=0)
    docs = create_local_df(
        spark,
        [(0, *cell, int(n)) for cell, n in zip(product("abc", "xy"), tokens.flat)],
        DOCUMENT_SCHEMA,
    )
    cells = rake_cells(
        docs,
        {"source": {"a": 2, "b": 5, "c": 3, "absent": 9}, "lang": 0},
        token_share=0.25,
    )
    probabilities = fitted * tokens.sum() / 4 / tokens
    assert [cell[-1] for cell in collect_sorted_rows(cells)] == pytest.approx(
        probabilities.ravel(), rel=0.005
    )


def test_raking_avoids_window_functions_when_cells_exceed_task_limit(spark):
    docs = create_local_df(
        spark,
        [(1, "a", "x", 90), (2, "a", None, 10), (3, "b", "x", 20), (4, "b", None, 30)],
        DOCUMENT_SCHEMA,
    )
    with temporary_settings(spark, {CELLS_PER_TASK.key: "1"}), recorded_plans(
        spark
    ) as plans:
        cells = rake_cells(docs, {"lang": 0}, tolerance=1)
    assert "Window" not in "".join(plans)
    assert [cell[-1] for cell in collect_sorted_rows(cells)] == pytest.approx(
        [37.5 / 40, 37.5 / 110]
    )


def test_sampling_meets_targets_and_selects_all_rows_of_undersized_source(spark):
    source_expr = "CASE WHEN id % 50 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'small' ELSE 'large' END AS source"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 7 AS n_tokens"
    )
    mixed = mix_sources(docs, {"source": 0}, token_share=0.4).toPandas()
    shares = (
        mixed[mixed.selected].groupby("source").n_tokens.sum() / mixed.n_tokens.sum()
    )
    assert shares.to_dict() == pytest.approx(
        {"large": 0.19, "small": 0.19, "rare": 0.02}, rel=0.03
    )
    assert mixed.selected[mixed.source == "rare"].all() and mixed.doc_id.is_unique


def test_source_mix_matches_all_three_marginals_without_python_udfs(spark):
    with recorded_plans(spark) as plans:
        mixed = source_mix(spark, sample_data_path("sf0.01")).toArrow().to_pandas()
    assert not re.search(
        "EvalPython|InArrow|InPandas|NestedLoop|Cartesian", "".join(plans)
    )
    for column, exponent in MIX_TARGETS.items():
        weights = mixed.groupby(column).n_tokens.sum() ** exponent
        shares = (mixed.n_tokens * mixed.probability).groupby(
            mixed[column]
        ).sum() / mixed.n_tokens.sum()
        assert list(shares) == pytest.approx(
            list(MIX_TOKEN_SHARE * weights / weights.sum()), abs=0.001
        )


def test_conflicting_targets_warn_and_first_takes_precedence(spark):
    docs = create_local_df(
        spark, [(1, "a", "x", 100), (2, "b", "y", 100)], DOCUMENT_SCHEMA
    )
    with pytest.warns(UserWarning, match="targets are missed"):
        cells = rake_cells(docs, {"source": {"a": 3, "b": 1}, "lang": 0})
    assert [cell[-1] for cell in collect_sorted_rows(cells)] == pytest.approx(
        [0.75, 0.25]
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "x", 5),
        (1, None, "x", 5),
        (None, "a", None, 10),
        (3, "a", None, None),
        (4, "unwanted", "x", -3),
    ]
    docs = with_extra_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), "cell", "row", "selected"
    )
    mixed = mix_sources(docs, {"source": {None: 1, "a": 1}, "lang": 1}, token_share=1)
    assert collect_sorted_rows(mixed, "doc_id", "cell", "probability", "selected") == [
        *[(doc_id, "extra", 1.0, True) for doc_id in (None, 1, 1, 3)],
        (4, "extra", 0.0, False),
    ]


def test_adds_token_count_and_topic(spark):
    texts = [
        None,
        "",
        "!",
        "License; RIGHTS, price.",
        "price theorem",
        f"{prose(1, 100_000)} übér server",
    ]
    result_df = with_token_count_and_topic(
        make_documents_df(spark, enumerate(texts), "topic", "terms")
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens", "topic") == [
        *[(n, 0, "general") for n in range(3)],
        (3, 3, "legal"),
        (4, 2, "science"),
        (5, 100_002, "software"),
    ]


def test_empty_input(spark):
    assert (
        mix_sources(
            create_local_df(spark, [], DOCUMENT_SCHEMA), {"source": 0.5}
        ).collect()
        == []
    )
