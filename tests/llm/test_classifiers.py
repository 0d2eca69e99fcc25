"""Tests for the toxicity and quality classifiers: held-out accuracy, exact rule-based signals and edge cases."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from quadrat.llm import queries
from quadrat.llm.copies import compute_duplicate_weights
from quadrat.llm.corpus import SampleLimits, collect_training_sample
from quadrat.llm.quality import fit_quality_model, with_quality
from quadrat.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from quadrat.llm.words import split_terms
from quadrat.plans.frames import create_local_df
from tests.llm.brute_force import quality_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_column,
)
from tests.support import get_physical_plan, collect_sorted_rows, sample_data_path

SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_toxic_text(seed: int, n_words: int = 60) -> str:
    # The insults are synthetic.
    insults = random.Random(seed).sample(["Grobnix!", "zwarfle", "blurgh,", "snorg"], 3)
    return " ".join([prose(seed, n_words), *insults])


def test_training_sample_respects_limits_and_ignores_duplicates_and_row_order(spark):
    docs = make_documents_df(
        spark, [(n, prose(n % 100, 10)) for n in range(300)]
    ).select("text")
    sample = collect_training_sample(docs, SampleLimits(rows=20))
    assert len(set(sample["text"].to_pylist())) == len(sample) == 20
    assert sample == collect_training_sample(
        docs.distinct().repartition(3), SampleLimits(rows=20)
    )
    assert (
        400
        < sum(
            map(
                len,
                collect_training_sample(docs, SampleLimits(text_bytes=500))[
                    "text"
                ].to_pylist(),
            )
        )
        <= 500
    )


def test_duplicate_weights_use_one_python_worker_per_task(spark):
    texts = [prose(1), prose(1), prose(2, 200), f"{prose(2, 200)} edited", prose(3), ""]
    weights = compute_duplicate_weights(make_documents_df(spark, enumerate(texts)))
    assert (
        len(
            re.findall(
                r"^\(\d+\) \w*(?:Python|Arrow)",
                get_physical_plan(weights),
                re.MULTILINE,
            )
        )
        == 1
    )
    assert collect_sorted_rows(weights, "weight") == [(0.0,), (0.5,)]


def test_toxicity_is_accurate_on_held_out_rows_without_label_leakage(spark, tmp_path):
    data_dir = sample_data_path("sf0.01")
    labels = read_sample_column("labels", "doc_id", "toxic", "sf0.01")
    scores = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(n).encode()) % 4 == 2) and flag == (s >= 0.3)
        for n, held_out, s, flag in scores
    )
    y_true, y_pred = np.array(
        [
            (labels[n], flag)
            for n, held_out, _, flag in scores
            if held_out and n in labels
        ],
        bool,
    ).T
    assert y_pred[y_true].mean() >= 0.8 and y_true[y_pred].mean() >= 0.9

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == scores


def test_toxicity_detects_unlabelled_positives_and_scores_edge_cases(spark):
    unlabelled = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(400)
    ]
    model = fit_toxicity(
        make_documents_df(spark, unlabelled[:200:5]),
        make_documents_df(spark, unlabelled),
        class_prior=0.2,
    )
    edge_cases = [
        *[(None, text) for text in EDGE_CASE_TEXTS],
        (1, prose(1)),
        (401, prose(401, 50_000)),
        (405, make_toxic_text(5, 50_000)),
    ]
    docs = make_documents_df(spark, unlabelled + edge_cases, "toxicity")
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id % 5 <> 0")
    )
    scores = dict(collect_sorted_rows(with_toxicity(docs, model), "text", "toxicity"))
    assert 0 < scores[None] == scores[""] < 0.3 and max(scores.values()) <= 1


def test_every_discriminative_term_is_selected_as_a_cue(spark):
    # The insults are synthetic: each toxic text contains 30, and each insult appears in two toxic texts.
    insults = [f"x{i}" for i in range(3_000)]
    insults_per_text = [insults[n::100] for n in range(100)] + [
        insults[n : n + 30] for n in range(0, 3_000, 30)
    ]
    texts = list(enumerate([*map(" ".join, insults_per_text), *map(prose, range(800))]))
    model = fit_toxicity(
        make_documents_df(spark, texts[:200]),
        make_documents_df(spark, texts),
        class_prior=0.2,
    )
    assert np.isin(split_terms(pa.array(insults)).hashes(), model.cues).all()


@pytest.mark.parametrize(
    "insults",
    ["Quagmox! yerkle thwump", make_toxic_text(0, 5)],
    ids=["own_insults", "shared_insults"],
)
def test_near_duplicates_of_one_toxic_text_do_not_reduce_recall(spark, insults):
    # The duplicated text is synthetic: benign words that appear in no other text, plus three insults.
    words = f"{prose(0, 1_000, 'bra fen gol hux jiv wom pex zul cry dath')} {insults}".split()
    duplicates = [
        (600 + n, " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]))
        for n in range(300)
    ]
    unique_rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else prose(n)) for n in range(600)
    ]
    docs = make_documents_df(spark, unique_rows + duplicates)
    model = fit_toxicity(
        make_documents_df(spark, unique_rows[:300:5] + duplicates[::2]),
        docs,
        class_prior=(120 + 300) / 900,
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [
        (n,) for n in range(600) if n % 5
    ]


def test_cue_selection_uses_full_corpus_not_sample(spark):
    # Each synthetic word appears in two toxic texts and in 20 clean texts, which a sample may miss.
    benign_words = [f"w{i}" for i in range(20)]
    toxic = [(n, f"{make_toxic_text(n)} {benign_words[n % 20]}") for n in range(40)]
    clean = [
        (n, f"{prose(n)} {benign_words[n % 20] if n < 440 else ''}")
        for n in range(40, 1_000)
    ]
    model = fit_toxicity(
        make_documents_df(spark, toxic),
        make_documents_df(spark, toxic + clean),
        0.04,
        SampleLimits(rows=40),
    )
    is_cue = np.isin(
        split_terms(pa.array(["snorg", *benign_words])).hashes(), model.cues
    )
    assert is_cue.tolist() == [True] + [False] * 20


def test_toxicity_falls_back_to_prior_without_positive_examples(spark):
    docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(empty_df, docs, class_prior=0.1)
    assert [
        row.toxicity for row in with_toxicity(docs, model).collect()
    ] == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))
    assert (
        with_toxicity(
            empty_df, fit_toxicity(docs.limit(2), docs.limit(2), class_prior=1)
        ).collect()
        == []
    )


def test_quality_signals_match_brute_force_on_sample_data(spark):
    results = queries.quality_verdicts(spark, sample_data_path("sf0.001")).collect()
    texts = read_sample_column("documents", "doc_id", "text")
    assert sorted(row[:7] for row in results) == sorted(
        (n, *quality_signals(text)) for n, text in texts.items()
    )
    assert all(
        row.kept == (not row.base_failed and row.quality_score >= 0.5)
        for row in results
    )


def test_quality_is_accurate_and_calibrated_on_held_out_rows(spark):
    docs, labels = (
        queries.read_table(spark, sample_data_path("sf0.01"), name)
        for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    held_out = with_quality(
        labelled.where("doc_id % 3 = 0"),
        fit_quality_model(labelled.where("doc_id % 3 > 0")),
    ).toPandas()
    passing = held_out[~held_out.base_failed]
    assert (
        passing.kept == passing.quality
    ).mean() >= 0.98 and not passing.quality.all()
    assert ((passing.quality_score - passing.quality) ** 2).mean() < 0.02
    assert held_out.quality_score.mean() == pytest.approx(
        held_out.quality.mean(), abs=0.04
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([("ok", 1), ("ok", 1), (None, None), ("x", 7)], 2 / 3)],
)
def test_quality_handles_edge_cases_and_missing_label_classes(spark, labels, score):
    model = fit_quality_model(
        create_local_df(spark, labels, "text string, quality int")
    )
    at_limit = f"a b c d e {' '.join(map(str, range(40)))} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        at_limit,
        at_limit.replace(" 7 ", " "),
        "x " * 6,
        "<é>|",
        prose(1, 100_000),
    ]
    scored_df = with_quality(
        make_documents_df(spark, enumerate(texts), "n_words", "kept"), model
    )
    assert collect_sorted_rows(scored_df, *SIGNAL_COLUMNS) == [
        (n, *quality_signals(text)) for n, text in enumerate(texts)
    ]
    assert [row.quality_score for row in scored_df.collect()] == pytest.approx(
        [score] * len(texts)
    )
    assert with_quality(make_documents_df(spark, []), model).collect() == []
