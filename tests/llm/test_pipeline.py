"""End-to-end tests for the corpus pipeline, using injected documents to verify each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quadrat.llm.identifiers import find_identifiers
from quadrat.llm.queries import read_table
from quadrat.plans.frames import create_local_df
from quadrat.plans.lineage import materialize_to_parquet
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_extra_columns
from tests.support import sample_data_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TOXIC, ORIGINAL, NEAR_COPY, PRIVATE, LONG = range(10_000, 10_005)
# These texts, including the insults and PII, are synthetic.
INJECTED_DOCUMENTS = {
    TOXIC: f"{prose(1)} you stupid idiot, pathetic loser",
    ORIGINAL: prose(2),
    NEAR_COPY: f"{prose(2)} and more",
    PRIVATE: f"{prose(3)} write to someone@mail.example",
    LONG: prose(4, 30_000),
    **dict(enumerate(EDGE_CASE_TEXTS, start=20_000)),
}


@pytest.mark.filterwarnings("ignore:the targets are missed")
def test_each_stage_processes_full_output_of_previous_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = sample_data_path("sf0.01")
    stage_inputs = []
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *INJECTED_DOCUMENTS.items(),
            (ORIGINAL, prose(2)),
            (None, "x"),
        ]
    ]
    docs = read_table(spark, data_dir, "documents").union(
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
    )
    docs = with_extra_columns(
        docs, "doc", "row", "topic", "spans", "toxicity", "selected", "length"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{data_dir}/labels.parquet")

    def spy_on(stage):
        def wrapper(session, input_df, input_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs.append(input_df.collect())
            return stage(session, input_df, input_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, non_toxic, deduped, redacted, mixed = (
        {row.doc_id: row for row in rows} for rows in stage_inputs
    )

    assert (
        set(INJECTED_DOCUMENTS) - set(non_toxic) == {TOXIC}
        and 0.85 < len(non_toxic) / len(raw) < 0.95
    )
    assert set(INJECTED_DOCUMENTS) - set(deduped) == {TOXIC, NEAR_COPY} and len(
        deduped
    ) == len(stage_inputs[2])
    assert all(row == raw[doc_id] for doc_id, row in deduped.items())
    assert set(redacted) == set(deduped) and not any(
        find_identifiers(row.text or "") for row in redacted.values()
    )
    assert all(
        row == redacted[doc_id]
        for doc_id, row in deduped.items()
        if not find_identifiers(row.text or "")
    )
    assert redacted[PRIVATE].text.endswith("to [EMAIL]") and redacted[
        PRIVATE
    ].n_chars == len(redacted[PRIVATE].text)
    assert (
        all(row == redacted[doc_id] for doc_id, row in mixed.items())
        and 0.5 < len(mixed) / len(redacted) < 0.7
    )
    assert {piece.doc_id for piece in packed} == set(mixed) and all(
        len(piece.ids) == 4 * piece.length for piece in packed
    )


def test_empty_input(spark):
    docs = materialize_to_parquet(create_local_df(spark, [], DOCUMENT_SCHEMA))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sample_data_path("sf0.001")).collect() == []
