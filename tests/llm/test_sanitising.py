"""Test identifier detection against reference regexes, and redaction of revealing terms. All PII is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from quadrat.llm.queries import personal_data
from quadrat.llm.sanitising import DisclosureThresholds, sanitise
from quadrat.session import temporary_settings
from quadrat.settings import BROADCAST_BYTES
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_data_path

FRAGMENTS = [
    *"a@._-+ (1é",
    "b.c",
    "255",
    "256",
    "1.2.",
    "007",
    "4111 1111",
    "4111111111111111",
    "٣",
]


@settings(max_examples=1_000, derandomize=True, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == brute_force.identifiers(text)


def test_handles_adjacent_identifiers_and_very_long_tokens():
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 +1 (555) 010-0100-"
    assert (
        find_identifiers(text) == brute_force.identifiers(text)
        and len(find_identifiers(text)) == 5
    )
    assert (
        find_identifiers(f"{'a' * 500_000}@ {'1' * 500_000}.1.1.1 {'2' * 500_000}")
        == []
    )


def find_address_specific_term_spans(texts: dict[int, str]) -> dict[int, set[tuple]]:
    """Return each document's spans of address-specific terms, excluding spans inside identifiers.

    A term is address-specific if it is part of an email address and occurs only in documents with that address.
    """
    doc_ids_by_term = defaultdict(set)
    address_terms = set()
    non_identifier_spans = defaultdict(list)
    for doc_id, text in texts.items():
        spans = brute_force.identifiers(text)
        for match in re.finditer(r"[^\W_]+", text):
            term = match[0].lower()
            doc_ids_by_term[term].add(doc_id)
            enclosing = [
                (kind, text[start:end].lower())
                for kind, start, end in spans
                if start <= match.start() < end
            ]
            for address in (value for kind, value in enclosing if kind == "email"):
                doc_ids_by_term[address].add(doc_id)
                address_terms.add((address, term))
            if not enclosing:
                non_identifier_spans[term].append((doc_id, match.span()))
    spans_by_doc = defaultdict(set)
    for address, term in address_terms:
        for doc_id, span in (
            non_identifier_spans[term]
            if doc_ids_by_term[term] == doc_ids_by_term[address]
            else ()
        ):
            spans_by_doc[doc_id].add(("removed", *span))
    return spans_by_doc


def listed(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def test_sample_report_matches_brute_force(spark):
    texts = read_sample_column("documents", "doc_id", "text", "sf0.01")
    expected = []
    term_spans = find_address_specific_term_spans(texts)
    for doc_id, text in texts.items():
        spans = brute_force.identifiers(text)
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        digest = hashlib.sha256(listed(spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, listed([*spans, *sorted(term_spans[doc_id])]))
        )
    assert collect_sorted_rows(
        personal_data(spark, sample_data_path("sf0.01"))
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_revealing_terms_are_removed_or_generalised(spark, broadcast_bytes):
    pii_texts = [
        f"{prose(n)} 𝒳 Quillon of Brackwater, {'Q' if n % 2 else 'q'}@mail.example"
        for n in range(8)
    ]
    near_duplicates = [f"{prose(50)} rarest word 10.0.0.1 {n}" for n in "abcde"]
    clean_texts = [f"{prose(n)} 𝒳 of" for n in range(100, 200)]
    texts = [*pii_texts, "near brackwater; BRACKWATER.", *near_duplicates, *clean_texts]
    with temporary_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        result_df = sanitise(
            make_documents_df(spark, enumerate(texts)),
            DisclosureThresholds(generalise=0.9),
        )
        _, spans, sanitised = zip(
            *collect_sorted_rows(result_df, "doc_id", "spans", "sanitised")
        )

    assert list(sanitised) == [
        *[f"{prose(n)} 𝒳  of [NAME], [EMAIL]" for n in range(8)],
        "near [TERM]; [NAME].",
        *[text.replace("10.0.0.1", "[IP]") for text in near_duplicates],
        *clean_texts,
    ]
    assert [(kind, texts[0][start:end]) for kind, start, end in spans[0]] == [
        ("email", "q@mail.example"),
        ("name", "Brackwater"),
        ("removed", "Quillon"),
    ]


def sanitise_texts(spark, texts: list[str]) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            sanitise(make_documents_df(spark, enumerate(texts))), "doc_id", "sanitised"
        )
    ]


def test_heavily_edited_duplicates_do_not_trigger_rare_word_redaction(spark):
    rng = random.Random(0)
    edited_copies = [
        [f"x{n}" if rng.random() < 0.08 else word for word in prose(1, 200).split()]
        for n in range(300)
    ]
    texts = [
        *[f"{' '.join(words)} rarest 10.0.0.1" for words in edited_copies],
        "the rarest",
        *map(prose, range(2, 900)),
    ]
    assert sanitise_texts(spark, texts) == [
        text.replace("10.0.0.1", "[IP]") for text in texts
    ]


def test_duplicates_do_not_trigger_ordinary_word_redaction(spark):
    pii_texts = [f"{prose(n)} harbour 10.0.0.1" for n in range(5)]
    texts = [
        *pii_texts,
        *[pii_texts[0]] * 300,
        *[f"{prose(n)} harbour" for n in range(10, 15)],
        *map(prose, range(20, 900)),
    ]
    assert sanitise_texts(spark, texts) == [
        text.replace("10.0.0.1", "[IP]") for text in texts
    ]


def test_removes_address_specific_name_found_in_single_document(spark):
    texts = [
        "Ann Quillon sent mail: Ann.Quillon@mail.example",
        "Ann reads her mail",
        "_@-.-",
    ]
    assert sanitise_texts(spark, texts) == [
        "Ann  sent mail: [EMAIL]",
        "Ann reads her mail",
        "[EMAIL]",
    ]


def test_handles_edge_case_rows_and_overlapping_identifiers(spark):
    long_text = prose(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "at +10.20.30.40 ok")] * 2,
        (9, f"{long_text} a@b.example"),
    ]
    result_df = sanitise(make_documents_df(spark, rows, "spans", "row", "found"))
    assert result_df.columns == ["doc_id", "text", "row", "found", "spans", "sanitised"]
    expected = [
        *[(None, "at [PHONE] ok")] * 2,
        *enumerate(EDGE_CASE_TEXTS),
        (9, f"{long_text} [EMAIL]"),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "sanitised") == expected


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
