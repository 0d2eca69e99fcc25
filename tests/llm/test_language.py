"""Tests for language identification, including fallback to weaker signals when stronger ones are missing."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from quadrat.llm.language import (
    UNDETERMINED,
    declared_language,
    fit_text_model,
    identify_languages,
)
from quadrat.llm.queries import page_languages, read_table
from quadrat.plans.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    read_sample_column,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, sample_data_path

PAGE_SCHEMA = "page_id bigint, url string, text string, declared string"
# The test languages are synthetic.
SYLLABLES = {"de": "sch ung ei keit", "en": "th ing ly wh", "fr": "eau oi é que"}


def make_text_in_language(language: str, seed: int, n_words: int = 50) -> str:
    return prose(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language.upper(), make_text_in_language(language, seed))
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_text_model(
        create_local_df(
            spark,
            [*rows, (None, "x"), ("", "y"), ("de", None)],
            "lang string, text string",
        )
    )


def test_text_model_is_accurate_on_held_out_documents(spark):
    text_model = fit_text_model(
        read_table(spark, sample_data_path("sf0.01"), "documents").filter(
            "doc_id % 2 = 0"
        )
    )
    texts, labels = (
        read_sample_column("documents", "doc_id", name, "sf0.01")
        for name in ("text", "lang")
    )
    held_out = [doc_id for doc_id in texts if doc_id % 2]
    log_likelihoods = text_model.log_likelihoods(
        pa.array([texts[doc_id] for doc_id in held_out])
    ).to_pylist()
    assert sum(
        text_model.languages[scores.index(0)] == labels[n]
        for n, scores in zip(held_out, log_likelihoods)
    ) >= 0.98 * len(held_out)


def test_sample_page_languages_match_their_urls(spark):
    pages = page_languages(spark, sample_data_path("sf0.001")).collect()
    assert len(pages) == 50 and all(f"/{page.language}/" in page.url for page in pages)


def test_combines_text_url_and_declared_language_signals(spark, model):
    background = [
        (0, f"https://www.a.example/{n}", make_text_in_language("en", n), "en")
        for n in range(40)
    ]
    background += [
        (0, f"http://fr.a.example/{n}", make_text_in_language("fr", n), None)
        for n in range(12)
    ]
    background += [
        (0, f"http://h{n}.b.example/", make_text_in_language("de", n), "xx")
        for n in range(12)
    ]
    cases = [
        (None, None, None, "en"),
        ("HTTP://me@FR.a.example:80/", "", None, "fr"),
        ("new.b.example/page", "...", None, "de"),
        ("http://unseen.fr/", "", None, "fr"),
        (None, "", "fr-CA", "fr"),
        (None, "", "xx", "de"),
        ("http://www.a.example/", make_text_in_language("de", 99, 50_000), "en", "de"),
    ]
    pages = create_local_df(
        spark,
        [*background, *[(n, *case[:3]) for n, case in enumerate(cases, 1)]],
        PAGE_SCHEMA,
    )
    result_df = identify_languages(
        with_extra_columns(pages, "host", "vote", "language"), model
    ).filter("page_id > 0")
    assert collect_sorted_rows(result_df, "page_id", "language") == [
        (n, case[3]) for n, case in enumerate(cases, 1)
    ]


def test_model_includes_rarest_of_many_languages(spark):
    # Each synthetic language has a single word: its own language code.
    codes = [first + second for first in "abcdefghijklm" for second in "nopqrstuvw"]
    train_df = create_local_df(
        spark,
        [(code, f"{code} " * 20) for code in codes + codes[:-1]],
        "lang string, text string",
    )
    text_model = fit_text_model(train_df.coalesce(1))
    assert [
        text_model.languages[scores.index(0)]
        for scores in text_model.log_likelihoods(pa.array(codes)).to_pylist()
    ] == codes
    pages = create_local_df(
        spark, [(1, None, f"{codes[-1]} " * 20, codes[-1])], PAGE_SCHEMA
    )
    assert collect_sorted_rows(identify_languages(pages, text_model), "language") == [
        (codes[-1],)
    ]


def test_page_is_excluded_from_its_own_prior(spark, model):
    text = "ei th"
    (page,) = identify_languages(
        create_local_df(spark, [(1, "http://a.example/", text, None)], PAGE_SCHEMA),
        model,
    ).collect()
    likelihoods = [
        math.exp(score) for score in model.log_likelihoods(pa.array([text]))[0].as_py()
    ]
    assert page.confidence == pytest.approx(max(likelihoods) / sum(likelihoods))


def test_edge_case_pages_are_undetermined_without_training_data(spark):
    empty_model = fit_text_model(create_local_df(spark, [], "lang string, text string"))
    pages = create_local_df(
        spark, [(None, text, text, text) for text in EDGE_CASE_TEXTS] * 2, PAGE_SCHEMA
    )
    assert (
        collect_sorted_rows(
            identify_languages(pages, empty_model), "language", "confidence"
        )
        == [(UNDETERMINED, 1.0)] * 12
    )


def test_parses_declared_language_from_html(spark):
    expected = {
        '<HTML dir=ltr LANG="de-AT">': "de",
        "<html xml:lang=fr><p lang=en>": "fr",
        "<html><meta content='es' http-equiv='Content-Language'>": "es",
        "<html lang=''><p lang=en>": None,
        None: None,
    }
    pages = create_local_df(spark, [(markup,) for markup in expected], "html string")
    assert dict(pages.select("html", declared_language()).collect()) == expected


def test_empty_input(spark, model):
    assert (
        identify_languages(create_local_df(spark, [], PAGE_SCHEMA), model).collect()
        == []
    )
