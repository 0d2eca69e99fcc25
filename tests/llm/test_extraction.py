"""Tests for main-text extraction on hand-written pages and on sample pages, checked against their article element."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrat.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    fit_token_weights,
    with_main_text,
)
from quadrat.llm.markup import Page
from quadrat.llm.queries import page_texts, read_table
from quadrat.plans.frames import create_local_df
from tests.llm.support import prose, read_sample_column, with_extra_columns
from tests.support import collect_sorted_rows, sample_data_path

# The test pages are synthetic.
ONE = prose(1, 40)
TWO = prose(2, 50)
ASIDE = prose(3, 25)
MENU = "<ul>" + "<li><a href='/a?b>c'>Some section</a></li>" * 5 + "</ul>"
STORY = f"<h1>The title</h1><p>{ONE}<p>Fish &amp; <b>chi</b>ps,\n <a href=/x>see&#33;</a></p><p>{TWO}</p><p>End.</p>"
STORY_TEXT = f"The title\n{ONE}\nFish & chips, see!\n{TWO}\nEnd."
COMMENTS = f"<div><span>reader</span><p>{prose(4, 30)}</p></div>" * 4
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}<footer>Tags</footer>
        </article><section><article>{prose(5, 300)}</article></section></main><aside>{ASIDE}</aside>""",
    "named": f"""<div class="page has-sidebar"><div id=cookieNotice>{ASIDE}</div><div class=post>{STORY}</div>
        <div id="comments"><p>{prose(5, 300)}</p></div><form><label>{ASIDE}</label></form></div>""",
    "anonymous": f"<div><div>{MENU}</div><div><div>{STORY}</div></div><div>{COMMENTS}</div><div>Imprint</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<td><p>{ASIDE}<tr><td>Imprint</table>",
    "obfuscated": f"""<div class=x1><h1>Site</h1></div><div class=x2><p>{ASIDE}</div>
        <div class=x3>{STORY.replace("<p>", "<p class=c4ad9>")}</div><ol class=x4><li><p>{prose(5, 200)}</ol>""",
    "sectioned": f"<div>{MENU}</div><div>{STORY.replace('<p>', '</section><section><p>')}</div><div>{COMMENTS}</div>",
    "interrupted": "<article>"
    + STORY.replace("<p>End", f"<div class='ad-slot'><p>{ASIDE}</div>{MENU}<p>End"),
    "scripted": f"<title>t</title><script>w('</p><p>x')</script><!-- <p>old --><form>{STORY}<p hidden>no</form>",
}


@pytest.fixture(scope="module")
def weights(spark) -> TokenWeights:
    return fit_token_weights(read_table(spark, sample_data_path("sf0.001"), "pages"))


def extract_article_text(markup: str) -> str:
    blocks = re.split(
        "</?(?:p|h1|br)>",
        re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(-9, 9)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_extracts_article_text_from_sample_pages(spark):
    texts = {
        page_id: extract_article_text(markup)
        for page_id, markup in read_sample_column("pages", "page_id", "html").items()
    }
    actual = collect_sorted_rows(
        page_texts(spark, sample_data_path("sf0.001")), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in texts.items()
    )


def test_weights_generalize_to_unseen_pages_without_semantic_markup(weights):
    pages = read_sample_column("pages", "page_id", "html", "sf0.01").values()
    stripped = [
        re.sub("(</?)(?:article|nav|footer|div)[^>]*", r"\1div", markup)
        for markup in pages
    ]
    assert (
        sum(
            weights.main_text(page) == extract_article_text(original)
            for page, original in zip(stripped, pages)
        )
        >= 245
    )
    tokens = [token for token in Page(stripped[0]).tokens().values() if token.count]
    assert all(
        weights.score(token) < 0 if token.is_tag else weights.score(token) > 0
        for token in tokens
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert (
        weights.main_text(LAYOUTS[layout])
        == TokenWeights({}).main_text(LAYOUTS[layout])
        == STORY_TEXT
    )


@pytest.mark.parametrize("body_words", [200, 600])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=intro>{}</div><div class=body>{}</div><div class=more>{}</div>",
        "<div><div class=intro>{}</div></div><section><div class=body>{}</div></section><div id=more>{}</div>",
        "<div class=intro>{}<div class=body>{}</div><div class=ad>Buy now</div>{}</div>",
    ],
)
def test_extracts_full_article_split_across_differently_named_containers(
    weights, layout, body_words
):
    intro = prose(6, 60)
    body = prose(7, body_words)
    ending = prose(8, 40)
    article = layout.format(
        f"<h1>The title</h1><p>{intro}</p>", f"<p>{body}</p>", f"<p>{ending}</p>"
    )
    page = f"<div><p>{prose(9, 35)}</p></div>{MENU}{article}<div>{COMMENTS}</div><div>Imprint</div>"
    assert (
        weights.main_text(page)
        == TokenWeights({}).main_text(page)
        == f"The title\n{intro}\n{body}\n{ending}"
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{ASIDE}</nav><script>never closed": "",
        "1 < 2 &lt;p&gt; &#" + "9" * 5_000 + "; <a href='": "1 < 2 <p> �",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        "<article>" + f"<p>{ONE}" * 5_000: "\n".join([ONE] * 5_000),
    }
    pages = with_extra_columns(
        create_local_df(spark, [(markup,) for markup in expected] * 2, "html string"),
        "text",
    )
    actual = with_main_text(pages, fit_token_weights(pages)).collect()
    assert dict(actual) == expected and len(actual) == 2 * len(expected)


def test_empty_input(spark):
    pages = create_local_df(spark, [], "html string")
    assert with_main_text(pages, fit_token_weights(pages)).collect() == []
