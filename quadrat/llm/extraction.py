"""Extract the main text of web pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

Labelled pages provide the probability p that each token type is part of the main content. A word scores p, a tag
scores ``-TAG_COST * (1 - p)``, and a linear scan finds the contiguous token span with the highest total score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quadrat.llm.corpus import map_texts, make_text_udf, sanitize_text
from quadrat.llm.markup import Page, Token

TAG_COST = 3.25
# The prior content probability of each zone, and the weight of that prior as a token pseudocount.
_PRIOR_SHARES = {"article": 0.9999, "beside": 0.0001, "core": 0.97, "rim": 0.02}
_PRIOR_TOKENS = 50
# A span counts as content only if it exceeds half the maximum score of a single word.
_MIN_SCORE = 0.5


class TokenWeights(NamedTuple):
    """Learned content probability per ``(zone, role, is_tag)``. Unseen token types fall back to their zone's prior."""

    shares: Mapping[tuple[str, str, bool], float]

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words, negative for a tag."""
        content_prob = self.shares.get(token[:3], _PRIOR_SHARES[token.zone])
        return (
            TAG_COST * (content_prob - 1)
            if token.is_tag
            else token.count * content_prob
        )

    def main_text(self, html: str) -> str:
        """Return the text of the page's highest-scoring span, one block per line."""
        tokens = list(Page(html).tokens().values())
        texts = [
            token.text
            for token in tokens[find_max_subarray(map(self.score, tokens), _MIN_SCORE)]
        ]
        blocks = (
            "".join(group)
            for is_break, group in groupby(texts, lambda text: text is None)
            if not is_break
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def find_max_subarray(scores: Iterable[float], threshold: float = 0.0) -> slice:
    """Return the first maximum-sum slice, or an empty slice if no sum exceeds ``threshold`` (Kadane's algorithm)."""
    best_slice = slice(0, 0)
    best_sum = threshold
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, index + 1)
            best_sum = running_sum
    return best_slice


def fit_token_weights(pages: DataFrame) -> TokenWeights:
    """Fit weights on all pages whose ``html`` labels its content with ``<article>`` or ``itemprop="articleBody"``.

    Each page is also tokenized with its label masked, to learn the weights for unlabelled pages.
    """
    schema = (
        "zone string, role string, is_tag boolean, is_content boolean, tokens bigint"
    )
    partial_counts = map_texts(
        pages.select(sanitize_text("html").alias("text")), _count_tokens, schema
    )
    content_sum = F.sum(col("tokens") * col("is_content").cast("long"))
    token_stats = (
        partial_counts.groupBy("zone", "role", "is_tag")
        .agg(content_sum, F.sum("tokens"))
        .collect()
    )
    return TokenWeights(
        {
            (zone, role, is_tag): (content_count + _PRIOR_TOKENS * _PRIOR_SHARES[zone])
            / (total + _PRIOR_TOKENS)
            for zone, role, is_tag, content_count, total in token_stats
        }
    )


def with_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from each page's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce an empty string. If two spans tie, the first is used.
    All rows are preserved regardless of their other columns, and empty input produces empty output.
    """

    def extract_main_text(html_pages: pa.Array) -> pa.Array:
        return pa.array(map(weights.main_text, html_pages.to_pylist()), pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract_main_text, "string")(sanitize_text("html"))
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for page in (Page(html.as_py()) for batch in batches for html in batch["text"]):
        for use_label in (True, False) if page.article else ():
            for index, token in page.tokens(use_label).items():
                counts[*token[:3], index in page.article] += token.count
    if counts:
        columns = [*map(list, zip(*counts)), list(counts.values())]
        yield pa.record_batch(
            columns, ["zone", "role", "is_tag", "is_content", "tokens"]
        )
