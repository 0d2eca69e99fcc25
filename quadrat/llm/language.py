"""Identify the language of web pages by combining text, markup and URL evidence with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | host)

The text likelihood is naive Bayes on character n-grams. The other two factors are estimated from the input pages,
using each page's text prediction as a soft vote. They capture the reliability of each declared language and the
language distribution per top-level domain (TLD), domain and host, with each level smoothed towards its parent.
Estimates are leave-one-out, excluding the page's own vote. As a result, a long text overrides a template's incorrect
``lang="en"``, while a short or empty text falls back on related pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    transform,
    trim,
    when,
    zip_with,
)

from quadrat.llm.corpus import map_texts, make_text_udf, sanitize_text
from quadrat.llm.linear import SparseMatrix
from quadrat.llm.words import feature_slots, split_terms
from quadrat.plans.frames import with_computed_once
from quadrat.plans.lineage import scratch, materialize_to_parquet
from quadrat.plans.skew import balanced_join

UNDETERMINED = "und"
# Country-code TLDs that have a single dominant language.
COUNTRY_SUFFIXES = {
    "de": ("de", "at"),
    "en": ("uk", "us", "au", "nz", "ie"),
    "es": ("es", "mx", "ar", "cl", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("pt", "br"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_HASH_BITS = 16
_NGRAM_SIZES = (1, 2, 3, 4)
# A task flushes its counts once it has buffered this many languages.
_MAX_BUFFERED_LANGUAGES = 128
# Prior probability that a declared language or country-code TLD is correct, before any pages are observed.
_TRUST = 0.9
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)
_SUFFIX_PATTERN = r"\.([a-z][^.]*)$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)


class TextModel(NamedTuple):
    """A naive Bayes model holding the log-probability of every n-gram hash slot for each of the ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihood per language, shifted to a maximum of 0; null if it has no alphanumerics."""
        doc_term_matrix, term_ngram_matrix = _extract_ngram_features(texts)
        scores = np.stack(
            [
                doc_term_matrix.times(term_ngram_matrix.times(row))
                for row in self.log_probabilities
            ],
            axis=1,
        )
        # Rescale because naive Bayes counts each byte once for every n-gram that contains it.
        relative_scores = (scores - scores.max(axis=1, keepdims=True)) / sum(
            _NGRAM_SIZES
        )
        is_blank = np.bincount(doc_term_matrix.rows, minlength=len(texts)) == 0
        return pa.array(list(relative_scores), pa.list_(pa.float64()), mask=is_blank)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model by counting n-grams per ``lang`` over every full ``text``. Each language adds 256 KiB to the model.

    Unlabelled rows are ignored. If no row is labelled, the only language is ``UNDETERMINED``.
    """
    labelled = docs.select(
        lower(trim(sanitize_text("lang"))).alias("lang"), sanitize_text().alias("text")
    ).filter("lang <> ''")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().collect()
    ) or [UNDETERMINED]
    indexed = labelled.select(
        (array_position(lit(languages), col("lang")) - 1).alias("language"), "text"
    )
    partial_counts = map_texts(indexed, _count_ngrams, "cell bigint, grams double")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )

    counts = np.zeros((len(languages), 1 << _HASH_BITS))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["grams"].to_numpy()
    # Use the same probability floor for all languages, so an n-gram unseen in training favours none of them.
    probabilities = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.01 / counts.shape[1]
    )
    return TextModel(languages, np.log(probabilities).astype(np.float32))


def declared_language(html_col: str = "html") -> Column:
    """Extract the lowercase primary language tag declared in a page's markup, or null if there is none."""
    return lower(
        coalesce(
            *[
                nullif(regexp_extract(html_col, pattern, 1), lit(""))
                for pattern in _DECLARATION_PATTERNS
            ]
        )
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Predict the most probable ``language`` and its ``confidence`` for each page (``page_id, url, text, declared``).

    Also returns ``page_id, url, host, declared`` and the text-only prediction ``text_language``. ``smoothing`` is the
    pseudocount, in pages, that each level of the host hierarchy gives to its parent's prior.

    A null or empty text, URL or declaration contributes no evidence, and texts are never truncated. Ties resolve to
    the language that sorts first. Every row is treated as a page, even if its id is null or duplicated. Other columns
    are ignored, and empty input produces empty output.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, not {smoothing}")
    languages = lit(model.languages)
    vote_sums = array(
        *[F.sum(col("vote")[index]) for index in range(len(model.languages))]
    )
    with scratch(pages.sparkSession) as steps:
        evidence = steps.store(_compute_page_evidence(pages, model))
        df = evidence.withColumn(
            "all_votes",
            lit([total or 0.0 for total in evidence.agg(vote_sums).first()[0]]),
        )
        for key in ("declared", "suffix", "domain", "host"):
            df = balanced_join(
                df,
                steps.store(evidence.groupBy(key).agg(vote_sums.alias(f"{key}_votes"))),
                [key],
            )

        df = with_computed_once(
            df,
            {
                "overall": _normalize(
                    transform(_leave_one_out_votes("all"), lambda n: n + 1)
                )
            },
        )
        df = with_computed_once(df, {"country": _country_prior(languages)})
        for key, parent in (
            ("suffix", "country"),
            ("domain", "suffix_prior"),
            ("host", "domain_prior"),
        ):
            smoothed = _normalize(
                zip_with(
                    _leave_one_out_votes(key),
                    parent,
                    lambda n, prob: n + smoothing * prob,
                )
            )
            prior = when(col(key) != "", smoothed).otherwise(col(parent))
            df = with_computed_once(df, {f"{key}_prior": prior})

        metadata_prior = zip_with(
            "host_prior",
            _declaration_likelihood(languages, smoothing),
            lambda a, b: a * b,
        )
        posterior = _normalize(
            zip_with(metadata_prior, "likelihood", lambda a, b: a * b)
        )
        return materialize_to_parquet(
            with_computed_once(df, {"posterior": posterior}).select(
                "page_id",
                "url",
                *[nullif(name, lit("")).alias(name) for name in ("host", "declared")],
                when(
                    array_max("vote") > 0, _most_likely_language(languages, "vote")
                ).alias("text_language"),
                _most_likely_language(languages, "posterior").alias("language"),
                array_max("posterior").alias("confidence"),
            )
        )


def _compute_page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Compute each page's join keys (empty if unknown), text ``likelihood`` and ``vote``, dropping the text itself."""
    scored = pages.select(
        "page_id",
        "url",
        regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1).alias("host"),
        regexp_extract(lower(sanitize_text("declared")), "[a-z]+", 0).alias("declared"),
        make_text_udf(model.log_likelihoods, "array<double>")(sanitize_text()).alias(
            "logs"
        ),
    )
    likelihood = transform("logs", lambda value: exp(value))
    num_languages = len(model.languages)
    return scored.withColumns(
        {
            "domain": regexp_extract("host", _DOMAIN_PATTERN, 1),
            "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1),
            "likelihood": coalesce(likelihood, lit([1.0] * num_languages)),
            "vote": coalesce(_normalize(likelihood), lit([0.0] * num_languages)),
        }
    ).drop("logs")


def _leave_one_out_votes(key: str) -> Column:
    return zip_with(
        f"{key}_votes",
        "vote",
        lambda total, page_vote: greatest(total - page_vote, lit(0.0)),
    )


def _country_prior(languages: Column) -> Column:
    dominant_language = coalesce(
        *[
            when(col("suffix").isin(*suffixes), lang)
            for lang, suffixes in COUNTRY_SUFFIXES.items()
        ]
    )

    def blend_prior(language: Column, overall_prob: Column) -> Column:
        return (
            when(language == dominant_language, _TRUST).otherwise(0.0)
            + (1 - _TRUST) * overall_prob
        )

    return _normalize(zip_with(languages, "overall", blend_prior))


def _declaration_likelihood(languages: Column, smoothing: float) -> Column:
    """Estimate P(declared | language) as the smoothed fraction of a language's other pages with this declaration."""
    error_prob = (1 - _TRUST) / size(languages)
    prior = transform(
        languages,
        lambda language: when(language == col("declared"), _TRUST).otherwise(
            error_prob
        ),
    )
    smoothed_votes = zip_with(
        _leave_one_out_votes("declared"), prior, lambda n, prob: n + smoothing * prob
    )
    likelihood = zip_with(
        smoothed_votes,
        _leave_one_out_votes("all"),
        lambda n, total: n / (total + smoothing),
    )
    return when(col("declared") != "", likelihood).otherwise(
        array_repeat(lit(1.0), size(languages))
    )


def _normalize(values: Column) -> Column:
    return aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(values, lambda x: x / total),
    )


def _most_likely_language(languages: Column, scores_col: str) -> Column:
    return element_at(
        languages, array_position(scores_col, array_max(scores_col)).cast("int")
    )


def _extract_ngram_features(texts: pa.Array) -> tuple[SparseMatrix, SparseMatrix]:
    terms = split_terms(texts)
    term_indices, hashes = terms.character_grams(_NGRAM_SIZES)
    term_ngram_matrix = SparseMatrix(
        term_indices,
        feature_slots(hashes, _HASH_BITS),
        1.0,
        (len(terms.vocabulary), 1 << _HASH_BITS),
    )
    return (
        SparseMatrix(*terms.bags(), (len(texts), len(terms.vocabulary))),
        term_ngram_matrix,
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = {}
    for batch in batches:
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids).tolist():
            doc_term_matrix, term_ngram_matrix = _extract_ngram_features(
                batch["text"].filter(language_ids == language_id)
            )
            term_counts = doc_term_matrix.transposed().times(
                np.ones(doc_term_matrix.shape[0])
            )
            counts_by_language[language_id] = counts_by_language.get(
                language_id, 0
            ) + term_ngram_matrix.transposed().times(term_counts)
            if len(counts_by_language) == _MAX_BUFFERED_LANGUAGES:
                yield from _counts_to_batches(counts_by_language)
                counts_by_language = {}
    yield from _counts_to_batches(counts_by_language)


def _counts_to_batches(
    counts_by_language: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for language_id, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": (language_id << _HASH_BITS) + slots, "grams": counts[slots]}
        )
