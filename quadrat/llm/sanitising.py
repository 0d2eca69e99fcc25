"""Redact personal identifiers and the terms that disclose them (C-sanitisation; Sánchez and Batet, 2016).

``identifiers`` detects the entities to protect, and ``disclosure`` measures the share of an entity's information
that each term reveals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, struct, xxhash64

from quadrat.llm.corpus import make_text_udf, sanitize_text
from quadrat.llm.disclosure import find_revealing_terms, hash_distinct_terms
from quadrat.llm.identifiers import Span, texts_with_identifiers
from quadrat.llm.words import lowercase_words, split_terms
from quadrat.plans.lineage import materialize_to_parquet
from quadrat.plans.sizing import fits_broadcast
from quadrat.plans.skew import salted_join

REMOVED = "removed"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised string"
)


class DisclosureThresholds(NamedTuple):
    """Minimum shares of an entity's information that a term must disclose to be generalised to its class or removed.

    A term must co-occur with an entity in ``min_texts`` distinct texts, unless the entity is an address that contains
    the term. Exact and near duplicates count as one text.
    """

    generalise: float = 0.95
    remove: float = 0.999
    min_texts: int = 3


def sanitise(
    docs: DataFrame, limits: DisclosureThresholds = DisclosureThresholds()
) -> DataFrame:
    """Scan each ``text`` in full for personal data, and add the detected ``spans`` and the ``sanitised`` text.

    Identifier spans come first, ordered by ``identifiers.IDENTIFIER_KINDS`` and then by start. Revealing terms follow,
    ordered by kind and start. Their kind is ``name``, ``number`` or ``term`` if generalised, and ``removed`` otherwise.
    Each span is replaced by a placeholder for its kind, such as ``[EMAIL]``, or deleted if its kind is ``removed``.

    A null text has no spans and stays null. Ids are not used, so they may be null or duplicated, and identical texts
    get identical results. Other columns are preserved unless they share a name with a new column. Empty input returns
    an empty DataFrame.
    """
    shares = find_revealing_terms(docs, limits.generalise, limits.min_texts)
    rows = docs.drop("spans", "sanitised").select(struct("*").alias("row"))
    text = sanitize_text("row.text")
    if fits_broadcast(shares):
        findings = make_text_udf(
            partial(_sanitise_texts, shares=shares.toArrow(), limits=limits),
            _FINDINGS_SCHEMA,
        )(text)
    else:
        rows = _join_term_shares(rows, shares)
        findings = make_text_udf(
            partial(_sanitise_with_row_shares, limits=limits), _FINDINGS_SCHEMA
        )(text, "shares")
    sanitised = coalesce("found.sanitised", col("row.text").cast("string")).alias(
        "sanitised"
    )
    return rows.select("row", findings.alias("found")).select(
        "row.*", "found.spans", sanitised
    )


def _join_term_shares(rows: DataFrame, shares: DataFrame) -> DataFrame:
    """Join each row to the ``shares`` of its terms. Used when the full table is too large to broadcast."""

    def hash_terms(texts: pa.Array) -> pa.Array:
        return hash_distinct_terms(split_terms(texts))

    keyed = rows.withColumn("key", xxhash64("row.text"))
    text_terms = keyed.select(
        "key",
        explode(
            make_text_udf(hash_terms, "array<bigint>")(sanitize_text("row.text"))
        ).alias("term"),
    )
    revealing_terms = text_terms.join(shares.hint("merge"), "term")
    shares_by_key = revealing_terms.groupBy("key").agg(
        collect_set(struct("term", "share")).alias("shares")
    )
    return salted_join(keyed, materialize_to_parquet(shares_by_key), ["key"], "left")


def _sanitise_with_row_shares(
    texts: pa.Array, shares: pa.ListArray, limits: DisclosureThresholds
) -> pa.Array:
    return _sanitise_texts(texts, pa.Table.from_struct_array(shares.flatten()), limits)


def _sanitise_texts(
    texts: pa.Array, shares: pa.Table, limits: DisclosureThresholds
) -> pa.Array:
    """Return the spans and redacted version of each text. The redacted text is null if there are no spans."""
    spans = [[] for _ in range(len(texts))]
    for row, _, row_spans in texts_with_identifiers(texts):
        spans[row] = row_spans
    for row, row_spans in _term_spans(texts, shares, limits) if len(shares) else ():
        covered = {
            position for span in spans[row] for position in range(span.start, span.end)
        }
        spans[row] += sorted(
            span
            for span in row_spans
            if not covered.issuperset(range(span.start, span.end))
        )
    sanitised = [
        _redact_spans(texts[row].as_py(), row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    return pc.make_struct(
        pa.array(spans, _SPANS_TYPE),
        pa.array(sanitised, pa.string()),
        field_names=["spans", "sanitised"],
    )


def _term_spans(
    texts: pa.Array, shares: pa.Table, limits: DisclosureThresholds
) -> Iterator[tuple[int, list[Span]]]:
    cased_terms = split_terms(texts, lower_case=False)
    terms = lowercase_words(cased_terms)
    vocab_indices = (
        pc.index_in(shares["term"], pa.array(terms.hashes().view(np.int64)))
        .fill_null(-1)
        .to_numpy()
    )
    vocab_shares = np.full(len(terms.vocabulary), -np.inf)
    vocab_shares[vocab_indices[vocab_indices >= 0]] = shares["share"].to_numpy()[
        vocab_indices >= 0
    ]
    term_shares = vocab_shares[terms.index]

    revealing_indices = np.flatnonzero(term_shares >= limits.generalise)
    for row in np.unique(
        np.searchsorted(terms.bounds, revealing_indices, "right") - 1
    ).tolist():
        row_slice = slice(terms.bounds[row], terms.bounds[row + 1])
        text, end, spans = texts[row].as_py(), 0, []
        for term, share in zip(
            cased_terms.vocabulary.take(cased_terms.index[row_slice]).to_pylist(),
            term_shares[row_slice].tolist(),
        ):
            end = text.index(term, end) + len(term)
            if share >= limits.generalise:
                spans.append(
                    Span(
                        REMOVED if share >= limits.remove else _classify_term(term),
                        end - len(term),
                        end,
                    )
                )
        yield row, spans


def _classify_term(term: str) -> str:
    return "number" if term.isdigit() else "name" if term[0].isupper() else "term"


def _redact_spans(text: str, spans: list[Span]) -> str:
    """Redact ``spans`` from ``text``. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [
                text[cursor:start],
                "" if kind == REMOVED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
