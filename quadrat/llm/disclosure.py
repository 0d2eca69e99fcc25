"""Estimate from a corpus how much each term discloses about a protected entity (Sánchez and Batet, 2016).

Every identifier in the corpus is a protected entity c with information content IC(c) = -log p(c). A term t
discloses PMI(c; t) = log p(c | t) / p(c) of that, where p is based on document frequency. For example, a surname that
only co-occurs with one email address fully discloses it, even in a text that omits the address.

Duplicates add no evidence. The texts that mention an entity are grouped into clusters of exact and near duplicates
(the ``wording`` column), and each cluster counts once in p(c | t).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    log,
    monotonically_increasing_id,
    xxhash64,
)

from quadrat.llm.arrays import to_list_array, splitmix64
from quadrat.llm.corpus import map_texts, sanitize_text
from quadrat.llm.identifiers import (
    Span,
    extract_email_terms,
    normalize_identifier,
    texts_with_identifiers,
)
from quadrat.llm.words import Words, split_terms
from quadrat.operators.components import connected_components
from quadrat.plans.lineage import Scratch, scratch, materialize_to_parquet
from quadrat.plans.skew import balanced_join

_MAX_BUFFERED_TERMS = 1_000_000
# MinHash LSH: texts are clustered if they match in any of 16 bands of two hashes. A near duplicate that retains half
# of a text's trigrams is likely to match, and one that retains three quarters almost certainly does.
_MINHASH_MULTIPLIERS = (splitmix64(np.arange(1, 33)) | np.uint64(1)).reshape(16, 2)

_HASH_LIST_TYPE = pa.list_(pa.int64())
# Each row holds either partial document frequencies over ``texts`` documents, or one document with identifiers.
_TERM_STATS_SCHEMA = (
    "texts bigint, holders array<bigint>, terms array<bigint>, entities array<bigint>, bands array<bigint>, "
    "spelled array<struct<entity: bigint, term: bigint>>"
)
_TERM_STATS_ARROW_SCHEMA = pa.schema(
    {
        "texts": pa.int64(),
        **dict.fromkeys(["holders", "terms", "entities", "bands"], _HASH_LIST_TYPE),
        "spelled": pa.list_(pa.struct({"entity": pa.int64(), "term": pa.int64()})),
    }
)


def find_revealing_terms(
    docs: DataFrame, least_share: float, min_clusters: int
) -> DataFrame:
    """Return each ``term`` hash that discloses at least ``least_share`` of an entity, with its maximum ``share``.

    A single co-occurrence with an identifier makes any rare word look revealing. A term is therefore scored against an
    entity only if they co-occur in at least ``min_clusters`` near-duplicate clusters, or if the entity is an email
    address containing a term that the same text also uses outside email addresses.
    """
    with scratch(docs.sparkSession) as steps:
        term_stats = map_texts(
            docs.select(sanitize_text().alias("text")),
            _compute_term_stats,
            _TERM_STATS_SCHEMA,
        )
        term_stats = steps.store(
            term_stats.withColumn("text_id", monotonically_increasing_id())
        )
        num_docs = term_stats.agg(F.sum("texts")).first()[0] or 1
        partial_counts = term_stats.filter("texts IS NOT NULL").selectExpr(
            "inline(arrays_zip(terms, holders)) AS (term, n)"
        )
        doc_freqs = partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))

        doc_stats = term_stats.filter("texts IS NULL")
        entity_counts = steps.store(_count_entities(doc_stats))
        recurring_pairs = _find_recurring_pairs(
            doc_stats, entity_counts, min_clusters, steps
        )
        # Drop the entity and deduplicate, so a term that co-occurs with every entity adds only a few rows to the join.
        evidence = (
            recurring_pairs.unionByName(
                _find_address_term_pairs(doc_stats, entity_counts)
            )
            .drop("entity")
            .distinct()
        )

        # Add one to the document count so that an entity present in every text still has positive information content.
        information_content = log((num_docs + 1) / col("with_entity"))
        pmi = information_content + expr(
            "ln(wordings / (wordings + greatest(with_term - with_both, 0)))"
        )
        shares = (
            evidence.join(doc_freqs, "term")
            .groupBy("term")
            .agg(F.max(pmi / information_content).alias("share"))
        )
        return materialize_to_parquet(shares.filter(col("share") >= least_share))


def hash_distinct_terms(terms: Words) -> pa.Array:
    """Return the hashes of each text's distinct terms, as used by ``find_revealing_terms``."""
    rows, term_indices, _ = terms.bags()
    return to_list_array(
        terms.hashes().view(np.int64)[term_indices],
        np.searchsorted(rows, np.arange(len(terms.bounds))),
    )


def _count_entities(doc_stats: DataFrame) -> DataFrame:
    """Return each entity's document frequency and a digest of the ids of the texts that contain it."""
    mentions = doc_stats.select("text_id", explode("entities").alias("entity"))
    text_ids_digest = bit_xor(xxhash64("text_id")).alias("which")
    return mentions.groupBy("entity").agg(
        count("*").alias("with_entity"), text_ids_digest
    )


def _find_recurring_pairs(
    doc_stats: DataFrame, entity_counts: DataFrame, min_clusters: int, steps: Scratch
) -> DataFrame:
    """Find (entity, term) pairs that co-occur in at least ``min_clusters`` clusters, pruning rarer entities first."""
    # Entities that occur in exactly the same texts, as in a duplicated directory, need only one representative.
    entity_groups = entity_counts.filter(col("with_entity") >= min_clusters).groupBy(
        "with_entity", "which"
    )
    representatives = steps.store(
        entity_groups.agg(F.min("entity").alias("entity")).drop("which")
    )
    mentions = doc_stats.select("text_id", "bands", explode("entities").alias("entity"))
    clustered = steps.store(
        _with_wording_clusters(balanced_join(mentions, representatives, ["entity"]))
    )

    cluster_count = count_distinct("wording").alias("wordings")
    has_min_clusters = col("wordings") >= min_clusters
    eligible_entities = steps.store(
        clustered.groupBy("entity")
        .agg(cluster_count)
        .filter(has_min_clusters)
        .select("entity")
    )
    cooccurrences = balanced_join(clustered, eligible_entities, ["entity"]).join(
        doc_stats.select("text_id", "terms"), "text_id"
    )
    by_pair = cooccurrences.withColumn("term", explode("terms")).groupBy(
        "entity", "with_entity", "term"
    )
    return by_pair.agg(count("*").alias("with_both"), cluster_count).filter(
        has_min_clusters
    )


def _with_wording_clusters(mentions: DataFrame) -> DataFrame:
    """Replace ``bands`` with a ``wording`` cluster id, grouping an entity's mentions connected by shared LSH bands."""
    nodes = mentions.withColumn("node", xxhash64("entity", "text_id"))
    node_bands = nodes.withColumn("band", explode("bands"))
    clusters = connected_components(
        node_bands.selectExpr("node AS left_id", "xxhash64(entity, band) AS right_id")
    )
    return (
        nodes.drop("bands").join(clusters.toDF("node", "wording"), "node").drop("node")
    )


def _find_address_term_pairs(
    doc_stats: DataFrame, entity_counts: DataFrame
) -> DataFrame:
    """Pair email addresses with their reused terms.

    Such a term occurs in every text that contains the address, and those texts count as a single cluster.
    """
    pairs = doc_stats.select(inline("spelled")).distinct().join(entity_counts, "entity")
    return pairs.selectExpr(
        "entity", "with_entity", "term", "with_entity AS with_both", "1L AS wordings"
    )


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_texts = [], 0
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(_compute_document_stats(batch["text"])), _TERM_STATS_ARROW_SCHEMA
        )
        buffer.append(
            np.unique(
                hash_distinct_terms(split_terms(batch["text"])).flatten().to_numpy(),
                return_counts=True,
            )
        )
        num_texts += len(batch)
        if sum(len(hashes) for hashes, _ in buffer) >= _MAX_BUFFERED_TERMS:
            yield _merge_term_counts(buffer, num_texts)
            buffer, num_texts = [], 0
    if buffer:
        yield _merge_term_counts(buffer, num_texts)


def _merge_term_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]], num_texts: int
) -> pa.RecordBatch:
    hashes, counts = map(np.concatenate, zip(*partial_counts))
    terms, term_indices = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(term_indices, counts).astype(np.int64)
    return pa.RecordBatch.from_pylist(
        [{"texts": num_texts, "terms": terms, "holders": doc_freqs}],
        _TERM_STATS_ARROW_SCHEMA,
    )


def _compute_document_stats(texts: pa.Array) -> Iterator[dict]:
    """Yield a statistics record for each text that contains identifiers."""
    matches = list(texts_with_identifiers(texts))
    if not matches:
        return
    terms = split_terms(texts.take([row for row, _, _ in matches]))
    hashes = terms.hashes()
    trigrams, _ = terms.shingles(hashes, 3)
    for (_, text, spans), start, end in zip(matches, terms.bounds, terms.bounds[1:]):
        distinct_terms, counts = np.unique(
            hashes.view(np.int64)[terms.index[start:end]], return_counts=True
        )
        yield {
            "terms": distinct_terms,
            "entities": list(
                {_hash_text(normalize_identifier(text, span)) for span in spans}
            ),
            "bands": _compute_lsh_bands(trigrams[start:end]),
            "spelled": _find_reused_address_terms(
                text, spans, dict(zip(distinct_terms.tolist(), counts.tolist()))
            ),
        }


def _compute_lsh_bands(trigrams: np.ndarray) -> np.ndarray:
    max_hash = np.iinfo(np.uint64).max
    minhashes = np.array(
        [
            [(trigrams * factor).min(initial=max_hash) for factor in band]
            for band in _MINHASH_MULTIPLIERS
        ]
    )
    return splitmix64(minhashes).sum(axis=1).view(np.int64)


def _find_reused_address_terms(
    text: str, spans: list[Span], term_counts: dict[int, int]
) -> list[tuple[int, int]]:
    """Return (address, term) hash pairs for email address terms that the text also uses outside addresses."""
    addresses = [
        (_hash_text(normalize_identifier(text, span)), extract_email_terms(text, span))
        for span in spans
    ]
    pairs = [
        (entity, _hash_text(term)) for entity, terms in addresses for term in terms
    ]
    address_term_counts = Counter(term for _, term in pairs)
    return list(
        {
            (entity, term)
            for entity, term in pairs
            if term_counts.get(term, 0) > address_term_counts[term]
        }
    )


def _hash_text(text: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(text.encode()), signed=True)
