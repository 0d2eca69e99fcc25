"""Jobs that run each operator on a folder of Parquet tables. Each takes ``(spark, folder)`` and returns a summary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from quadrat.llm.extraction import fit_token_weights, with_main_text
from quadrat.llm.identifiers import IDENTIFIER_KINDS
from quadrat.llm.jaccard_join import find_near_duplicate_groups
from quadrat.llm.language import declared_language, fit_text_model, identify_languages
from quadrat.llm.mixing import mix_sources, with_token_count_and_topic
from quadrat.llm.packing import pack_pieces
from quadrat.llm.quality import fit_quality_model, with_quality
from quadrat.llm.sanitising import sanitise
from quadrat.llm.suffix_dedup import find_repeated_words, remove_repeated_passages
from quadrat.llm.tokens import tokenize_documents
from quadrat.llm.top_k import fixed_point_vectors, top_inner_products
from quadrat.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.lineage import materialize_to_parquet
from quadrat.plans.skew import balanced_join

TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.3
# Shares are proportional to token counts raised to these exponents, boosting small sources most and rare topics least.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIX_TOKEN_SHARE = 0.6


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate matching the fixed quarter of ids whose toxicity labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a positive-unlabelled model with confirmed toxic documents as positives and the corpus as unlabelled.

    Non-toxic labels are used only to estimate the class prior.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .filter("toxic IN (0, 1)")
    )
    toxic_docs = balanced_join(
        docs, labels.filter("toxic = 1").select("doc_id"), ["doc_id"]
    )
    return fit_toxicity(
        toxic_docs, docs, class_prior=labels.agg(avg("toxic")).first()[0] or 0.0
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_documents`` and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = tokenize_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language from its markup, its URL and a text model trained on the documents."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    return identify_languages(
        _pages_with_text(spark, folder).withColumn("declared", declared_language()),
        model,
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences, with a checksum in place of its token ids."""
    return pack_pieces(
        tokenize_with_checksums(
            ensure_parallelism(read_table(spark, folder, "documents")), tokenizer_dir
        ).drop("ids")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return _pages_with_text(spark, folder).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and whether its label was held out from training."""
    scored = with_toxicity(
        ensure_parallelism(read_table(spark, folder, "documents")),
        toxicity_model(spark, folder),
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule-based signals, filter decision and predicted probability of good quality."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = with_quality(
        ensure_parallelism(docs),
        fit_quality_model(balanced_join(docs, labels, ["doc_id"])),
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality_score")


def nearest_embeddings(
    spark: SparkSession, folder: str, query_stride: int = 100
) -> DataFrame:
    """Return the top ten neighbours by inner product for each embedding whose id is divisible by ``query_stride``."""
    vectors = fixed_point_vectors(read_table(spark, folder, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_stride == 0), vectors
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is in duplicate passages of at least 400 bytes, with a digest of the rest.

    ``n_repeated_words`` counts words in duplicate passages of over 50 words, including passages below the byte
    threshold for removal.
    """
    docs = read_table(spark, folder, "documents")
    word_counts = (
        find_repeated_words(docs)
        .groupBy("doc_id")
        .agg(expr("sum(end - start) AS n_repeated_words"))
    )
    removal_stats = remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return removal_stats.join(
        word_counts.hint("shuffle_hash"), "doc_id", "left"
    ).fillna({"n_repeated_words": 0})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's source, language, topic, token count, sampling probability and selection flag."""
    annotated_docs = with_token_count_and_topic(read_table(spark, folder, "documents"))
    doc_metadata = materialize_to_parquet(
        annotated_docs.select("doc_id", *MIX_TARGETS, "n_tokens")
    )
    return mix_sources(doc_metadata, MIX_TARGETS, MIX_TOKEN_SHARE)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a digest of their spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    ]
    digest = sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
        "base_sha256"
    )
    sanitised = sanitise(ensure_parallelism(read_table(spark, folder, "documents")))
    return sanitised.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def _pages_with_text(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "pages")
    return with_main_text(ensure_parallelism(pages), fit_token_weights(pages))
