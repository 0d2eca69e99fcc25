"""Turn raw documents into packed training sequences in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables. All but the
last preserve their input columns, including extra columns of any name. Every stage processes text of any length
without truncation, treats null text as empty, and returns no rows for empty input. Duplicate rows are treated
identically, except in near-duplicate removal, which keeps only one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from quadrat.llm import queries
from quadrat.llm.jaccard_join import drop_near_duplicates
from quadrat.llm.mixing import mix_sources, with_token_count_and_topic
from quadrat.llm.packing import pack_pieces
from quadrat.llm.sanitising import sanitise
from quadrat.llm.toxicity import drop_toxic
from quadrat.plans.lineage import scratch, materialize_to_parquet
from quadrat.session import build_session
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the confirmed toxic texts in ``sf_dir``, regardless of ID."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are kept; null IDs are dropped."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars`` where the text changes. No rows are dropped."""
    sanitised = sanitise(docs.select(struct("*").alias("doc"), "text"))
    text = col("sanitised")
    redacted = (
        col("doc")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return sanitised.select(
        when(size("spans") > 0, redacted).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportions. A null source or language forms its own group."""
    profiles = with_token_count_and_topic(
        docs.select(struct("*").alias("doc"), "doc_id", "source", "lang", "text")
    )
    mixed = mix_sources(
        materialize_to_parquet(profiles.drop("text")),
        queries.MIX_TARGETS,
        queries.MIX_TOKEN_SHARE,
    )
    return mixed.filter("selected").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and sequence position. Null text yields only the end token."""
    return pack_pieces(queries.tokenize_with_checksums(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then write and return the final result.

    Each stage is materialized as Parquet on shared storage, so losing an executor recomputes at most one stage.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoints:
        for _, stage in intermediate_stages:
            docs = checkpoints.advance("documents", stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            resolve_output_folder(spark, output, "sequences"),
        )


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
