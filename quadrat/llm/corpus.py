"""Shared Spark helpers for the operators: text loading, partition sizing and training data sampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from quadrat.llm.arrays import release_memory, iter_text_slices
from quadrat.plans.frames import num_shuffle_partitions, create_local_df
from quadrat.settings import Setting

BUCKET_BYTES = Setting("spark.quadrat.llm.bucketBytes", 32 * 1024 * 1024)
"""Target input size for a task that buffers all of its rows. The task needs about five times this much memory."""

_MIN_BUCKET_BYTES = 64 * 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Corpus(NamedTuple):
    """A ``doc_id, text`` DataFrame with unique ids and no nulls, and its total text size in bytes."""

    rows: DataFrame
    text_bytes: int


class SampleLimits(NamedTuple):
    """Hard limits on the row count and byte size of a training sample. Texts are never truncated to fit."""

    rows: int = 20_000
    text_bytes: int = 16 * 1024 * 1024


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def build_corpus(docs: DataFrame) -> Corpus:
    """Drop null ids, deduplicate by id keeping the maximum text value, and compute the total text size."""
    df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = df.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max(octet_length("text")).alias("bytes")
    )
    max_rows_per_id, text_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()
    if (max_rows_per_id or 0) > 1:
        df = df.groupBy("doc_id").agg(F.max("text").alias("text"))
    return Corpus(df, text_bytes or 0)


def bucket_count(df: DataFrame, total_bytes: float) -> int:
    """Return a bucket count high enough to fit each bucket in memory and use the cluster's parallelism."""
    parallelism = min(
        num_shuffle_partitions(df), math.ceil(total_bytes / _MIN_BUCKET_BYTES)
    )
    return max(1, parallelism, math.ceil(total_bytes / BUCKET_BYTES.of(df)))


def map_texts(
    df: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, splitting each batch into slices based on its ``text`` column."""
    _limit_arrow_batches(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        release_memory()

    return df.mapInArrow(apply_to_slices, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one slice at a time. Its first argument must be the text column."""
    _limit_arrow_batches(SparkSession.active())

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    return arrow_udf(apply_to_slices, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def collect_training_sample(df: DataFrame, size: SampleLimits) -> pa.Table:
    """Collect a uniform sample of distinct rows, determined only by their content. Requires a ``text`` column."""
    hashed_df = df.withColumn("lot", xxhash64(*df.columns))
    sizes_df = hashed_df.select("lot", octet_length("text").alias("bytes")).filter(
        col("bytes") <= size.text_bytes // 2
    )
    candidates = sizes_df.distinct().orderBy("lot").limit(size.rows).collect()
    cumulative_bytes = accumulate(row.bytes for row in candidates)
    sample_keys = [
        (row.lot,)
        for row, total in zip(candidates, cumulative_bytes)
        if total <= size.text_bytes
    ]
    sample_df = hashed_df.join(
        broadcast(create_local_df(df.sparkSession, sample_keys, "lot bigint")),
        "lot",
        "left_semi",
    )
    sample = sample_df.distinct().toArrow().sort_by("lot").drop_columns("lot")
    release_memory()
    return sample


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Spark keeps several off-heap copies of its default 64 MB batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
