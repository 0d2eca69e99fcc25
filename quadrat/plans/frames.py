"""Utilities for creating, combining and partitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow yields a local relation that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns via a single-element generator so Catalyst does not inline them at every reference."""
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before any AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def num_fan_out_partitions(df: DataFrame) -> int:
    """Return the partition count for data that is small in bytes but expensive to process per row."""
    return min(
        num_shuffle_partitions(df), 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned scan or checkpoint so that expensive per-row work uses every core.

    Large inputs already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )
