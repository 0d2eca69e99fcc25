"""Streaming file sources with explicit schemas. Files must be added atomically, for example by a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from quadrat.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a raw table, such as ``trips`` or ``trip_lines``, oldest first."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(folder)
    )


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as ``file_name, line`` rows, oldest file first."""
    lines_df = (
        _build_stream_reader(spark, files_per_batch).schema("value string").text(folder)
    )
    return lines_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("line")
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
