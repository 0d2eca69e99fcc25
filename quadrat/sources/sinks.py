"""Writers for reports and tables. Each overwrites the output of a previous or interrupted run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

# Preserve strings exactly: do not trim whitespace, and escape quotes by doubling them (RFC 4180).
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write headerless CSV, one file per partition, and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_OPTIONS, multiLine="true")
        .csv(path)
    )


def write_ordered_csv(
    report: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> None:
    """Write the given ``columns`` of a report as a single sorted CSV file.

    Repartitioning keeps upstream stages parallel. The sort comes afterwards because shuffles do not preserve order.
    """
    write_csv(
        report.repartition(1).sortWithinPartitions(*order_by).select(*columns), path
    )


def write_ordered_csv_by_group(
    group_key: str,
    report: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> None:
    """Write one sorted CSV file per ``group_key`` partition. Existing partitions for other values are deleted."""
    sorted_df = (
        report.repartition(group_key)
        .sortWithinPartitions(group_key, *order_by)
        .select(group_key, *columns)
    )
    writer = sorted_df.write.mode("overwrite").options(
        **CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(group_key).csv(path)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one line of plain text for each row."""
    df.select(line).write.mode("overwrite").text(path)


def write_count_report(count_df: DataFrame, query_name: str, path: str) -> DataFrame:
    """Write the query name and the single ``count`` in ``count_df`` as two lines, and return the saved rows."""
    lines = array(lit(query_name), col("count").cast("string"))
    return write_csv(count_df.select(explode(lines).alias("line")), path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back with the original schema, even if it is empty."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
