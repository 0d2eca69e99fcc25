"""Top-k and ranking operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, greatest, lit, log2

from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import choose_join_strategy

BANDS_PER_DOUBLING = 64


def top_ranked(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows sorted by ``order_by``, overall or per ``by`` group, numbered from 1 in ``rank_col``.

    In both cases Spark keeps only ``k`` rows per task and group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)


def value_positions(df: DataFrame, value_col: str) -> DataFrame:
    """Return ``rows_above`` and ``rows_equal`` counts per distinct non-null value. Values must be non-negative.

    Running totals are computed within narrow log-scale buckets. Only the bucket totals pass through a single task,
    and the range of doubles spans fewer than 140,000 buckets.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(count("*").alias("rows_equal"))
        .withColumn(
            "_band", floor(log2(greatest(value_col, lit(1e-300))) * BANDS_PER_DOUBLING)
        )
    )
    bucket_offsets = (
        histogram.groupBy("_band")
        .agg(F.sum("rows_equal").alias("_rows"))
        .selectExpr(
            "_band", "sum(_rows) OVER (ORDER BY _band DESC) - _rows AS _above_band"
        )
    )
    offset_in_bucket = f"sum(rows_equal) OVER (PARTITION BY _band ORDER BY {value_col} DESC) - rows_equal"
    return histogram.join(broadcast(bucket_offsets), "_band").selectExpr(
        value_col, f"_above_band + {offset_in_bucket} AS rows_above", "rows_equal"
    )


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``value_col``.

    Values must be non-negative. Null values get a null rank.
    """
    df = eager_checkpoint(df)
    ranks = value_positions(df, value_col).selectExpr(
        value_col, f"rows_above + 1 AS {rank_col}"
    )
    return choose_join_strategy(df)(df, ranks, [value_col], "left").select(
        *df.columns, rank_col
    )
