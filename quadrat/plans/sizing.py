"""Determine broadcast eligibility and task counts from measured sizes rather than optimizer estimates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quadrat.plans.frames import num_fan_out_partitions
from quadrat.settings import BROADCAST_BYTES, ROWS_PER_SLICE

_FIELD_BYTES = 8
_HASHED_ROWS_PER_TASK = 300_000


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size: a fixed-width slot per field, plus any variable-length data."""
    size_exprs = [f"{_FIELD_BYTES * (1 + len(df.columns))}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            # Each slot of a nested value serializes to at least two JSON characters.
            size_exprs.append(
                f"coalesce({_FIELD_BYTES // 2}L * octet_length(to_json(`{field.name}`)), 0)"
            )
    return expr(" + ".join(size_exprs))


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Measure ``df`` in one pass and return whether ``copies`` times its size is within the broadcast threshold."""
    return copies * (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= BROADCAST_BYTES.of(df)


def estimate_task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the tasks needed to utilize the cluster and fit each partition of narrow rows in a hash table.

    Pass a known ``row_count``, or an upper bound on it, to skip counting the rows.
    """
    row_count = df.count() if row_count is None else row_count
    target_parallelism = min(
        num_fan_out_partitions(df), math.ceil(row_count / ROWS_PER_SLICE.of(df))
    )
    return max(1, target_parallelism, math.ceil(row_count / _HASHED_ROWS_PER_TASK))
