"""Equi-joins that handle skewed join keys.

Adaptive query execution splits partitions by input size, but a spatial key with a few megabytes on both sides
can yield billions of pairs. Hot keys are therefore detected by row count and salted on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from quadrat.plans.frames import (
    num_fan_out_partitions,
    num_shuffle_partitions,
    create_local_df,
)
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.sizing import fits_broadcast
from quadrat.settings import ROWS_PER_SLICE

SAMPLE_ROWS_PER_SLICE = 50
SLICES_PER_TASK = 4
# A key in a broadcast table is high-fanout if it has more than a quarter of a slice's rows.
FANOUT_THRESHOLDS_PER_SLICE = 4
# Caps the size of the broadcast hot-key table. Remaining keys have a negligible share and are joined unsalted.
MAX_HOT_KEYS = 100_000
SALT_COLUMNS = ("_slice", "_task")

JoinFunction = Callable[..., DataFrame]
"""A join function that is called like ``balanced_join``."""


def balanced_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup`` if its measured size allows and salting otherwise.

    ``lookup`` is evaluated more than once, so checkpoint it first if it is expensive to compute.
    """
    return choose_join_strategy(lookup)(rows, lookup, keys, how)


def choose_join_strategy(lookup: DataFrame, copies: int = 1) -> JoinFunction:
    """Measure ``lookup`` once and return a join function suitable for lookups up to ``copies`` times its size."""
    return broadcast_join if fits_broadcast(lookup, copies) else salted_join


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key to distribute its pairs over a grid of tasks.

    Each row is assigned to one slice (salt bucket) on its own side and replicated to every slice on the other, so
    each pair is produced exactly once. The salt is a hash of the row and its partition id, which spreads out
    duplicates and is deterministic across task retries.

    ``left`` may be a streaming DataFrame. Streams cannot be sampled, so only hot keys in ``right`` are then salted.
    An inner join skips sampling if given ``loads``: the hot keys with their ``_left_rows, _right_rows`` counts.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    static_left = (
        create_local_df(left.sparkSession, [], left.select(*keys).schema.toDDL())
        if left.isStreaming
        else left
    )
    tasks = num_shuffle_partitions(left)
    if loads is None or how == "left":
        loads = _estimate_key_counts(
            static_left, right, keys, split_right=how == "inner"
        )
    slice_counts = eager_checkpoint(_compute_hot_key_slices(loads, keys, tasks))
    if slice_counts.isEmpty():
        return merge_join(left, right, keys, how)
    salted_left = _salt(left, slice_counts, keys, tasks, own="left", other="right")
    salted_right = _salt(right, slice_counts, keys, tasks, own="right", other="left")
    return salted_left.join(
        salted_right.hint("merge"), [*keys, *SALT_COLUMNS], how
    ).drop(*SALT_COLUMNS)


def salt_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Salt and co-partition both sides as an inner ``salted_join`` would.

    A subsequent join on ``keys``, ``SALT_COLUMNS`` and any additional columns needs no further shuffle.
    """
    loads = _estimate_key_counts(left, right, keys, split_right=True)
    # Collect only the keys that need multiple slices; there are at most a few per task.
    split_keys = _compute_hot_key_slices(loads, keys, tasks).filter(
        "_left_slices * _right_slices > 1"
    )
    slice_counts = create_local_df(
        left.sparkSession, split_keys.collect(), split_keys.schema.toDDL()
    )
    return _salt(left, slice_counts, keys, tasks, "left", "right"), _salt(
        right, slice_counts, keys, tasks, "right", "left"
    )


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join on keys that are not skewed."""
    return left.join(right.hint("merge"), list(keys), how)


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a broadcast join with a ``lookup`` already known to be within the broadcast threshold."""
    return rows.join(broadcast(lookup), list(keys), how)


def repartition_high_fanout_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition rows whose key has many matches in ``lookup``, ahead of a broadcast join.

    Files are often sorted by location, so one task would otherwise produce all pairs for a dense area. Other rows
    are not shuffled. High-fanout keys are few, since each accounts for many rows of a broadcast-sized table.
    """
    fraction = min(1.0, SAMPLE_ROWS_PER_SLICE / ROWS_PER_SLICE.of(rows))
    sample_counts = lookup.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys_arrow = (
        sample_counts.filter(
            col("count")
            > fraction * ROWS_PER_SLICE.of(rows) / FANOUT_THRESHOLDS_PER_SLICE
        )
        .drop("count")
        .toArrow()
    )
    if not len(hot_keys_arrow):
        return rows
    hot_keys = rows.sparkSession.createDataFrame(hot_keys_arrow)
    hot_rows, other_rows = (
        broadcast_join(rows, hot_keys, keys, how) for how in ("left_semi", "left_anti")
    )
    return other_rows.unionByName(hot_rows.repartition(num_fan_out_partitions(rows)))


def _estimate_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], split_right: bool
) -> DataFrame:
    """Estimate row counts per key on each splittable side. Sampling affects only load balancing, not results."""
    fraction = min(1.0, SAMPLE_ROWS_PER_SLICE / ROWS_PER_SLICE.of(left))
    left_sample = left.sample(fraction, seed=0).selectExpr(*keys, "true AS _is_left")
    right_sample = (
        right.sample(fraction, seed=0)
        .selectExpr(*keys, "false AS _is_left")
        .filter(lit(split_right))
    )
    return (
        left_sample.unionByName(right_sample)
        .groupBy(*keys)
        .agg(
            expr(f"count_if(_is_left) / {fraction}D AS _left_rows"),
            expr(f"count_if(NOT _is_left) / {fraction}D AS _right_rows"),
        )
    )


def _compute_hot_key_slices(
    loads: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Compute the number of slices on each join side for the hottest keys."""
    size_exprs = [
        f"greatest(_{side}_rows / {ROWS_PER_SLICE.of(loads)}D, 1) AS _{side}"
        for side in ("left", "right")
    ]
    hot_keys = (
        loads.selectExpr(*keys, *size_exprs)
        .selectExpr("*", "_left * _right AS _work")
        .filter("_work > 1")
        .orderBy(desc("_work"))
        .limit(MAX_HOT_KEYS)
    )
    # Each slice replicates rows, so cap a key's slices by its share of output pairs or input rows, whichever is larger.
    share_expr = "greatest(_work / sum(_work) OVER (), (_left + _right) / sum(_left + _right) OVER ())"
    key_budgets = hot_keys.selectExpr(
        "*", f"{SLICES_PER_TASK * tasks} * {share_expr} AS _budget"
    )
    slice_exprs = [
        f"int(ceil(least(_{side}, _{side} * sqrt(_budget / _work), _budget))) AS _{side}_slices"
        for side in ("left", "right")
    ]
    return key_budgets.selectExpr(*keys, *slice_exprs)


def _salt(
    rows: DataFrame,
    slice_counts: DataFrame,
    keys: Sequence[str],
    tasks: int,
    own: str,
    other: str,
) -> DataFrame:
    """Salt one join side and assign each key's slices to consecutive partitions.

    With hash partitioning, slices would collide or be coalesced by AQE because of their small size.
    """
    row_hash = F.hash(spark_partition_id(), *rows.columns)
    salted = (
        rows.join(broadcast(slice_counts), list(keys), "left")
        .fillna(1, ["_left_slices", "_right_slices"])
        .withColumn(f"_{own}_salt", pmod(row_hash, col(f"_{own}_slices")))
        .selectExpr("*", f"explode(sequence(0, _{other}_slices - 1)) AS _{other}_salt")
        .select(
            *rows.columns,
            expr("_left_salt * _right_slices + _right_salt").alias("_slice"),
        )
    )
    # Cast the keys so both sides produce the same hash, even if their key types differ.
    key_hash = F.hash(
        *[col(key).cast(slice_counts.schema[key].dataType) for key in keys]
    ).cast("long")
    partition_id = pmod(key_hash + col("_slice"), lit(tasks)).cast("int")
    return salted.withColumn("_task", partition_id).repartitionById(tasks, "_task")
