"""Pack document pieces into training sequences with as little padding as possible."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
)

from quadrat.llm.bin_completion import pack_sizes
from quadrat.plans.lineage import materialize_to_parquet

_MIN_SEARCH_STEPS = 500_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    pool_pieces: int = 25_000,
    steps_per_piece: int = 40,
) -> DataFrame:
    """Assign each piece (``doc_id, piece, length``) a ``sequence_id`` and an ``offset``, contiguous from 0.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, each with a representative length distribution.
    One task packs each pool using bin completion. ``steps_per_piece`` bounds the search but never causes pieces to be
    left out. The tasks do not receive token ids; to keep them out of all shuffles, drop them first.

    Every row is assigned once, even with a null or duplicate id, and pieces of equal length are assigned in id order.
    Rows whose length is null or outside 1 to ``capacity`` get nulls. Existing columns are preserved, except that
    those named like the new ones are replaced. Empty input gives empty output.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed_rows = materialize_to_parquet(
        rows.withColumn("number", monotonically_increasing_id())
    )
    lengths = indexed_rows.select("number", "row.doc_id", "row.piece", "row.length")
    valid_pieces = lengths.filter(col("length").between(1, capacity))
    num_pools = max(1, math.ceil(valid_pieces.count() / pool_pieces))

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool, capacity, max(_MIN_SEARCH_STEPS, steps_per_piece * len(pool))
        )

    pooled = valid_pieces.withColumn(
        "pool", pmod(F.hash(coalesce("doc_id", "number"), "piece"), lit(num_pools))
    )
    # Pools are small but CPU-intensive, so their partitions must not be coalesced into fewer tasks.
    by_pool = pooled.repartitionById(num_pools, "pool").groupBy("pool")
    assignments = by_pool.applyInArrow(
        pack_group, "number bigint, sequence_id bigint, offset bigint"
    )
    return indexed_rows.join(assignments.hint("shuffle_hash"), "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        ids,
        expr("pieces.doc_id AS doc_ids"),
        expr("pieces.length AS lengths"),
    )


def _pack_pool(pool: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    # Input order is not guaranteed, so sort to keep the result deterministic across task retries.
    pool = pool.sort_by(
        [(name, "descending") for name in ("doc_id", "piece", "number")]
    )
    lengths = pool["length"].to_pylist()
    unassigned_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        unassigned_by_length[length].append(row)

    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, sizes in enumerate(
        pack_sizes(lengths, capacity, max_steps), start=pool["pool"][0].as_py() << 32
    ):
        offset = 0
        for size in sizes:
            row = unassigned_by_length[size].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += size
    return pa.table(
        {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
