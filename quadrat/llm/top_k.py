"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are hash-partitioned into shards that fit in one task. Each shard sorts its vectors once per dimension and
processes all queries in blocks: it scans the sorted lists best-first, scores each new vector, and stops a query once
the upper bound on unseen scores falls below its k-th best score. The per-shard results are then merged. Searches over
few or correlated dimensions terminate early; many independent dimensions require scanning most of a shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, size

from quadrat.llm.arrays import distinct, concat_bucket_batches
from quadrat.llm.corpus import bucket_count

_QUERIES_PER_BLOCK = 256
_READS_PER_STEP = 8_192
_LONG = np.iinfo(np.int64)


def fixed_point_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantized as ``floor(scale * x)``. Skip embeddings with null, NaN or inf."""
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return embeddings.filter(is_finite).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale}D * x)) AS vector"
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` top candidates per query, excluding self-matches, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by ascending id. Shorter vectors, including
    empty ones, are zero-padded, and scores are clamped to the int64 range. Rows with a null id, vector or element are
    dropped; duplicate ids keep the lexicographically greatest vector. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    num_rows, num_dims = candidates.agg(count("*"), F.max(size("vector"))).first()
    num_shards = bucket_count(candidates, 8 * num_rows * (num_dims or 1))

    hash_shard = f"pmod(hash(vec_id), {num_shards})"
    all_shards = f"explode(sequence(0, {num_shards - 1}))"
    sharded = candidates.selectExpr(
        "*", "false AS is_query", f"{hash_shard} AS shard"
    ).unionByName(queries.selectExpr("*", "true AS is_query", f"{all_shards} AS shard"))
    partitioned = sharded.repartitionById(num_shards, "shard").sortWithinPartitions(
        "is_query"
    )
    matches = partitioned.mapInArrow(
        partial(_search_shard, k=k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """The vectors of one shard, ordered by id, with a sorted index for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0).astype(np.int32)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return this shard's top ``k`` vectors for each query in a block."""
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        list_mask = signed_parts.any(axis=0)
        list_mask[0] = True
        active = np.arange(len(queries))
        top_k = np.empty((3, 0), np.int64)
        kth_score = np.full(len(queries), _LONG.min)
        kth_row = np.full(len(queries), len(self.ids))
        for rows, frontier in self.sorted_access(list_mask):
            scores = _inner_products(queries[active], self.vectors[rows])
            cutoff = kth_score[active, None]
            is_better = (scores > cutoff) | (scores == cutoff) & (
                rows < kth_row[active, None]
            )
            query_idx, row_idx = np.nonzero(
                is_better & (self.ids[rows] != query_ids[active, None])
            )
            top_k = np.hstack(
                [top_k, [active[query_idx], scores[query_idx, row_idx], rows[row_idx]]]
            )
            top_k = top_k[:, np.lexsort((top_k[2], ~top_k[1], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            filled_queries, score, row = top_k[:, rank == k - 1]
            kth_score[filled_queries], kth_row[filled_queries], top_k = (
                score,
                row,
                top_k[:, rank < k],
            )

            # Stay active on equality: an unseen vector with the same score could win the tie-break on id.
            active = active[
                kth_score[active]
                <= _inner_products(signed_parts[active], frontier[None])[:, 0]
            ]
            if not len(active):
                break
        return pa.record_batch(
            {
                "query_id": query_ids[top_k[0]],
                "vec_id": self.ids[top_k[2]],
                "score": top_k[1],
            }
        )

    def sorted_access(
        self, list_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scan the selected lists, yielding the newly seen rows and the frontier values at each step.

        ``list_mask`` covers all descending lists followed by all ascending lists.
        """
        dimensions = np.tile(np.arange(self.vectors.shape[1]), 2)
        unseen, depth = np.ones(len(self.ids), bool), 0
        while unseen.any():
            step = slice(
                depth, depth + max(1, min(depth, _READS_PER_STEP // len(dimensions)))
            )
            scanned = np.hstack([self.rising[::-1][step], self.rising[step]])
            rows = distinct(scanned[:, list_mask].ravel())
            yield rows[unseen[rows]], self.vectors[scanned[-1], dimensions]
            unseen[rows], depth = False, step.stop


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    non_null = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    typed = non_null.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return typed.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_shard(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Run the top-k search on one shard. The input must be sorted with all candidates before the first query."""
    candidate_batches, index = [], None
    for batch in batches:
        candidate_batches.append(batch.filter(pc.invert(batch["is_query"])))
        queries = batch.filter(batch["is_query"])
        if len(queries) and index is None:
            shard = concat_bucket_batches(candidate_batches)
            if shard is None:
                return
            candidate_batches.clear()
            shard = shard.sort_by("vec_id")
            num_dims = max(1, pc.max(shard["vector"].value_lengths()).as_py())
            index = SortedLists(
                shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], num_dims)
            )
        for start in range(0, len(queries), _QUERIES_PER_BLOCK):
            block = queries.slice(start, _QUERIES_PER_BLOCK)
            yield index.search(
                block["vec_id"].to_numpy(), _to_matrix(block["vector"], num_dims), k
            )


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(num_dims, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles when lossless and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max(initial=0)
        * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)
