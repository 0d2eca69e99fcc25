"""Exact substring deduplication: remove every repeated passage using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes within one document. Its *anchor* (minimizer) is the position in its
first three quarters where the next eight bytes have the lowest hash. Identical windows have their anchors at the same
offset, and adjacent windows usually share an anchor, so sorting only the suffixes at anchors finds every duplicate:

1. Suffixes with a unique prefix (the ``lead``, a quarter of a window long) are filtered out.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled splitters.
3. Each bucket sorts its suffixes with multikey quicksort, and separately sorts their reversed left contexts. Two
   windows are identical if they fall in the same run in both sort orders.
4. Windows in the first or last run of a bucket are compared across buckets by a 128-bit digest. This handles skew:
   even a passage found in a third of the corpus can be spread over as many buckets as needed.

Repeated word sequences are found the same way, with each word represented by its eight-byte hash.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    when,
)

from quadrat.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    byte_ngrams,
    bytes_of,
    hash_partition,
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
    splitmix64,
    concat_bucket_batches,
)
from quadrat.llm.corpus import bucket_count, build_corpus, map_texts
from quadrat.llm.string_sort import sort_strings
from quadrat.llm.words import split_words
from quadrat.plans.lineage import scratch, materialize_to_parquet

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
_SUFFIX_SCHEMA = "suffix binary, before binary, lot bigint, places array<struct<doc_id: bigint, position: bigint>>, bucket int"
_OCCURRENCES_TYPE = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("position", pa.int64())])
)
_OCCURRENCES_PER_ROW = 32
_WINDOWS_PER_BATCH = 32_768
# A document span. A zero digest marks a confirmed duplicate; any other marks a candidate window still to be compared.
_MATCH_DTYPE = np.dtype(
    [
        ("digest", np.uint64, 2),
        ("doc_id", np.int64),
        ("start", np.int64),
        ("end", np.int64),
    ]
)
_MATCHES_PER_BATCH = 250_000
_SAMPLES_PER_BUCKET = 100
_SPLITTER_BYTES = 24
_WORD_HASH_BYTES = 8

_SortKey = tuple[bytes, bytes, int]
"""Range partition key: the suffix, its reversed left context, and a salt (``lot``) that separates identical keys."""


class _SearchConfig(NamedTuple):
    """Window settings for a duplicate search.

    A window has ``length`` symbols (bytes or word hashes). ``read`` returns the symbols and each text's offsets.
    """

    length: int
    symbol_bytes: int
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

    @property
    def lead(self) -> int:
        """Anchor prefix length in symbols."""
        return max(1, self.length // 4)

    @property
    def lead_bytes(self) -> int:
        """Anchor prefix length in bytes."""
        return self.lead * self.symbol_bytes

    @property
    def window_bytes(self) -> int:
        """Window length in bytes."""
        return self.length * self.symbol_bytes


class _Anchors(NamedTuple):
    """Anchors in the ``data`` of a batch. The windows that share an anchor cover ``start`` to ``end``."""

    data: bytes
    bounds: np.ndarray
    row: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, and ``end`` exclusive) and the ``kept``
    bytes. ``kept`` is binary because a span boundary may split a character. All occurrences are removed, including the
    first. They may overlap or be in the same document, but never cross document boundaries.

    A null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are dropped; rows with
    the same ``doc_id`` are deduplicated by taking the maximum text. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be positive, not {min_bytes}")
    corpus = build_corpus(docs)
    texts = corpus.rows.select("doc_id", col("text").cast("binary"))

    # Both joins reuse this shuffle of the texts, and neither needs a sort.
    texts_by_id = texts.repartition(bucket_count(docs, corpus.text_bytes), "doc_id")
    repeated_spans = _find_repeated_spans(
        texts, texts_by_id, _SearchConfig(min_bytes, 1, bytes_of)
    )
    spans = repeated_spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return map_texts(
        texts_by_id.join(spans.hint("shuffle_hash"), "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def find_repeated_words(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find every sequence of at least ``min_words`` words that occurs more than once, regardless of byte length.

    Returns one row per maximal span: ``doc_id``, ``start`` and ``end`` (exclusive), as zero-based word offsets. Words
    are split on any ASCII whitespace, so line wrapping does not affect matching, and are compared by a 64-bit hash.
    Occurrences, nulls and duplicate ids are handled as in ``remove_repeated_passages``.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    corpus = build_corpus(docs)
    texts_by_id = corpus.rows.repartition(
        bucket_count(docs, corpus.text_bytes), "doc_id"
    )
    repeated_spans = _find_repeated_spans(
        corpus.rows,
        texts_by_id,
        _SearchConfig(min_words, _WORD_HASH_BYTES, _word_hashes),
    )

    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = repeated_spans.withColumn("apart", col("start") > previous_max_end)
    numbered = flagged.withColumn("span", count_if("apart").over(doc_window))
    merged = numbered.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    word_offset_exprs = [
        f"{name} DIV {_WORD_HASH_BYTES} AS {name}" for name in ("start", "end")
    ]
    # Materialize the small result to free the disk space used by the shuffled texts and suffixes.
    return materialize_to_parquet(merged.selectExpr("doc_id", *word_offset_exprs))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.hashes()[words.index], words.bounds


def _find_unique_anchors(
    texts: DataFrame, search: _SearchConfig
) -> tuple[DataFrame, int]:
    """Return each document's anchors with a unique prefix (``lone``), and the total count of all other anchors.

    Listing unique rather than repeated anchors avoids a join on the prefix, so a frequent prefix is never a hot key.
    """
    prefixes = map_texts(
        texts,
        partial(_hash_anchor_prefixes, search=search),
        "lead bigint, doc_id bigint, position bigint",
    )
    location_cols = [
        when(count("*") == 1, F.min(name)).alias(name)
        for name in ("doc_id", "position")
    ]
    prefix_counts = prefixes.groupBy("lead").agg(
        count("*").alias("anchors"), *location_cols
    )
    unique_anchors = materialize_to_parquet(
        prefix_counts.groupBy("doc_id").agg(
            collect_list("position").alias("lone"), F.sum("anchors").alias("n")
        )
    )
    return (
        unique_anchors.drop("n"),
        unique_anchors.filter("doc_id IS NULL").agg(F.sum("n")).first()[0] or 0,
    )


def _build_suffixes(
    texts: DataFrame,
    unique_anchors: DataFrame,
    splitters: list[_SortKey],
    search: _SearchConfig,
) -> DataFrame:
    """Extract the suffix and left context of each non-unique anchor, and assign a ``bucket`` using the splitters."""
    joined = texts.join(unique_anchors.hint("shuffle_hash"), "doc_id", "left")
    return map_texts(
        joined,
        partial(_extract_shared_suffixes, splitters=splitters, search=search),
        _SUFFIX_SCHEMA,
    )


def _choose_splitters(sample: DataFrame, buckets: int) -> list[_SortKey]:
    """Sort the sample in Spark and return evenly spaced keys, truncated unless they fall within a frequent passage."""
    if buckets == 1:
        return []
    with scratch(sample.sparkSession) as scratch_space:
        keys = scratch_space.store(sample.select("suffix", "before", "lot"))
        select_keys = partial(
            _select_evenly_spaced_keys, spacing=max(1, keys.count() // buckets)
        )
        return sorted(
            map(
                tuple,
                keys.orderBy(*keys.columns)
                .mapInArrow(select_keys, keys.schema)
                .collect(),
            )
        )


def _select_evenly_spaced_keys(
    batches: Iterable[pa.RecordBatch], spacing: int
) -> Iterator[pa.RecordBatch]:
    keys = (key for batch in batches for key in zip(*batch.to_pydict().values()))
    splitters = [
        (
            key
            if previous[0].startswith(prefix := key[0][:_SPLITTER_BYTES])
            else (prefix, b"", 0)
        )
        for previous, key in islice(pairwise(keys), spacing // 2, None, spacing)
    ]
    if splitters:
        yield pa.record_batch(
            list(map(list, zip(*splitters))), ["suffix", "before", "lot"]
        )


def _find_repeated_spans(
    texts: DataFrame, texts_by_id: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows.

    ``texts_by_id`` is ``texts`` repartitioned by ``doc_id``.
    """
    unique_anchors, shared_count = _find_unique_anchors(texts, search)
    target_buckets = bucket_count(texts, 2 * search.window_bytes * shared_count)
    sample = texts.sample(
        min(1.0, _SAMPLES_PER_BUCKET * target_buckets / max(shared_count, 1)), seed=0
    )
    splitters = _choose_splitters(
        _build_suffixes(sample, unique_anchors, [], search), target_buckets
    )
    buckets = len(splitters) + 1
    return (
        _build_suffixes(texts_by_id, unique_anchors, splitters, search)
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_compare_within_bucket, search=search, tasks=buckets),
            "task int, findings binary",
        )
        .repartitionById(buckets, "task")
        .mapInArrow(_compare_across_buckets, "doc_id bigint, start bigint, end bigint")
    )


def _find_anchors(texts: pa.Array, search: _SearchConfig) -> _Anchors:
    data, offsets = search.read(texts)
    width = search.length
    window_count = len(data) - width + 1
    first_window_chunks = [np.empty(0, np.int64)]
    position_chunks = [np.empty(0, np.int64)]
    previous_anchor = -1
    for batch_start in range(0, window_count, _WINDOWS_PER_BATCH):
        anchors = batch_start + _select_window_anchors(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1], search
        )
        changes = np.flatnonzero(np.diff(anchors, prepend=previous_anchor))
        first_window_chunks.append(batch_start + changes)
        position_chunks.append(anchors[changes])
        previous_anchor = anchors[-1]

    first_window = np.concatenate(first_window_chunks)
    position = np.concatenate(position_chunks)
    row = np.searchsorted(offsets, position, "right") - 1
    start = np.maximum(first_window, offsets[row])
    end = np.minimum(
        np.append(first_window, window_count)[1:] - 1 + width, offsets[row + 1]
    )
    has_full_window = end - start >= width
    byte_offsets = (
        symbol_offsets[has_full_window] * search.symbol_bytes
        for symbol_offsets in (position, start, end)
    )
    return _Anchors(
        data.tobytes(),
        offsets * search.symbol_bytes,
        row[has_full_window],
        *byte_offsets,
    )


def _select_window_anchors(data: np.ndarray, search: _SearchConfig) -> np.ndarray:
    """Return each window's anchor position, using a doubling sliding minimum over packed (hash, position) keys."""
    candidates_per_window = search.length - search.lead + 1
    position_count = len(data) - search.lead + 1
    ngrams = (
        byte_ngrams(data, min(8, search.lead)) if search.symbol_bytes == 1 else data
    )
    keys = splitmix64(ngrams[:position_count]) << np.uint64(32) | np.arange(
        position_count, dtype=np.uint64
    )
    covered = 1
    while covered < candidates_per_window:
        step = min(covered, candidates_per_window - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32).astype(np.int64)


def _hash_anchor_prefixes(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    prefix_bytes = search.lead_bytes
    for batch in batches:
        anchors = _find_anchors(batch["text"], search)
        hashes = [
            xxhash.xxh3_64_intdigest(anchors.data[position : position + prefix_bytes])
            for position in anchors.position.tolist()
        ]
        yield pa.record_batch(
            {
                "lead": np.array(hashes, np.uint64).view(np.int64),
                "doc_id": batch["doc_id"].take(anchors.row),
                "position": anchors.position - anchors.bounds[anchors.row],
            }
        )


def _extract_shared_suffixes(
    batches: Iterable[pa.RecordBatch], splitters: list[_SortKey], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets, row, position, start, end = _find_anchors(batch["text"], search)
        unique_counts = pc.list_value_length(batch["lone"]).fill_null(0).to_numpy()
        is_shared = ~np.isin(
            position,
            np.repeat(offsets[:-1], unique_counts) + batch["lone"].flatten().to_numpy(),
        )
        anchors = np.stack(
            [batch["doc_id"].to_numpy()[row], offsets[row], start, position, end],
            axis=1,
        )[is_shared]
        for batch_start in range(0, len(anchors), _WINDOWS_PER_BATCH):
            yield _build_suffix_rows(
                data,
                anchors[batch_start : batch_start + _WINDOWS_PER_BATCH].tolist(),
                splitters,
            )


def _build_suffix_rows(
    data: bytes, anchors: list[list[int]], splitters: list[_SortKey]
) -> pa.RecordBatch:
    """Group anchors by suffix and left context, capping the occurrences per row to keep row sizes roughly even."""
    occurrences_by_context = defaultdict(list)
    for doc_id, doc_offset, start, position, end in anchors:
        occurrences_by_context[data[position:end], data[start:position][::-1]].append(
            (doc_id, position - doc_offset)
        )
    rows = [
        (
            *context,
            hash(occurrences[i]) % 2**31,
            occurrences[i : i + _OCCURRENCES_PER_ROW],
        )
        for context, occurrences in occurrences_by_context.items()
        for i in range(0, len(occurrences), _OCCURRENCES_PER_ROW)
    ]
    columns = map(
        pa.array, zip(*rows), (pa.binary(), pa.binary(), pa.int64(), _OCCURRENCES_TYPE)
    )
    buckets = pa.array([bisect_right(splitters, row[:3]) for row in rows], pa.int32())
    return pa.record_batch(
        [*columns, buckets], ["suffix", "before", "lot", "places", "bucket"]
    )


def _compare_within_bucket(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig, tasks: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket's confirmed duplicate spans around each anchor, and one candidate per distinct boundary window."""
    bucket = concat_bucket_batches(batches)
    if bucket is None:
        return
    right_order, right_lcp = sort_strings(bucket["suffix"])
    bucket = bucket.take(right_order)
    left_order, left_lcp = sort_strings(bucket["before"])
    left_rank = np.argsort(left_order)
    right_lengths, left_lengths = (
        pc.binary_length(bucket[name]).to_numpy() for name in ("suffix", "before")
    )
    occurrences = bucket["places"].flatten()
    occurrence_offsets = bucket["places"].offsets.to_numpy()
    has_duplicates = np.diff(occurrence_offsets) > 1
    suffixes = bucket["suffix"].to_pylist()
    left_contexts = bucket["before"].to_pylist()

    max_left, max_right = np.zeros((2, len(bucket)), np.int64)
    candidates = []
    for left_bytes in range(
        0, search.window_bytes - search.lead_bytes + 1, search.symbol_bytes
    ):
        right_bytes = search.window_bytes - left_bytes
        rows = np.flatnonzero(
            (left_lengths >= left_bytes) & (right_lengths >= right_bytes)
        )
        right_run_ids = np.cumsum(right_lcp < right_bytes)
        left_run_ids = np.cumsum(left_lcp < left_bytes)
        window_keys = right_run_ids[rows] << 32 | left_run_ids[left_rank[rows]]
        _, first_indices, group_ids, counts = np.unique(
            window_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate = (counts[group_ids] > 1) | has_duplicates[rows]
        duplicate_rows = rows[is_duplicate]
        max_left[duplicate_rows], max_right[duplicate_rows] = left_bytes, np.maximum(
            max_right[duplicate_rows], right_bytes
        )

        run_ids = right_run_ids[rows[first_indices]]
        boundary_rows = rows[
            first_indices[
                (run_ids == right_run_ids[0]) | (run_ids == right_run_ids[-1])
            ]
        ]
        if len(boundary_rows):
            windows = (
                left_contexts[row][:left_bytes][::-1] + suffixes[row][:right_bytes]
                for row in boundary_rows.tolist()
            )
            candidates.append(
                _build_matches(
                    occurrences.take(occurrence_offsets[boundary_rows]),
                    left_bytes,
                    right_bytes,
                )
            )
            candidates[-1]["digest"] = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, windows)), np.uint64
            ).reshape(-1, 2)
        if sum(map(len, candidates)) >= _MATCHES_PER_BATCH:
            yield _partition_matches(np.concatenate(candidates), tasks)
            candidates = []

    parent_rows = offsets_to_row_indices(occurrence_offsets)
    confirmed = _build_matches(
        occurrences, max_left[parent_rows], max_right[parent_rows]
    )[max_right[parent_rows] > 0]
    yield _partition_matches(np.concatenate([*candidates, confirmed]), tasks)


def _build_matches(
    occurrences: pa.StructArray,
    left_bytes: np.ndarray | int,
    right_bytes: np.ndarray | int,
) -> np.ndarray:
    doc_id, position = (column.to_numpy() for column in occurrences.flatten())
    matches = np.zeros(len(occurrences), _MATCH_DTYPE)
    matches["doc_id"], matches["start"], matches["end"] = (
        doc_id,
        position - left_bytes,
        position + right_bytes,
    )
    return matches


def _partition_matches(matches: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Hash-partition matches into one block per task: candidates by digest, and confirmed matches by document."""
    keys = np.where(
        matches["digest"].any(axis=1),
        matches["digest"][:, 0],
        splitmix64(matches["doc_id"]),
    )
    task_ids, task_rows = hash_partition(keys, tasks)
    return pa.record_batch(
        {
            "task": task_ids,
            "findings": pa.array(
                [matches[rows].tobytes() for rows in task_rows], pa.binary()
            ),
        }
    )


def _compare_across_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed matches and candidates found in multiple buckets. Each bucket emits a digest at most once."""
    blocks = concat_bucket_batches(batches)
    if blocks is None:
        return
    matches = bytes_of(blocks["findings"])[0].view(_MATCH_DTYPE)
    matches = matches[np.lexsort(matches["digest"].T)]
    digest_counts = np.diff(find_run_offsets(*matches["digest"].T))
    duplicates = matches[
        np.repeat(digest_counts > 1, digest_counts) | ~matches["digest"].any(axis=1)
    ]
    yield pa.record_batch(
        {name: duplicates[name] for name in ("doc_id", "start", "end")}
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    for batch in batches:
        data, offsets = bytes_of(batch["text"])
        row = np.repeat(
            np.arange(len(batch)),
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
        )
        start, end = (
            offsets[row] + column.to_numpy()
            for column in batch["spans"].flatten().flatten()
        )
        running_max_end = np.maximum.accumulate(end)
        is_boundary = np.ones(len(row) + 1, bool)
        is_boundary[1:-1] = (start[1:] > running_max_end[:-1]) | (row[1:] > row[:-1])
        row, start, end = (
            row[is_boundary[:-1]],
            start[is_boundary[:-1]],
            running_max_end[is_boundary[1:]],
        )

        segment_lengths = np.diff(
            np.stack([start, end], axis=1).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        spans = pc.make_struct(
            start - offsets[row], end - offsets[row], field_names=["start", "end"]
        )
        span_offsets = np.searchsorted(row, np.arange(len(offsets)))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - sizes_to_offsets(end - start)[span_offsets],
                ),
            }
        )
