"""Order the word shingles of a corpus globally, rarest first, and range-partition that order into fragments.

A shingle's *rank* is a 64-bit integer: the high bits hold a level that grows with the logarithm of its document
frequency, and the low 56 bits hold its hash. Ranks are computed in two shuffles, one by shingle to count frequencies
and one to regroup by document. Both shuffle compressed blocks of (document, shingle) entries, because one row per
entry would take several times the size of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from quadrat.llm.arrays import (
    sizes_to_offsets,
    hash_partition,
    to_list_array,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
    splitmix64,
)
from quadrat.llm.corpus import Corpus, bucket_count, map_texts
from quadrat.llm.words import split_words

_HASH_BITS = 56
# A fragment is a range of 2**54 ranks: a quarter of one frequency level.
_FRAGMENT_BITS = 54
# A document's shingle count is shuffled as an extra entry, tagged with a level above every frequency level.
_SIZE_LEVEL = 127 << _HASH_BITS
_ENTRY_BYTES, _TEXT_BYTES_PER_WORD = 16, 5
_ENTRIES_PER_BATCH = 1_000_000
# With this many entries sampled per bucket, ten hits mean that a shingle would fill 1/40 of its bucket.
_SAMPLED_PER_BUCKET, _HOT_HITS = 400, 10
# Caps the hot shingle list sent to the tasks. Any shingle past the cap accounts for under a millionth of the entries.
_MAX_HOT_SHINGLES = 1_000_000

_BLOCK_SCHEMA = "bucket int, entries bigint, data binary"
_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, typicality bigint, digest binary, "
    "segments array<struct<fragment: bigint, ranks: array<bigint>>>"
)


def build_ordered_shingle_sets(
    corpus: Corpus, shingle_words: int, least_share: Fraction
) -> DataFrame:
    """Return one row per document with ``n_shingles`` and ``segments``, its sorted ``ranks`` grouped by ``fragment``.

    Shingles unique to one document cannot contribute to an overlap and are omitted; ``n_shared`` counts the rest. If
    shared shingles make up less than ``least_share`` of the set, ``n_shared`` is 0 and ``segments`` is empty.
    Documents with identical sets have the same ``digest``. Among near duplicates, the document closest to the majority
    content has the highest ``typicality``.
    """
    estimated_words = corpus.text_bytes / _TEXT_BYTES_PER_WORD
    buckets = bucket_count(corpus.rows, estimated_words * _ENTRY_BYTES)
    hot_ranks = _estimate_hot_shingle_ranks(
        corpus.rows,
        shingle_words,
        rate=min(1.0, _SAMPLED_PER_BUCKET * buckets / max(estimated_words, 1)),
    )
    return (
        map_texts(
            corpus.rows,
            partial(
                _partition_shingles, size=shingle_words, hot=hot_ranks, buckets=buckets
            ),
            _BLOCK_SCHEMA,
        )
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_rank_shingles, buckets=buckets), _BLOCK_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_assemble_sets, least_share=least_share), _SET_SCHEMA)
    )


def _estimate_hot_shingle_ranks(texts: DataFrame, size: int, rate: float) -> np.ndarray:
    """Estimate ranks from a sample for shingles too frequent to count in one task.

    Estimates are sufficient because any global order produces the same matching pairs.
    """

    def extract_shingles(batches):
        return (
            pa.record_batch({"shingle": _shingle_sets(batch["text"], size)[1]})
            for batch in batches
        )

    counts = (
        map_texts(texts.sample(rate, seed=0), extract_shingles, "shingle bigint")
        .groupBy("shingle")
        .count()
    )
    top_counts = (
        counts.filter(col("count") >= _HOT_HITS)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
    )
    hot_counts = top_counts.toArrow().sort_by("shingle")
    return _compute_ranks(
        hot_counts["shingle"].to_numpy(), hot_counts["count"].to_numpy() / rate
    )


def _compute_ranks(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return np.ceil(2 * np.log2(frequencies)).astype(np.int64) << _HASH_BITS | shingles


def _shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, shingle hash) pairs as two parallel arrays."""
    words = split_words(pc.ascii_lower(texts))
    hashes, is_valid = words.shingles(words.hashes(), size)
    is_valid[words.bounds[:-1][words.counts > 0]] = True
    shingles = (hashes[is_valid] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    offsets = sizes_to_offsets(is_valid)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    rows = offsets_to_row_indices(offsets)
    distinct_indices = find_run_offsets(rows, shingles)[:-1]
    return rows[distinct_indices], shingles[distinct_indices]


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], size: int, hot: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition entries by shingle, or by document if their rank is already known."""
    hot_shingles = pa.array(hot & (1 << _HASH_BITS) - 1)
    buffer = []

    def flush() -> pa.RecordBatch:
        doc_ids, values = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return _encode_blocks(
            doc_ids, values, np.where(values >> _HASH_BITS, doc_ids, values), buckets
        )

    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        rows, values = _shingle_sets(batch["text"], size)
        hot_indices = pc.index_in(values, hot_shingles).fill_null(-1).to_numpy()
        values[hot_indices >= 0] = hot[hot_indices[hot_indices >= 0]]
        buffer += [
            (doc_ids[rows], values),
            (doc_ids, _SIZE_LEVEL | np.bincount(rows, minlength=len(doc_ids))),
        ]
        if sum(len(chunk) for chunk, _ in buffer) >= _ENTRIES_PER_BATCH:
            yield flush()
    if buffer:
        yield flush()


def _rank_shingles(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, values = _entries(batches)
    order = np.argsort(values)
    counts = np.diff(find_run_offsets(values[order]))
    frequencies = np.empty(len(values), np.int32)
    frequencies[order] = np.repeat(counts.astype(np.int32), counts)
    keep_mask = (frequencies > 1) | (values >> _HASH_BITS > 0)
    doc_ids = doc_ids[keep_mask]
    values = values[keep_mask]
    frequencies = frequencies[keep_mask]
    yield _encode_blocks(
        doc_ids,
        np.where(values >> _HASH_BITS, values, _compute_ranks(values, frequencies)),
        doc_ids,
        buckets,
    )


def _assemble_sets(
    batches: Iterable[pa.RecordBatch], least_share: Fraction
) -> Iterator[pa.RecordBatch]:
    doc_ids, values = _entries(batches)
    order = np.argsort(doc_ids, kind="stable")
    doc_ids, values = doc_ids[order], values[order]
    doc_offsets = find_run_offsets(doc_ids)
    summaries = []
    for start, end in pairwise(doc_offsets.tolist()):
        values[start:end].sort()
        summaries.append(
            _summarize_set(
                values[start : end - 1], int(values[end - 1]) - _SIZE_LEVEL, least_share
            )
        )
    if not summaries:
        return

    sizes, shared_counts, typicality, digests = zip(*summaries)
    shared_indices = ranges(doc_offsets[:-1], np.array(shared_counts))
    fragments = values[shared_indices] >> _FRAGMENT_BITS
    segment_offsets = find_run_offsets(doc_ids[shared_indices], fragments)
    segments = pc.make_struct(
        fragments[segment_offsets[:-1]],
        to_list_array(values[shared_indices], segment_offsets),
        field_names=["fragment", "ranks"],
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "n_shingles": pa.array(sizes),
            "n_shared": pa.array(shared_counts),
            "typicality": pa.array(typicality),
            "digest": pa.array(digests, pa.binary()),
            "segments": to_list_array(
                segments,
                np.searchsorted(
                    segment_offsets, sizes_to_offsets(np.array(shared_counts))
                ),
            ),
        }
    )


def _summarize_set(
    ranks: np.ndarray, size: int, least_share: Fraction
) -> tuple[int, int, int, bytes | None]:
    """Return the size, shared shingle count, typicality and digest of one shingle set."""
    if not size or len(ranks) < math.ceil(least_share * size):
        return size, 0, 0, None
    min_typical_level = (ranks[len(ranks) // 2] >> _HASH_BITS) - 1
    typical_count = len(ranks) - int(
        ranks.searchsorted(min_typical_level << _HASH_BITS)
    )
    return (
        size,
        len(ranks),
        typical_count - (size - typical_count),
        xxhash.xxh3_128_digest(ranks) if len(ranks) == size else None,
    )


def _encode_blocks(
    doc_ids: np.ndarray, values: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition entries by ``keys`` into one compressed block per bucket.

    Ids are delta-encoded, and bytes are grouped by significance (byte shuffle) before compression.
    """
    bucket_ids, bucket_rows = hash_partition(splitmix64(keys), buckets)
    blocks = (
        np.stack([np.diff(doc_ids[rows], prepend=0), values[rows]], axis=1)
        for rows in bucket_rows
    )
    data = [
        pa.compress(entries.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        for entries in blocks
    ]
    sizes = pa.array(map(len, bucket_rows), pa.int64())
    return pa.record_batch(
        {"bucket": bucket_ids, "entries": sizes, "data": pa.array(data, pa.binary())}
    )


def _entries(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Decode a bucket's blocks, as written by ``_encode_blocks``, into document ids and values."""
    doc_ids = [np.empty(0, np.int64)]
    values = [np.empty(0, np.int64)]
    for batch in batches:
        for count, data in zip(batch["entries"].to_pylist(), batch["data"]):
            byte_planes = np.frombuffer(
                pa.decompress(data.as_buffer(), count * _ENTRY_BYTES, "zstd"), np.uint8
            )
            entries = byte_planes.reshape(_ENTRY_BYTES, count).T.copy().view(np.int64)
            doc_ids.append(entries[:, 0].cumsum())
            values.append(entries[:, 1].copy())
    return np.concatenate(doc_ids), np.concatenate(values)
