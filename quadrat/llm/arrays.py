"""NumPy and Arrow helpers used inside tasks. Ragged arrays are stored as flat values plus n + 1 row ``offsets``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size to limit a task's temporary arrays to a few dozen megabytes.
SLICE_BYTES = 1024 * 1024


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices holding about ``SLICE_BYTES`` of text each. Individual texts are never split."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(find_run_offsets(starts // SLICE_BYTES).tolist())
    )


def concat_bucket_batches(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Concatenate a task's batches, or return None if there are no rows. The partition must fit in memory."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    return pa.concat_batches(non_empty_batches) if non_empty_batches else None


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise retain it across jobs."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool also trims the heap used by NumPy.
    pa.system_memory_pool().release_unused()


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string array, which must not contain nulls."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of ``bytes_of``. Elements of ``data`` may be wider than a byte."""
    offset_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    ).cast("binary")


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every i."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the arrays' sorted distinct values. On large inputs, sorting uses far less memory than hashing."""
    values = np.concatenate(arrays)
    values.sort()
    return values[find_run_offsets(values)[:-1]]


def hash_partition(
    hashes: np.ndarray, tasks: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Partition by hash, returning the non-empty partition IDs and each one's element indices in input order."""
    partition_ids = (hashes % np.uint64(tasks)).astype(np.min_scalar_type(tasks))
    order = np.argsort(partition_ids, kind="stable")
    offsets = find_run_offsets(partition_ids[order])
    return partition_ids[order[offsets[:-1]]].astype(np.int32), [
        order[start:end] for start, end in pairwise(offsets.tolist())
    ]


def count_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, item) pairs and their counts. All values must be below 2**31."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | items, return_counts=True)
    return (
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        counts.astype(np.int32),
    )


def byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Pack the ``size`` bytes (at most 8) starting at each position into an integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(256**size - 1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)
