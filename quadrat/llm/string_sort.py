"""Multikey quicksort (Bentley and Sedgewick, 1997) for the suffixes of one bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quadrat.llm.arrays import sizes_to_offsets, bytes_of, ranges

_KEY_BYTES = 8


def sort_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of short byte strings and their longest common prefix (LCP) array.

    The LCP array holds the number of leading bytes each string shares with its predecessor in sorted order.
    """
    data, offsets = bytes_of(strings)
    lengths = np.diff(offsets)
    width = (lengths.max(initial=0) // _KEY_BYTES + 2) * _KEY_BYTES
    padded = np.zeros((len(lengths), width), np.uint8)
    padded[np.arange(width) < lengths[:, None]] = data
    keys = padded.view(">u8")
    # Use the length as the last sort key to distinguish padding from real zero bytes.
    keys[:, -1] = lengths
    order = multikey_quicksort(keys)

    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range is partitioned three ways around a pivot key at its current depth, and only the equal partition
    advances to the next key. Each pass partitions all unsorted ranges at once.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        values = keys[order[positions], depths[range_ids]]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]

        skipped = np.repeat(starts - sizes_to_offsets(sizes)[:-1], 3)
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = skipped + sizes_to_offsets(sizes)[:-1]
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
