"""Python helpers that run inside Spark tasks, each on a bounded amount of data.

This module imports nothing from the package and is pickled by value, so executors need only numpy,
pandas and Arrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Corner = tuple[int, int]


def first_free_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily match in input order, keeping each pair whose ``left_id`` and ``right_id`` are both unmatched."""
    matched_left, matched_right = set(), set()
    for batch in batches:
        selected_indices = []
        for index, (left_id, right_id) in enumerate(
            zip(batch["left_id"].to_pylist(), batch["right_id"].to_pylist())
        ):
            if left_id not in matched_left and right_id not in matched_right:
                matched_left.add(left_id)
                matched_right.add(right_id)
                selected_indices.append(index)
        yield batch.take(pa.array(selected_indices, pa.int64()))


def covered_areas(box_lists: pa.Array) -> pa.Array:
    """Compute the areas covered at least once and at least twice per list of ``min_x, min_y, max_x, max_y, copies``."""
    areas = []
    for boxes in box_lists:
        min_x, min_y, max_x, max_y, copies = (
            column.to_numpy() for column in boxes.values.flatten()
        )
        xs, (west, east) = np.unique([min_x, max_x], return_inverse=True)
        ys, (south, north) = np.unique([min_y, max_y], return_inverse=True)
        deltas = np.zeros((len(xs), len(ys)), np.int32)
        for column, row, sign in (
            (west, south, 1),
            (east, south, -1),
            (west, north, -1),
            (east, north, 1),
        ):
            np.add.at(deltas, (column, row), sign * copies)
        depth = deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
        areas.append(
            [np.diff(xs) @ (depth >= min_depth) @ np.diff(ys) for min_depth in (1, 2)]
        )
    return pa.array(areas, pa.list_(pa.float64()))


def link_to_lowest(
    batches: Iterable[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of about ``most_edges`` edges, link every node to the minimum node of its connected component."""
    buffer, edge_count = [], 0
    for batch in batches:
        if edge_count >= most_edges:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
        buffer.append(batch)
        edge_count += batch.num_rows
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch([nodes, nodes[root]], names=edges.column_names)


def trace_rings(edges: Iterable[tuple[int, int, int, int]]) -> list[list[Corner]]:
    """Trace the boundary of an edge-connected set of cells into closed rings, exterior ring first.

    An edge is ``x, y, dx, dy``: a unit step from a vertex, with the region on its left. Where the region touches
    itself at a vertex the traversal turns right, which prevents self-touching rings.
    """
    unvisited, rings = set(edges), []
    for start_edge in sorted(unvisited):
        if start_edge not in unvisited:
            continue
        edge, ring = start_edge, [start_edge[:2]]
        while len(ring) == 1 or edge != start_edge:
            x, y, dx, dy = edge
            candidates = [
                (x + dx, y + dy, *direction)
                for direction in ((dy, -dx), (dx, dy), (-dy, dx))
            ]
            edge = next(candidate for candidate in candidates if candidate in unvisited)
            unvisited.remove(edge)
            if edge[2:] != (dx, dy):
                ring.append(edge[:2])
        rings.append(ring)
    return rings
