"""Assign cell keys to boxes and points, so that a spatial join becomes an equi-join.

This is the partition-based spatial join of Patel and DeWitt (SIGMOD 1996), with one uniform *mesh* for each size
class of boxes. A box is replicated to every cell it intersects in the mesh for its width and height, so even
a box that spans the map has a bounded number of copies. A point looks up one cell of every mesh in use. A box and
a point share at most one cell, so the pairs need no deduplication.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from quadrat.functions.geometry import PLANE_AXES
from quadrat.plans.frames import union_all, with_computed_once
from quadrat.plans.sizing import estimate_row_bytes
from quadrat.plans.skew import (
    FANOUT_THRESHOLDS_PER_SLICE,
    JoinFunction,
    broadcast_join,
    repartition_high_fanout_keys,
    salted_join,
)
from quadrat.settings import BROADCAST_BYTES, ROWS_PER_SLICE

# Lengths are handled as powers of two, and these three constants are exponents: a box more than 8 base cells
# long moves to a mesh whose cells are 16 times as long, and so on.
MIN_SIDE_EXPONENT = -24
MAX_CELLS_PER_SIDE = 3
CELL_GROWTH = 4
# Replication is considered cheap up to this many copies per box, or this many bytes in total.
CHEAP_COPIES = 9
CHEAP_BYTES = 2 * 1024 * 1024
# A mesh's number has three decimal digits per axis, encoding its coarsening level along that axis.
_AXIS_RADIX = 1000
# Testing a point against this many boxes costs about as much as one or two extra mesh lookups.
RARE_CLASS_THRESHOLD = 16

SizeClass = tuple[int, ...]


class Mesh(NamedTuple):
    """A uniform grid, with its box count and an upper bound on the replicated boxes' size in bytes."""

    number: int
    cell_sizes: tuple[float, ...]
    boxes: int = 0
    listed_bytes: int = 0


def cell_keys(axes: Sequence[str] = PLANE_AXES) -> list[str]:
    """Return the join key columns that identify a mesh and a cell within it."""
    return ["_mesh", *[f"_cell_{axis}" for axis in axes]]


def size_columns(axes: Sequence[str] = PLANE_AXES) -> list[str]:
    """Return the columns that hold the cell sizes of a row's mesh."""
    return [f"_size_{axis}" for axis in axes]


def observe_size(
    boxes: DataFrame, size: Observation, axes: Sequence[str] = PLANE_AXES
) -> DataFrame:
    """Attach the ``size`` observation to similarly sized boxes, recording count, bytes and longest sides on write."""
    is_valid = _is_valid_box(axes)
    side_exponents = [
        expr(_exponent(f"max(if({is_valid}, max_{axis} - min_{axis}, 0))")).alias(axis)
        for axis in axes
    ]
    totals = count_if(expr(is_valid)).alias("boxes"), F.sum(
        estimate_row_bytes(boxes)
    ).alias("bytes")
    return boxes.observe(size, *side_exponents, *totals)


def fit_meshes(
    boxes: DataFrame,
    axes: Sequence[str] = PLANE_AXES,
    halvings: int = 0,
    size: Observation | None = None,
) -> tuple[DataFrame, list[Mesh]]:
    """Choose meshes from a histogram of side lengths, in one pass over the boxes.

    Returns the boxes with their mesh (``_mesh`` and ``size_columns``) and at least one mesh, smallest first.
    Boxes with null, infinite or inverted bounds contain no points and are dropped. The cell size is halved
    ``halvings`` times (may be negative); each halving trades more replication for fewer false-positive candidates.

    Boxes written through ``observe_size`` need no extra pass: their ``size`` is the histogram's only row.
    """
    valid_boxes = boxes.filter(_is_valid_box(axes))
    side_exponents = [_exponent(f"max_{axis} - min_{axis}") for axis in axes]
    if size is None:
        histogram = (
            valid_boxes.groupBy(
                *[expr(side).alias(axis) for axis, side in zip(axes, side_exponents)]
            )
            .agg(
                F.count("*").alias("boxes"),
                F.sum(estimate_row_bytes(valid_boxes)).alias("bytes"),
            )
            .collect()
        )
    else:
        histogram = [Row(**size.get)] if size.get["boxes"] else []
    base_exponents = _choose_base_cell(histogram, axes)

    levels = [
        f"int(greatest(ceil(({side} - ({base + MAX_CELLS_PER_SIDE})) / {CELL_GROWTH}), 0))"
        for side, base in zip(side_exponents, base_exponents)
    ]
    size_class_expr = " + ".join(
        f"{level} * {_AXIS_RADIX**i}" for i, level in enumerate(levels)
    )
    mesh_by_class = _assign_shared_meshes(histogram, axes, base_exponents)
    map_entries = ", ".join(
        f"{_mesh_number(size_class)}, {_mesh_number(mesh)}"
        for size_class, mesh in mesh_by_class.items()
    )
    size_exprs = [
        f"pow(2, {base - halvings} + {CELL_GROWTH} * (_mesh DIV {_AXIS_RADIX**i} % {_AXIS_RADIX})) AS {name}"
        for i, (base, name) in enumerate(zip(base_exponents, size_columns(axes)))
    ]
    meshed_boxes = with_computed_once(
        valid_boxes, {"_mesh": expr(f"map({map_entries or '0, 0'})[{size_class_expr}]")}
    )
    return meshed_boxes.selectExpr("*", *size_exprs), _build_meshes(
        histogram, axes, base_exponents, halvings
    )


def box_cells(meshed_boxes: DataFrame, axes: Sequence[str] = PLANE_AXES) -> DataFrame:
    """Explode each box into one row per cell it intersects in its mesh."""
    cells = [
        f"explode(sequence(floor(min_{axis} / _size_{axis}), floor(max_{axis} / _size_{axis}))) AS _cell_{axis}"
        for axis in axes
    ]
    return meshed_boxes.selectExpr(
        f"* EXCEPT ({', '.join(size_columns(axes))})", *cells
    )


def point_cells(
    points: DataFrame, meshes: Sequence[Mesh], axes: Sequence[str] = PLANE_AXES
) -> DataFrame:
    """Explode each point into one row per mesh, keyed by the cell that contains it."""
    size_cols = ", ".join(size_columns(axes))
    mesh_structs = [
        f"struct({mesh.number}, {', '.join(f'{size}D' for size in mesh.cell_sizes)})"
        for mesh in meshes
    ]
    meshed_points = points.selectExpr(
        "*", f"inline(array({', '.join(mesh_structs)})) AS (_mesh, {size_cols})"
    )
    cells = [f"floor({axis} / _size_{axis}) AS _cell_{axis}" for axis in axes]
    return meshed_points.selectExpr(f"* EXCEPT ({size_cols})", *cells)


def join_on_cells(
    probes: DataFrame,
    exploded_boxes: DataFrame,
    meshes: Sequence[Mesh],
    axes: Sequence[str] = PLANE_AXES,
    how: str = "inner",
    lists_pairs: bool = False,
    shuffled_join: JoinFunction = salted_join,
) -> DataFrame:
    """Join probe rows to the exploded boxes on ``cell_keys``.

    As many meshes as fit the broadcast limit are broadcast, so a few oddly sized boxes never cause a shuffle of
    the probe side. The remaining meshes are joined by ``shuffled_join``. Set ``lists_pairs`` if the caller outputs
    every pair even in dense areas, so that high-fanout keys are spread across tasks for the broadcast meshes too.
    """
    keys = cell_keys(axes)
    sorted_meshes = sorted(meshes, key=lambda mesh: mesh.listed_bytes)
    cumulative_bytes = accumulate(mesh.listed_bytes for mesh in sorted_meshes)
    limit = BROADCAST_BYTES.of(exploded_boxes)
    broadcast_meshes = [
        mesh for mesh, total in zip(sorted_meshes, cumulative_bytes) if total <= limit
    ]
    if not broadcast_meshes:
        return shuffled_join(probes, exploded_boxes, keys, how)

    shuffled = []
    if len(broadcast_meshes) < len(meshes):
        is_broadcast = col("_mesh").isin([mesh.number for mesh in broadcast_meshes])
        shuffled = [
            shuffled_join(
                probes.filter(~is_broadcast),
                exploded_boxes.filter(~is_broadcast),
                keys,
                how,
            )
        ]
        probes = probes.filter(is_broadcast)
        exploded_boxes = exploded_boxes.filter(is_broadcast)
    may_have_high_fanout = (
        max(mesh.boxes for mesh in broadcast_meshes)
        > ROWS_PER_SLICE.of(exploded_boxes) / FANOUT_THRESHOLDS_PER_SLICE
    )
    if lists_pairs and may_have_high_fanout and not probes.isStreaming:
        probes = repartition_high_fanout_keys(probes, exploded_boxes, keys)
    return union_all([broadcast_join(probes, exploded_boxes, keys, how), *shuffled])


def _is_valid_box(axes: Sequence[str]) -> str:
    return " AND ".join(f"max_{axis} - min_{axis} BETWEEN 0 AND 1e300" for axis in axes)


def _exponent(length: str) -> str:
    return f"int(ceil(log2(greatest({length}, pow(2, {MIN_SIDE_EXPONENT})))))"


def _choose_base_cell(histogram: list[Row], axes: Sequence[str]) -> list[int]:
    """Return the base cell size as exponents: half the median side if replication is cheap, otherwise the median."""
    medians = [_median_side(histogram, axis) for axis in axes]
    half_medians = [side - 1 for side in medians]
    replicated_bytes = sum(
        mesh.listed_bytes
        for mesh in _build_meshes(histogram, axes, half_medians, halvings=0)
    )
    max_bytes = max(CHEAP_COPIES * sum(row["bytes"] for row in histogram), CHEAP_BYTES)
    return half_medians if replicated_bytes <= max_bytes else medians


def _median_side(histogram: list[Row], axis: str) -> int:
    sorted_rows = sorted(histogram, key=lambda row: row[axis])
    half_count = sum(row["boxes"] for row in sorted_rows) / 2
    cumulative_counts = accumulate(row["boxes"] for row in sorted_rows)
    return next(
        (
            row[axis]
            for row, count in zip(sorted_rows, cumulative_counts)
            if count >= half_count
        ),
        0,
    )


def _size_class(
    row: Row, axes: Sequence[str], base_exponents: Sequence[int]
) -> SizeClass:
    """Return the size class of a histogram row, using the same rule that ``fit_meshes`` applies to each box."""
    excesses = [
        row[axis] - base - MAX_CELLS_PER_SIDE
        for axis, base in zip(axes, base_exponents)
    ]
    return tuple(max(math.ceil(excess / CELL_GROWTH), 0) for excess in excesses)


def _mesh_number(levels: SizeClass) -> int:
    return sum(level * _AXIS_RADIX**i for i, level in enumerate(levels))


def _assign_shared_meshes(
    histogram: list[Row], axes: Sequence[str], base_exponents: Sequence[int]
) -> dict[SizeClass, SizeClass]:
    """Map each size class to a mesh. Rare classes share one that is coarse enough for all of them."""
    box_counts: Counter[SizeClass] = Counter()
    for row in histogram:
        box_counts[_size_class(row, axes, base_exponents)] += row["boxes"]
    rare_classes = sorted(
        (c for c in box_counts if any(c) and box_counts[c] <= RARE_CLASS_THRESHOLD),
        key=lambda c: (sum(c), c),
    )
    groups: list[list[SizeClass]] = []
    for size_class in rare_classes:
        if (
            not groups
            or sum(map(box_counts.get, groups[-1])) + box_counts[size_class]
            > RARE_CLASS_THRESHOLD
        ):
            groups.append([])
        groups[-1].append(size_class)
    return {c: c for c in box_counts} | {
        c: tuple(map(max, zip(*group))) for group in groups for c in group
    }


def _build_meshes(
    histogram: list[Row],
    axes: Sequence[str],
    base_exponents: Sequence[int],
    halvings: int,
) -> list[Mesh]:
    meshes: dict[int, Mesh] = {}
    mesh_by_class = _assign_shared_meshes(histogram, axes, base_exponents)
    for row in histogram:
        levels = mesh_by_class[_size_class(row, axes, base_exponents)]
        cell_exponents = [
            base - halvings + CELL_GROWTH * level
            for base, level in zip(base_exponents, levels)
        ]
        copies = math.prod(
            2 ** max(row[axis] - exponent, 0) + 1
            for axis, exponent in zip(axes, cell_exponents)
        )
        number = _mesh_number(levels)
        _, sizes, box_count, replicated_bytes = meshes.get(
            number, Mesh(number, tuple(2.0**exponent for exponent in cell_exponents))
        )
        meshes[number] = Mesh(
            number,
            sizes,
            box_count + row["boxes"],
            replicated_bytes + copies * row["bytes"],
        )
    return sorted(
        meshes.values(), key=lambda mesh: (mesh.listed_bytes, mesh.number)
    ) or [Mesh(0, (1.0,) * len(axes))]
