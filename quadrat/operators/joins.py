"""Spatial joins that return matching pairs. Each is an equi-join on mesh cells followed by an exact predicate.

Rows are never deduplicated: duplicates on either side multiply, as in any SQL join. To count matches without
materializing the pairs, see ``quadrat.operators.counting``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, struct

from quadrat.functions.geometry import (
    BOX_COLUMNS,
    CENTER_COLUMNS,
    EARTH_RADIUS_KM,
    PLANE_AXES,
    box_contains,
    center_distance,
    circle_bounding_box,
    great_circle_km,
    unit_vector,
)
from quadrat.operators.meshes import (
    box_cells,
    cell_keys,
    fit_meshes,
    join_on_cells,
    point_cells,
)
from quadrat.plans.frames import with_computed_once
from quadrat.plans.lineage import materialize_to_parquet
from quadrat.plans.skew import salted_join
from quadrat.settings import BROADCAST_BYTES

_SPHERE_AXES = ("u", "v", "w")
_IN_SHAPE_BOX = (
    "x >= shape.min_x AND x <= shape.max_x AND y >= shape.min_y AND y <= shape.max_y"
)


def box_join(
    boxes: DataFrame, points: DataFrame, axes: Sequence[str] = PLANE_AXES
) -> DataFrame:
    """Join each box to the points it contains, boundaries included, keeping the columns of both.

    ``points`` may be a stream. As long as the boxes fit the broadcast limit, only points in dense areas are shuffled.
    """
    meshed_boxes, meshes = fit_meshes(boxes, axes)
    probes = point_cells(points, meshes, axes)
    exploded_boxes = box_cells(meshed_boxes, axes)
    candidates = join_on_cells(probes, exploded_boxes, meshes, axes, lists_pairs=True)
    return candidates.filter(box_contains(axes)).drop(*cell_keys(axes))


def distance_join(left: DataFrame, right: DataFrame, max_distance: float) -> DataFrame:
    """Join left and right points at most ``max_distance`` apart, adding a ``distance`` column.

    Columns present on both sides, including ``x`` and ``y``, get the prefixes ``left_`` and ``right_``.
    The right side is replicated to up to nine cells, so pass the smaller DataFrame there.
    """
    left, right = prefix_shared_columns(left, right)
    circles = right.selectExpr(
        "*", "right_x AS center_x", "right_y AS center_y"
    ).withColumns(circle_bounding_box(max_distance))
    pairs = box_join(circles, left.selectExpr("*", "left_x AS x", "left_y AS y"))
    with_distance = pairs.withColumn("distance", center_distance()).drop(
        *PLANE_AXES, *CENTER_COLUMNS, *BOX_COLUMNS
    )
    return with_distance.filter(col("distance") <= max_distance)


def great_circle_join(
    left: DataFrame, right: DataFrame, max_distance_km: float
) -> DataFrame:
    """Like ``distance_join``, but with great-circle ``distance_km``. Invalid longitudes or latitudes match nothing.

    Points are indexed as 3D unit vectors, so the date line and the poles need no special handling.
    """
    is_valid_lon_lat = "abs(x) <= 180 AND abs(y) <= 90"
    left, right = prefix_shared_columns(
        left.filter(is_valid_lon_lat), right.filter(is_valid_lon_lat)
    )
    left_coords = (col("left_x"), col("left_y"))
    right_coords = (col("right_x"), col("right_y"))
    chord = 2 * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2) + 1e-12
    centers = with_computed_once(
        right,
        {
            f"center_{axis}": value
            for axis, value in zip(_SPHERE_AXES, unit_vector(*right_coords))
        },
    )
    points = with_computed_once(
        left, dict(zip(_SPHERE_AXES, unit_vector(*left_coords)))
    )
    squared_chord = " + ".join(
        f"({axis} - center_{axis}) * ({axis} - center_{axis})" for axis in _SPHERE_AXES
    )
    pairs = box_join(
        centers.withColumns(circle_bounding_box(chord, _SPHERE_AXES)),
        points,
        _SPHERE_AXES,
    )
    candidates = pairs.filter(f"{squared_chord} <= {chord * chord}D").select(
        *left.columns, *right.columns
    )
    with_distance = with_computed_once(
        candidates, {"distance_km": great_circle_km(*left_coords, *right_coords)}
    )
    return with_distance.filter(col("distance_km") <= max_distance_km)


def with_covering_shapes(
    points: DataFrame,
    shapes: DataFrame,
    output_col: str,
    predicate: str = _IN_SHAPE_BOX,
) -> DataFrame:
    """Add ``output_col``, an array of the ``shapes`` rows containing each point. Null points are kept.

    Shapes must have box columns; ``predicate`` can refine the box test, as SQL over ``x``, ``y`` and ``shape``.
    Returns one row per point without needing a key. If the shapes fit the broadcast limit, each point looks up its
    cell's candidates without a shuffle; otherwise, distinct positions are joined and the arrays are joined back.
    """
    # Arrays are filtered outside codegen, so keeping them short is worth the extra replication.
    meshed_shapes, meshes = fit_meshes(shapes, halvings=2)
    shape = struct(*shapes.columns)
    if sum(mesh.listed_bytes for mesh in meshes) > BROADCAST_BYTES.of(shapes):
        pairs = box_join(
            shapes, materialize_to_parquet(points.select(*PLANE_AXES).distinct())
        ).withColumn("shape", shape)
        shapes_by_position = (
            pairs.filter(predicate)
            .groupBy(*PLANE_AXES)
            .agg(collect_list("shape").alias(output_col))
        )
        joined = salted_join(points, shapes_by_position, PLANE_AXES, "left")
        return joined.selectExpr(
            *points.columns, f"coalesce({output_col}, array()) AS {output_col}"
        )

    shapes_by_cell = (
        box_cells(meshed_shapes)
        .groupBy(*cell_keys())
        .agg(collect_list(shape).alias("_listed"))
    )
    with_candidates = points
    for mesh in meshes:
        nearby = point_cells(with_candidates, [mesh]).join(
            broadcast(shapes_by_cell), cell_keys(), "left"
        )
        with_candidates = nearby.selectExpr(
            *with_candidates.columns,
            f"coalesce(_listed, array()) AS _near_{mesh.number}",
        )
    covering_shapes = " || ".join(
        f"filter(_near_{mesh.number}, shape -> {predicate})" for mesh in meshes
    )
    return with_candidates.selectExpr(
        *points.columns, f"explode(array({covering_shapes})) AS {output_col}"
    )


def prefix_shared_columns(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefix the column names shared by both sides of a join with ``left_`` and ``right_``."""
    shared = [name for name in left.columns if name in right.columns]
    return (
        left.withColumnsRenamed({name: f"left_{name}" for name in shared}),
        right.withColumnsRenamed({name: f"right_{name}" for name in shared}),
    )
