"""Exact DBSCAN (Ester et al., 1996) using the grid method of Gunawan (2013).

Cells are sized so that any two points in a cell are within the radius of each other. A cell with at least
``min_points`` rows therefore contains only core points and needs no search, and clusters can be found by linking
cells rather than points. No step enumerates all pairs in a dense region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from quadrat.functions.geometry import (
    POINT_TO_CENTER_COLUMNS,
    CENTER_COLUMNS,
    PLANE_AXES,
    cell_index,
    center_distance,
)
from quadrat.operators.components import connected_components
from quadrat.operators.counting import circle_traversal
from quadrat.operators.crowds import min_distance_to_node, split_dense_cells
from quadrat.operators.grid import CELL_COLUMNS
from quadrat.operators.joins import distance_join
from quadrat.plans.frames import ensure_parallelism, union_all
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import JoinFunction, choose_join_strategy

# This makes a cell's diagonal 0.94 of the radius, and puts neighbouring points at most two cells apart.
CELLS_PER_RADIUS = 1.5
_TARGET = ["target_x", "target_y"]
_FORWARD_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]


def dbscan(points: DataFrame, key: str, radius: float, min_points: int) -> DataFrame:
    """Return the ``key``, ``kind`` (core, border or noise) and ``cluster_id`` of each point.

    A core point has at least ``min_points`` rows within ``radius``, itself included. A cluster's id is the lowest
    key among its core points. A border point takes the lowest cluster id among the core points within ``radius``.
    """
    if not radius > 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    positions = points.groupBy(*PLANE_AXES).agg(
        count("*").alias("weight"), F.min(key).alias("place")
    )
    positions = eager_checkpoint(
        positions.withColumns(
            {f"cell_{a}": cell_index(a, radius / CELLS_PER_RADIUS) for a in PLANE_AXES}
        )
    )
    join = choose_join_strategy(positions)

    # Only positions in sparse cells need a neighbour search, and any position has a bounded number of those nearby.
    sparse_cells = (
        positions.groupBy(*CELL_COLUMNS)
        .agg(F.sum("weight").alias("rows"))
        .filter(col("rows") < min_points)
    )
    sparse_positions = eager_checkpoint(
        join(positions, sparse_cells, CELL_COLUMNS).select("place", *PLANE_AXES)
    )
    neighbors = distance_join(
        ensure_parallelism(positions).select(*PLANE_AXES, "weight"),
        sparse_positions,
        radius,
    )
    neighbor_counts = neighbors.groupBy("place").agg(F.sum("weight").alias("rows"))
    is_core = f"coalesce(rows >= {min_points}, true) AS is_core"
    classified = eager_checkpoint(
        join(positions, neighbor_counts, ["place"], "left").selectExpr(
            *positions.columns, is_core
        )
    )

    cores = eager_checkpoint(_cluster_cores(classified.filter("is_core"), radius, join))
    non_cores = classified.filter("NOT is_core").select("place", *PLANE_AXES)
    borders = (
        distance_join(cores, non_cores, radius)
        .groupBy("place")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    non_cores = join(non_cores, borders, ["place"], "left")
    labels = cores.selectExpr(*PLANE_AXES, "'core' AS kind", "cluster_id").unionByName(
        non_cores.selectExpr(
            *PLANE_AXES,
            "if(cluster_id IS NULL, 'noise', 'border') AS kind",
            "cluster_id",
        )
    )
    return join(points.select(key, *PLANE_AXES), labels, PLANE_AXES).select(
        key, "kind", "cluster_id"
    )


def _cluster_cores(cores: DataFrame, radius: float, join: JoinFunction) -> DataFrame:
    """Add ``cluster_id`` to core positions by linking cells that have core points within ``radius`` of each other.

    Each cell is a graph node, identified by its lowest core position id. Its ``rim`` holds its extreme core points
    (minimum and maximum x and y), which are enough to find most edges.
    """
    extreme_points = [
        expr(f"struct({agg_func}(x, {axis}) AS x, {agg_func}(y, {axis}) AS y)")
        for axis in PLANE_AXES
        for agg_func in ("min_by", "max_by")
    ]
    cells = eager_checkpoint(
        cores.groupBy(*CELL_COLUMNS).agg(
            F.min("place").alias("node"), array(*extreme_points).alias("rim")
        )
    )
    cell_pairs = eager_checkpoint(_neighboring_cells(cells, radius))
    edges = [
        cells.selectExpr("node AS left_id", "node AS right_id"),
        cell_pairs.filter("rims_touch").select("left_id", "right_id"),
        _find_exact_cell_links(
            cell_pairs.filter("NOT rims_touch"), cores, radius, join
        ),
    ]
    clusters = join(cells, connected_components(union_all(edges)), ["node"]).selectExpr(
        *CELL_COLUMNS, "component"
    )
    return join(cores, clusters, CELL_COLUMNS).selectExpr(
        *PLANE_AXES, "component AS cluster_id"
    )


def _neighboring_cells(cells: DataFrame, radius: float) -> DataFrame:
    """Pair each cell with its forward neighbours (*targets*), adding the target's node bounds and ``rims_touch``."""
    target_structs = ", ".join(
        f"struct(cell_x + {dx}, cell_y + {dy})" for dx, dy in _FORWARD_OFFSETS
    )
    sources = cells.selectExpr(
        "*", f"inline(array({target_structs})) AS (target_x, target_y)"
    )
    targets = cells.select(*CELL_COLUMNS, "node", "rim").toDF(
        *_TARGET, "right_id", "other"
    )
    distance_expr = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
    return sources.join(targets, _TARGET).selectExpr(
        *CELL_COLUMNS,
        *_TARGET,
        "node AS left_id",
        "right_id",
        f"exists(rim, a -> exists(other, b -> {distance_expr} <= {radius}D)) AS rims_touch",
        *[
            f"other[{index}].{name[-1]} AS {name}"
            for index, name in enumerate(("x", "upper_x", "y", "upper_y"))
        ],
    )


def _find_exact_cell_links(
    cell_pairs: DataFrame, cores: DataFrame, radius: float, join: JoinFunction
) -> DataFrame:
    """Find linked cell pairs by searching the target from each source core point within ``radius`` of its bounds."""
    centers = cores.select(*CELL_COLUMNS, *PLANE_AXES).withColumnsRenamed(
        POINT_TO_CENTER_COLUMNS
    )
    query_points = join(cell_pairs, centers, CELL_COLUMNS).filter(
        min_distance_to_node() <= radius
    )
    query_points = query_points.select("left_id", "right_id", *CENTER_COLUMNS, *_TARGET)
    target_points = cores.select(*CELL_COLUMNS, *PLANE_AXES, "weight").toDF(
        *_TARGET, *PLANE_AXES, "weight"
    )
    query_points, dense_pairs = split_dense_cells(
        query_points, target_points, _TARGET, circle_traversal(radius)
    )
    candidate_pairs = union_all(
        [join(query_points, target_points, _TARGET).drop(*_TARGET), *dense_pairs]
    )
    return (
        candidate_pairs.filter(center_distance() <= radius)
        .select("left_id", "right_id")
        .distinct()
    )
