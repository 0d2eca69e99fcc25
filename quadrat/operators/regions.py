"""Merge adjacent grid cells into connected regions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, first, pandas_udf

from quadrat.functions.in_task import trace_rings
from quadrat.operators.components import connected_components
from quadrat.operators.grid import Grid
from quadrat.plans.lineage import eager_checkpoint


def with_regions(
    cells: DataFrame, grid: Grid, layer: Column | None = None
) -> DataFrame:
    """Add a ``region`` id for each connected component of adjacent cells. Diagonal cells are not adjacent.

    Cells with different values of the integer ``layer``, such as a day number, are never in the same region.
    """
    node_id = (
        grid.cell_number()
        if layer is None
        else grid.cell_number() + layer.cast("long") * grid.size
    )
    nodes = eager_checkpoint(cells.withColumn("node", node_id))
    neighbor_exprs, stride = ["node"], 1
    for (name, (_, last)), length in reversed(
        list(zip(grid.ranges.items(), grid.lengths))
    ):
        neighbor_exprs.append(f"if({name} < {last}, node + {stride}, node)")
        stride *= length
    candidate_edges = nodes.selectExpr(
        "node AS left_id", f"explode(array({', '.join(neighbor_exprs)})) AS right_id"
    )
    edges = candidate_edges.join(
        nodes.selectExpr("node AS right_id"), "right_id", "left_semi"
    )
    return nodes.join(connected_components(edges), "node").select(
        *cells.columns, col("component").alias("region")
    )


def region_polygons(cells: DataFrame, grid: Grid) -> DataFrame:
    """Return the ``rings`` of each ``region`` of 2D cells: arrays of ``[x, y]`` vertices, as in a GeoJSON polygon.

    The first ring is the anticlockwise exterior and the others are clockwise holes. An edge shared by two cells
    occurs once in each direction and cancels out, so only boundary edges are collected per region.
    """
    ccw_edges = (
        "array(cell_x, cell_y, 1, 0), array(cell_x + 1, cell_y, 0, 1), "
        "array(cell_x + 1, cell_y + 1, -1, 0), array(cell_x, cell_y + 1, 0, -1)"
    )
    cell_edges = cells.selectExpr("region", f"explode(array({ccw_edges})) AS side")
    boundary_edges = (
        cell_edges.groupBy(
            "region", expr("2 * side[0] + side[2]"), expr("2 * side[1] + side[3]")
        )
        .agg(count("*").alias("uses"), first("side").alias("side"))
        .where("uses = 1")
    )

    def to_rings(boundaries: pd.Series) -> pd.Series:
        return boundaries.map(
            lambda edges: [
                [list(vertex) for vertex in ring]
                for ring in trace_rings(map(tuple, edges))
            ]
        )

    rings_udf = pandas_udf(to_rings, "array<array<array<bigint>>>")
    boundaries = boundary_edges.groupBy("region").agg(
        collect_list("side").alias("sides")
    )
    # Decimal arithmetic gives coordinates such as -73.93 rather than -73.93000000000001.
    scaled_rings = f"transform(rings, ring -> transform(ring, corner -> transform(corner, i -> double(i * {grid.step}BD))))"
    return boundaries.select("region", rings_udf("sides").alias("rings")).selectExpr(
        "region", f"{scaled_rings} AS rings"
    )


def polygon_wkt(rings_col: str) -> Column:
    """Format a column of polygon rings as well-known text (WKT)."""
    vertices = (
        "array_join(transform(ring, corner -> corner[0] || ' ' || corner[1]), ', ')"
    )
    return expr(
        f"'POLYGON (' || array_join(transform({rings_col}, ring -> '(' || {vertices} || ')'), ', ') || ')'"
    )
