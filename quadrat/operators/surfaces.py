"""Spatial aggregations of point data: tile pyramids, kernel densities, quadtrees and basins of attraction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, shiftright, struct

from quadrat.functions.geometry import PLANE_AXES, Rectangle, cell_index
from quadrat.operators.grid import (
    CELL_COLUMNS,
    Grid,
    assign_cells,
    block_sums,
    explode_to_neighbors,
    cross_join_cells,
)
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint, scratch

TILE_COLUMNS = ("tile_x", "tile_y")
GLOBE = Rectangle(-180.0, -90.0, 180.0, 90.0)
NEGLIGIBLE_DENSITY = 1e-6
_UNBOUNDED = (-(2**62), 2**62)


def tile_pyramid(points: DataFrame, tile_size: float, num_levels: int) -> DataFrame:
    """Return each non-empty tile's ``count`` per ``zoom_level``, and the maximum level-0 count in it as ``peak``.

    Level 0 has tiles of side ``tile_size``, and each further level doubles it.
    """
    base_counts = points.groupBy(
        *[
            cell_index(axis, tile_size).alias(tile)
            for axis, tile in zip(PLANE_AXES, TILE_COLUMNS)
        ]
    ).count()
    return (
        base_counts.selectExpr(
            "*", f"explode(sequence(0, {num_levels - 1})) AS zoom_level"
        )
        .groupBy(
            "zoom_level",
            *[
                expr(f"shiftright({tile}, zoom_level)").alias(tile)
                for tile in TILE_COLUMNS
            ],
        )
        .agg(F.sum("count").alias("count"), F.max("count").alias("peak"))
    )


def kernel_density(points: DataFrame, grid: Grid, bandwidth: float) -> DataFrame:
    """Estimate the quartic-kernel ``density`` of the points at the centre of every grid cell.

    Each point contributes to the few centres within the bandwidth, and tasks pre-aggregate per cell before the shuffle.
    """
    point_cells = points.select(*PLANE_AXES)
    for axis, (cell, (first, last)) in zip(PLANE_AXES, grid.ranges.items()):
        min_index = (
            f"greatest(ceil(({axis} - {bandwidth}D) / {grid.step}D - 0.5), {first})"
        )
        max_index = (
            f"least(floor(({axis} + {bandwidth}D) / {grid.step}D - 0.5), {last})"
        )
        point_cells = point_cells.filter(f"{min_index} <= {max_index}")
        point_cells = point_cells.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS {cell}"
        )
    dx, dy = (
        expr(f"{axis} - ({cell} + 0.5D) * {grid.step}D")
        for axis, cell in zip(PLANE_AXES, CELL_COLUMNS)
    )
    kernel_term = greatest(1 - (dx * dx + dy * dy) / (bandwidth * bandwidth), lit(0.0))
    contributions = point_cells.select(
        *CELL_COLUMNS,
        (3 / (math.pi * bandwidth * bandwidth) * kernel_term * kernel_term).alias(
            "share"
        ),
    )
    zero_fill = cross_join_cells(
        points.sparkSession.range(1, numPartitions=1), grid
    ).selectExpr(*CELL_COLUMNS, "0D AS share")
    density = expr(f"if(sum(share) < {NEGLIGIBLE_DENSITY}D, 0, sum(share))")
    return (
        contributions.unionByName(zero_fill)
        .groupBy(*CELL_COLUMNS)
        .agg(density.alias("density"))
    )


def quadtree_leaves(points: DataFrame, num_parts: int, max_depth: int) -> DataFrame:
    """Build a global quadtree, splitting nodes with more than ``1 / num_parts`` of the points down to ``max_depth``.

    Returns ``depth, tile_x, tile_y``, the bounding box and the ``count`` of each non-empty leaf. All depths are
    aggregated at once: a node is a leaf if its parent exceeds the limit and it is within the limit or cannot be split.
    """
    bounds = {"x": (GLOBE.min_x, GLOBE.max_x), "y": (GLOBE.min_y, GLOBE.max_y)}
    tile_exprs = []
    for axis, (start, end) in bounds.items():
        points = points.filter(f"{axis} >= {start}D AND {axis} < {end}D")
        tile_size = (end - start) / 2**max_depth
        approx_index = f"floor(({axis} - {start}D) / {tile_size}D)"
        # Rounding can make the index one too high just below a tile boundary; the boundaries are exact doubles.
        tile_exprs.append(
            expr(
                f"{approx_index} - int({start}D + {approx_index} * {tile_size}D > {axis})"
            ).alias(f"tile_{axis}")
        )
    base_counts = eager_checkpoint(points.groupBy(*tile_exprs).count())
    total = base_counts.agg(F.sum("count")).first()[0] or 0

    nodes = (
        ensure_parallelism(base_counts)
        .selectExpr("*", f"explode(sequence(0, {max_depth})) AS depth")
        .groupBy(
            "depth",
            *[
                expr(f"shiftright({tile}, {max_depth} - depth)").alias(tile)
                for tile in TILE_COLUMNS
            ],
        )
        .agg(F.sum("count").alias("count"))
    )
    sibling_window = Window.partitionBy(
        "depth", *[shiftright(tile, 1) for tile in TILE_COLUMNS]
    )
    leaves = nodes.withColumn(
        "_parent_count", F.sum("count").over(sibling_window)
    ).filter(
        f"(depth = 0 OR _parent_count * {num_parts} > {total}) AND (depth = {max_depth} OR count * {num_parts} <= {total})"
    )
    box = [
        f"{start}D + (tile_{axis} + {offset}) * ({end - start}D / pow(2, depth)) AS {bound}_{axis}"
        for bound, offset in (("min", 0), ("max", 1))
        for axis, (start, end) in bounds.items()
    ]
    return leaves.selectExpr("depth", *TILE_COLUMNS, *box, "count")


def hill_climb_to_peaks(points: DataFrame, tile_size: float) -> DataFrame:
    """Return each non-empty tile's ``height``, the peak it climbs to (``peak_x, peak_y``) and the number of ``hops``.

    Height is the point count of the tile's 3x3 block. Each tile points to the highest non-empty tile in that block,
    with ties broken by lowest index. Each iteration uses pointer jumping to halve the remaining path length.
    """
    with scratch(points.sparkSession) as checkpoints:
        paths = checkpoints.advance(
            "ways", _initialize_peaks(points, Grid(tile_size, _UNBOUNDED, _UNBOUNDED))
        )
        while not paths.filter("NOT arrived").isEmpty():
            successors = paths.select(
                *TILE_COLUMNS, struct("peak_x", "peak_y", "hops", "arrived")
            )
            updated_paths = (
                paths.filter("NOT arrived")
                .join(successors.toDF("peak_x", "peak_y", "next"), ["peak_x", "peak_y"])
                .selectExpr(
                    *TILE_COLUMNS,
                    "height",
                    "next.peak_x",
                    "next.peak_y",
                    "hops + next.hops AS hops",
                    "next.arrived",
                )
            )
            paths = checkpoints.advance(
                "ways", paths.filter("arrived").unionByName(updated_paths)
            )
        return eager_checkpoint(paths.drop("arrived"))


def _initialize_peaks(points: DataFrame, grid: Grid) -> DataFrame:
    """Set each non-empty tile's initial peak to the highest non-empty tile in its block, which may be itself."""
    counts = ensure_parallelism(
        eager_checkpoint(assign_cells(points, grid).groupBy(*CELL_COLUMNS).count())
    )
    non_empty = block_sums(counts, grid).filter("count > 0")
    candidates = explode_to_neighbors(
        non_empty.selectExpr(
            *CELL_COLUMNS, "block_sum AS height", "cell_x AS peak_x", "cell_y AS peak_y"
        ),
        grid,
    )
    return (
        candidates.withColumnsRenamed(dict(zip(CELL_COLUMNS, TILE_COLUMNS)))
        .groupBy(*TILE_COLUMNS)
        .agg(
            expr("max(if(steps = 0, height, NULL)) AS height"),
            expr("min(struct(-height, peak_x, peak_y, int(steps) AS hops)) AS best"),
        )
        .filter("height IS NOT NULL")
        .selectExpr(
            *TILE_COLUMNS,
            "height",
            "best.peak_x",
            "best.peak_y",
            "best.hops",
            "best.hops = 0 AS arrived",
        )
    )
