"""Compute the union area of boxes per unit tile (Klee's measure problem).

Boxes are clipped to *cells*, initially the tiles. A cell with few clipped pieces is measured directly. A dense cell is
split into strips at quantiles of its pieces' edges, until each strip has few pieces or is fully covered by two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
)

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES, Rectangle
from quadrat.functions.in_task import covered_areas
from quadrat.operators.surfaces import TILE_COLUMNS
from quadrat.plans.lineage import eager_checkpoint, scratch
from quadrat.plans.skew import balanced_join
from quadrat.settings import CROWD_ROWS

STRIPS = 8
CELLS_PER_DENSE_THRESHOLD = 2
_CELL_KEYS = [*TILE_COLUMNS, *[f"cell_{bound}" for bound in BOX_COLUMNS]]


def tile_coverage(boxes: DataFrame, extent: Rectangle) -> DataFrame:
    """Return the box count (``boxes``) and coverage areas for each tile of the extent with nonzero coverage.

    ``covered_area`` is covered by at least one box and ``overlap_area`` by at least two. The extent's bounds must be
    whole numbers.
    """
    with scratch(boxes.sparkSession) as steps:
        pieces = steps.advance(
            "pieces", _deduplicate_pieces(_clip_to_tiles(boxes, extent))
        )
        totals = pieces.selectExpr(
            *TILE_COLUMNS, "copies AS boxes", "0D AS covered_area", "0D AS overlap_area"
        )
        while not (
            dense_cells := steps.advance("crowded", _find_dense_cells(pieces))
        ).isEmpty():
            joined = balanced_join(pieces, dense_cells, _CELL_KEYS, "left")
            totals = steps.advance(
                "totals", _accumulate_areas(totals, joined.filter("cuts IS NULL"))
            )
            pieces = steps.advance(
                "pieces",
                _deduplicate_pieces(
                    _split_into_strips(joined.filter("NOT is_buried"), dense_cells)
                ),
            )
        return eager_checkpoint(_accumulate_areas(totals, pieces))


def _clip_to_tiles(boxes: DataFrame, extent: Rectangle) -> DataFrame:
    cell_bounds = {
        f"cell_{name}": lit(bound) for name, bound in zip(BOX_COLUMNS, extent)
    }
    pieces = _clip_to_cells(
        boxes.groupBy(*BOX_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumns(cell_bounds)
    )
    for axis, tile_col in zip(PLANE_AXES, TILE_COLUMNS):
        pieces = pieces.selectExpr(
            "*",
            f"explode(sequence(floor(min_{axis}), ceil(max_{axis}) - 1)) AS {tile_col}",
        )
        lower = col(tile_col).cast("double")
        pieces = pieces.withColumns(
            {f"cell_min_{axis}": lower, f"cell_max_{axis}": lower + 1}
        )
    return _clip_to_cells(pieces)


def _clip_to_cells(pieces: DataFrame) -> DataFrame:
    bounds = {
        name: (greatest if name.startswith("min") else least)(name, f"cell_{name}")
        for name in BOX_COLUMNS
    }
    return pieces.withColumns(bounds).filter("min_x < max_x AND min_y < max_y")


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*_CELL_KEYS, *BOX_COLUMNS).agg(
        F.sum("copies").alias("copies")
    )


def _find_dense_cells(pieces: DataFrame) -> DataFrame:
    """Return dense cells, with ``is_buried`` (fully covered twice) and ``cuts`` along the axis with more edges."""
    dense_counts = (
        pieces.groupBy(*_CELL_KEYS)
        .count()
        .filter(
            col("count") * CELLS_PER_DENSE_THRESHOLD > max(CROWD_ROWS.of(pieces), 2)
        )
    )
    quantiles = [strip / STRIPS for strip in range(1, STRIPS)]
    aggregations = []
    for axis in PLANE_AXES:
        edge = expr(
            f"coalesce(nullif(min_{axis}, cell_min_{axis}), nullif(max_{axis}, cell_max_{axis}))"
        )
        aggregations += [
            count(edge).alias(f"edges_{axis}"),
            percentile_approx(edge, quantiles, 100).alias(f"cuts_{axis}"),
        ]
    covers_cell = " AND ".join(f"{name} = cell_{name}" for name in BOX_COLUMNS)
    aggregations.append(expr(f"sum(if({covers_cell}, copies, 0)) > 1 AS is_buried"))
    cuts_x, cuts_y = (
        f"array(cell_min_{axis}) || cuts_{axis} || array(cell_max_{axis})"
        for axis in PLANE_AXES
    )
    cells = (
        pieces.join(dense_counts, _CELL_KEYS)
        .groupBy(*_CELL_KEYS)
        .agg(*aggregations)
        .selectExpr("*", "edges_x >= edges_y AS along_x")
    )
    return cells.selectExpr(
        *_CELL_KEYS,
        "is_buried",
        "along_x",
        f"array_distinct(if(along_x, {cuts_x}, {cuts_y})) AS cuts",
    )


def _split_into_strips(pieces: DataFrame, dense_cells: DataFrame) -> DataFrame:
    """Split pieces at their cell's ``cuts``, and add one piece with ``copies = 2`` for each ``is_buried`` cell."""
    strip_bounds = {}
    for axis, is_split_axis in zip(PLANE_AXES, ("along_x", "NOT along_x")):
        strip_bounds[f"cell_min_{axis}"] = expr(
            f"if({is_split_axis}, cuts[strip - 1], cell_min_{axis})"
        )
        strip_bounds[f"cell_max_{axis}"] = expr(
            f"if({is_split_axis}, cuts[strip], cell_max_{axis})"
        )
    strips = _clip_to_cells(
        pieces.selectExpr(
            "*", "explode(sequence(1, size(cuts) - 1)) AS strip"
        ).withColumns(strip_bounds)
    )
    fully_covered = dense_cells.filter("is_buried").selectExpr(
        *_CELL_KEYS, *[f"cell_{name} AS {name}" for name in BOX_COLUMNS], "2L AS copies"
    )
    return strips.select(*fully_covered.columns).unionByName(fully_covered)


def _accumulate_areas(totals: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the areas covered by the pieces of non-dense cells to the per-tile totals."""
    cells = pieces.groupBy(*_CELL_KEYS).agg(
        collect_list(struct(*BOX_COLUMNS, "copies")).alias("pieces")
    )
    # Most tiles are covered by just one very large box, so they can skip the Python UDF.
    area = "(pieces[0].max_x - pieces[0].min_x) * (pieces[0].max_y - pieces[0].min_y)"
    single_piece_areas = cells.filter("size(pieces) = 1").selectExpr(
        *TILE_COLUMNS, f"array({area}, if(pieces[0].copies > 1, {area}, 0D))"
    )
    areas_udf = arrow_udf(covered_areas, "array<double>")
    cell_areas = (
        cells.filter("size(pieces) > 1")
        .select(*TILE_COLUMNS, areas_udf("pieces").alias("areas"))
        .union(single_piece_areas)
    )
    combined = totals.union(
        cell_areas.selectExpr(*TILE_COLUMNS, "0L", "areas[0]", "areas[1]")
    )
    return combined.groupBy(*TILE_COLUMNS).agg(
        *[
            F.sum(name).alias(name)
            for name in totals.columns
            if name not in TILE_COLUMNS
        ]
    )
