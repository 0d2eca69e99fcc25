"""Spatial self-join of intersecting boxes."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES
from quadrat.operators.meshes import (
    box_cells,
    cell_keys,
    fit_meshes,
    join_on_cells,
    size_columns,
)
from quadrat.plans.frames import create_local_df

_FIRST_CELL = ("first_x", "first_y")
_CLASS_PAIR_SCHEMA = "_rare int, _common int, _same_class boolean, _mesh int, _size_x double, _size_y double"


def overlapping_pairs(boxes: DataFrame, key: str) -> DataFrame:
    """Return each overlapping or touching box pair once, as ``left_id < right_id`` (from ``key``) and ``overlap_area``.

    Each pair of size classes is joined on its own mesh, coarse enough for both, with the rarer class as the side
    that may be broadcast. Two boxes can share several cells, so to avoid duplicates a pair is emitted only from the
    cell containing the minimum corner of its intersection.
    """
    meshed_boxes, class_meshes = fit_meshes(
        boxes.select(col(key).alias("id"), *BOX_COLUMNS)
    )
    meshes, class_pairs = [], []
    for number, (rare, common) in enumerate(
        combinations_with_replacement(class_meshes, 2)
    ):
        sizes = tuple(map(max, rare.cell_sizes, common.cell_sizes))
        meshes.append(rare._replace(number=number, cell_sizes=sizes))
        class_pairs.append((rare.number, common.number, rare == common, number, *sizes))
    class_pairs_df = broadcast(
        create_local_df(boxes.sparkSession, class_pairs, _CLASS_PAIR_SCHEMA)
    )

    probes, other_boxes = (
        _explode_cells_for_role(role, meshed_boxes, class_pairs_df)
        for role in ("_common", "_rare")
    )
    other_boxes = other_boxes.selectExpr(
        *cell_keys(),
        *[f"{name} AS other_{name}" for name in ("id", *BOX_COLUMNS, *_FIRST_CELL)],
    )
    width = "(least(max_x, other_max_x) - greatest(min_x, other_min_x))"
    height = "(least(max_y, other_max_y) - greatest(min_y, other_min_y))"
    return (
        join_on_cells(probes, other_boxes, meshes, lists_pairs=True)
        .filter(
            "_cell_x = greatest(first_x, other_first_x) AND _cell_y = greatest(first_y, other_first_y)"
        )
        .filter(
            f"(id < other_id OR NOT _same_class) AND {width} >= 0 AND {height} >= 0"
        )
        .selectExpr(
            "least(id, other_id) AS left_id",
            "greatest(id, other_id) AS right_id",
            f"{width} * {height} AS overlap_area",
        )
    )


def _explode_cells_for_role(
    role: str, meshed_boxes: DataFrame, class_pairs_df: DataFrame
) -> DataFrame:
    """Explode each box into cells on the mesh of every class pair in which its size class has the given role."""
    joined = (
        meshed_boxes.drop(*size_columns())
        .withColumnRenamed("_mesh", role)
        .join(class_pairs_df, role)
    )
    first_cell = [
        f"floor(min_{axis} / _size_{axis}) AS {name}"
        for axis, name in zip(PLANE_AXES, _FIRST_CELL)
    ]
    return box_cells(joined.selectExpr("*", *first_cell))
