"""Compute box connectivity and coverage without enumerating all pairs of heavily overlapping boxes.

Every box has an *anchor*: a point inside it, snapped to a grid with a step close to the box's size. Boxes with the
same anchor all overlap and form an *anchor group*, identified by the ``pile`` column. However many boxes cover a
location, they form only a few groups per box size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES, box_contains, cell_index
from quadrat.operators.components import connected_components
from quadrat.operators.joins import box_join
from quadrat.operators.meshes import box_cells, fit_meshes
from quadrat.operators.overlaps import overlapping_pairs
from quadrat.plans.frames import num_shuffle_partitions, ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import choose_join_strategy
from quadrat.settings import BROADCAST_BYTES, ROWS_PER_SLICE

_ANCHOR = ["anchor_x", "anchor_y"]


def box_groups(boxes: DataFrame, key: str) -> DataFrame:
    """Return each box's ``key`` with the ``group_id`` (minimum key) and ``group_size`` of its connected component."""
    members, anchor_groups = group_by_anchor(boxes, key)
    edges = link_anchor_groups(members, anchor_groups).unionByName(
        anchor_groups.selectExpr("pile AS left_id", "pile AS right_id")
    )
    join = choose_join_strategy(anchor_groups)
    components = eager_checkpoint(
        join(
            anchor_groups,
            connected_components(edges).toDF("pile", "group_id"),
            ["pile"],
        )
    )
    with_sizes = join(
        components,
        components.groupBy("group_id").agg(F.sum("boxes").alias("group_size")),
        ["group_id"],
    )
    labels = with_sizes.select(*_ANCHOR, "group_id", "group_size")
    return join(members, labels, _ANCHOR).select(
        col("id").alias(key), "group_id", "group_size"
    )


def group_by_anchor(boxes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the boxes with their ``id`` and anchor, and a summary of each anchor group.

    The summary contains the group's minimum id (``pile``), box count (``boxes``) and bounding box.
    """
    members = eager_checkpoint(
        _with_anchors(boxes.select(col(key).alias("id"), *BOX_COLUMNS))
    )
    bounds = [expr(f"{name[:3]}({name}) AS {name}") for name in BOX_COLUMNS]
    anchor_groups = members.groupBy(*_ANCHOR).agg(
        F.min("id").alias("pile"), count("*").alias("boxes"), *bounds
    )
    return members, eager_checkpoint(anchor_groups)


def link_anchor_groups(members: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    """Return one edge (``left_id, right_id``) for each pair of anchor groups with intersecting boxes.

    Groups with intersecting bounds form a candidate pair: ``host`` is the larger group and ``guest`` the smaller.
    If the ``guest`` anchor is north-east of the ``host`` anchor, two of their boxes overlap exactly when the ``host``
    box's north-east corner is at or beyond the ``guest`` box's south-west corner. One sweep per ``host`` and
    direction checks all its candidates. A large ``host`` is salted, and its ``guest`` rows are replicated per salt.
    """
    join = choose_join_strategy(anchor_groups)
    group_info = anchor_groups.select("pile", struct("boxes", "pile", *_ANCHOR))
    overlapping_groups = join(
        overlapping_pairs(ensure_parallelism(anchor_groups), "pile"),
        group_info.toDF("left_id", "one"),
        ["left_id"],
    )
    ordered_pairs = join(
        overlapping_groups, group_info.toDF("right_id", "other"), ["right_id"]
    ).selectExpr("greatest(one, other) AS host", "least(one, other) AS guest")
    candidate_pairs = eager_checkpoint(ordered_pairs)
    unverified_pairs = candidate_pairs.filter("host.boxes > 1").selectExpr(
        "*",
        "guest.anchor_x >= host.anchor_x AS east",
        "guest.anchor_y >= host.anchor_y AS north",
        f"int(least(ceil(host.boxes / {ROWS_PER_SLICE.of(anchor_groups)}), {num_shuffle_partitions(anchor_groups)})) AS salts",
    )

    sweep_keys = ["host.pile AS left_id", "east", "north"]
    left_groups = unverified_pairs.selectExpr(
        "host.anchor_x", "host.anchor_y", *sweep_keys, "salts"
    ).distinct()
    right_groups = unverified_pairs.selectExpr(
        "guest.anchor_x",
        "guest.anchor_y",
        *sweep_keys,
        "salts",
        "guest.pile AS right_id",
    )
    join = choose_join_strategy(right_groups)
    left_boxes = join(members, left_groups, _ANCHOR).selectExpr(
        "*",
        "if(east, max_x, -min_x) AS u",
        "if(north, max_y, -min_y) AS v",
        "pmod(hash(id), salts) AS salt",
    )
    right_boxes = join(members, right_groups, _ANCHOR).selectExpr(
        "*",
        "if(east, min_x, -max_x) AS u",
        "if(north, min_y, -max_y) AS v",
        "explode(sequence(0, salts - 1)) AS salt",
    )
    running_max = "max(if(right_id IS NULL, v, NULL)) OVER (PARTITION BY left_id, east, north, salt ORDER BY u DESC)"
    sweep_results = right_boxes.unionByName(
        left_boxes, allowMissingColumns=True
    ).withColumn("is_reached", expr(f"{running_max} >= v"))
    verified_edges = (
        sweep_results.filter("is_reached AND right_id IS NOT NULL")
        .select("left_id", "right_id")
        .distinct()
    )
    return verified_edges.union(
        candidate_pairs.filter("host.boxes = 1").select("host.pile", "guest.pile")
    )


def points_outside(
    points: DataFrame, point_key: str, boxes: DataFrame, box_key: str
) -> DataFrame:
    """Return the points outside all boxes. If the boxes can be broadcast, points are scanned once with no shuffle."""
    pruned_boxes = boxes.select(col(box_key).alias("id"), *BOX_COLUMNS)
    # Salt the first pass to distribute a skewed anchor group across all tasks.
    for num_salts in (num_shuffle_partitions(boxes), 1):
        pruned_boxes = _drop_dominated_boxes(pruned_boxes, num_salts)
    pruned_boxes = eager_checkpoint(pruned_boxes.select(*BOX_COLUMNS))

    boxes_with_mesh, meshes = fit_meshes(pruned_boxes)
    if sum(mesh.listed_bytes for mesh in meshes) > BROADCAST_BYTES.of(boxes):
        covered_keys = (
            box_join(pruned_boxes, points.select(point_key, *PLANE_AXES))
            .select(point_key)
            .distinct()
        )
        return points.join(covered_keys, point_key, "left_anti")
    for mesh in meshes:
        boxes_by_cell = box_cells(boxes_with_mesh.filter(col("_mesh") == mesh.number))
        in_cell = [
            cell_index(axis, size) == col(f"_cell_{axis}")
            for axis, size in zip(PLANE_AXES, mesh.cell_sizes)
        ]
        points = points.join(
            broadcast(boxes_by_cell), [*in_cell, box_contains()], "left_anti"
        )
    return points


def _with_anchors(boxes: DataFrame) -> DataFrame:
    anchors = []
    for axis in PLANE_AXES:
        step = f"pow(2, floor(log2(max_{axis} - min_{axis})))"
        anchors.append(
            f"greatest(least(ceil(min_{axis} / {step}) * {step}, max_{axis}), min_{axis}) AS anchor_{axis}"
        )
    return boxes.selectExpr("*", *anchors)


def _drop_dominated_boxes(boxes: DataFrame, num_salts: int) -> DataFrame:
    """Drop boxes whose corners are all dominated by other boxes in their anchor group, preserving the covered area."""
    partition_clause = "PARTITION BY anchor_x, anchor_y, salt"
    dominance_checks = []
    for x_order in ("max_x DESC", "min_x"):
        for y_extent in ("max_y", "-min_y"):
            preceding_window = f"{partition_clause} ORDER BY {x_order}, {y_extent} DESC, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            dominance_checks.append(
                f"max({y_extent}) OVER ({preceding_window}) >= {y_extent}"
            )
    salted = _with_anchors(boxes).selectExpr(
        "*", f"pmod(hash(id), {num_salts}) AS salt"
    )
    flagged = salted.selectExpr(
        "id",
        *BOX_COLUMNS,
        f"({' AND '.join(dominance_checks)}) IS NOT TRUE AS sticks_out",
    )
    return flagged.filter("sticks_out").drop("sticks_out")
