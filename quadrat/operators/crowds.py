"""Match shapes with points without testing every pair in dense cells.

A cell with few rows on one side can be joined pairwise in linear time. The points of any other cell are indexed in
a tree of *nodes*: bounding boxes with a total ``weight``. A shape descends only into the nodes that cross its
boundary, so its cost scales with its perimeter instead of the number of points inside.

A node stores its lower corner in the point columns (``x``, ``y``) and its upper corner in ``upper_<axis>``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.meshes import (
    box_cells,
    cell_keys,
    fit_meshes,
    join_on_cells,
    point_cells,
)
from quadrat.plans.frames import num_fan_out_partitions, union_all
from quadrat.plans.lineage import eager_checkpoint, materialize_to_parquet
from quadrat.plans.skew import (
    SAMPLE_ROWS_PER_SLICE,
    JoinFunction,
    choose_join_strategy,
    salted_join,
)
from quadrat.settings import CROWD_ROWS, ROWS_PER_SLICE

SAMPLED_ROWS_PER_DENSE_CELL = 32
# A node is full above a quarter of the dense-cell threshold, and is split into children of about an eighth of that.
FULL_NODES_PER_DENSE_CELL = 4
CHILDREN_PER_FULL_NODE = 8
MAX_CHILDREN = 256
# Nodes at this depth become leaves and are joined point by point, regardless of size.
MAX_DEPTH = 12


@dataclass(frozen=True)
class TraversalStrategy:
    """Rules for handling (shape, node) pairs during tree traversal.

    ``prune`` drops the pairs in which no point of the node can match. ``settled`` is true where all points of the
    node give the same result, so one row with their total weight can replace them. A cell with at most
    ``few_shapes`` shapes (default: the ``CROWD_ROWS`` setting) is always joined pairwise.
    """

    prune: Callable[[DataFrame], DataFrame]
    settled: Column
    axes: Sequence[str] = PLANE_AXES
    few_shapes: int | None = None


def min_distance_to_node() -> Column:
    """Return the minimum distance from the row's circle centre to its node's bounding box."""
    dx, dy = (
        f"greatest({axis} - center_{axis}, center_{axis} - upper_{axis}, 0)"
        for axis in PLANE_AXES
    )
    return expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def max_distance_to_node() -> Column:
    """Return the maximum distance from the row's circle centre to its node's bounding box."""
    dx, dy = (
        f"greatest(center_{axis} - {axis}, upper_{axis} - center_{axis})"
        for axis in PLANE_AXES
    )
    return expr(f"sqrt({dx} * {dx} + {dy} * {dy})")


def candidates(
    shapes: DataFrame,
    points: DataFrame,
    traversal: TraversalStrategy,
    size: Observation | None = None,
    self_join: bool = False,
) -> DataFrame:
    """Pair shapes, which must have box columns, with the weighted points and settled nodes that may match them.

    The caller applies the exact predicate, which gives the same result for a settled node as for each of its points.

    ``size`` is passed to ``fit_meshes``. In a ``self_join`` all shapes have the same dimensions and their
    ``center_<axis>`` are the points, so one sample of the shapes finds the dense cells and hot keys of both sides.
    """
    axes = traversal.axes
    keys = cell_keys(traversal.axes)
    shape_threshold = _shape_count_threshold(shapes, traversal)
    meshed_shapes, meshes = fit_meshes(shapes, axes, size=size)
    shape_cells = box_cells(meshed_shapes, axes)
    dense_pairs = []
    dense_cells, shuffled_join = None, salted_join
    if large_meshes := [mesh for mesh in meshes if mesh.boxes > shape_threshold]:
        if self_join:
            loads = eager_checkpoint(
                _estimate_self_join_loads(meshed_shapes, axes, shape_threshold)
            )
            dense_cells = _find_dense_cells(loads, keys, shape_threshold)
            shuffled_join = partial(
                salted_join, loads=_remaining_loads(loads, keys, shape_threshold)
            )
        shape_cells, dense_pairs = split_dense_cells(
            shape_cells,
            point_cells(points, large_meshes, axes),
            keys,
            traversal,
            dense_cells,
        )
    sparse_pairs = join_on_cells(
        point_cells(points, meshes, axes),
        shape_cells,
        meshes,
        axes,
        shuffled_join=shuffled_join,
    )
    return union_all([sparse_pairs.drop(*keys), *dense_pairs])


def split_dense_cells(
    shapes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    traversal: TraversalStrategy,
    dense_cells: DataFrame | None = None,
) -> tuple[DataFrame, list[DataFrame]]:
    """Search ``dense_cells``, identified by ``keys``, by tree traversal. By default, sample both sides to find them.

    Returns the shapes in the remaining cells, which need a regular join, and the candidate pairs from dense cells.
    """
    if dense_cells is None:
        shape_threshold = _shape_count_threshold(shapes, traversal)
        dense_cells = eager_checkpoint(
            _find_dense_cells(
                _estimate_cell_loads(shapes, points, keys, shape_threshold),
                keys,
                shape_threshold,
            )
        )
    if dense_cells.isEmpty():
        return shapes, []

    # Every lookup table below has at most as many rows as dense_points and is less than twice as wide.
    dense_points = materialize_to_parquet(
        choose_join_strategy(dense_cells)(points, dense_cells, keys)
    )
    join = choose_join_strategy(dense_points, copies=2)
    roots = _build_nodes(dense_points, keys, traversal.axes)
    shapes_with_root = join(
        shapes, roots.selectExpr(*keys, "_node AS _parent"), keys, "left"
    )

    shape_columns = [name for name in shapes.columns if name not in keys]
    point_columns = [name for name in points.columns if name not in keys]
    frontier = (
        shapes_with_root.filter("_parent IS NOT NULL")
        .drop(*keys)
        .repartition(num_fan_out_partitions(shapes))
    )
    candidate_dfs = []
    for leaf_points, children in _build_tree_levels(
        dense_points, roots, keys, traversal.axes, join
    ):
        candidate_dfs.append(join(frontier, leaf_points, ["_parent"]))
        if children is not None:
            node_pairs = traversal.prune(join(frontier, children, ["_parent"]))
            candidate_dfs.append(node_pairs.filter(traversal.settled))
            frontier = node_pairs.filter(~traversal.settled).selectExpr(
                *shape_columns, "_node AS _parent"
            )
    remaining_shapes = shapes_with_root.filter("_parent IS NULL").drop("_parent")
    return remaining_shapes, [
        df.select(*shape_columns, *point_columns) for df in candidate_dfs
    ]


def _shape_count_threshold(shapes: DataFrame, traversal: TraversalStrategy) -> int:
    return traversal.few_shapes or CROWD_ROWS.of(shapes)


def _estimate_cell_loads(
    shapes: DataFrame, points: DataFrame, keys: Sequence[str], shape_threshold: int
) -> DataFrame:
    """Estimate ``_shapes`` and ``_points`` per cell from a sample. Errors affect performance, not results."""

    def sample_keys(df: DataFrame, threshold: int, name: str) -> DataFrame:
        fraction = min(SAMPLED_ROWS_PER_DENSE_CELL / threshold, 1.0)
        return df.sample(fraction, seed=0).selectExpr(
            *keys, f"{1 / fraction}D AS {name}"
        )

    dense_threshold = CROWD_ROWS.of(points)
    shape_sample = sample_keys(shapes, shape_threshold, "_shapes")
    point_sample = sample_keys(points, dense_threshold, "_points")
    return (
        shape_sample.unionByName(point_sample, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.sum("_shapes").alias("_shapes"), F.sum("_points").alias("_points"))
    )


def _estimate_self_join_loads(
    meshed_shapes: DataFrame, axes: Sequence[str], shape_threshold: int
) -> DataFrame:
    """Like ``_estimate_cell_loads``, for potential dense cells and hot keys only, using shape centres as the points."""
    dense_threshold = min(shape_threshold, CROWD_ROWS.of(meshed_shapes))
    rows_per_slice = ROWS_PER_SLICE.of(meshed_shapes)
    fraction = min(
        max(
            SAMPLED_ROWS_PER_DENSE_CELL / dense_threshold,
            SAMPLE_ROWS_PER_SLICE / rows_per_slice,
        ),
        1.0,
    )
    center_cell_exprs = [
        f"floor(center_{axis} / _size_{axis}) AS _home_{axis}" for axis in axes
    ]
    is_center_cell = expr(" AND ".join(f"_cell_{axis} = _home_{axis}" for axis in axes))
    cells = box_cells(
        meshed_shapes.sample(fraction, seed=0).selectExpr("*", *center_cell_exprs), axes
    ).groupBy(*cell_keys(axes))
    loads = cells.agg(
        (count("*") / fraction).alias("_shapes"),
        (count_if(is_center_cell) / fraction).alias("_points"),
    )
    # A shape always overlaps the cell containing its centre, so no cell has more points than shapes.
    return loads.filter(col("_shapes") > min(dense_threshold, rows_per_slice))


def _is_dense(loads: DataFrame, shape_threshold: int) -> str:
    dense_threshold = CROWD_ROWS.of(loads)
    return f"_shapes > {shape_threshold} AND _points > {dense_threshold} AND _shapes * _points > {dense_threshold * dense_threshold}"


def _find_dense_cells(
    loads: DataFrame, keys: Sequence[str], shape_threshold: int
) -> DataFrame:
    return loads.filter(_is_dense(loads, shape_threshold)).select(*keys)


def _remaining_loads(
    loads: DataFrame, keys: Sequence[str], shape_threshold: int
) -> DataFrame:
    """Return the per-key ``loads`` for the salted join of all points with the shapes outside dense cells."""
    remaining_shape_count = f"if({_is_dense(loads, shape_threshold)}, 0, _shapes)"
    return loads.selectExpr(
        *keys, "_points AS _left_rows", f"{remaining_shape_count} AS _right_rows"
    )


def _build_tree_levels(
    points: DataFrame,
    nodes: DataFrame,
    keys: Sequence[str],
    axes: Sequence[str],
    join: JoinFunction,
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Yield the points of leaf nodes and the children of full nodes for each tree level, keyed by ``_parent``.

    A full node is split evenly over its own bounding box, so a tight cluster is subdivided without extra levels.
    """
    point_columns = [name for name in points.columns if name not in keys]
    capacity = CROWD_ROWS.of(points) / FULL_NODES_PER_DENSE_CELL
    has_extent = " OR ".join(f"upper_{axis} > {axis}" for axis in axes)
    is_full = f"_points > {capacity} AND ({has_extent})"
    splits_per_axis = f"ceil(pow(least(_points / {capacity / CHILDREN_PER_FULL_NODE}D, {MAX_CHILDREN}), 1 / {len(axes)}))"

    for depth in range(1, MAX_DEPTH + 1):
        # Shapes are only tested against child nodes, so always split a root, even if all its points are identical.
        should_split = is_full if depth > 1 else "true"
        is_last_level = depth == MAX_DEPTH or nodes.filter(should_split).isEmpty()
        split_params = nodes.selectExpr(
            *keys,
            "_node",
            f"CASE WHEN {should_split} THEN {splits_per_axis} END AS _cuts",
            *[f"{axis} AS _from_{axis}" for axis in axes],
            *[f"upper_{axis} - {axis} AS _span_{axis}" for axis in axes],
        )
        assigned_points = join(points, split_params, keys).selectExpr(
            *point_columns, "_node AS _parent", _child_index(axes)
        )
        assigned_points = materialize_to_parquet(assigned_points)
        if is_last_level:
            yield assigned_points, None
            return
        points, keys = assigned_points.filter("_part IS NOT NULL"), ["_parent", "_part"]
        nodes = _build_nodes(points, keys, axes)
        padded_nodes = nodes.withColumns(
            {name: lit(None) for name in point_columns if name not in nodes.columns}
        )
        yield assigned_points.filter("_part IS NULL"), padded_nodes


def _child_index(axes: Sequence[str]) -> str:
    """Return SQL for the index of the child node containing a point; null if its node is not split."""
    linear_index = "0"
    for axis in axes:
        axis_index = f"least(floor(try_divide({axis} - _from_{axis}, _span_{axis}) * _cuts), _cuts - 1)"
        linear_index = f"({linear_index}) * _cuts + {axis_index}"
    return f"{linear_index} AS _part"


def _build_nodes(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Aggregate points into one node per key. The checkpoint keeps the generated ids stable across reads."""
    nodes = points.groupBy(*keys).agg(
        count("*").alias("_points"),
        F.sum("weight").alias("weight"),
        *[F.min(axis).alias(axis) for axis in axes],
        *[F.max(axis).alias(f"upper_{axis}") for axis in axes],
    )
    return eager_checkpoint(nodes.withColumn("_node", monotonically_increasing_id()))
