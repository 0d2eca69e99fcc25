"""Exact point counts for boxes and circles, without enumerating every pair in dense regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from quadrat.functions.geometry import (
    POINT_TO_CENTER_COLUMNS,
    BOX_COLUMNS,
    CENTER_COLUMNS,
    PLANE_AXES,
    SPACE_TIME_AXES,
    box_contains,
    center_distance,
    circle_bounding_box,
)
from quadrat.functions.logic import or_zero
from quadrat.operators.crowds import (
    TraversalStrategy,
    candidates,
    max_distance_to_node,
    min_distance_to_node,
)
from quadrat.operators.meshes import observe_size
from quadrat.plans.frames import ensure_parallelism, with_computed_once
from quadrat.plans.lineage import eager_checkpoint, materialize_to_parquet
from quadrat.plans.skew import balanced_join


def distinct_positions(points: DataFrame) -> DataFrame:
    """Deduplicate points by position, with the row count as ``weight``, and checkpoint the result for reuse.

    Input that already has a ``weight`` column is assumed to be deduplicated.
    """
    if "weight" in points.columns:
        return points
    return ensure_parallelism(
        eager_checkpoint(points.groupBy(*PLANE_AXES).agg(count("*").alias("weight")))
    )


def box_matches(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Return the columns of ``boxes`` with a ``weight`` that sums, per box, to the number of points inside it.

    Each point contributes its ``weight`` if that column exists, and 1 otherwise.
    """
    intersects = " AND ".join(
        f"{axis} <= max_{axis} AND upper_{axis} >= min_{axis}" for axis in PLANE_AXES
    )
    covers = " AND ".join(
        f"{axis} >= min_{axis} AND upper_{axis} <= max_{axis}" for axis in PLANE_AXES
    )
    traversal = TraversalStrategy(lambda pairs: pairs.filter(intersects), expr(covers))
    return (
        candidates(boxes, _to_weighted_points(points), traversal)
        .filter(box_contains())
        .drop(*PLANE_AXES)
    )


def circle_traversal(radius: Column | float) -> TraversalStrategy:
    """Return a strategy that descends only into nodes that cross the circle's boundary."""
    return TraversalStrategy(
        lambda pairs: pairs.filter(min_distance_to_node() <= radius),
        max_distance_to_node() <= radius,
    )


def circle_matches(circles: DataFrame, points: DataFrame) -> DataFrame:
    """Like ``box_matches``, for the points within ``radius`` of each centre."""
    radius = col("radius")
    pairs = candidates(
        circles.withColumns(circle_bounding_box(radius)),
        _to_weighted_points(points),
        circle_traversal(radius),
    )
    return pairs.filter(center_distance() <= radius).select(*circles.columns, "weight")


def totals(
    shapes: DataFrame, matches: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Sum the matched weight as ``name`` for each ``by`` group in ``shapes``. Groups with no matches get 0."""
    weights = matches.select(*by, "weight").unionByName(
        shapes.selectExpr(*by, "0L AS weight")
    )
    return weights.groupBy(*by).agg(F.sum("weight").alias(name))


def with_box_counts(boxes: DataFrame, points: DataFrame, name: str) -> DataFrame:
    """Add the number of points in each row's box as ``name``. Boxes are deduplicated before the search."""
    return _with_counts(
        boxes,
        box_matches(eager_checkpoint(boxes.select(*BOX_COLUMNS).distinct()), points),
        BOX_COLUMNS,
        name,
    )


def with_circle_counts(circles: DataFrame, points: DataFrame, name: str) -> DataFrame:
    """Add the number of points in each row's circle as ``name``. Circles are deduplicated before the search."""
    keys = (*CENTER_COLUMNS, "radius")
    return _with_counts(
        circles,
        circle_matches(eager_checkpoint(circles.select(*keys).distinct()), points),
        keys,
        name,
    )


def box_pair_count(boxes: DataFrame, points: DataFrame) -> DataFrame:
    """Return the row count of ``box_join`` as a single row with a ``count`` column."""
    distinct_boxes = eager_checkpoint(
        boxes.groupBy(*BOX_COLUMNS).agg(count("*").alias("copies"))
    )
    return _count_pairs(box_matches(distinct_boxes, distinct_positions(points)))


def distance_pair_count(
    left: DataFrame, right: DataFrame, distance: float
) -> DataFrame:
    """Return the row count of ``distance_join`` as a single row with a ``count`` column."""
    positions = distinct_positions(left)
    centers = positions if right is left else distinct_positions(right)
    circles = centers.withColumnsRenamed(
        {**POINT_TO_CENTER_COLUMNS, "weight": "copies"}
    ).withColumn("radius", lit(distance))
    return _count_pairs(circle_matches(circles, positions))


def neighbor_counts(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Return ``center_x, center_y``, the row count (``copies``) and ``neighbors`` for each distinct position.

    ``neighbors`` is an array with the number of *other* rows within each radius of a row at that position.
    All counts come from a single search at the largest radius.
    """
    positions = distinct_positions(points)
    circles = positions.withColumnsRenamed(
        {**POINT_TO_CENTER_COLUMNS, "weight": "copies"}
    ).withColumns(circle_bounding_box(max(radii)))
    distance_bounds = {
        "_nearest": min_distance_to_node(),
        "_farthest": max_distance_to_node(),
    }
    traversal = TraversalStrategy(
        prune=lambda pairs: with_computed_once(pairs, distance_bounds).filter(
            col("_nearest") <= max(radii)
        ),
        settled=expr(
            " AND ".join(
                f"(_farthest <= {radius}D OR _nearest > {radius}D)" for radius in radii
            )
        ),
    )
    candidate_pairs = candidates(circles, positions, traversal).withColumn(
        "_distance", center_distance()
    )
    matches = candidate_pairs.filter(col("_distance") <= max(radii))
    count_exprs = [
        expr(f"sum(if(_distance <= {radius}D, weight, 0)) - 1") for radius in radii
    ]
    return matches.groupBy(*CENTER_COLUMNS, "copies").agg(
        array(*count_exprs).alias("neighbors")
    )


def spatiotemporal_neighbor_counts(
    events: DataFrame, key: str, distance: float, seconds: int
) -> DataFrame:
    """Count the other events (``x, y, t``) within ``distance`` and ``seconds`` as ``companions``, per event ``key``."""
    center_columns = [f"center_{axis}" for axis in SPACE_TIME_AXES]
    center_time = col("center_t")
    bounds = {
        **circle_bounding_box(distance),
        "min_t": center_time - seconds,
        "max_t": center_time + seconds,
    }
    observation = Observation()
    observed = observe_size(
        events.select(key, *SPACE_TIME_AXES)
        .toDF(key, *center_columns)
        .withColumns(bounds),
        observation,
        SPACE_TIME_AXES,
    )
    events = materialize_to_parquet(observed.select(key, *center_columns))
    cylinders = events.withColumns(bounds)
    points = events.select(*center_columns, expr("1L")).toDF(*SPACE_TIME_AXES, "weight")
    traversal = TraversalStrategy(
        prune=lambda pairs: pairs.filter(min_distance_to_node() <= distance).filter(
            "t <= max_t AND upper_t >= min_t"
        ),
        settled=(max_distance_to_node() <= distance)
        & expr("t >= min_t AND upper_t <= max_t"),
        axes=SPACE_TIME_AXES,
    )
    candidate_pairs = candidates(
        cylinders, points, traversal, observation, self_join=True
    )
    matches = candidate_pairs.filter(
        box_contains(["t"]) & (center_distance() <= distance)
    )
    return matches.groupBy(key).agg((F.sum("weight") - 1).alias("companions"))


def _count_pairs(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("coalesce(sum(copies * weight), 0) AS count")


def _with_counts(
    shapes: DataFrame, matches: DataFrame, join_keys: Sequence[str], name: str
) -> DataFrame:
    counts = eager_checkpoint(
        matches.groupBy(*join_keys).agg(F.sum("weight").alias(name))
    )
    return balanced_join(shapes, counts, join_keys, "left").select(
        *shapes.columns, or_zero(name).alias(name)
    )


def _to_weighted_points(points: DataFrame) -> DataFrame:
    finite_points = points.filter("abs(x) < 1e300 AND abs(y) < 1e300")
    return finite_points.selectExpr(
        *PLANE_AXES, "weight" if "weight" in points.columns else "1L AS weight"
    )
