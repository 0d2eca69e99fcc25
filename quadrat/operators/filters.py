"""Spatial filters for one fixed shape. Plain comparisons let predicate pushdown skip row groups in typed Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from quadrat.functions.geometry import (
    Point,
    Rectangle,
    distance_to,
    is_finite,
    pad_radius,
)
from quadrat.operators.ranking import top_ranked


def inside(rectangle: Rectangle) -> Column:
    """Return a predicate that is true for points in the rectangle, including its boundary."""
    return col("x").between(rectangle.min_x, rectangle.max_x) & col("y").between(
        rectangle.min_y, rectangle.max_y
    )


def points_in_rectangle(points: DataFrame, rectangle: Rectangle) -> DataFrame:
    """Return the points in the rectangle, including its boundary."""
    return points.filter(inside(rectangle))


def points_within(points: DataFrame, center: Point, radius: float) -> DataFrame:
    """Return the points at most ``radius`` from the centre, adding their ``distance``."""
    padded_radius = pad_radius(radius)
    candidates = points.filter(
        inside(
            Rectangle(
                center.x - padded_radius,
                center.y - padded_radius,
                center.x + padded_radius,
                center.y + padded_radius,
            )
        )
    )
    return candidates.withColumn("distance", distance_to(center)).filter(
        col("distance") <= radius
    )


def points_nearest_to(
    points: DataFrame, center: Point, k: int, tie_break: str
) -> DataFrame:
    """Return the ``k`` points nearest the centre, adding ``distance`` and ``near_rank``; ties go to the lower key."""
    with_distance = points.withColumn("distance", distance_to(center)).filter(
        is_finite(col("distance"))
    )
    return top_ranked(with_distance, ["distance", tie_break], k, "near_rank")


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single row with a ``count`` column."""
    return df.agg(count("*").alias("count"))
