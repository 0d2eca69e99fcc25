"""Expose spatial joins to SQL users as temporary views over their own tables of geometry strings.

Each view returns the same rows as a join on ``ST_Contains`` or ``ST_Within``, but is planned as a hash join on cells.
The cells are fitted to the data when the view is created, so recreate the view after the tables change.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES
from quadrat.functions.text import number_argument
from quadrat.operators.joins import box_join, distance_join, prefix_shared_columns
from quadrat.operators.parsing import valid_points, valid_rectangles


def create_contains_view(
    spark: SparkSession, view_name: str, rectangles_table: str, points_table: str
) -> None:
    """Create a view joining two tables ``ON ST_Contains(rectangle, point)``.

    Columns present in both tables are prefixed with ``left_`` and ``right_``.
    """
    left = valid_rectangles(spark.table(rectangles_table))
    right = valid_points(spark.table(points_table))
    box_join(*prefix_shared_columns(left, right)).drop(
        *BOX_COLUMNS, *PLANE_AXES
    ).createOrReplaceTempView(view_name)


def create_within_view(
    spark: SparkSession,
    view_name: str,
    left_table: str,
    right_table: str,
    distance: float | str,
) -> None:
    """Create a view joining two tables ``ON ST_Within(left_point, right_point, distance)``, adding ``distance``."""
    pairs = distance_join(
        valid_points(spark.table(left_table)),
        valid_points(spark.table(right_table)),
        number_argument(distance),
    )
    pairs.drop("left_x", "left_y", "right_x", "right_y").createOrReplaceTempView(
        view_name
    )
