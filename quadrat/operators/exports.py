"""Import geometry exported by another tool, where each line has a geometry followed by its source id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.operators.parsing import classify_points, classify_rectangles
from quadrat.sources.delimited import QuotedPath, read_geometry


def import_geometry(
    spark: SparkSession, point_file: str, rectangle_file: str
) -> DataFrame:
    """Read two tab-separated files of optionally quoted geometry and an id, returning one row per line.

    ``source`` is points or rectangles, and ``geometry`` is the unquoted text, or null if it is empty.
    Rows where ``is_valid`` is true have a bounding box, which has zero extent for a point.
    """
    points = classify_points(
        read_geometry(spark, QuotedPath(point_file), "line_id", "point")
    )
    rectangles = classify_rectangles(
        read_geometry(spark, QuotedPath(rectangle_file), "line_id", "rectangle")
    )
    records = rectangles.selectExpr(
        "'rectangles' AS source", "label", "rectangle AS text", *BOX_COLUMNS
    ).union(points.selectExpr("'points'", "label", "point", "x", "y", "x", "y"))
    return records.selectExpr(
        "source",
        "try_cast(label AS BIGINT) AS source_id",
        "nullif(text, '') AS geometry",
        "min_x IS NOT NULL AS is_valid",
        *BOX_COLUMNS,
    )
