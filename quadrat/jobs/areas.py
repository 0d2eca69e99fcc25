"""Jobs over large sets of rectangles: point counts, coverage gaps and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES
from quadrat.jobs import inputs
from quadrat.operators.counting import distinct_positions, with_box_counts
from quadrat.operators.geofences import fence_totals
from quadrat.operators.ground import tile_coverage
from quadrat.operators.overlaps import overlapping_pairs
from quadrat.operators.parsing import classify_rectangles
from quadrat.operators.piles import box_groups, points_outside
from quadrat.operators.ranking import with_descending_rank
from quadrat.operators.surfaces import GLOBE
from quadrat.sources.tables import Source, read_table


def rectangle_hotness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the points in each valid rectangle and rank by descending count; ties share a rank."""
    rectangles = inputs.rectangles(spark, source).select("rect_id", *BOX_COLUMNS)
    counts = with_box_counts(
        rectangles, distinct_positions(inputs.points(spark, source)), "point_count"
    )
    return with_descending_rank(
        counts.select("rect_id", "point_count"), "point_count", "hot_rank"
    )


def uncovered_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid points outside every rectangle, which indicate coverage gaps in the area data."""
    points = inputs.points(spark, source).select("point_id", *PLANE_AXES)
    return points_outside(
        points, "point_id", inputs.rectangles(spark, source), "rect_id"
    )


def rectangle_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return every pair of rectangles that overlap or touch, and so could double-count a point."""
    return overlapping_pairs(inputs.rectangles_to_pair(spark, source), "rect_id")


def rectangle_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the rectangles into connected components by direct or transitive overlap."""
    return box_groups(inputs.rectangles(spark, source), "rect_id")


def rectangle_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the area covered by at least one rectangle, and by more than one, per one-degree tile of the globe."""
    return tile_coverage(inputs.rectangles(spark, source), GLOBE).withColumnRenamed(
        "boxes", "rectangle_rows"
    )


def geofence_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pickup count and the first and last pickup times inside each geofence while it was active."""
    geofences = classify_rectangles(read_table(spark, source, "geofences"))
    return fence_totals(geofences, inputs.pickups_with_time(spark, source))
