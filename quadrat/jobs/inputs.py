"""Readers that return the valid rows of each raw table with parsed geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.clock import DateRange
from quadrat.operators.grid import Grid, cell_counts, clip_to_grid
from quadrat.operators.parsing import (
    valid_pickups,
    timed_pickups,
    valid_points,
    valid_rectangles,
)
from quadrat.operators.trends import daily_cell_counts
from quadrat.plans.frames import ensure_parallelism
from quadrat.sources.tables import Source, read_table


def points(spark: SparkSession, source: Source, table: str = "points") -> DataFrame:
    """Read the valid rows of ``points``, ``sites`` or ``stands``, adding ``x, y``."""
    return valid_points(read_table(spark, source, table))


def points_to_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid points, partitioned across all cores for a join with high fan-out."""
    return valid_points(ensure_parallelism(read_table(spark, source, "points")))


def rectangles(
    spark: SparkSession, source: Source, table: str = "rectangles"
) -> DataFrame:
    """Read the valid rows of ``rectangles``, ``zones`` or ``geofences``, adding the bounding box columns."""
    return valid_rectangles(read_table(spark, source, table))


def rectangles_to_pair(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid rectangles, partitioned across all cores for a join with high fan-out."""
    return valid_rectangles(ensure_parallelism(read_table(spark, source, "rectangles")))


def zones(spark: SparkSession, source: Source) -> DataFrame:
    """Read the valid zones."""
    return rectangles(spark, source, "zones")


def pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Read the trips with a valid pickup point, adding ``x, y``."""
    return valid_pickups(read_table(spark, source, "trips"))


def pickups_in_area(spark: SparkSession, source: Source, area: Grid) -> DataFrame:
    """Read the trips picked up in the area, adding ``x, y`` and the cell columns."""
    return clip_to_grid(pickups(spark, source), area)


def pickups_with_time(spark: SparkSession, source: Source) -> DataFrame:
    """Read the trips with a valid pickup point and time, adding ``x, y, pickup_ts``."""
    return timed_pickups(read_table(spark, source, "trips"))


def cube_counts(spark: SparkSession, source: Source, grid: Grid) -> DataFrame:
    """Return the pickup ``count`` for each non-empty cell of a space-time grid."""
    return cell_counts(pickups_with_time(spark, source), grid)


def daily_counts(
    spark: SparkSession, source: Source, area: Grid, period: DateRange | None = None
) -> DataFrame:
    """Return the pickup ``count`` per cell and ``pickup_date`` within the area."""
    return daily_cell_counts(pickups_with_time(spark, source), area, period)
