"""Jobs that parse raw text into typed columns and quarantine invalid rows.

Each loader writes ``<output>/typed`` and ``<output>/quarantine``, then reads both back and returns every row with
its ``status``. With ``strict``, malformed input raises an error instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quadrat.functions.clock import SECONDS_PER_DAY
from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES
from quadrat.functions.text import strip_parens
from quadrat.jobs import inputs
from quadrat.operators import parsing
from quadrat.operators.grid import Grid
from quadrat.operators.quality import count_trip_defects
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_csv, write_table
from quadrat.sources.tables import Source, read_table
from quadrat.study import CITY_AREA


def load_points(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the points, quarantining missing and malformed ones with their raw text."""
    rows = parsing.classify_points(read_table(spark, source, "points"))
    if strict:
        parsing.raise_on_status(rows, ["malformed"], "point")
    saved = _sort_out(
        rows, PLANE_AXES, ["point"], resolve_output_folder(spark, output, "points")
    )
    return saved.select("point_id", "status", *PLANE_AXES, "label")


def load_rectangles(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the rectangles with normalized corners, quarantining missing, malformed and crossed ones."""
    rows = parsing.classify_rectangles(read_table(spark, source, "rectangles"))
    if strict:
        parsing.raise_on_status(rows, ["malformed"], "rectangle")
    return _sort_out(
        rows, BOX_COLUMNS, [], resolve_output_folder(spark, output, "rectangles")
    )


def load_trips(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load pickups from ``trip_lines``, quarantining blank or short lines and those with an invalid time or point."""
    rows = parsing.classify_trip_lines(read_table(spark, source, "trip_lines"))
    if strict:
        parsing.raise_on_status(
            rows, ["blank", "short", "bad_time", "bad_point"], "line"
        )
    return _sort_out(
        rows,
        ["pickup_ts", *PLANE_AXES],
        ["line"],
        resolve_output_folder(spark, output, "trips"),
    ).drop("line")


def export_rectangles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the valid rectangles, as quoted text and normalized corners, to headerless CSV; return the saved rows."""
    return write_csv(
        inputs.rectangles(spark, source),
        resolve_output_folder(spark, output, "rectangles-csv"),
    )


def pickup_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's pickup as a ``point`` string without parentheses, plus its coordinates if valid."""
    trips = parsing.with_trip_point(read_table(spark, source, "trips"))
    return trips.selectExpr(
        "trip_id", f"{strip_parens('pickup_point')} AS point", *PLANE_AXES
    )


def pickup_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return each trip's pickup timestamp, day of month and day of year; all are null if the time is invalid."""
    return parsing.with_time(read_table(spark, source, "trips")).selectExpr(
        "trip_id",
        "pickup_ts",
        "dayofmonth(pickup_ts) AS day_of_month",
        "dayofyear(pickup_ts) AS day_of_year",
    )


def trip_quality_report(
    spark: SparkSession, source: Source, area: Grid = CITY_AREA
) -> DataFrame:
    """Count duplicates, unparseable values, outliers and rows over a day late, per vendor and month received."""
    return count_trip_defects(
        read_table(spark, source, "trips"), area, late_seconds=SECONDS_PER_DAY
    )


def _sort_out(
    rows: DataFrame, typed_cols: Sequence[str], raw_cols: Sequence[str], output: str
) -> DataFrame:
    """Write valid rows without ``raw_cols``, quarantine the rest without ``typed_cols``, and return their union."""
    valid = write_table(
        rows.filter(f"{typed_cols[0]} IS NOT NULL").drop(*raw_cols), f"{output}/typed"
    )
    quarantined = write_table(
        rows.filter(f"{typed_cols[0]} IS NULL").drop(*typed_cols),
        f"{output}/quarantine",
    )
    return valid.unionByName(quarantined, allowMissingColumns=True)
