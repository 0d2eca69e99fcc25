"""Read raw input tables from Parquet or headerless text, with the same columns for both formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quadrat.sources import delimited

Source = str | Mapping[str, str]
"""A folder containing ``<table>.parquet``, or a mapping from table names to headerless text files.

Wrap a path in ``delimited.QuotedPath(path)`` if its geometry field may be double-quoted."""

SCHEMAS = {
    "trips": (
        "trip_id bigint, vendor string, pickup_time string, dropoff_time string, passenger_count string, "
        "trip_distance string, pickup_point string, dropoff_point string, fare_amount string, "
        "received_at timestamp_ntz"
    ),
    "trip_lines": "line_id bigint, file_name string, line string",
    "trip_fixes": (
        "fix_id bigint, trip_id bigint, fix_kind string, pickup_time string, pickup_point string, "
        "issued_at timestamp_ntz"
    ),
    "points": "point_id bigint, point string, label string",
    "sites": "site_id bigint, point string, label string",
    "stands": "stand_id bigint, point string, label string",
    "rectangles": "rect_id bigint, rectangle string",
    "zones": "zone_id bigint, rectangle string",
    "geofences": "fence_id bigint, rectangle string, starts_at timestamp_ntz, ends_at timestamp_ntz",
    "query_requests": "request_id bigint, query_name string, params string",
}

_TEXT_READERS = {
    "trips": (delimited.read_trips, "trip_id"),
    "trip_lines": (delimited.read_lines, "line_id"),
    "points": (delimited.read_points, "point_id"),
    "sites": (delimited.read_points, "site_id"),
    "stands": (delimited.read_points, "stand_id"),
    "rectangles": (delimited.read_rectangles, "rect_id"),
    "zones": (delimited.read_rectangles, "zone_id"),
}


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a raw table from ``source``, leaving geometry and time strings unparsed."""
    if not isinstance(source, Mapping):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    if name not in _TEXT_READERS:
        raise ValueError(
            f"the {name} table has no text format; read it from a folder of Parquet tables"
        )
    if name not in source:
        raise ValueError(
            f"this job needs a path for {name!r}, but was given only {sorted(source)}"
        )
    reader, id_column = _TEXT_READERS[name]
    return reader(spark, source[name], id_column)
