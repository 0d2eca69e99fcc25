"""Readers for headerless text files: tab-separated points and rectangles, and semicolon-separated trips.

Files are read as lines and then split, because a CSV reader would merge the fields after an unbalanced quote.
Quotes are treated as literal text unless a point or rectangle file's path is a ``QuotedPath``. Each line's id is
derived from its position in the scan and is stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    when,
)

# The fields of a trip line, in file order.
TRIP_FIELDS = (
    "vendor",
    "pickup_time",
    "dropoff_time",
    "passenger_count",
    "trip_distance",
    "pickup_point",
    "dropoff_point",
    "fare_amount",
)
_ENCLOSED = r'\A"((?:[^"]++|"")*+)"\z'


class QuotedPath(str):
    """Path to a file whose fields may be double-quoted, with embedded quotes escaped by doubling."""


def trip_field(fields: Column, name: str) -> Column:
    """Return the named field of a split trip line, or null if the line has too few fields."""
    return get(fields, TRIP_FIELDS.index(name))


def read_lines(spark: SparkSession, path: str, id_column: str = "line_id") -> DataFrame:
    """Read every line of a file, folder or glob as ``<id>, file_name, line``."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias(id_column),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
    )


def read_points(
    spark: SparkSession, path: str, id_column: str = "point_id"
) -> DataFrame:
    """Read a point file as ``<id>, point, label``. The label is everything after the first tab."""
    return read_geometry(spark, path, id_column, "point")


def read_rectangles(
    spark: SparkSession, path: str, id_column: str = "rect_id"
) -> DataFrame:
    """Read a rectangle or zone file as ``<id>, rectangle``."""
    return read_geometry(spark, path, id_column, "rectangle").drop("label")


def read_trips(spark: SparkSession, path: str, id_column: str = "trip_id") -> DataFrame:
    """Read a trip file as ``<id>`` and ``TRIP_FIELDS``, leaving the fields as unparsed strings."""
    lines = read_lines(spark, path, id_column).select(
        id_column, split("line", ";").alias("fields")
    )
    return lines.select(
        id_column,
        *[trip_field(col("fields"), name).alias(name) for name in TRIP_FIELDS],
    )


def read_geometry(
    spark: SparkSession, path: str, id_column: str, geometry_column: str
) -> DataFrame:
    """Read a tab-separated file as ``<id>, <geometry_column>, label``."""
    fields = [get(split("line", "\t", 2), position) for position in (0, 1)]
    geometry, label = map(_unquote, fields) if isinstance(path, QuotedPath) else fields
    return read_lines(spark, path, id_column).select(
        id_column, geometry.alias(geometry_column), label.alias("label")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_extract(field, _ENCLOSED, 1), lit('""'), lit('"'))
    return when(field.rlike(_ENCLOSED), unquoted).otherwise(field)
