"""Geometry expressions on typed columns.

Operators share these column naming conventions:

* a point is ``x, y``;
* a closed box is ``min_x, min_y, max_x, max_y``;
* a circle is ``center_x, center_y, radius``.

Additional axes, such as ``t``, follow the same pattern (``t``, ``min_t``, ``max_t``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

from quadrat.functions.text import parse_numbers_argument

PLANE_AXES = ("x", "y")
SPACE_TIME_AXES = ("x", "y", "t")
BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
CENTER_COLUMNS = ("center_x", "center_y")
POINT_TO_CENTER_COLUMNS = {"x": "center_x", "y": "center_y"}
CENTER_TO_POINT_COLUMNS = {"center_x": "x", "center_y": "y"}
EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    """A point passed as a job parameter."""

    x: float
    y: float

    @classmethod
    def parse(cls, text: str) -> Point:
        return cls(*parse_numbers_argument(text, 2))


class Rectangle(NamedTuple):
    """A closed rectangle passed as a job parameter. It is empty if a minimum exceeds its maximum."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float

    @classmethod
    def parse(cls, text: str) -> Rectangle:
        """Parse ``x1,y1,x2,y2``. Fully reversed corners are swapped; anti-diagonal corners give an empty rectangle."""
        x1, y1, x2, y2 = parse_numbers_argument(text, 4)
        return cls(x2, y2, x1, y1) if x1 >= x2 and y1 >= y2 else cls(x1, y1, x2, y2)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above every number."""
    return F.abs(value) < float("inf")


def box_contains(axes: Sequence[str] = PLANE_AXES) -> Column:
    """Return whether the row's box contains the row's point, including the boundary."""
    return expr(
        " AND ".join(f"{axis} >= min_{axis} AND {axis} <= max_{axis}" for axis in axes)
    )


def box_area() -> Column:
    """Return the area of the row's box."""
    return expr("(max_x - min_x) * (max_y - min_y)")


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm. Squared distances or ``hypot`` would classify some boundary pairs differently."""
    return sqrt(dx * dx + dy * dy)


def distance_to(center: Point) -> Column:
    """Return the Euclidean distance from the row's point to a fixed point."""
    return length(col("x") - center.x, col("y") - center.y)


def center_distance() -> Column:
    """Return the Euclidean distance from the row's point to the center of the row's circle."""
    return length(col("x") - col("center_x"), col("y") - col("center_y"))


def pad_radius(radius: Column | float) -> Column | float:
    """Pad the radius slightly, so that floating-point error cannot put a match outside its bounding box."""
    return radius * (1 + 1e-12) + 1e-150


def circle_bounding_box(
    radius: Column | float, axes: Sequence[str] = PLANE_AXES
) -> dict[str, Column]:
    """Return bounding box columns covering all points within ``radius`` of ``center_<axis>``."""
    padded_radius = pad_radius(radius)
    return {
        **{f"min_{axis}": col(f"center_{axis}") - padded_radius for axis in axes},
        **{f"max_{axis}": col(f"center_{axis}") + padded_radius for axis in axes},
    }


def min_distance_to_interval(value: Column, lower: Column, upper: Column) -> Column:
    """Return the distance from a value to the nearest point of an interval, or 0 if it is inside."""
    return greatest(lower - value, value - upper, lit(0.0))


def max_distance_to_interval(value: Column, lower: Column, upper: Column) -> Column:
    """Return the distance from a value to the farthest point of an interval."""
    return greatest(value - lower, upper - value)


def cell_index(coordinate: Column | str, cell_size: Column | float) -> Column:
    """Return ``floor(coordinate / cell_size)`` in double precision, so 40.76 is in cell 4075 at size 0.01."""
    return floor(
        (col(coordinate) if isinstance(coordinate, str) else coordinate) / cell_size
    )


def great_circle_km(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 for equal coordinates."""
    lon_term = sin(radians(lon_b - lon_a) / 2)
    lat_term = sin(radians(lat_b - lat_a) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Convert longitude and latitude in degrees to Cartesian coordinates on the unit sphere."""
    lon, lat = radians(lon), radians(lat)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
