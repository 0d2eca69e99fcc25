"""Spatial functions for SQL statements over raw text.

They are SQL UDFs, so Spark inlines them and no Python runs. Invalid text never raises: predicates return false
and the other functions return null.

* ``ST_Contains(rectangle, point)``: whether the rectangle contains the point, including the boundary.
* ``ST_Within(point, point, distance)``: whether two points are at most ``distance`` apart.
* ``strip_parens(text)``: the text without parentheses, which converts a pickup to point format.
* ``CalculateX(pickup)``, ``CalculateY(pickup)``, ``CalculateZ(time)``: the cell indices and the day of the month.
* ``parse_point(point)``: the point as a struct of ``x`` and ``y``.
* ``rectangle_cells(rectangle)``, ``circle_cells(point, distance)``: the grid cells covering a shape, with ``size``
  scaled to the shape, each with ``cell_x, cell_y`` and the shape's bounding box.

A join on a predicate alone parses and compares all pairs. The views in ``quadrat.operators.views`` return the same
pairs using an equi-join, and ``quadrat.jobs.statements`` shows how to write one by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES
from quadrat.functions.text import (
    COORDINATE_LIMIT,
    in_coordinate_range,
    number_at,
    starts_with_numbers,
    parse_timestamp,
    strip_parens,
)

CELLS_PER_SIDE = 8
_CELL_ARRAY_TYPE = (
    "ARRAY<STRUCT<size: DOUBLE, cell_x: BIGINT, cell_y: BIGINT, "
    "min_x: DOUBLE, min_y: DOUBLE, max_x: DOUBLE, max_y: DOUBLE>>"
)


def register_sql_functions(spark: SparkSession, cell_size: float = 0.01) -> None:
    """Register the session's temporary SQL functions. ``cell_size`` is the side length of a pickup grid cell."""
    for signature, body in _build_function_definitions(float(cell_size)).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _build_function_definitions(cell_size: float) -> dict[str, str]:
    pickup = strip_parens("pickup")
    cell_x, cell_y = (
        _null_if_invalid(pickup, 2, f"int(floor({value} / {cell_size}D))")
        for value in _parse_numbers(pickup, 2)
    )
    (x1, y1, x2, y2), (x, y) = _parse_numbers("rectangle", 4), _parse_numbers(
        "point", 2
    )

    def in_bounds(min_x: str, min_y: str, max_x: str, max_y: str) -> str:
        return (
            f"{min_x} <= {x} AND {x} <= {max_x} AND {min_y} <= {y} AND {y} <= {max_y}"
        )

    in_rectangle = f"{in_bounds(x1, y1, x2, y2)} OR {in_bounds(x2, y2, x1, y1)}"
    contains = _null_if_invalid(
        "rectangle", 4, f"{starts_with_numbers('point', 2)} AND ({in_rectangle})"
    )
    other_x, other_y = _parse_numbers("other", 2)
    within_distance = f"sqrt(pow({x} - {other_x}, 2) + pow({y} - {other_y}, 2)) <= nanvl(distance, -1)"
    within = _null_if_invalid("point", 2, _null_if_invalid("other", 2, within_distance))

    rectangle_box = [
        f"{func}({a}, {b})"
        for func in ("least", "greatest")
        for a, b in ((x1, x2), (y1, y2))
    ]
    padded_radius = (
        f"least(abs(distance) * 1.000001D + 1E-150, {4 * COORDINATE_LIMIT}D)"
    )
    circle_box = [
        f"{value} {sign} {padded_radius}" for sign in "-+" for value in (x, y)
    ]
    return {
        "ST_Contains(rectangle STRING, point STRING) RETURNS BOOLEAN": f"coalesce({contains}, false)",
        "ST_Within(point STRING, other STRING, distance DOUBLE) RETURNS BOOLEAN": f"coalesce({within}, false)",
        "strip_parens(text STRING) RETURNS STRING": strip_parens("text"),
        "CalculateX(pickup STRING) RETURNS INT": cell_x,
        "CalculateY(pickup STRING) RETURNS INT": cell_y,
        "CalculateZ(moment STRING) RETURNS INT": f"dayofmonth({parse_timestamp('moment')})",
        "parse_point(point STRING) RETURNS STRUCT<x: DOUBLE, y: DOUBLE>": _null_if_invalid(
            "point", 2, f"struct({x}, {y})"
        ),
        f"rectangle_cells(rectangle STRING) RETURNS {_CELL_ARRAY_TYPE}": _null_if_invalid(
            "rectangle", 4, _covering_cells(rectangle_box)
        ),
        f"circle_cells(point STRING, distance DOUBLE) RETURNS {_CELL_ARRAY_TYPE}": _null_if_invalid(
            "point", 2, _covering_cells(circle_box)
        ),
    }


def _parse_numbers(text: str, count: int) -> list[str]:
    return [number_at(text, position) for position in range(1, count + 1)]


def _null_if_invalid(text: str, count: int, result: str) -> str:
    """Build SQL that returns ``result`` if the text starts with ``count`` valid numbers, and null otherwise."""
    return f"CASE WHEN {starts_with_numbers(text, count)} AND {in_coordinate_range(_parse_numbers(text, count))} THEN {result} END"


def _covering_cells(box: Sequence[str]) -> str:
    """Build SQL for the cells covering a box. Lambdas over one-element arrays bind the box (``b``) and cell size."""
    box_struct = f"struct({', '.join(f'{bound} AS {name}' for bound, name in zip(box, BOX_COLUMNS))})"
    size = f"pow(4, ceil(log(4, greatest(b.max_x - b.min_x, b.max_y - b.min_y, 1E-6) / {CELLS_PER_SIDE})))"
    x_indices, y_indices = (
        f"sequence(floor(b.min_{axis} / size), floor(b.max_{axis} / size))"
        for axis in PLANE_AXES
    )
    cell = "struct(size, i, j, b.min_x, b.min_y, b.max_x, b.max_y)"
    cells = f"flatten(transform({x_indices}, i -> transform({y_indices}, j -> {cell})))"
    return f"transform(array({box_struct}), b -> transform(array({size}), size -> {cells})[0])[0]"
