"""Shared DuckDB SQL fragments that parse the raw tables for the ``*_sql`` modules.

Those modules are naive reference implementations of the jobs, using all-pairs joins and dense grids. They share no
code with the Spark implementation, so the tests can check one against the other.
"""

from __future__ import annotations

IN_AREA = "(floor(x / 1e-2) BETWEEN -7450 AND -7370 AND floor(y / 1e-2) BETWEEN 4050 AND 4090)"
IN_QUARTER = "pickup_date BETWEEN DATE '2012-01-01' AND DATE '2012-03-31'"
IN_BOX = "x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"
IN_WINDOW = (
    "x BETWEEN -93.63173e0 AND -93.359203e0 AND y BETWEEN 33.0183e0 AND 33.219456e0"
)
BOXES_TOUCH = "a.min_x <= b.max_x AND b.min_x <= a.max_x AND a.min_y <= b.max_y AND b.min_y <= a.max_y"
PAIR_DISTANCE = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"
DISTANCE_FROM_CENTER = "sqrt((x + 88.331492e0) * (x + 88.331492e0) + (y - 32.324142e0) * (y - 32.324142e0))"
CELL_OF_POINT = "floor(x / 1e-2)::BIGINT AS cell_x, floor(y / 1e-2)::BIGINT AS cell_y"


def number(expr: str) -> str:
    """Build an expression that parses a string as a double, or yields null if it is invalid."""
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    matches = f"regexp_full_match({expr}, ' *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *')"
    return f"CASE WHEN {matches} AND abs({value}) < 1e7 THEN {value} + 0e0 END"


def parse_coordinates(expr: str, x: str = "x", y: str = "y") -> str:
    """Build two select expressions that parse a point string; both coordinates are null if either is invalid."""
    x_expr, y_expr = (
        number(f"split_part({expr}, ',', {position})") for position in (1, 2)
    )
    return f"if({y_expr} IS NULL, NULL, {x_expr}) AS {x}, if({x_expr} IS NULL, NULL, {y_expr}) AS {y}"


def strip_parens(expr: str) -> str:
    """Build an expression that removes parentheses from a string."""
    return f"translate({expr}, '()', '')"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses a string as a timestamp, or yields null if it is invalid."""
    matches = f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}} *')"
    return f"CASE WHEN {matches} AND trim({expr}) >= '0001' THEN try_cast(trim({expr}) AS TIMESTAMP) END"


def valid_points(table: str) -> str:
    """Build a subquery that selects the valid rows of a point table and adds ``x, y``."""
    return f"(SELECT * FROM (SELECT *, {parse_coordinates('point')} FROM {table}) WHERE x IS NOT NULL)"


def with_corners(table: str, expr: str = "rectangle") -> str:
    """Build a subquery that adds ``x1, y1, x2, y2`` to every row, each null if it is not a valid number."""
    coords = [
        number(f"split_part({expr}, ',', {position})") for position in range(1, 5)
    ]
    select_list = ", ".join(
        f"{coord} AS {alias}" for coord, alias in zip(coords, ("x1", "y1", "x2", "y2"))
    )
    return f"(SELECT *, {select_list} FROM {table})"


def valid_boxes(table: str) -> str:
    """Build a subquery that selects the valid rows of a rectangle table and adds the bounding box columns."""
    return f"""(
        SELECT *, least(x1, x2) AS min_x, least(y1, y2) AS min_y, greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y
        FROM {with_corners(table)} WHERE (x1 <= x2 AND y1 <= y2) OR (x1 >= x2 AND y1 >= y2)
    )"""


def typed_trips(table: str = "trips", end: str = "pickup") -> str:
    """Build a subquery adding ``x, y``, ``<end>_ts``, ``<end>_date`` and the cell of every trip's pickup or dropoff."""
    return f"""(
        SELECT *, {CELL_OF_POINT}, day({end}_ts)::BIGINT AS cell_z, {end}_ts::DATE AS {end}_date
        FROM (SELECT *, {parse_coordinates(strip_parens(f"{end}_point"))}, {parse_timestamp(f"{end}_time")} AS {end}_ts FROM {table})
    )"""


POINTS, SITES, STANDS = map(valid_points, ("points", "sites", "stands"))
RECTANGLES, ZONES, FENCES = map(valid_boxes, ("rectangles", "zones", "geofences"))
TRIPS = typed_trips()
