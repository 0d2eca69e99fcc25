"""Parse raw geometry and timestamp strings into typed columns, once per row.

Parsed values are emitted by a single-element generator. Otherwise Catalyst would inline the whole parsing
expression into every downstream filter and join key that references them, and re-evaluate each copy per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split

from quadrat.functions.geometry import PLANE_AXES
from quadrat.functions.text import (
    in_coordinate_range,
    number_at,
    starts_with_numbers,
    parse_timestamp,
    strip_parens,
)
from quadrat.sources.delimited import trip_field


def with_numbers(
    df: DataFrame, text_expr: str, output_cols: Sequence[str]
) -> DataFrame:
    """Add the leading comma-separated numbers of SQL expression ``text`` as ``names``; null unless all are valid."""
    numbers = ", ".join(
        number_at("_text", position) for position in range(1, len(output_cols) + 1)
    )
    parse_expr = f"CASE WHEN {starts_with_numbers('_text', len(output_cols))} THEN array(struct({numbers})) END"
    parsed = df.selectExpr("*", f"{text_expr} AS _text").selectExpr(
        "*", f"inline_outer({parse_expr}) AS ({', '.join(output_cols)})"
    )
    # Adding zero normalises -0.0 to 0.0.
    validated_cols = [
        f"CASE WHEN {in_coordinate_range(output_cols)} THEN {name} + 0D END AS {name}"
        for name in output_cols
    ]
    return parsed.selectExpr(
        f"* EXCEPT (_text, {', '.join(output_cols)})", *validated_cols
    )


def with_number(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` as a single number into ``output_col``; null if it is anything else."""
    return with_numbers(
        df, f"if(contains({input_col}, ','), NULL, {input_col})", [output_col]
    )


def with_time(
    df: DataFrame, input_col: str = "pickup_time", output_col: str = "pickup_ts"
) -> DataFrame:
    """Parse ``input_col`` as a wall-clock timestamp into ``output_col``; null if it is invalid."""
    return df.selectExpr(
        "*", f"explode(array({parse_timestamp(input_col)})) AS {output_col}"
    )


def with_trip_point(
    df: DataFrame,
    input_col: str = "pickup_point",
    output_cols: Sequence[str] = PLANE_AXES,
) -> DataFrame:
    """Parse a trip's ``(x,y)`` string into coordinate columns; null if it is invalid."""
    return with_numbers(df, strip_parens(input_col), output_cols)


def valid_pickups(trips: DataFrame) -> DataFrame:
    """Return the trips with a valid pickup point, adding ``x, y``."""
    return with_trip_point(trips).filter("x IS NOT NULL")


def timed_pickups(trips: DataFrame) -> DataFrame:
    """Return the trips with a valid pickup point and time, adding ``x, y, pickup_ts``."""
    return with_time(valid_pickups(trips)).filter("pickup_ts IS NOT NULL")


def timed_dropoffs(trips: DataFrame) -> DataFrame:
    """Return the trips with a valid dropoff point and time, adding ``x, y, dropoff_ts``."""
    valid_dropoffs = with_trip_point(trips, "dropoff_point").filter("x IS NOT NULL")
    return with_time(valid_dropoffs, "dropoff_time", "dropoff_ts").filter(
        "dropoff_ts IS NOT NULL"
    )


def classify_points(df: DataFrame) -> DataFrame:
    """Parse the ``point`` column into ``x, y`` and add a ``status`` of ok, missing or malformed."""
    status = "CASE WHEN x IS NOT NULL THEN 'ok' WHEN point <> '' THEN 'malformed' ELSE 'missing' END"
    return with_numbers(df, "point", PLANE_AXES).withColumn("status", expr(status))


def valid_points(df: DataFrame) -> DataFrame:
    """Return the rows with a valid ``point`` string, adding ``x, y``."""
    return with_numbers(df, "point", PLANE_AXES).filter("x IS NOT NULL")


def classify_rectangles(df: DataFrame) -> DataFrame:
    """Parse the ``rectangle`` column into min/max bounds and add a ``status``.

    The status is ok (min corner first), reversed (max corner first), crossed (given by the other diagonal),
    malformed or missing. The bounds are null unless the status is ok or reversed.
    """
    status = """CASE
        WHEN _x1 <= _x2 AND _y1 <= _y2 THEN 'ok'
        WHEN _x1 >= _x2 AND _y1 >= _y2 THEN 'reversed'
        WHEN _x1 IS NOT NULL THEN 'crossed'
        WHEN rectangle <> '' THEN 'malformed'
        ELSE 'missing'
    END AS status"""
    box = """inline_outer(CASE WHEN status IN ('ok', 'reversed') THEN
        array(struct(least(_x1, _x2), least(_y1, _y2), greatest(_x1, _x2), greatest(_y1, _y2)))
    END) AS (min_x, min_y, max_x, max_y)"""
    corners = with_numbers(df, "rectangle", ("_x1", "_y1", "_x2", "_y2"))
    return corners.selectExpr("*", status).selectExpr(
        "* EXCEPT (_x1, _y1, _x2, _y2)", box
    )


def valid_rectangles(df: DataFrame) -> DataFrame:
    """Return the rows with a valid ``rectangle`` string, adding ``min_x, min_y, max_x, max_y``."""
    return classify_rectangles(df).filter("min_x IS NOT NULL").drop("status")


def classify_trips(trips: DataFrame) -> DataFrame:
    """Parse ``pickup_ts`` and ``x, y`` independently, and add a ``status`` of bad_time, bad_point or ok."""
    status = "CASE WHEN pickup_ts IS NULL THEN 'bad_time' WHEN x IS NULL THEN 'bad_point' ELSE 'ok' END"
    return with_trip_point(with_time(trips)).withColumn("status", expr(status))


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw trip ``line``, adding ``status`` and, for ok lines, ``pickup_ts, x, y``.

    The status is the first match among blank, short (no pickup point field), bad_time, bad_point and ok.
    """
    fields = split("line", ";")
    trips = lines.withColumns(
        {name: trip_field(fields, name) for name in ("pickup_time", "pickup_point")}
    )
    status = "CASE WHEN pickup_point IS NOT NULL THEN status WHEN line <> '' THEN 'short' ELSE 'blank' END AS status"
    parsed_cols = [
        f"CASE WHEN status = 'ok' THEN {name} END AS {name}"
        for name in ("pickup_ts", "x", "y")
    ]
    return classify_trips(trips).selectExpr(*lines.columns, status, *parsed_cols)


def raise_on_status(
    classified: DataFrame, statuses: Sequence[str], input_col: str
) -> None:
    """Raise ``ValueError`` with the offending ``input_col`` value if any row has one of the given statuses."""
    invalid_row = (
        classified.filter(col("status").isin(*statuses))
        .select("status", input_col)
        .first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"{invalid_row['status']} {input_col}: {invalid_row[input_col]!r}"
        )
