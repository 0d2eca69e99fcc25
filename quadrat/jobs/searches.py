"""Range and distance queries and joins over points. Each job returns the matches and writes their count.

Matches are materialized once in the shared folder and counted from there. Distances must use the same numeric
format as the data; anything else, such as NaN, raises ``ValueError``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quadrat.functions.geometry import PLANE_AXES, Point, Rectangle
from quadrat.functions.text import number_argument
from quadrat.jobs import inputs
from quadrat.operators import joins
from quadrat.operators.counting import (
    box_pair_count,
    distance_pair_count,
    distinct_positions,
)
from quadrat.operators.filters import points_in_rectangle, points_within, row_count
from quadrat.operators.requests import answer_requests
from quadrat.plans.frames import union_all
from quadrat.plans.lineage import eager_checkpoint, materialize_to_parquet
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_count_report
from quadrat.sources.tables import Source, read_table

# Example parameters, used as job defaults.
WINDOW = "-93.63173,33.0183,-93.359203,33.219456"
CENTER = "-88.331492,32.324142"
SEARCH_DISTANCE = 1.0
JOIN_DISTANCE = 0.1


def range_query(
    spark: SparkSession,
    source: Source,
    rectangle: str = WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Return the points inside a rectangle, including its boundary.

    ``rectangle`` has the format ``x1,y1,x2,y2``. Raises ``ValueError`` if it does not contain four numbers.
    """
    matches = points_in_rectangle(
        inputs.points(spark, source), Rectangle.parse(rectangle)
    )
    return _report_match_count(eager_checkpoint(matches), "rangequery", output)


def distance_query(
    spark: SparkSession,
    source: Source,
    center: str = CENTER,
    distance: float | str = SEARCH_DISTANCE,
    output: str | None = None,
) -> DataFrame:
    """Return the points within a planar distance of ``center``."""
    matches = points_within(
        inputs.points(spark, source), Point.parse(center), number_argument(distance)
    )
    return _report_match_count(
        eager_checkpoint(matches.drop(*PLANE_AXES)), "distancequery", output
    )


def range_join(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join each rectangle to the points it contains."""
    pairs = joins.box_join(
        inputs.rectangles(spark, source),
        inputs.points_to_pair(spark, source).drop("label"),
    )
    return _report_match_count(
        materialize_to_parquet(
            pairs.select("rect_id", "point_id", "rectangle", "point")
        ),
        "rangejoinquery",
        output,
    )


def distance_join(
    spark: SparkSession,
    source: Source,
    distance: float | str = JOIN_DISTANCE,
    output: str | None = None,
) -> DataFrame:
    """Join each point to the sites within a planar distance of it."""
    points = inputs.points_to_pair(spark, source).select("point_id", *PLANE_AXES)
    sites = inputs.points(spark, source, "sites").select("site_id", *PLANE_AXES)
    pairs = joins.distance_join(points, sites, number_argument(distance)).select(
        "point_id", "site_id", "distance"
    )
    return _report_match_count(
        materialize_to_parquet(pairs), "distancejoinquery", output
    )


def distance_self_join(
    spark: SparkSession,
    source: Source,
    distance: float | str = JOIN_DISTANCE,
    output: str | None = None,
) -> DataFrame:
    """Return all ordered pairs of points within a planar distance of each other, including self-pairs."""
    left = inputs.points_to_pair(spark, source).selectExpr(
        "point_id AS id", *PLANE_AXES
    )
    right = inputs.points(spark, source).selectExpr("point_id AS id", *PLANE_AXES)
    pairs = joins.distance_join(left, right, number_argument(distance)).select(
        "left_id", "right_id"
    )
    return _report_match_count(
        materialize_to_parquet(pairs), "distancejoinquery", output
    )


def result_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``count`` for all four ``query`` types with default parameters, without materializing pairs."""
    positions = distinct_positions(inputs.points(spark, source))
    count_expr = expr("coalesce(sum(weight), 0) AS count")
    counts = {
        "rangequery": points_in_rectangle(positions, Rectangle.parse(WINDOW)).agg(
            count_expr
        ),
        "rangejoinquery": box_pair_count(inputs.rectangles(spark, source), positions),
        "distancequery": points_within(
            positions, Point.parse(CENTER), SEARCH_DISTANCE
        ).agg(count_expr),
        "distancejoinquery": distance_pair_count(positions, positions, JOIN_DISTANCE),
    }
    return union_all(
        count_df.select(lit(name).alias("query"), "count")
        for name, count_df in counts.items()
    )


def site_pair_report(
    spark: SparkSession,
    source: Source,
    distance: float | str = JOIN_DISTANCE,
    output: str | None = None,
) -> DataFrame:
    """Write the ``distance_join`` count report without materializing the pairs, and return the report lines."""
    points = inputs.points(spark, source)
    sites = inputs.points(spark, source, "sites")
    count_df = distance_pair_count(points, sites, number_argument(distance))
    return write_count_report(
        count_df,
        "distancejoinquery",
        resolve_output_folder(spark, output, "distancejoinquery"),
    )


def query_request_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the matching points for each row of ``query_requests``, or report why the request is invalid.

    A request is a ``rangequery`` with a rectangle, or a ``distancequery`` with a point and a distance. Its
    ``status`` is unknown_name, wrong_arity, bad_value or ok, in that order of precedence.
    """
    return answer_requests(
        read_table(spark, source, "query_requests"), inputs.points(spark, source)
    )


def _report_match_count(matches: DataFrame, name: str, output: str | None) -> DataFrame:
    write_count_report(
        row_count(matches),
        name,
        resolve_output_folder(matches.sparkSession, output, name),
    )
    return matches
