"""Evaluate a batch of range and distance queries with two joins, instead of one scan per query."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quadrat.functions.geometry import BOX_COLUMNS, CENTER_COLUMNS
from quadrat.operators.counting import (
    distinct_positions,
    with_box_counts,
    with_circle_counts,
)
from quadrat.operators.parsing import classify_rectangles, with_number, with_numbers
from quadrat.plans.frames import union_all
from quadrat.plans.lineage import eager_checkpoint

_ARITY_SQL = r"""CASE
    WHEN query_name RLIKE r'(?i)^rangequery\z' THEN 1
    WHEN query_name RLIKE r'(?i)^distancequery\z' THEN 2
END"""
_STATUS_SQL = """CASE
    WHEN arity IS NULL THEN 'unknown_name'
    WHEN size(arguments) <> arity THEN 'wrong_arity'
    WHEN arity = 1 AND status = 'malformed' THEN 'bad_value'
    WHEN arity = 2 AND (center_x IS NULL OR radius IS NULL) THEN 'bad_value'
    ELSE 'ok'
END"""


def classify_requests(requests: DataFrame) -> DataFrame:
    """Parse ``query_name`` and ``params`` into ``status``, ``is_range`` and a box or circle per ``request_id``."""
    tokenized = requests.selectExpr(
        "request_id",
        f"{_ARITY_SQL} AS arity",
        "array_remove(split(coalesce(params, ''), ' '), '') AS arguments",
    ).selectExpr("*", "get(arguments, 0) AS rectangle", "get(arguments, 1) AS distance")
    parsed = with_number(
        with_numbers(classify_rectangles(tokenized), "rectangle", CENTER_COLUMNS),
        "distance",
        "radius",
    )
    return parsed.selectExpr(
        "request_id",
        f"{_STATUS_SQL} AS status",
        "arity = 1 AS is_range",
        *BOX_COLUMNS,
        *CENTER_COLUMNS,
        "radius",
    )


def answer_requests(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, for ok requests, the number of matching points as ``result_count``."""
    classified = eager_checkpoint(classify_requests(requests))
    positions = distinct_positions(points)
    output_cols = ["request_id", "status", "result_count"]
    range_queries = classified.filter("status = 'ok' AND is_range").select(
        "request_id", "status", *BOX_COLUMNS
    )
    distance_queries = classified.filter("status = 'ok' AND NOT is_range").select(
        "request_id", "status", *CENTER_COLUMNS, "radius"
    )
    return union_all(
        [
            with_box_counts(range_queries, positions, "result_count").select(
                *output_cols
            ),
            with_circle_counts(distance_queries, positions, "result_count").select(
                *output_cols
            ),
            classified.filter("status <> 'ok'").selectExpr(
                "request_id", "status", "bigint(NULL) AS result_count"
            ),
        ]
    )
