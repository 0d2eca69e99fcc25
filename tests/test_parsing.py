"""Test text parsing in DataFrame operators, job parameters and SQL functions."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from quadrat.functions.geometry import Point, Rectangle
from quadrat.functions.sql import register_sql_functions
from quadrat.jobs.statements import sql_within
from quadrat.operators.filters import points_in_rectangle
from quadrat.operators.grid import cell_counts, clip_to_grid
from quadrat.operators.parsing import (
    classify_points,
    classify_rectangles,
    classify_trip_lines,
    timed_pickups,
    valid_points,
    with_time,
)
from quadrat.plans.frames import create_local_df
from quadrat.study import CITY_CUBE
from tests.awkward import (
    INVALID_POINTS,
    INVALID_TIMES,
    EDGE_CASE_POINTS,
    EDGE_CASE_TIMES,
)
from tests.support import (
    get_physical_plan,
    raw_table,
    collect_sorted_rows,
    make_trip,
    write_tables,
)

CONTAINMENT_CASES = [
    ("0,0,2,2", "1,1", True),
    ("0,0,2,2", "2,1", True),
    ("0,0,2,2", "-0,0", True),
    ("0,0,2,2", "2.000001,1", False),
    ("2,2,0,0", "1,1", True),
    ("0,2,2,0", "1,1", False),
    ("1,2,1,0", "1,1", True),
    ("0,0,2,2,x", "1, 1,9", True),
    ("0,0,NaN,2", "1,1", False),
    ("0,0,1e7,2", "1,1", False),
    ("0,0,2,2", "(1,1)", False),
    ("0,0,2,2", "", False),
    (None, "1,1", False),
]
WITHIN_DISTANCE_CASES = [
    ("0,0", "3,4", 5.0, True),
    ("0,0", "3,4", 4.999999, False),
    ("1,1", "1,1", 0.0, True),
    ("1,1", "1,1", -1.0, False),
    ("1,1", "1,1", None, False),
    ("1,1", "1,1", math.nan, False),
    ("0,0", "2,3", 3.605551275463989, True),
    ("0.3,0", "0.4,0", 0.1, False),
    ("1,0", "-1e-17,0", 1.0, True),
    ("1", "1,1", 9.0, False),
    ("1,1", None, 9.0, False),
]


def make_string_df(spark, column, values):
    return create_local_df(spark, [(value,) for value in values], f"{column} string")


def test_classify_points_accepts_only_decimal_coordinates(spark):
    parsed = {
        row.point: row
        for row in classify_points(
            make_string_df(spark, "point", INVALID_POINTS + EDGE_CASE_POINTS)
        ).collect()
    }
    for text in INVALID_POINTS:
        assert (parsed[text].status, parsed[text].x, parsed[text].y) == (
            "malformed" if text else "missing",
            None,
            None,
        )
    for text in EDGE_CASE_POINTS:
        assert (parsed[text].status, parsed[text].x, parsed[text].y) == (
            "ok",
            *Point.parse(text),
        )
    assert math.copysign(1, parsed["+4E1,-0"].y) == 1


@pytest.mark.parametrize("text", [text for text in INVALID_POINTS if text is not None])
def test_point_parse_rejects_invalid_points(text):
    with pytest.raises(ValueError, match="number"):
        Point.parse(text)


def test_rectangle_statuses(spark):
    rectangles = make_string_df(
        spark,
        "rectangle",
        ["0,1,2,3", "2,3,0,1", "0,3,2,1", "1,1,1,1", "1,2,3", "", None],
    )
    null_bounds = (None,) * 4
    assert collect_sorted_rows(classify_rectangles(rectangles)) == [
        (None, "missing", *null_bounds),
        ("", "missing", *null_bounds),
        ("0,1,2,3", "ok", 0, 1, 2, 3),
        ("0,3,2,1", "crossed", *null_bounds),
        ("1,1,1,1", "ok", 1, 1, 1, 1),
        ("1,2,3", "malformed", *null_bounds),
        ("2,3,0,1", "reversed", 0, 1, 2, 3),
    ]


@pytest.mark.parametrize(
    ("rectangle", "matches"),
    [("0,0,2,2", 2), ("2,2,0,0", 2), ("0,2,2,0", 0), ("2,0,0,2", 0)],
)
def test_query_rectangle_matches_with_reversed_but_not_crossed_corners(
    spark, rectangle, matches
):
    points = valid_points(make_string_df(spark, "point", ["1,1", "2,2", "3,1"]))
    assert points_in_rectangle(points, Rectangle.parse(rectangle)).count() == matches


def test_timestamps_are_parsed_strictly_without_time_zone(spark):
    parsed = dict(
        with_time(
            make_string_df(spark, "pickup_time", INVALID_TIMES + EDGE_CASE_TIMES)
        ).collect()
    )
    assert parsed == dict.fromkeys(INVALID_TIMES) | {
        text: datetime.fromisoformat(text.strip()) for text in EDGE_CASE_TIMES
    }


def test_classify_trip_lines_assigns_first_matching_status(spark):
    statuses = {
        None: "blank",
        "": "blank",
        "V;2012-01-05 10:00:00;;;(1,2)": "short",
        ";;;;;": "bad_time",
        "V;2012-01-05 10:00:00;;;;": "bad_point",
        '"V;2012-01-05 10:00:00;;;;(0,0);;;;;': "ok",
    }
    assert (
        dict(
            classify_trip_lines(make_string_df(spark, "line", statuses))
            .select("line", "status")
            .collect()
        )
        == statuses
    )


def test_cells_use_double_division_and_inclusive_index_bounds(spark):
    pickups = [
        ("2009-01-15 13:05:00", "(-73.985,40.755)"),
        ("2009-02-15 12:30:00", "(-73.93,40.76)"),
        ("2009-01-01 00:00:00", "(-74.5,40.5)"),
        ("2009-01-31 23:59:59", "(-73.695,40.905)"),
        ("2009-01-15 08:00:00", "(0,0)"),
    ]
    trips = raw_table(
        spark,
        "trips",
        [make_trip(trip_id, *pickup) for trip_id, pickup in enumerate(pickups)],
    )
    assert collect_sorted_rows(
        clip_to_grid(timed_pickups(trips), CITY_CUBE), "trip_id", *CITY_CUBE.columns
    ) == [
        (0, -7399, 4075, 15),
        (1, -7394, 4075, 15),
        (2, -7450, 4050, 1),
        (3, -7370, 4090, 31),
    ]


def test_plan_parses_each_column_once_and_prunes_unused_columns(spark, awkward_tables):
    plan = get_physical_plan(
        cell_counts(
            timed_pickups(spark.read.parquet(f"{awkward_tables}/trips.parquet")),
            CITY_CUBE,
        )
    )
    assert plan.count("RLIKE") == 2
    assert "ReadSchema: struct<pickup_time:string,pickup_point:string>" in plan


class TestSqlFunctions:
    @pytest.fixture(autouse=True)
    def registered(self, spark):
        register_sql_functions(spark)

    def test_contains(self, spark):
        cases = create_local_df(
            spark, CONTAINMENT_CASES, "rectangle string, point string, expected boolean"
        )
        assert (
            cases.filter(
                "ST_Contains(rectangle, point) IS DISTINCT FROM expected"
            ).collect()
            == []
        )

    def test_within(self, spark):
        cases = create_local_df(
            spark,
            WITHIN_DISTANCE_CASES,
            "one string, other string, distance double, expected boolean",
        )
        assert (
            cases.filter(
                "ST_Within(one, other, distance) IS DISTINCT FROM expected"
            ).collect()
            == []
        )

    def test_predicates_work_as_standalone_join_conditions(self, spark):
        tables = {
            "boxes": make_string_df(spark, "box", ["0,0,2,2", "5,5,6,6"]),
            "places": make_string_df(spark, "place", ["1,1", "2,2", "x"]),
        }
        contains_pairs = spark.sql(
            "SELECT * FROM {boxes} LEFT JOIN {places} ON ST_Contains(box, place)",
            **tables,
        )
        within_pairs = spark.sql(
            "SELECT * FROM {places} a, {places} b WHERE ST_Within(a.place, b.place, 1.5)",
            **tables,
        )
        assert collect_sorted_rows(contains_pairs) == [
            ("0,0,2,2", "1,1"),
            ("0,0,2,2", "2,2"),
            ("5,5,6,6", None),
        ]
        assert within_pairs.count() == 4

    def test_cell_functions_do_not_shadow_builtins(self, spark):
        row = spark.sql(
            "SELECT CalculateX(:p), CalculateY(:p), CalculateZ(:t), strip_parens(:p), trim(:p), CalculateY('(x,1)')",
            args={"p": " (-73.93,40.76)", "t": "2009-01-15 13:05:00"},
        ).first()
        assert tuple(row) == (-7394, 4075, 15, " -73.93,40.76", "(-73.93,40.76)", None)

    def test_sql_within_rejects_sql_injection(self, spark, tmp_path):
        source = write_tables(tmp_path, stands=[(1, "0,0")], trips=[make_trip(1)])
        # The SQL injection payload is synthetic test data.
        with pytest.raises(ValueError, match="not a number"):
            sql_within(spark, source, reach="0) OR (true")
