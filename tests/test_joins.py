"""Compare spatial operators on typed DataFrames with brute-force reference results."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quadrat.functions.geometry import Point, Rectangle
from quadrat.jobs import neighbors, searches_sql, statements
from quadrat.jobs.inputs_sql import POINTS, SITES
from quadrat.operators.counting import (
    circle_matches,
    spatiotemporal_neighbor_counts,
    distance_pair_count,
)
from quadrat.operators.filters import points_in_rectangle, points_within
from quadrat.operators.joins import box_join, distance_join
from quadrat.operators.matching import greedy_matching
from quadrat.operators.meshes import box_cells, fit_meshes
from quadrat.operators.nearest import nearest_join, with_nearest_site
from quadrat.operators.overlaps import overlapping_pairs
from quadrat.operators.views import create_contains_view, create_within_view
from quadrat.plans.frames import create_local_df
from quadrat.plans.skew import salted_join
from quadrat.session import temporary_settings
from quadrat.settings import BROADCAST_BYTES
from quadrat.sources.sinks import write_table
from quadrat.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    box_table,
    get_physical_plan,
    point_table,
    collect_sorted_rows,
    run_sql,
)

# Multiples of 0.1 make ties and shared boundaries likely; the float ranges cover many orders of magnitude.
coordinates = (
    st.integers(-12, 12).map(lambda n: n / 10)
    | st.floats(-1e-9, 1e-9)
    | st.floats(-9e6, 9e6)
)
coordinate_pairs = st.tuples(coordinates, coordinates)
point_lists = st.lists(coordinate_pairs, min_size=20, max_size=40)
box_lists = st.lists(
    st.tuples(coordinate_pairs, coordinate_pairs).map(
        lambda corners: (*map(min, *corners), *map(max, *corners))
    ),
    min_size=20,
    max_size=40,
)
fast_hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def euclidean_distance(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


@fast_hypothesis_settings
@given(box_lists, point_lists)
def test_box_join_matches_brute_force(spark, boxes, points):
    expected = [
        (i, j)
        for (i, (min_x, min_y, max_x, max_y)), (j, (x, y)) in product(
            enumerate(boxes), enumerate(points)
        )
        if min_x <= x <= max_x and min_y <= y <= max_y
    ]
    assert (
        collect_sorted_rows(
            box_join(box_table(spark, boxes), point_table(spark, points)),
            "box_id",
            "point_id",
        )
        == expected
    )


@fast_hypothesis_settings
@given(point_lists, st.sampled_from([0.1, 0.5, 1e-9, 5e6]))
def test_distance_join_matches_brute_force(spark, points, distance):
    points_df = point_table(spark, points, "id")
    expected = [
        (i, j)
        for (i, a), (j, b) in product(enumerate(points), repeat=2)
        if euclidean_distance(a, b) <= distance
    ]
    assert (
        collect_sorted_rows(
            distance_join(points_df, points_df, distance), "left_id", "right_id"
        )
        == expected
    )


@fast_hypothesis_settings
@given(box_lists)
def test_overlapping_pairs_match_brute_force(spark, boxes):
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(boxes), 2)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    assert (
        collect_sorted_rows(
            overlapping_pairs(box_table(spark, boxes), "box_id"), "left_id", "right_id"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("one", "other", "distance", "pairs"),
    [
        ((1.0, 1.0), (1.0, 1.0), 0.0, 1),
        ((1.0, 1.0), (1.0, 1.0), -1.0, 0),
        ((0.0, 0.0), (2.0, 3.0), 3.605551275463989, 1),
        ((1.0, 0.0), (-1e-17, 0.0), 1.0, 1),
        ((-1e-17, 0.0), (1.0, 0.0), 1.0, 1),
        ((1e-200, 0.0), (0.0, 0.0), 0.0, 1),
    ],
)
def test_distance_join_handles_floating_point_edge_cases(
    spark, one, other, distance, pairs
):
    assert (
        distance_join(
            point_table(spark, [one]), point_table(spark, [other]), distance
        ).count()
        == pairs
    )


def test_null_nan_and_infinite_coordinates_match_nothing(spark):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    boxes = box_table(
        spark,
        [(0.0, 0.0, 2.0, 2.0), *[(0.0, 0.0, value, 2.0) for value in invalid_values]],
    )
    points = point_table(
        spark, [(1.0, 1.0), *[(value, 1.0) for value in invalid_values]]
    )
    assert collect_sorted_rows(box_join(boxes, points), "box_id", "point_id") == [
        (0, 0)
    ]


@pytest.mark.parametrize(("of_each_shape", "mesh_count"), [(1, 2), (20, 3)])
def test_fit_meshes_limits_cells_per_box_and_merges_rare_size_classes(
    spark, of_each_shape, mesh_count
):
    boxes = [(n, 0.0, n + 0.01, 0.01) for n in range(9)] + [
        (-180.0, 0.0, 180.0, 0.02),
        (-9e6, -9e6, 9e6, 9e6),
    ]
    boxes_with_mesh, meshes = fit_meshes(box_table(spark, boxes * of_each_shape))
    assert len(meshes) == mesh_count
    assert (
        max(
            cell_count
            for _, cell_count in box_cells(boxes_with_mesh)
            .groupBy("box_id")
            .count()
            .collect()
        )
        <= 81
    )


def test_box_join_broadcasts_only_size_classes_within_threshold(spark):
    boxes = box_table(
        spark,
        [(n, 0.0, n + 0.5, 0.5) for n in range(200)] + [(-500.0, -500.0, 500.0, 500.0)],
    )
    points = point_table(spark, [(n + 0.25, 0.25) for n in range(200)])
    assert "SortMergeJoin" not in get_physical_plan(box_join(boxes, points))
    with temporary_settings(spark, {BROADCAST_BYTES.key: "10000"}):
        pairs = box_join(boxes, points)
    assert "SortMergeJoin" in get_physical_plan(
        pairs
    ) and "BroadcastHashJoin" in get_physical_plan(pairs)
    assert pairs.count() == 400


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    left = create_local_df(
        spark,
        [(0 if n < 150 else n, n) for n in range(200)] + [(None, -1)],
        "key int, a int",
    )
    right = create_local_df(
        spark,
        [(0 if n < 60 else 2 * n, n) for n in range(90)] + [(0, 0)],
        "key int, b int",
    )
    joined = (
        salted_join(left, right, ["key"], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in joined) == Counter(
        collect_sorted_rows(left.join(right, "key", how))
    )
    assert np.bincount([row.task for row in joined]).max() < 0.5 * len(joined)


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_shuffles_each_side_once_and_uses_spark_key_equality(spark):
    left = create_local_df(spark, [(0.0, 1)] * 100, "x double, level bigint")
    joined = salted_join(
        left, create_local_df(spark, [(-0.0, 1)], "x double, level int"), ["x", "level"]
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(joined), re.MULTILINE))
        == 2
    )
    assert joined.count() == 100


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_stream_static_join_distributes_hot_static_key(spark, tmp_path):
    left = create_local_df(
        spark,
        [(0 if n < 10 else n, n) for n in range(30)] + [(None, -1)],
        "key int, a int",
    )
    right = create_local_df(
        spark, [(0 if n < 200 else n - 200, n) for n in range(220)], "key int, b int"
    )
    write_table(left, f"{tmp_path}/inbox")
    stream = spark.readStream.schema(left.schema).parquet(f"{tmp_path}/inbox")
    writer = (
        salted_join(stream, right, ["key"])
        .withColumn("task", spark_partition_id())
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/pairs", checkpointLocation=f"{tmp_path}/progress"
    )
    query.awaitTermination()

    joined = spark.read.parquet(f"{tmp_path}/pairs").collect()
    assert Counter(row[:3] for row in joined) == Counter(
        collect_sorted_rows(left.join(right, "key"))
    )
    assert np.bincount([row.task for row in joined]).max() < 0.5 * len(joined)


@pytest.mark.usefixtures("small_crowds")
def test_circle_matches_counts_dense_points_without_enumerating_pairs(spark):
    coords = np.random.default_rng(0).uniform(0, 1, (2_000, 2))
    points = point_table(spark, coords.tolist())
    circles = points.selectExpr("x AS center_x", "y AS center_y", "0.9D AS radius")
    row_count, pair_count = (
        circle_matches(circles, points).agg(F.count("*"), F.sum("weight")).first()
    )
    assert (
        pair_count
        == (np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)) <= 0.9).sum()
    )
    assert row_count < pair_count / 5


def test_neighbor_counts_scale_to_many_events_with_identical_location_and_time(spark):
    events = spark.range(300_000).selectExpr("id", "1D AS x", "2D AS y", "3L AS t")
    neighbor_counts = spatiotemporal_neighbor_counts(
        events, "id", distance=0.001, seconds=300
    )
    assert collect_sorted_rows(neighbor_counts.groupBy("companions").count()) == [
        (299_999, 300_000)
    ]


@pytest.mark.usefixtures("small_crowds", "without_broadcasts")
def test_distance_pair_count_is_exact_for_dense_points_without_broadcast(spark):
    points = [(i / 10, j / 10) for i in range(9) for j in range(9)] + [(0.3, 0.3)] * 40
    points_df = point_table(spark, points)
    expected = sum(
        euclidean_distance(a, b) <= 0.5 for a, b in product(points, repeat=2)
    )
    assert distance_pair_count(points_df, points_df, 0.5).first()["count"] == expected


def test_nearest_join_returns_all_sites_when_k_exceeds_site_count(spark):
    sites = point_table(spark, [(3.0, 4.0), (3.0, 4.0)], "site_id")
    nearest = nearest_join(
        point_table(spark, [(0.0, 0.0), (None, 1.0)]), sites, "site_id", 3
    )
    assert collect_sorted_rows(
        nearest, "point_id", "near_rank", "site_id", "distance"
    ) == [(0, 1, 0, 5.0), (0, 2, 1, 5.0)]


def test_spatial_filters_are_pushed_down_to_typed_parquet_scan(spark, tmp_path):
    points = write_table(point_table(spark, [(1.0, 1.0)]), str(tmp_path))
    for filtered in (
        points_in_rectangle(points, Rectangle(0, 0, 2, 2)),
        points_within(points, Point(0, 0), 2),
    ):
        (pushed_filters,) = [
            line
            for line in get_physical_plan(filtered).splitlines()
            if line.startswith("PushedFilters")
        ]
        assert (
            "GreaterThanOrEqual(x," in pushed_filters
            and "LessThanOrEqual(y," in pushed_filters
        )


def test_distance_join_distributes_dense_partition_across_tasks(spark):
    spacing = "if(id < 1500, 1e-5, 1)"
    points = spark.range(0, 6_000, numPartitions=4).selectExpr(
        "id", f"double(id * {spacing}) AS x", "0D AS y"
    )
    pairs = distance_join(points, points, 0.1)
    partition_counts = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert "SortMergeJoin" not in get_physical_plan(pairs)
    assert (
        sum(partition_counts) == 1_500**2 + 4_500
        and max(partition_counts) < sum(partition_counts) / 2
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_nearest_site_strategies_drop_nulls_and_reject_points_outside_extent(
    spark, broadcast_bytes
):
    sites = point_table(spark, [(0.9, 0.5), (9.0, 0.5)], "site_id")
    extent = Rectangle(0, 0, 1, 1)
    with temporary_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        nearest = with_nearest_site(
            point_table(spark, [(1.0, 0.5), (None, 0.5)]), sites, "site_id", extent
        )
        assert collect_sorted_rows(nearest, "point_id", "site_id") == [(0, 0)]
        with pytest.raises(Exception, match="9.0,0.5 is outside the extent"):
            with_nearest_site(
                point_table(spark, [(9.0, 0.5)]), sites, "site_id", extent
            ).collect()


def test_sql_views_match_reference_queries_and_use_broadcast_hash_joins(
    spark, awkward_tables
):
    for table in ("rectangles", "points", "sites"):
        read_table(spark, awkward_tables, table).createOrReplaceTempView(f"raw_{table}")
    create_contains_view(spark, "covered", "raw_rectangles", "raw_points")
    create_within_view(spark, "nearby", "raw_points", "raw_sites", 0.1)
    for statement, reference_sql in {
        "SELECT rect_id, point_id, rectangle, point FROM covered": searches_sql.RECTANGLE_POINT_PAIRS,
        "SELECT point_id, site_id, distance FROM nearby": searches_sql.POINT_SITE_PAIRS,
    }.items():
        assert set(
            re.findall(r"\w+Join\b|Cartesian", get_physical_plan(spark.sql(statement)))
        ) == {"BroadcastHashJoin"}
        assert_matches_sql(spark.sql(statement), reference_sql, awkward_tables)


def test_sql_within_shuffles_only_per_stand_counts(spark, awkward_tables):
    plan = get_physical_plan(statements.sql_within(spark, awkward_tables))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "hashpartitioning(stand_id" in plan
    )


def greedy_match_reference(candidates):
    matched_left_ids, matched_right_ids = set(), set()
    for distance, left_id, right_id in sorted(candidates):
        if left_id not in matched_left_ids and right_id not in matched_right_ids:
            matched_left_ids.add(left_id)
            matched_right_ids.add(right_id)
            yield distance, left_id, right_id


def test_merge_point_sets_matches_closest_first_and_keeps_each_point_and_site_once(
    spark, awkward_tables, tmp_path
):
    def fetch_rows(sql: str) -> list[tuple]:
        return list(zip(*run_sql(sql, awkward_tables).to_pydict().values()))

    matches = list(
        greedy_match_reference(
            fetch_rows(
                f"SELECT distance, point_id, site_id FROM ({searches_sql.POINT_SITE_PAIRS})"
            )
        )
    )
    match_by_point = {point: (site, distance) for distance, point, site in matches}
    matched_sites = {site for *_, site in matches}
    points = fetch_rows(f"SELECT 'points', point_id, x, y, label FROM {POINTS}")
    sites = fetch_rows(f"SELECT 'sites', site_id, x, y, label FROM {SITES}")
    expected = [(*row, *match_by_point.get(row[1], (None, None))) for row in points]
    expected += [(*row, None, None) for row in sites if row[1] not in matched_sites]
    neighbors.merge_point_sets(spark, awkward_tables, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == sorted(expected)


@pytest.mark.usefixtures("small_crowds")
def test_multi_pass_greedy_matching_of_dense_points_matches_reference(spark):
    left, right = (
        np.random.default_rng(seed).integers(0, 40, (180, 2)) / 1_000 for seed in (1, 2)
    )
    candidates = [
        (euclidean_distance(a, b), i, j)
        for (i, a), (j, b) in product(enumerate(left), enumerate(right))
    ]
    matches = greedy_matching(
        point_table(spark, left.tolist(), "id"),
        point_table(spark, right.tolist(), "id"),
        0.05,
    )
    assert collect_sorted_rows(matches) == list(
        greedy_match_reference(pair for pair in candidates if pair[0] <= 0.05)
    )
