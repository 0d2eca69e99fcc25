"""Test connected components and the grouping, clustering and region operators built on them."""

from __future__ import annotations

import json
import random
import re
from itertools import combinations, pairwise

import pytest

from quadrat.jobs.areas import uncovered_points
from quadrat.jobs.maps import hot_region_outlines
from quadrat.jobs.patterns_sql import DAILY_COUNTS, score_areas
from quadrat.operators.components import connected_components
from quadrat.operators.density_clusters import dbscan
from quadrat.operators.grid import Grid
from quadrat.operators.piles import box_groups, link_anchor_groups, group_by_anchor
from quadrat.operators.regions import polygon_wkt, region_polygons, with_regions
from quadrat.plans.frames import create_local_df
from tests.support import (
    box_table,
    list_intermediate_folders,
    get_physical_plan,
    point_table,
    collect_sorted_rows,
    run_sql,
)

TEST_GRID = Grid(step=0.5, x_range=(0, 4), y_range=(0, 3))


def cells_from_ascii_grid(spark, ascii_grid: str):
    lines = reversed(ascii_grid.split())
    cells = [
        (x, y)
        for y, line in enumerate(lines)
        for x, char in enumerate(line)
        if char == "#"
    ]
    return create_local_df(spark, cells, "cell_x bigint, cell_y bigint")


def signed_area(ring) -> float:
    return (
        sum((b[0] - a[0]) * -(a[1] + b[1] - 2 * ring[0][1]) for a, b in pairwise(ring))
        / 2
    )


@pytest.mark.usefixtures("small_crowds")
def test_connected_components_contracts_paths_too_long_for_one_task(spark):
    shuffled_nodes = random.Random(0).sample(range(-60, 60), 120)
    paths = [shuffled_nodes, list(range(100, 220)), [500, 500]]
    edges = create_local_df(
        spark,
        [edge for path in paths for edge in pairwise(path)],
        "left_id bigint, right_id bigint",
    )
    folders_before = list_intermediate_folders(spark)
    assert collect_sorted_rows(connected_components(edges)) == sorted(
        {(node, min(path)) for path in paths for node in path}
    )
    assert len(list_intermediate_folders(spark) - folders_before) <= 1


def test_concentric_boxes_are_grouped_without_enumerating_pairs(spark):
    half_width = "(1 + id) / 20000D"
    half_height = "(20000 - id) / 20000D"
    bounds = [
        f"5.3 - {half_width} AS min_x",
        f"7.1 - {half_height} AS min_y",
        f"5.3 + {half_width} AS max_x",
        f"7.1 + {half_height} AS max_y",
    ]
    boxes = spark.range(20_000).selectExpr("id AS box_id", *bounds)
    assert link_anchor_groups(*group_by_anchor(boxes, "box_id")).count() < 1_000
    assert collect_sorted_rows(
        box_groups(boxes, "box_id").groupBy("group_id", "group_size").count()
    ) == [(0, 20_000, 20_000)]


@pytest.mark.usefixtures("without_broadcasts")
def test_anchor_groups_are_linked_iff_their_boxes_intersect(spark):
    rng = random.Random(0)
    centers = [(0, 0)] * 60 + [(8, 8), (-8, 8), (16, 0)] * 4
    shapes = [(x, y, *rng.choice([(9, 1), (1, 9), (4, 4)])) for x, y in centers]
    shapes += [(rng.randint(-20, 20), rng.randint(-20, 20), 2, 2) for _ in range(60)]
    boxes = [
        tuple(
            float(center + sign * rng.randint(size // 2, size))
            for sign in (-1, 1)
            for center, size in ((x, w), (y, h))
        )
        for x, y, w, h in shapes
    ]
    members, anchor_groups = group_by_anchor(box_table(spark, boxes), "box_id")
    box_to_group = dict(
        collect_sorted_rows(
            members.join(anchor_groups, ["anchor_x", "anchor_y"]), "id", "pile"
        )
    )
    expected = {
        frozenset((box_to_group[i], box_to_group[j]))
        for (i, a), (j, b) in combinations(enumerate(boxes), 2)
        if box_to_group[i] != box_to_group[j]
        and a[0] <= b[2]
        and b[0] <= a[2]
        and a[1] <= b[3]
        and b[1] <= a[3]
    }
    assert (
        set(map(frozenset, link_anchor_groups(members, anchor_groups).collect()))
        == expected
    )


def test_uncovered_points_uses_single_scan_without_shuffle(spark, awkward_tables):
    plan = get_physical_plan(uncovered_points(spark, awkward_tables))
    assert re.findall(r"^\(\d+\) (Scan parquet|Exchange)", plan, re.MULTILINE) == [
        "Scan parquet"
    ]


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize(
    ("bridge", "clusters"), [([], 2), ([(0.75, 0.75), (1.75, 1.75)], 1)]
)
def test_dbscan_links_dense_cells_through_non_extreme_points(spark, bridge, clusters):
    # Two sloped lines of points in diagonally adjacent unit cells, separated by more than the radius.
    points = [(n / 41, 1 - n / 41) for n in range(1, 41)] + [
        (1.6 + n / 103, 2 - n / 103) for n in range(1, 41)
    ]
    labels = dbscan(
        point_table(spark, points + bridge), "point_id", radius=1.5, min_points=5
    ).collect()
    assert {row.kind for row in labels} == {"core"}
    assert len({row.cluster_id for row in labels}) == clusters


def test_regions_use_edge_adjacency_without_wraparound(spark):
    cells = cells_from_ascii_grid(spark, "#...# ...#. ..... .##..")
    region_sizes = with_regions(cells, TEST_GRID).groupBy("region").count()
    assert collect_sorted_rows(region_sizes, "count") == [(1,), (1,), (1,), (2,)]


def test_hole_touching_exterior_at_vertex_forms_separate_ring(spark):
    cells = cells_from_ascii_grid(spark, "##. #.# ###").selectExpr("*", "1 AS region")
    assert region_polygons(cells, TEST_GRID).select(polygon_wkt("rings")).first()[
        0
    ] == (
        "POLYGON ((0.0 0.0, 1.5 0.0, 1.5 1.0, 1.0 1.0, 1.0 1.5, 0.0 1.5, 0.0 0.0), "
        "(0.5 0.5, 0.5 1.0, 1.0 1.0, 1.0 0.5, 0.5 0.5))"
    )


def test_saved_outlines_cover_exactly_the_hot_cells(spark, awkward_tables, tmp_path):
    regions = hot_region_outlines(spark, awkward_tables, str(tmp_path)).toPandas()
    scores_sql = score_areas(
        DAILY_COUNTS, f"(SELECT DISTINCT map FROM ({DAILY_COUNTS}))"
    )
    hot_cell_counts = run_sql(
        f"SELECT map, count(*) AS cells FROM {scores_sql} WHERE g_score > 1.96 GROUP BY ALL",
        awkward_tables,
    )
    assert regions.groupby("pickup_date").cells.sum().to_dict() == dict(
        zip(*hot_cell_counts.to_pydict().values())
    )

    features = [
        json.loads(line)
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(features) == len(regions)
    for feature in features:
        exterior, *holes = rings = feature["geometry"]["coordinates"]
        assert all(
            ring[0] == ring[-1] and len(set(map(tuple, ring))) == len(ring) - 1
            for ring in rings
        )
        assert signed_area(exterior) > 0 and all(
            signed_area(hole) < 0 for hole in holes
        )
        assert sum(map(signed_area, rings)) == pytest.approx(
            feature["properties"]["cells"] * 1e-4
        )
