"""Test that every job with an exact result matches its reference SQL query on edge-case data."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from quadrat.jobs import (
    areas,
    areas_sql,
    cube,
    cube_sql,
    estimates,
    estimates_sql,
    loading,
    loading_sql,
    maps,
    maps_sql,
    neighbors,
    neighbors_sql,
    patterns,
    patterns_sql,
    searches,
    searches_sql,
    statements,
    statements_sql,
    upkeep,
    upkeep_sql,
    zones,
    zones_sql,
)
from quadrat.operators import counting
from quadrat.sources.tables import SCHEMAS
from tests.support import assert_matches_sql, recorded_plans, write_tables

EXPECTED_SQL = {
    searches.range_query: searches_sql.POINTS_IN_WINDOW,
    searches.range_join: searches_sql.RECTANGLE_POINT_PAIRS,
    searches.distance_query: searches_sql.POINTS_NEAR_CENTER,
    searches.distance_join: searches_sql.POINT_SITE_PAIRS,
    searches.distance_self_join: searches_sql.NEIGHBOR_PAIRS,
    searches.result_counts: searches_sql.RESULT_COUNTS,
    searches.site_pair_report: searches_sql.SITE_PAIR_REPORT_LINES,
    searches.query_request_counts: searches_sql.REQUEST_ANSWERS,
    loading.load_points: loading_sql.CLASSIFIED_POINTS,
    loading.load_rectangles: loading_sql.CLASSIFIED_RECTANGLES,
    loading.load_trips: loading_sql.CLASSIFIED_TRIP_LINES,
    loading.export_rectangles: loading_sql.VALID_RECTANGLES,
    loading.pickup_points: loading_sql.PICKUP_POINTS,
    loading.pickup_calendar: loading_sql.PICKUP_CALENDAR,
    loading.trip_quality_report: loading_sql.TRIP_DEFECTS,
    zones.hot_zones: zones_sql.ZONE_COUNTS,
    zones.hot_zones_sorted: zones_sql.SORTED_ZONE_COUNTS,
    zones.hot_zone_analysis: zones_sql.NUMBERED_ZONE_COUNTS,
    zones.zone_density_ranking: zones_sql.ZONE_DENSITIES,
    zones.zone_hot_spots: zones_sql.ZONE_SCORES,
    zones.pickup_zone_assignment: zones_sql.PICKUP_ZONES,
    zones.zone_flows: zones_sql.ZONE_FLOWS,
    zones.daily_top_zones: zones_sql.DAILY_TOP_ZONES,
    zones.zone_week_profile: zones_sql.ZONE_WEEK_PROFILES,
    cube.assign_cells: cube_sql.TRIP_CELLS,
    cube.clip_to_grid: cube_sql.PICKUPS_IN_CUBE,
    cube.cell_counts: cube_sql.CELL_COUNTS,
    cube.grid_moments: cube_sql.CUBE_MOMENTS,
    cube.neighborhood_sums: cube_sql.BLOCK_SUMS,
    cube.getis_ord: cube_sql.CELL_SCORES,
    cube.hot_cells: cube_sql.TOP_CELLS_WITH_SCORES,
    cube.hot_cell_analysis: cube_sql.TOP_CELLS,
    cube.monthly_hot_cells: cube_sql.TOP_CELLS_BY_MONTH,
    cube.fine_hot_cells: cube_sql.TOP_STREET_HOURS,
    cube.dropoff_hot_cells: cube_sql.TOP_DROPOFF_CELLS,
    cube.point_hot_spots: cube_sql.TOP_WORLD_CELLS,
    statements.sql_contains: statements_sql.ZONE_PICKUP_PAIRS,
    statements.sql_within: statements_sql.PICKUPS_NEAR_STANDS,
    statements.sql_trip_cells: statements_sql.CELL_PROFILES,
    areas.rectangle_hotness: areas_sql.RANKED_RECTANGLE_COUNTS,
    areas.uncovered_points: areas_sql.UNCOVERED_POINTS,
    areas.rectangle_overlaps: areas_sql.OVERLAPPING_RECTANGLES,
    areas.rectangle_groups: areas_sql.RECTANGLE_GROUPS,
    areas.rectangle_coverage: areas_sql.TILE_COVERAGE,
    areas.geofence_pickups: areas_sql.PICKUPS_PER_FENCE,
    neighbors.nearest_points: neighbors_sql.POINTS_NEAREST_CENTER,
    neighbors.nearest_sites: neighbors_sql.THREE_NEAREST_SITES,
    neighbors.distance_join_km: neighbors_sql.GREAT_CIRCLE_PAIRS,
    neighbors.pair_distance_profile: neighbors_sql.PAIRS_BY_RADIUS,
    neighbors.density_clusters: neighbors_sql.DENSITY_CLUSTERS,
    neighbors.pickup_companions: neighbors_sql.COMPANION_COUNTS,
    neighbors.stand_catchments: neighbors_sql.STAND_CATCHMENTS,
    patterns.local_moran_cells: patterns_sql.LOCAL_MORAN,
    patterns.daily_autocorrelation: patterns_sql.DAILY_MORAN,
    patterns.hot_regions: patterns_sql.HOT_REGIONS,
    patterns.emerging_hot_spots: patterns_sql.HOT_SPOT_TRENDS,
    patterns.hot_spot_stability: patterns_sql.WEEKLY_HOT_SET_OVERLAPS,
    patterns.cell_surges: patterns_sql.WEEKDAY_SURGES,
    maps.cell_pyramid: maps_sql.TILE_PYRAMID,
    maps.pickup_density_surface: maps_sql.KERNEL_DENSITY,
    maps.hot_spot_basins: maps_sql.BASINS,
    maps.quadtree_zones: maps_sql.QUADTREE_LEAVES,
    upkeep.fill_pickup_store: upkeep_sql.MONTHLY_PICKUPS,
    upkeep.update_daily_counts: upkeep_sql.DAILY_CELL_COUNTS,
    upkeep.tiled_point_store: upkeep_sql.TILE_DIRECTORY,
    upkeep.merge_trip_fixes: upkeep_sql.CORRECTED_PICKUPS,
    upkeep.hot_zones_after_fixes: upkeep_sql.CORRECTED_ZONE_COUNTS,
    estimates.frequent_pickup_spots: estimates_sql.FREQUENT_SPOTS,
}


def run_and_find_slow_steps(spark, job, input_dir: str) -> tuple[pa.Table, set[str]]:
    """Run the job and return its result and any Cartesian products, nested loop joins or Python UDFs in its plans."""
    with recorded_plans(spark) as plans:
        result = job(spark, input_dir).toArrow()
    return result, set(
        re.findall(r"CartesianProduct|NestedLoopJoin|\w+EvalPython", "".join(plans))
    )


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_sql_without_cross_joins_or_unexpected_python_udfs(
    spark, awkward_tables, job
):
    result, slow_operators = run_and_find_slow_steps(spark, job, awkward_tables)
    assert slow_operators == (
        {"ArrowEvalPython"} if job is areas.rectangle_coverage else set()
    )
    assert_matches_sql(result, EXPECTED_SQL[job], awkward_tables)


def test_detects_cross_join_upstream_of_checkpoint(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(
        counting,
        "candidates",
        lambda boxes_df, points_df, _: boxes_df.crossJoin(points_df),
    )
    assert run_and_find_slow_steps(spark, zones.hot_zone_analysis, awkward_tables)[1]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        searches.range_join,
        searches.distance_self_join,
        zones.hot_zones,
        zones.pickup_zone_assignment,
        statements.sql_contains,
        areas.rectangle_overlaps,
        areas.uncovered_points,
        neighbors.stand_catchments,
    ],
)
def test_matches_sql_without_broadcast_joins(spark, awkward_tables, job):
    assert_matches_sql(job(spark, awkward_tables), EXPECTED_SQL[job], awkward_tables)


@pytest.mark.usefixtures("small_crowds")
@pytest.mark.parametrize(
    "job",
    [
        searches.query_request_counts,
        areas.rectangle_hotness,
        areas.rectangle_coverage,
        neighbors.nearest_sites,
        neighbors.pair_distance_profile,
        neighbors.pickup_companions,
    ],
)
def test_matches_sql_when_dense_cells_are_aggregated(spark, awkward_tables, job):
    assert_matches_sql(job(spark, awkward_tables), EXPECTED_SQL[job], awkward_tables)


@pytest.mark.parametrize(
    "job",
    [
        searches.result_counts,
        zones.hot_zone_analysis,
        cube.grid_moments,
        cube.getis_ord,
        cube.hot_cell_analysis,
        neighbors.pair_distance_profile,
        patterns.hot_spot_stability,
        upkeep.tiled_point_store,
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    input_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()))
    assert_matches_sql(job(spark, input_dir), EXPECTED_SQL[job], input_dir)
