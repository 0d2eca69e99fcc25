"""Test that estimates stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from quadrat.functions.geometry import box_contains
from quadrat.jobs import estimates, estimates_sql, searches_sql, zones_sql
from quadrat.jobs.inputs_sql import IN_AREA, POINTS, RECTANGLES, TRIPS, ZONES
from quadrat.operators.estimates import estimate_join_size
from tests.support import (
    assert_matches_sql,
    box_table,
    point_table,
    collect_sorted_rows,
    run_sql,
    sample_data_path,
)


def test_range_join_size_estimate_is_within_tolerance(spark):
    source = sample_data_path("sf0.01")
    exact_counts = [
        run_sql(sql, source).num_rows
        for sql in (
            f"FROM {RECTANGLES}",
            f"FROM {POINTS}",
            searches_sql.RECTANGLE_POINT_PAIRS,
        )
    ]
    assert collect_sorted_rows(estimates.approx_range_join_count(spark, source)) == [
        (*exact_counts[:2], pytest.approx(exact_counts[2], rel=0.1))
    ]


def test_join_size_estimate_handles_extreme_skew_on_both_sides(spark):
    boxes_df = box_table(
        spark, [(-9.0, -9.0, -8.0, -8.0)] * 30_000 + [(0.0, 0.0, 1_000.0, 1_000.0)]
    )
    points_df = point_table(
        spark,
        [
            (-8.5, -8.5),
            *np.random.default_rng(0).uniform(0, 1_000, (30_000, 2)).tolist(),
        ],
    )
    assert estimate_join_size(boxes_df, points_df, box_contains(), 64) == (
        30_001,
        30_001,
        pytest.approx(60_000, rel=0.1),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_small_shuffle_join_is_counted_exactly(spark):
    boxes_df = box_table(spark, [(0.0, 0.0, 1.0, 1.0)] * 3)
    points_df = point_table(spark, [(1.0, 1.0), (9.0, 9.0)])
    assert estimate_join_size(boxes_df, points_df, box_contains(), 1) == (3, 2, 3)
    assert estimate_join_size(boxes_df.limit(0), points_df, box_contains(), 1) == (
        0,
        2,
        0,
    )


def test_distance_join_size_estimates_are_within_tolerance(spark, awkward_tables):
    exact_counts = run_sql(estimates_sql.PAIRS_BY_DISTANCE, awkward_tables)[
        "pairs"
    ].to_pylist()
    point_count = run_sql(f"FROM {POINTS}", awkward_tables).num_rows
    assert collect_sorted_rows(
        estimates.approx_distance_join_count(spark, awkward_tables)
    ) == [
        (index, distance, point_count, pytest.approx(pair_count, rel=0.1))
        for index, distance, pair_count in zip((1, 2, 3), (0.1, 1, 10), exact_counts)
    ]


def test_sampled_hot_zone_estimates_are_within_tolerance(spark):
    source = sample_data_path("sf0.1")
    listings_sql = f"SELECT rectangle, count(*) AS listed FROM {ZONES} GROUP BY ALL"
    exact_pdf = run_sql(
        f"FROM ({listings_sql}) LEFT JOIN ({zones_sql.ZONE_COUNTS}) USING (rectangle)",
        source,
    ).to_pandas()
    pickup_count = run_sql(
        f"SELECT x FROM {TRIPS} WHERE x IS NOT NULL", source
    ).num_rows
    approx_pdf = estimates.approx_hot_zones(spark, source, rate=0.7).toPandas()
    zones_pdf = approx_pdf.merge(exact_pdf.fillna(0), how="outer")
    errors = (zones_pdf.count_estimate - zones_pdf["count"]).abs()
    assert (zones_pdf.listings == zones_pdf.listed).all()
    assert (
        errors.any()
        and (
            errors
            <= 0.05 * zones_pdf["count"] + zones_pdf.listings * pickup_count / 2_000
        ).all()
    )


def test_approx_hot_zones_counts_all_trips_by_default(spark, awkward_tables):
    approx_df = estimates.approx_hot_zones(spark, awkward_tables).where(
        "count_estimate > 0"
    )
    counts_df = approx_df.selectExpr("rectangle", "count_estimate AS count")
    assert_matches_sql(counts_df, zones_sql.ZONE_COUNTS, awkward_tables)


def test_distinct_spot_estimates_are_within_tolerance(spark):
    source = sample_data_path("sf0.01")
    exact_pdf = run_sql(estimates_sql.DISTINCT_SPOTS, source).to_pandas()
    spots_pdf = (
        estimates.approx_distinct_spots(spark, source)
        .toPandas()
        .merge(exact_pdf, how="outer")
    )
    assert (
        (spots_pdf.spot_estimate - spots_pdf.spots).abs()
        <= np.maximum(0.05 * spots_pdf.spots, 2)
    ).all()
    assert (spots_pdf.spot_estimate >= 1).all()


def test_envelope_quantiles_are_within_rank_error(spark):
    source = sample_data_path("sf0.01")
    pickups_pdf = run_sql(
        f"SELECT x, y FROM {TRIPS} WHERE x IS NOT NULL", source
    ).to_pandas()
    quantiles = collect_sorted_rows(
        estimates.approx_pickup_envelope(spark, source), "axis", "pct", "coordinate"
    )
    assert len(quantiles) == 18
    for axis, percentile, coordinate in quantiles:
        assert (pickups_pdf[axis] == coordinate).any()
        assert (pickups_pdf[axis] < coordinate).mean() <= percentile / 100 + 0.001
        assert (pickups_pdf[axis] <= coordinate).mean() >= percentile / 100 - 0.001


def test_cell_sample_is_stratified_weighted_and_unbiased(spark):
    source = sample_data_path("sf0.01")
    trips_pdf = run_sql(
        f"SELECT DISTINCT trip_id, cell_x, cell_y FROM {TRIPS} WHERE {IN_AREA}", source
    ).to_pandas()
    trips_by_cell = trips_pdf.groupby(["cell_x", "cell_y"]).trip_id
    trips_pdf["position"] = (trips_by_cell.rank() - 0.5) / trips_by_cell.transform(
        "size"
    )
    sample_pdf = (
        estimates.cell_sample(spark, source).toPandas().merge(trips_pdf, how="left")
    )

    sample_by_cell = sample_pdf.groupby(["cell_x", "cell_y"])
    assert sample_pdf.trip_id.is_unique and sample_pdf.position.notna().all()
    assert sample_by_cell.size().equals(trips_by_cell.size().clip(upper=20))
    assert np.allclose(sample_by_cell.weight.sum(), trips_by_cell.size())
    downsampled_positions = sample_pdf.position[sample_pdf.weight > 1]
    assert abs(downsampled_positions.mean() - 0.5) < 1 / np.sqrt(
        len(downsampled_positions)
    )
