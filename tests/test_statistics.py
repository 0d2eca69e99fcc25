"""Compare hotspot statistics and greedy searches with dense NumPy reference implementations."""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from quadrat.functions.clock import DateRange
from quadrat.jobs import cube_sql
from quadrat.jobs.inputs_sql import STANDS, TRIPS
from quadrat.jobs.neighbors import stand_placement
from quadrat.jobs.patterns import (
    hot_cell_permutation_test,
    significant_cells,
    space_time_scan,
)
from quadrat.operators import scan
from quadrat.operators.grid import Grid
from quadrat.operators.hotspots import getis_ord, hottest_cells, hottest_sparse_cells
from quadrat.plans.frames import create_local_df
from tests.support import collect_sorted_rows, run_sql, make_trip, write_tables

CELL = ("cell_x", "cell_y", "cell_z")


def make_grid_and_counts(spark, cube: np.ndarray):
    grid = Grid(1.0, *[(0, length - 1) for length in cube.shape])
    rows = [(*cell, int(count)) for cell, count in np.ndenumerate(cube) if count]
    return grid, create_local_df(
        spark, rows, "cell_x bigint, cell_y bigint, cell_z bigint, count bigint"
    )


def make_trips_for_cube(cube: np.ndarray) -> list[dict]:
    """Build trips matching the cube's daily unit-cell counts from 2012-01-01, plus invalid and out-of-bounds trips."""
    cells = [cell for cell, count in np.ndenumerate(cube) for _ in range(count)]
    pickups = [
        (f"2012-01-{z + 1:02d} 12:00:00", f"({x + 0.5},{y + 0.5})") for x, y, z in cells
    ]
    pickups += [
        (None, "(0.5,0.5)"),
        ("2012-01-01 12:00:00", "(0.5"),
        ("2012-01-01 12:00:00", "(-0.5,0.5)"),
    ]
    return [make_trip(trip_id, *pickup) for trip_id, pickup in enumerate(pickups)]


def block(cube: np.ndarray, cell) -> np.ndarray:
    return cube[tuple(slice(max(index - 1, 0), index + 2) for index in cell)]


def dense_scores(cube: np.ndarray) -> dict[tuple, float]:
    n, mean, std = cube.size, cube.mean(), cube.std()
    neighborhoods = {cell: block(cube, cell) for cell in np.ndindex(cube.shape)}
    return {
        cell: (counts.sum() - mean * counts.size)
        / (std * math.sqrt((n * counts.size - counts.size**2) / (n - 1)))
        for cell, counts in neighborhoods.items()
    }


def test_getis_ord_scores_corner_edge_face_and_interior_cells(spark):
    cube = np.zeros((4, 4, 4), int)
    cube[0, 0, 0] = 8
    grid, counts = make_grid_and_counts(spark, cube)
    scores = {
        row[:3]: row[3]
        for row in collect_sorted_rows(getis_ord(counts, grid), *CELL, "g_score")
    }
    assert scores == pytest.approx(dense_scores(cube))
    hand_computed = {
        (0, 0, 0): 2.645751,
        (1, 0, 0): 2.081666,
        (1, 1, 0): 1.598611,
        (1, 1, 1): 1.170628,
        (3, 3, 3): -0.377964,
    }
    assert {cell: scores[cell] for cell in hand_computed} == pytest.approx(
        hand_computed, abs=1e-6
    )


def test_uniform_counts_yield_no_hot_cells_even_when_squares_overflow_long(spark):
    grid, counts = make_grid_and_counts(spark, np.full((4, 3, 5), 10**12 + 1))
    assert hottest_cells(counts, grid, 5).count() == 0


@pytest.mark.parametrize("seed", [0, 1])
def test_sparse_grid_pruning_preserves_top_cells(spark, seed):
    rng = np.random.default_rng(seed)
    cube = rng.poisson(0.1, (30, 20, 12)) + (
        rng.random((30, 20, 12)) < 0.002
    ) * rng.integers(60, 200)
    cube[:2, :2, :2] = 16
    cube[10:14, 10:14, 4:8] = 7
    scores = dense_scores(cube)
    expected = sorted(scores, key=lambda cell: (-scores[cell], cell))[:40]
    grid, counts = make_grid_and_counts(spark, cube)
    actual = collect_sorted_rows(
        hottest_sparse_cells(counts, grid, 40), "cell_rank", *CELL, "g_score"
    )
    assert [row[1:4] for row in actual] == expected
    assert [row[4] for row in actual] == pytest.approx(
        [scores[cell] for cell in expected]
    )


def test_significant_cells_follow_benjamini_hochberg(spark, awkward_tables):
    cells = run_sql(cube_sql.CELL_SCORES, awkward_tables).to_pandas()
    p_values = np.array(
        [math.erfc(abs(score) / math.sqrt(2)) for score in cells.g_score]
    )
    sorted_p_values = np.sort(p_values)
    for confidence, alpha in [(90, 0.10), (95, 0.05), (99, 0.01)]:
        significant_p_values = sorted_p_values[
            sorted_p_values <= alpha * np.arange(1, len(p_values) + 1) / len(p_values)
        ]
        cells.loc[p_values <= significant_p_values.max(), "confidence"] = confidence
    cells["kind"] = np.where(cells.g_score > 0, "hot", "cold")
    expected = sorted(
        cells.dropna()[[*CELL, "kind", "confidence"]].itertuples(index=False, name=None)
    )
    assert (
        collect_sorted_rows(
            significant_cells(spark, awkward_tables), *CELL, "kind", "confidence"
        )
        == expected
    )


def test_permutation_p_values_match_monte_carlo_reference_regardless_of_row_order(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    cube = rng.poisson(0.4, (5, 4, 3))
    cube[1, 1, 1] = 30
    grid = Grid(1.0, (0, 4), (0, 3), (1, 3))
    trips = make_trips_for_cube(cube)
    actual = collect_sorted_rows(
        hot_cell_permutation_test(
            spark, write_tables(tmp_path / "a", trips=trips), grid
        )
    )
    assert actual == collect_sorted_rows(
        hot_cell_permutation_test(
            spark, write_tables(tmp_path / "b", trips=trips[::-1]), grid
        )
    )
    assert len(actual) == sum(
        block(cube, cell).any() for cell in np.ndindex(cube.shape)
    )

    for x, y, day, observed_sum, p_value in actual:
        cell = (x, y, day - 1)
        other_counts = np.tile(
            np.delete(cube, np.ravel_multi_index(cell, cube.shape)), (20_000, 1)
        )
        permuted_sums = cube[cell] + rng.permuted(other_counts, axis=1)[
            :, : block(cube, cell).size - 1
        ].sum(axis=1)
        expected_p = (permuted_sums >= observed_sum).mean()
        assert observed_sum == block(cube, cell).sum()
        assert 0 < p_value <= 1 and abs(p_value - expected_p) <= 0.01 + 4 * math.sqrt(
            expected_p * (1 - expected_p) / 999
        )


def test_space_time_scan_matches_exhaustive_search(spark, tmp_path, monkeypatch):
    cube = np.random.default_rng(1).poisson(1.0, (8, 6, 12))
    cube[:2, :3, 2:5] += 4
    total = cube.sum()
    start_date = date(2012, 1, 1)
    windows = []
    for radius, days, day_offset, x, y in product(
        range(3), range(1, 8), range(12), range(8), range(6)
    ):
        window = (
            slice(max(x - radius, 0), x + radius + 1),
            slice(max(y - radius, 0), y + radius + 1),
            slice(day_offset, day_offset + days),
        )
        count = cube[window].sum()
        expected_count = cube[window[:2]].sum() * cube[:, :, window[2]].sum() / total
        if day_offset + days <= 12 and count > expected_count:
            score = count * math.log(count / expected_count) + (
                total - count
            ) * math.log((total - count) / (total - expected_count))
            windows.append(
                (
                    score,
                    window,
                    (
                        x,
                        y,
                        radius,
                        start_date + timedelta(day_offset),
                        days,
                        count,
                        expected_count,
                    ),
                )
            )
    selected_mask = np.zeros(cube.shape, bool)
    expected = []
    for score, window, row in sorted(windows, key=lambda entry: -entry[0]):
        if len(expected) < 10 and not selected_mask[window].any():
            selected_mask[window] = True
            expected.append((len(expected) + 1, *row, pytest.approx(score)))

    monkeypatch.setattr(scan, "SHORTLIST", 20)
    source = write_tables(tmp_path, trips=make_trips_for_cube(cube))
    period = DateRange(start_date, date(2012, 1, 12))
    assert (
        collect_sorted_rows(
            space_time_scan(spark, source, Grid(1.0, (0, 7), (0, 5)), period)
        )
        == expected
    )


def test_stand_placement_is_greedy(spark, awkward_tables):
    stands = run_sql(
        f"SELECT stand_id, x, y FROM {STANDS} ORDER BY stand_id", awkward_tables
    ).to_pandas()
    pickups = (
        run_sql(f"SELECT x, y FROM {TRIPS} WHERE x IS NOT NULL", awkward_tables)
        .to_pandas()
        .to_numpy()
    )
    coverage = (
        np.sqrt(((stands[["x", "y"]].to_numpy()[:, None] - pickups) ** 2).sum(axis=2))
        <= 0.01
    )
    expected = []
    for pick_no in range(1, 21):
        best_index = coverage.sum(axis=1).argmax()
        gain = coverage[best_index].sum()
        coverage = coverage[:, ~coverage[best_index]]
        expected.append(
            (
                pick_no,
                stands.stand_id[best_index],
                gain,
                len(pickups) - coverage.shape[1],
            )
        )
    assert collect_sorted_rows(stand_placement(spark, awkward_tables)) == expected


def test_stand_placement_stops_when_no_stand_adds_coverage(spark, tmp_path):
    stands = [(3, "0,0"), (2, "0.001,0"), (1, "5,5"), (0, None)]
    source = write_tables(
        tmp_path,
        stands=stands,
        trips=[make_trip(1, point="(0,0)")] * 2 + [make_trip(2, point="(9,9)")],
    )
    assert collect_sorted_rows(stand_placement(spark, source)) == [(1, 2, 2, 2)]
