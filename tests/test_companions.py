"""Test spatiotemporal neighbor counts against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from quadrat.jobs.neighbors import pickup_companions
from quadrat.operators.counting import spatiotemporal_neighbor_counts
from quadrat.plans.frames import create_local_df
from quadrat.session import temporary_settings
from quadrat.settings import CROWD_ROWS
from tests.support import recorded_plans, collect_sorted_rows, make_trip, write_tables

EVENT_SCHEMA = "id bigint, x double, y double, t bigint"

pytestmark = pytest.mark.usefixtures("small_crowds", "without_broadcasts")


def brute_force_companion_counts(
    events: list[tuple], distance: float, seconds: int
) -> dict:
    match_counts = Counter()
    for (key, x, y, t), (_, x2, y2, t2) in product(
        [event for event in events if None not in event[1:]], repeat=2
    ):
        if (
            abs(t - t2) <= seconds
            and math.sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2)) <= distance
        ):
            match_counts[key] += 1
    return {key: count - 1 for key, count in match_counts.items()}


def test_scans_events_once_for_planning_and_once_per_join_side(spark):
    events_df = spark.range(100).selectExpr(
        "id", "double(id DIV 2) AS x", "0D AS y", "id AS t"
    )
    with recorded_plans(spark) as plans:
        assert collect_sorted_rows(
            spatiotemporal_neighbor_counts(events_df, "id", 0.001, 300)
        ) == [(event_id, 1) for event_id in range(100)]
    assert len(re.findall(r"^\(\d+\) Scan parquet", "".join(plans), re.MULTILINE)) == 3


def test_single_sample_detects_dense_cell_to_aggregate_and_skewed_cell_to_salt(spark):
    rng = random.Random(0)
    x_coords = [1] * 300 + [2] * 80 + list(range(3, 30))
    events = [
        (n, x + rng.uniform(0, 0.0015), 0.002, rng.randint(0, 500))
        for n, x in enumerate(x_coords)
    ]
    with temporary_settings(spark, {CROWD_ROWS.key: "200"}), recorded_plans(
        spark
    ) as plans:
        counts = collect_sorted_rows(
            spatiotemporal_neighbor_counts(
                create_local_df(spark, events, EVENT_SCHEMA), "id", 0.001, 300
            )
        )
    assert dict(counts) == brute_force_companion_counts(events, 0.001, 300)
    assert "_parent" in plans[-1] and "_slice" in plans[-1]


@pytest.mark.parametrize(("distance", "seconds"), [(0.001, 300), (0.0, 0), (-1.0, 300)])
def test_aggregates_null_and_duplicate_ids_and_drops_events_with_invalid_location_or_time(
    spark, distance, seconds
):
    colocated_events = [
        (key, 0.0, 0.0, t)
        for key, t in [(None, 0), (None, 300), (1, 0), (1, 0), (1, 900), (2, 301)]
    ]
    invalid_events = [
        (3, None, 0.0, 0),
        (4, 0.0, 0.0, None),
        (5, math.nan, 0.0, 0),
        (6, 0.0, math.inf, 0),
    ]
    events = [
        *colocated_events,
        *invalid_events,
        (7, 1e15, 0.0, 0),
        *[(n, float(n), 0.0, 0) for n in range(10, 40)],
    ]
    counts_df = spatiotemporal_neighbor_counts(
        create_local_df(spark, events, EVENT_SCHEMA), "id", distance, seconds
    )
    assert dict(collect_sorted_rows(counts_df)) == brute_force_companion_counts(
        events, distance, seconds
    )


@pytest.mark.parametrize(
    "trips", [[], [make_trip(1, None), make_trip(2, point="(0,0)")]]
)
def test_returns_no_counts_without_valid_trips(spark, tmp_path, trips):
    assert (
        collect_sorted_rows(
            pickup_companions(spark, write_tables(tmp_path, trips=trips))
        )
        == []
    )
