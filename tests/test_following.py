"""Test the incremental spatiotemporal join of earlier and later events against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest

from quadrat.operators.following import new_following_pairs
from quadrat.plans.frames import create_local_df
from tests.support import collect_sorted_rows

EVENT_SCHEMA = "id bigint, x double, y double, t bigint, is_new boolean"


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("distance", "max_wait"), [(0.001, 300), (0.0, 0)])
def test_emits_each_new_pair_once_for_dense_cluster_spanning_eight_tiles(
    spark, distance, max_wait
):
    rng = random.Random(0)

    def make_event(event_id: int) -> tuple:
        x, y, t = (rng.randint(-3, 3) for _ in range(3))
        return (
            event_id,
            -73.984 + x * 0.0005,
            40.768 + y * 0.0005,
            t * 100,
            rng.random() < 0.6,
        )

    earlier, later = (
        [make_event(event_id) for event_id in range(400)] for _ in range(2)
    )
    expected = []
    for (event_id, x, y, t, is_new), (
        next_id,
        next_x,
        next_y,
        next_t,
        next_is_new,
    ) in product(earlier, later):
        pair_distance = math.sqrt(
            (next_x - x) * (next_x - x) + (next_y - y) * (next_y - y)
        )
        if (
            (is_new or next_is_new)
            and 0 <= next_t - t <= max_wait
            and pair_distance <= distance
        ):
            expected.append((event_id, next_id, next_t - t, pair_distance))
    input_dfs = (
        create_local_df(spark, rows, EVENT_SCHEMA) for rows in (earlier, later)
    )
    assert (
        expected
        and collect_sorted_rows(new_following_pairs(*input_dfs, distance, max_wait))
        == expected
    )
