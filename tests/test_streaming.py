"""Tests for streaming jobs, including restarts between deliveries and micro-batch replay."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quadrat.operators.parsing import valid_rectangles
from quadrat.plans.frames import create_local_df
from quadrat.streaming.alerts import GeofenceAlerts
from quadrat.streaming.events import EventLog
from quadrat.streaming.hotspots import LiveHotCells, LiveHotZones
from quadrat.streaming.ingest import TripIngest
from quadrat.streaming.job import StreamJob
from quadrat.streaming.matches import DropoffPickupMatches
from quadrat.streaming.sources import read_lines_stream, read_table_stream
from quadrat.streaming.spells import PickupSessions
from quadrat.streaming.windows import CellWindows
from tests.support import (
    arrow_table,
    list_intermediate_folders,
    raw_table,
    recorded_plans,
    collect_sorted_rows,
    make_trip,
)

# Start of the one-hour daylight saving time gap in the Spark session's time zone.
START = datetime(2012, 3, 11, 2)
DAY = 86_400
CITY = "-74,40.7,-73.9,40.8"


def timestamp_at(seconds: int) -> datetime:
    return START + timedelta(seconds=seconds)


def make_pickup(
    trip_id: int, seconds: int, received: int | None = None, **overrides
) -> dict:
    return make_trip(
        trip_id,
        str(timestamp_at(seconds)),
        received_at=timestamp_at(seconds if received is None else received),
        **overrides,
    )


def delete_last_commit(job: StreamJob) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_deliveries_with_replay(job: StreamJob, *deliveries: list[dict]) -> int:
    """Run the job per delivery, replaying batch 0 on the second run; return the leaked intermediate folder count."""
    input_dir = Path(job.folder) / "inbox"
    input_dir.mkdir()
    initial_folders = list_intermediate_folders(job.spark)
    for index, trips in enumerate(deliveries):
        pq.write_table(arrow_table("trips", trips), input_dir / f"{index}.parquet")
        job.run(read_table_stream(job.spark, str(input_dir), "trips"))
        if index == 0:
            delete_last_commit(job)
    return len(list_intermediate_folders(job.spark) - initial_folders)


def test_ingest_writes_each_input_line_exactly_once(spark, tmp_path):
    valid_line = "V;2012-03-11 02:00:00;;;;(1,2)\n"
    input_dir = tmp_path / "inbox"
    job = TripIngest(spark, str(tmp_path))
    assert job.summary().count() == 0
    input_dir.mkdir()
    # Include a synthetic malformed line.
    (input_dir / "a.csv").write_text(valid_line * 2 + "cut;short\n")
    job.run(read_lines_stream(spark, str(input_dir)))
    delete_last_commit(job)
    (input_dir / "b.csv").write_text(valid_line)
    job.run(read_lines_stream(spark, str(input_dir), files_per_batch=1))

    assert collect_sorted_rows(job.summary()) == [
        ("a.csv", "ok", 2, START, START),
        ("a.csv", "short", 1, None, None),
        ("b.csv", "ok", 1, START, START),
    ]
    assert collect_sorted_rows(job.quarantine(), "line") == [("cut;short",)]


def test_job_with_trigger_interval_keeps_running_with_readable_output(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = TripIngest(spark, str(tmp_path), interval="100 milliseconds")
    input_dir.mkdir()
    (query,) = job.start(read_lines_stream(spark, str(input_dir)))
    try:
        for file_count in (1, 2):
            (tmp_path / "upload").write_text("V;2012-03-11 02:00:00;;;;(1,2)\n")
            (tmp_path / "upload").rename(input_dir / f"{file_count}.csv")
            query.processAllAvailable()
            assert job.pickups().count() == file_count
    finally:
        query.stop()


def test_hot_zones_deduplicate_trips_regardless_of_lateness(spark, tmp_path):
    zones = valid_rectangles(
        raw_table(spark, "zones", [(1, CITY), (2, CITY), (3, "0,0,1,1"), (4, None)])
    )
    job = LiveHotZones(spark, str(tmp_path), zones)
    run_deliveries_with_replay(
        job,
        [make_pickup(1, 0), make_pickup(1, 0), make_pickup(2, 99 * DAY)],
        [make_pickup(1, 0), make_trip(3, None), make_trip(4, point="x")],
    )
    assert collect_sorted_rows(job.report()) == [(CITY, 6, timestamp_at(99 * DAY))]


def test_hot_cells_accumulate_counts_across_batches(spark, tmp_path):
    min_corner_trip = make_trip(1, "2012-01-01 10:00:00", "(-74.5,40.5)")
    max_corner_trip = make_trip(2, "2009-03-31 10:00:00", "(-73.695,40.905)")
    job = LiveHotCells(spark, str(tmp_path))
    assert (
        run_deliveries_with_replay(
            job,
            [max_corner_trip, min_corner_trip, min_corner_trip],
            [max_corner_trip, max_corner_trip, make_trip(3, None)],
        )
        == 0
    )
    corner_cells = job.report().filter(
        "cell_x IN (-7450, -7370) AND cell_y IN (4050, 4090) AND cell_z IN (1, 31)"
    )
    top_cell, second_cell = corner_cells.orderBy("cell_rank").head(2)
    assert top_cell[:4] == (1, -7370, 4090, 31) and second_cell[1:4] == (-7450, 4050, 1)
    assert 1.49 < top_cell.g_score / second_cell.g_score < 1.51


def test_windows_accept_rows_up_to_one_day_late_and_quarantine_the_rest(
    spark, tmp_path
):
    job = CellWindows(spark, str(tmp_path))
    now = DAY + 1_799
    run_deliveries_with_replay(
        job,
        [
            make_pickup(1, 0),
            make_pickup(1, 0),
            make_pickup(2, 400 * DAY, received=5),
            make_pickup(3, now),
        ],
        [make_pickup(4, now, point="(0,0)")],
        [make_pickup(5, 1_799, received=now), make_pickup(6, 1_798, received=now)],
    )
    assert collect_sorted_rows(job.windows(), "window_start", "pickups") == [
        (timestamp_at(-1_800), 3),
        (START, 3),
        (timestamp_at(DAY - 1_800), 1),
        (timestamp_at(DAY), 1),
    ]
    assert collect_sorted_rows(job.untimely(), "trip_id") == [(2,), (6,)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_alerts_are_raised_once_per_fence_and_trip(spark, tmp_path, request, shuffled):
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    fences = raw_table(
        spark,
        "geofences",
        [
            (1, CITY, START, timestamp_at(60)),
            (2, CITY, None, None),
            (3, CITY, timestamp_at(60), START),
        ],
    )
    job = GeofenceAlerts(spark, str(tmp_path), valid_rectangles(fences))
    run_deliveries_with_replay(
        job,
        [make_pickup(7, 0), make_pickup(8, 60)],
        [make_pickup(7, 0), make_pickup(9, 59, received=30 * DAY)],
    )
    assert collect_sorted_rows(job.alerts(), "fence_id", "trip_id") == [
        (1, 7),
        (1, 9),
        (2, 7),
        (2, 8),
        (2, 9),
    ]


def test_dropoffs_and_pickups_match_regardless_of_arrival_order(spark, tmp_path):
    def make_dropoff(trip_id: int, seconds: int, received: int) -> dict:
        return make_trip(
            trip_id,
            None,
            dropoff_time=str(timestamp_at(seconds)),
            dropoff_point="(-73.9845,40.755)",
            received_at=timestamp_at(received),
        )

    self_match_trip = {**make_dropoff(1, 0, 0), "pickup_time": str(START)}
    job = DropoffPickupMatches(spark, str(tmp_path))
    run_deliveries_with_replay(
        job,
        [
            self_match_trip,
            make_pickup(2, 300),
            make_pickup(3, 301),
            make_pickup(4, 10, point="(-73.983,40.755)"),
            make_pickup(5, DAY),
        ],
        [make_pickup(2, 300)],
        [
            make_pickup(6, 0, received=DAY),
            make_dropoff(7, 301, received=DAY),
            make_dropoff(8, 0, received=DAY + 1),
        ],
    )
    assert collect_sorted_rows(
        job.matches(), "dropoff_trip_id", "pickup_trip_id", "wait_seconds"
    ) == [(1, 2, 300), (1, 6, 0), (7, 3, 0)]


def test_late_trip_merges_two_sessions_and_open_sessions_are_reported(spark, tmp_path):
    job = PickupSessions(spark, str(tmp_path))
    now = DAY + 600
    run_deliveries_with_replay(
        job,
        [
            make_pickup(1, -5_000),
            make_pickup(2, -5_000),
            make_pickup(3, -601),
            make_pickup(4, 0),
            make_pickup(5, 1_200),
            make_pickup(6, now),
        ],
        [make_pickup(6, now)],
        [make_pickup(7, 600, received=now), make_pickup(8, now + 600)],
    )
    assert collect_sorted_rows(job.spells(), "spell_start", "spell_end", "pickups") == [
        (timestamp_at(-5_000), timestamp_at(-5_000), 2),
        (START, timestamp_at(1_200), 3),
        (timestamp_at(now), timestamp_at(now + 600), 2),
    ]


def test_window_counts_include_file_arriving_days_late(spark, tmp_path):
    job = CellWindows(spark, str(tmp_path))
    assert (
        run_deliveries_with_replay(
            job,
            [make_pickup(1, 0), make_pickup(2, 5 * DAY)],
            [make_pickup(3, 9 * DAY)],
            [make_pickup(4, 60)],
        )
        == 0
    )
    assert collect_sorted_rows(job.windows(), "window_start", "pickups")[:2] == [
        (timestamp_at(-1_800), 2),
        (START, 2),
    ]


def test_file_arriving_days_late_merges_sessions_across_midnight(spark, tmp_path):
    job = PickupSessions(spark, str(tmp_path))
    midnight = -7_200
    initial_trips = [
        make_pickup(1, midnight - 600),
        make_pickup(2, midnight + 600),
        make_pickup(3, 5 * DAY),
    ]
    assert (
        run_deliveries_with_replay(
            job,
            initial_trips,
            [make_pickup(4, 9 * DAY)],
            [make_pickup(5, midnight), make_pickup(2, midnight + 600)],
        )
        == 0
    )
    assert collect_sorted_rows(job.spells(), "spell_start", "spell_end", "pickups") == [
        (timestamp_at(midnight - 600), timestamp_at(midnight + 600), 3)
    ]


def test_late_pickup_is_matched_without_rewriting_earlier_events(spark, tmp_path):
    dropoff = make_trip(
        1,
        None,
        dropoff_time=str(timestamp_at(-10)),
        dropoff_point="(-73.985,40.755)",
        received_at=START,
    )
    job = DropoffPickupMatches(spark, str(tmp_path))
    assert (
        run_deliveries_with_replay(
            job,
            [dropoff, make_pickup(2, 0), make_pickup(3, 9 * DAY)],
            [make_pickup(4, 20)],
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "events")), "batch", "trip_id"
    ) == [(0, 1), (0, 2), (0, 3), (1, 4)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "matches")), "batch", "pickup_trip_id"
    ) == [(0, 2), (1, 4)]


@pytest.mark.usefixtures("without_broadcasts")
def test_large_batch_is_shuffled_once_for_event_log_and_once_per_join_side(
    spark, tmp_path
):
    dropoff_fields = {
        "dropoff_time": str(timestamp_at(30)),
        "dropoff_point": "(-73.985,40.755)",
    }
    trips = [make_pickup(n, n, received=100, **dropoff_fields) for n in range(60)]
    job = DropoffPickupMatches(spark, str(tmp_path))
    with recorded_plans(spark) as plans:
        run_deliveries_with_replay(job, trips[::2], trips)
    assert (
        max(len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) for plan in plans)
        == 2
    )
    expected = [
        (dropoff_id, pickup_id)
        for dropoff_id in range(60)
        for pickup_id in range(30, 60)
        if dropoff_id != pickup_id
    ]
    assert (
        collect_sorted_rows(job.matches(), "dropoff_trip_id", "pickup_trip_id")
        == expected
    )


def test_each_join_side_scans_event_log_only_for_skew_detection_and_join(
    spark, tmp_path
):
    dropoff_fields = {
        "dropoff_time": str(timestamp_at(30)),
        "dropoff_point": "(-73.985,40.755)",
    }
    job = DropoffPickupMatches(spark, str(tmp_path))
    with recorded_plans(spark) as plans:
        run_deliveries_with_replay(
            job, [make_pickup(1, 0, received=100, **dropoff_fields), make_pickup(2, 60)]
        )
    assert len(re.findall(r"ReadSchema: .*hour:bigint", "".join(plans))) == 4
    assert collect_sorted_rows(job.matches()) == [(1, 2, 30, 0.0)]


@pytest.mark.parametrize("seconds", ["id * 100", "id DIV 8000"])
def test_event_log_writes_few_balanced_files_clustered_by_kind_despite_time_skew(
    spark, tmp_path, seconds
):
    events = spark.range(8_000).selectExpr(
        "id", "id % 2 = 0 AS is_pickup", f"{seconds} AS t"
    )
    append_result = EventLog(spark, str(tmp_path), kinds=["is_pickup"]).append(
        events, 0
    )
    assert append_result.size == append_result.events.count() == 8_000
    kinds_per_file = [
        pq.ParquetFile(file).read()["is_pickup"] for file in tmp_path.rglob("part-*")
    ]
    assert len(kinds_per_file) < 2 * len(list(tmp_path.glob("day=*"))) + 4
    assert sum(len(file_kinds.unique()) > 1 for file_kinds in kinds_per_file) <= 1
    assert max(map(len, kinds_per_file)) < 3_000


@pytest.mark.parametrize(("others", "broadcasts"), [(0, 0), (20, 1)])
def test_batch_with_nulls_and_duplicates_is_broadcast_only_when_log_is_larger(
    spark, tmp_path, others, broadcasts
):
    event_log = EventLog(spark, str(tmp_path))
    schema = "id bigint, t bigint"
    event_log.append(
        create_local_df(
            spark, [(1, 5), (None, 5), *[(100 + n, 9) for n in range(others)]], schema
        ),
        0,
    )
    assert event_log.append(create_local_df(spark, [], schema), 1).events.isEmpty()
    incoming_rows = [(1, 5), (1, 6), (2, 5), (2, 5), (None, 5), (None, 5), (3, None)]
    with recorded_plans(spark) as plans:
        append_result = event_log.append(
            create_local_df(spark, incoming_rows, schema), 2
        )
    assert sum("BroadcastExchange" in plan for plan in plans) == broadcasts
    assert collect_sorted_rows(append_result.events.filter("is_new"), "id", "t") == [
        (None, 5),
        (1, 6),
        (2, 5),
    ]
    assert append_result.size >= append_result.events.count() == 5 + others


def test_sessionization_scans_event_log_once_per_batch(spark, tmp_path):
    job = PickupSessions(spark, str(tmp_path))
    with recorded_plans(spark) as plans:
        run_deliveries_with_replay(
            job, [make_pickup(1, 0), make_pickup(2, 60), make_pickup(3, DAY)]
        )
    assert len(re.findall(r"ReadSchema: .*hour:bigint", "".join(plans))) == 1
    assert collect_sorted_rows(job.spells(), "spell_start", "spell_end", "pickups") == [
        (START, timestamp_at(60), 2)
    ]


def test_duplicate_and_invalid_trips_rewrite_no_session_partitions_and_null_id_counts_once_per_batch(
    spark, tmp_path
):
    job = PickupSessions(spark, str(tmp_path))
    before_1970 = -20_000 * DAY
    trips = [
        make_pickup(1, before_1970),
        make_pickup(1, before_1970 + 5),
        make_pickup(None, 0),
        make_pickup(None, 0),
    ]
    run_deliveries_with_replay(
        job, trips, [make_trip(2, None), make_pickup(3, DAY, point=None)], trips
    )
    assert collect_sorted_rows(job.spells(), "spell_start", "spell_end", "pickups") == [
        (timestamp_at(before_1970), timestamp_at(before_1970 + 5), 2),
        (START, START, 2),
    ]
    assert [slot.name for slot in tmp_path.glob("spells/rows/day=-*/slot=*")] == [
        "slot=0"
    ]
