"""Tests for crash recovery and idempotent writes in the table stores."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from quadrat.functions.geometry import Rectangle
from quadrat.operators.parsing import valid_rectangles
from quadrat.sources import versioned
from quadrat.sources.sinks import write_table
from quadrat.sources.versioned import VersionedTables
from quadrat.stores import corrected, monthly_pickups
from quadrat.stores.corrected import CorrectedPickups, CorrectedZoneCounts
from quadrat.stores.daily_counts import DailyCountStore
from quadrat.stores.monthly_pickups import MonthlyPickupStore
from quadrat.stores.tiled_points import TiledPointStore
from tests.support import (
    point_table,
    raw_table,
    recorded_plans,
    collect_sorted_rows,
    make_trip,
)

MONDAY = datetime(2012, 2, 6)
TUESDAY = datetime(2012, 2, 7)


def stop(*_):
    raise InterruptedError


def test_reads_only_committed_versions(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.read("numbers")
    tables.publish(0, numbers=spark.range(1))
    for step in range(1, 5):
        tables.publish(step, numbers=tables.read("numbers").selectExpr("id + 1 AS id"))

    with pytest.raises(PySparkException, match="stopped"):
        tables.publish(
            5, numbers=spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
        )
    # Simulate a manifest truncated by a crash.
    (tmp_path / "slot-2" / ".manifest.json.crc").unlink()
    (tmp_path / "slot-2" / "manifest.json").write_text('{"version": 5, "prog')
    assert (tables.progress(), collect_sorted_rows(tables.read("numbers"))) == (
        4,
        [(4,)],
    )


def test_daily_count_merge_is_idempotent_after_failure_and_redelivery(
    spark, tmp_path, monkeypatch
):
    store = DailyCountStore(spark, str(tmp_path))
    late_trips = raw_table(spark, "trips", [make_trip(2, received_at=MONDAY)] * 2)
    assert store.merge(
        "2012-01",
        raw_table(spark, "trips", [make_trip(1), make_trip(3, point="(0,0)")]),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_note", stop)
        store.merge("2012-02", late_trips)
    assert collect_sorted_rows(store.counts(), "pickups") == [(1,)]

    assert store.merge("2012-02", late_trips)
    assert not DailyCountStore(spark, str(tmp_path)).merge("2012-02", late_trips)
    assert collect_sorted_rows(store.counts()) == [
        (date(2012, 1, 15), -7399, 4075, 2, MONDAY)
    ]


def test_restart_keeps_committed_months_and_reload_overwrites_only_target_partition(
    spark, tmp_path
):
    def list_partition_files(month: str) -> set[str]:
        return {
            file.name
            for file in (tmp_path / "pickups" / f"pickup_month={month}").glob("part-*")
        }

    rows = [make_trip(month, f"2012-0{month}-05 10:00:00") for month in (1, 2, 2, 3)]
    rows += [make_trip(8, "n/a")] * 2 + [make_trip(9, point="")]
    trips = raw_table(spark, "trips", rows)
    store = MonthlyPickupStore(spark, str(tmp_path))
    store.load(trips, through="2012-01")
    january_files = list_partition_files("2012-01")
    store.pickups().drop("pickup_month").write.parquet(
        str(tmp_path / "pickups" / "pickup_month=2012-02")
    )
    assert store.months() == ["2012-01"]

    store.load(trips)
    march_files = list_partition_files("2012-03")
    assert collect_sorted_rows(store.pickups(), "pickup_month", "trip_id") == [
        ("2012-01", 1),
        ("2012-02", 2),
        ("2012-03", 3),
    ]
    assert collect_sorted_rows(store.quarantine(), "trip_id", "reason") == [
        (8, "bad_time"),
        (9, "bad_point"),
    ]

    store.reload(
        raw_table(spark, "trips", [make_trip(4, "2012-02-09 10:00:00"), make_trip(5)]),
        "2012-02",
    )
    assert collect_sorted_rows(store.pickups(), "pickup_month", "trip_id") == [
        ("2012-01", 1),
        ("2012-02", 4),
        ("2012-03", 3),
    ]
    assert (list_partition_files("2012-01"), list_partition_files("2012-03")) == (
        january_files,
        march_files,
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        store.reload(trips, "../..")


def test_incremental_load_adds_late_trips_and_preserves_quarantine(spark, tmp_path):
    store = MonthlyPickupStore(spark, str(tmp_path))
    store.load(
        raw_table(
            spark, "trips", [make_trip(1), make_trip(7, None), make_trip(8, "n/a")]
        )
    )
    store.load(
        raw_table(
            spark,
            "trips",
            [
                make_trip(1),
                make_trip(2),
                make_trip(2),
                make_trip(7, None),
                make_trip(9, point=""),
            ],
        )
    )
    assert collect_sorted_rows(store.pickups(), "pickup_month", "trip_id") == [
        ("2012-01", 1),
        ("2012-01", 2),
    ]
    assert collect_sorted_rows(store.quarantine(), "trip_id") == [(7,), (8,), (9,)]


def test_month_reload_is_atomic_when_interrupted(spark, tmp_path, monkeypatch):
    store = MonthlyPickupStore(spark, str(tmp_path))
    new_trips = raw_table(spark, "trips", [make_trip(2)])
    store.load(raw_table(spark, "trips", [make_trip(1)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_note", stop)
        store.reload(new_trips, "2012-01")
    assert collect_sorted_rows(store.pickups(), "trip_id") == [(1,)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            monthly_pickups,
            "write_table",
            lambda df, path: stop(write_table(df.limit(0), path)),
        )
        store.reload(new_trips, "2012-01")
    assert collect_sorted_rows(store.pickups(), "trip_id") == [(2,)]

    store.load(new_trips)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pickups")), "trip_id"
    ) == [(2,)]


def test_range_query_prunes_out_of_range_partitions(spark, tmp_path):
    store = TiledPointStore(spark, str(tmp_path))
    store.replace(point_table(spark, [(50.0, 50.0)]).selectExpr("*", "'old' AS label"))
    store.replace(
        point_table(
            spark, [(-0.5, 0.5), (15.9, 0.0), (100.0, 0.0), (9e6, 0.0)]
        ).selectExpr("*", "'' AS label")
    )
    # Corrupt an out-of-range partition so that the queries fail if they scan it.
    for file in (tmp_path / "points" / "block_x=6").rglob("part-*"):
        file.write_text("not Parquet")

    assert collect_sorted_rows(
        store.range_query(Rectangle(-1, 0, 60, 60)), "point_id"
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        store.range_query(Rectangle(8e6, 0, 9e6, 0)), "point_id"
    ) == [(3,)]
    assert collect_sorted_rows(store.directory(), "tile_x") == [
        (-1,),
        (15,),
        (100,),
        (9_000_000,),
    ]


@pytest.fixture
def trips_and_fixes(spark):
    trips = raw_table(
        spark, "trips", [make_trip(trip_id, point="(1,1)") for trip_id in (1, 1, 2, 3)]
    )
    first_batch = [
        (10, 1, "delete", None, None, TUESDAY),
        (11, 2, "upsert", None, "(5,5)", MONDAY),
        (12, 3, "move", None, None, MONDAY),
    ]
    second_batch = [
        (13, 1, "upsert", None, "(5,5)", MONDAY),
        (14, 2, "upsert", None, "(8,8)", TUESDAY),
    ]
    return trips, [
        raw_table(spark, "trip_fixes", rows)
        for rows in (first_batch, second_batch, first_batch)
    ]


def test_fix_merge_is_order_independent_and_atomic(
    spark, tmp_path, monkeypatch, trips_and_fixes
):
    trips, fix_batches = trips_and_fixes
    table = CorrectedPickups(spark, str(tmp_path), trips)
    table.merge(fix_batches[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "write_note", stop)
        table.merge(fix_batches[1])
    assert collect_sorted_rows(
        table.pickups(), "trip_id", "pickup_point", "fix_id"
    ) == [(2, "(5,5)", 11), (3, "(1,1)", None)]

    for fixes in fix_batches[1:]:
        table.merge(fixes)
    assert collect_sorted_rows(
        table.pickups(), "trip_id", "pickup_point", "fix_id"
    ) == [(2, "(8,8)", 14), (3, "(1,1)", None)]
    assert collect_sorted_rows(table.rejected_fixes(), "fix_id") == [(12,)]


def test_incremental_merge_compares_only_affected_trips(
    spark, tmp_path, monkeypatch, trips_and_fixes
):
    trips, fix_batches = trips_and_fixes
    table = CorrectedPickups(spark, str(tmp_path), trips)
    latest_versions_spy = Mock(wraps=corrected.latest_versions)
    table.merge(fix_batches[0])
    monkeypatch.setattr(corrected, "latest_versions", latest_versions_spy)
    with recorded_plans(spark) as plans:
        table.merge(fix_batches[1])
    assert {
        row.trip_id
        for call in latest_versions_spy.call_args_list
        for row in call.args[0].collect()
    } == {1, 2}
    assert "SortMergeJoin" not in "".join(plans)


def test_zone_counts_handle_late_and_duplicate_fixes(spark, tmp_path, trips_and_fixes):
    trips, fix_batches = trips_and_fixes
    zones = valid_rectangles(
        raw_table(
            spark,
            "zones",
            [(1, "0,0,2,2"), (2, "4,4,6,6"), (3, "7,7,9,9"), (4, "7,7,9,9")],
        )
    )
    report = CorrectedZoneCounts(spark, str(tmp_path), trips, zones)
    for fixes in fix_batches:
        report.apply(fixes)
    assert collect_sorted_rows(
        report.counts(), "rectangle", "count_before", "count"
    ) == [("0,0,2,2", 3, 1), ("7,7,9,9", 0, 2)]
