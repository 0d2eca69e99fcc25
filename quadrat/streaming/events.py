"""Event-time helpers and day-partitioned tables in which each micro-batch processes only the affected partitions.

An event is *on time* if it was received between its event time and ``MAX_DELAY_SECONDS`` later, inclusive. This
depends only on the row, not on file arrival order. Watermarks are avoided because they would drop on-time rows in a
delayed file. Event time is stored in column ``t`` as ``epoch_seconds``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, sequence

from quadrat.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, add_seconds
from quadrat.plans.frames import create_local_df
from quadrat.plans.sizing import fits_broadcast, estimate_task_count
from quadrat.plans.skew import broadcast_join
from quadrat.sources.folders import exists, list_subfolders
from quadrat.sources.sinks import write_partitions
from quadrat.sources.versioned import VersionedTables

MAX_DELAY_SECONDS = SECONDS_PER_DAY
# Spark estimates range partition boundaries by sampling, so leave headroom for uneven partitions.
_RANGE_HEADROOM = 1.25


def is_on_time(timestamp_col: str) -> Column:
    """Check whether the row was received within the allowed delay after the wall-clock time in ``timestamp_col``."""
    return col("received_at").between(
        col(timestamp_col), add_seconds(col(timestamp_col), MAX_DELAY_SECONDS)
    )


def epoch_day(seconds_col: str) -> Column:
    """Convert a column of ``epoch_seconds`` to days since the epoch."""
    return floor(col(seconds_col) / SECONDS_PER_DAY)


class AffectedEvents(NamedTuple):
    """The ``events`` in the hours affected by a batch, with ``size`` as an upper bound on their row count.

    Events inserted by the batch are flagged with ``is_new``, and ``new_days`` lists their day partitions.
    """

    events: DataFrame
    size: int
    new_days: list[str]


@dataclass(frozen=True)
class EventLog:
    """An append-only log of deduplicated events, partitioned by day and by the batch that first ingested them.

    Each batch is range-partitioned by the ``kinds`` columns and then by time, so filters on either can skip files.
    """

    spark: SparkSession
    path: str
    kinds: Sequence[str] = ()

    def append(
        self, events: DataFrame, batch_id: int, margin_seconds: int = 0
    ) -> AffectedEvents:
        """Append events not already in the log. Replays are idempotent because a batch overwrites its own partitions.

        Returns all logged events for the hours within ``margin_seconds`` of the input events.
        """
        first_hour, last_hour = (
            floor((col("t") + offset) / SECONDS_PER_HOUR)
            for offset in (-margin_seconds, margin_seconds)
        )
        counts_df = events.groupBy(
            first_hour.alias("first"), last_hour.alias("last")
        ).count()
        range_counts = counts_df.select(sequence("first", "last"), "count").collect()
        hours = sorted(
            {hour for hour_range, _ in range_counts for hour in hour_range or ()}
        )
        existing_df = (
            self._read(hours, like=events).filter(col("batch") < batch_id).drop("batch")
        )
        incoming_count = sum(count for _, count in range_counts)
        existing_count = existing_df.count()

        new_df = _deduplicate_new_events(
            events,
            existing_df,
            incoming_count,
            existing_count,
            order=[*self.kinds, "t"],
        )
        metadata_cols = {
            "hour": floor(col("t") / SECONDS_PER_HOUR),
            "day": epoch_day("t"),
            "batch": lit(batch_id),
        }
        write_partitions(new_df.withColumns(metadata_cols), self.path, ["day", "batch"])
        affected_df = (
            self._read(hours, like=events)
            .withColumn("is_new", col("batch") == batch_id)
            .drop("batch")
        )
        new_days = [
            day
            for day in _hours_to_days(hours)
            if exists(self.spark, f"{self.path}/day={day}/batch={batch_id}")
        ]
        return AffectedEvents(affected_df, incoming_count + existing_count, new_days)

    def _read(self, hours: Collection[int], like: DataFrame) -> DataFrame:
        day_folders = {f"day={day}" for day in _hours_to_days(hours)}
        schema = (
            f"{like.schema.toNullable().toDDL()}, hour bigint, day bigint, batch bigint"
        )
        log_df = _read_folders(
            self.spark,
            self.path,
            day_folders.intersection(list_subfolders(self.spark, self.path)),
            schema,
        )
        return log_df.filter(col("hour").isin(*hours)).drop("hour", "day")


@dataclass(frozen=True)
class DailyTable:
    """A table in which each batch atomically replaces a set of day partitions. ``schema`` must include ``day``.

    Each day is double-buffered: a batch writes to the inactive slot, then publishes a manifest of the active slots.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days (all by default) as of the last committed batch."""
        slots = self._progress()["slots"]
        folders = [
            f"day={day}/slot={slot}"
            for day, slot in slots.items()
            if days is None or day in days
        ]
        return _read_folders(
            self.spark, f"{self.path}/rows", folders, self.schema
        ).drop("slot")

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Collection[str] | None = None,
    ) -> None:
        """Rewrite the affected days by applying ``merge_fn`` to the union of their existing rows and ``changes``.

        Does nothing if the batch is already committed. ``changes`` is evaluated twice unless the caller passes
        ``days``, which must list exactly the affected days.
        """
        progress = self._progress()
        if progress["batch"] >= batch_id:
            return
        if days is None:
            days = [str(day) for (day,) in changes.select("day").distinct().collect()]
        target_slots = {day: 1 - progress["slots"].get(day, 1) for day in days}
        slot_col = (
            col("day").isin([int(day) for day in days if target_slots[day]]).cast("int")
        )
        merged_df = merge_fn(self.read(days).unionByName(changes)).withColumn(
            "slot", slot_col
        )
        write_partitions(
            merged_df.hint("rebalance", "day"), f"{self.path}/rows", ["day", "slot"]
        )
        self._manifest().publish(
            {"batch": batch_id, "slots": progress["slots"] | target_slots}
        )

    def _manifest(self) -> VersionedTables:
        return VersionedTables(self.spark, f"{self.path}/manifest")

    def _progress(self) -> dict:
        return self._manifest().progress() or {"batch": -1, "slots": {}}


def _hours_to_days(hours: Collection[int]) -> list[str]:
    return sorted({str(hour * SECONDS_PER_HOUR // SECONDS_PER_DAY) for hour in hours})


def _deduplicate_new_events(
    events: DataFrame,
    existing_df: DataFrame,
    incoming_count: int,
    existing_count: int,
    order: Sequence[str],
) -> DataFrame:
    """Return the distinct events not in ``existing_df``, using a single shuffle that range-partitions by ``order``.

    ``incoming_count`` and ``existing_count`` are the row counts of the two inputs. As in a join, an event containing a
    null never matches an existing row.
    """
    columns = events.columns
    # Broadcast the batch only if it is smaller than the existing data it keeps out of the shuffle.
    if existing_count > incoming_count and fits_broadcast(events):
        known_df = broadcast_join(existing_df, events, columns, "left_semi")
        max_groups = incoming_count
    else:
        known_df = existing_df.dropna()
        max_groups = incoming_count + existing_count
    union_df = events.withColumn("is_known", lit(False)).unionByName(
        known_df.withColumn("is_known", lit(True))
    )
    # Include the remaining columns so that even data skewed to a single second is split across tasks.
    range_keys = [*order, *[name for name in columns if name not in order]]
    grouped = union_df.repartitionByRange(
        estimate_task_count(union_df, int(max_groups * _RANGE_HEADROOM)), *range_keys
    ).groupBy(*columns)
    return (
        grouped.agg(F.max("is_known").alias("is_known"))
        .filter("NOT is_known")
        .drop("is_known")
    )


def _read_folders(
    spark: SparkSession, base_path: str, folders: Collection[str], schema: str
) -> DataFrame:
    if not folders:
        return create_local_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*[f"{base_path}/{name}" for name in sorted(folders)])
    )
