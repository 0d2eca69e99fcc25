"""Gap-based sessionization of pickups per grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import SECONDS_PER_DAY, epoch_seconds, from_epoch_seconds
from quadrat.operators.grid import CELL_COLUMNS, Grid, clip_to_grid
from quadrat.operators.parsing import timed_pickups
from quadrat.streaming.events import DailyTable, EventLog, epoch_day, is_on_time
from quadrat.streaming.job import StreamJob
from quadrat.study import CITY_AREA

_SESSION_SCHEMA = "cell_x bigint, cell_y bigint, first bigint, last bigint, pickups bigint, day bigint"


class PickupSessions(StreamJob):
    """Sessionizes each cell's on-time pickups with a maximum gap of ``gap_seconds``, regardless of arrival order.

    Spark's session windows would withhold a session until the watermark closes it, and send all rows for a skewed cell
    to one task. Instead, new trips are pre-aggregated into one partial session per cell and gap-sized time bucket, then
    merged with the stored sessions for the same day. Sessions that span midnight are merged at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap_seconds: int = 600,
        area: Grid = CITY_AREA,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._gap = gap_seconds
        self._area = area
        self._log = EventLog(spark, f"{folder}/events")
        self._spells = DailyTable(spark, f"{folder}/spells", _SESSION_SCHEMA)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        on_time_df = clip_to_grid(timed_pickups(stream), self._area).filter(
            is_on_time("pickup_ts")
        )
        events_df = on_time_df.select(
            "trip_id", *CELL_COLUMNS, epoch_seconds(col("pickup_ts")).alias("t")
        )
        return [self._each_batch(events_df, self._extend, "spells")]

    def spells(self, min_pickups: int = 2) -> DataFrame:
        """Return open and closed sessions with at least ``min_pickups`` pickups, with their start and end times."""
        stored_df = self._spells.read()
        day_start = col("day") * SECONDS_PER_DAY
        is_within_day = (col("first") - self._gap >= day_start) & (
            col("last") + self._gap < day_start + SECONDS_PER_DAY
        )
        sessions_df = (
            stored_df.filter(is_within_day)
            .drop("day")
            .unionByName(
                merge_intervals(
                    stored_df.filter(~is_within_day), CELL_COLUMNS, self._gap
                )
            )
        )
        return sessions_df.filter(col("pickups") >= min_pickups).select(
            *CELL_COLUMNS,
            from_epoch_seconds(col("first")).alias("spell_start"),
            from_epoch_seconds(col("last")).alias("spell_end"),
            "pickups",
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_sessions(df: DataFrame) -> DataFrame:
            return merge_intervals(df, [*CELL_COLUMNS, "day"], self._gap)

        affected = self._log.append(batch_df, batch_id)
        new_df = affected.events.filter("is_new")
        buckets = new_df.groupBy(
            *CELL_COLUMNS,
            epoch_day("t").alias("day"),
            floor(col("t") / (self._gap + 1)).alias("slot"),
        )
        partial_sessions_df = buckets.agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            count("*").alias("pickups"),
        )
        self._spells.merge(
            partial_sessions_df.drop("slot"),
            batch_id,
            merge_sessions,
            affected.new_days,
        )


def merge_intervals(
    intervals: DataFrame, group_keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge intervals (``first, last, pickups``) that share ``group_keys`` and are at most ``max_gap`` apart."""
    window_spec = f"PARTITION BY {', '.join(group_keys)} ORDER BY first, last"
    prev_max_end = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*", f"first - {prev_max_end} > {max_gap} AS follows_pause"
        )
        .selectExpr("*", f"count_if(follows_pause) OVER ({window_spec}) AS spell")
        .groupBy(*group_keys, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("pickups").alias("pickups"),
        )
        .drop("spell")
    )
