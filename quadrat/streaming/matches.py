"""Streaming distance join between dropoffs and subsequent nearby pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import epoch_seconds
from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.following import new_following_pairs
from quadrat.operators.grid import Grid, clip_to_grid
from quadrat.operators.parsing import timed_dropoffs, timed_pickups
from quadrat.streaming.events import EventLog, is_on_time
from quadrat.streaming.job import StreamJob
from quadrat.study import CITY_AREA

_MATCH_SCHEMA = "dropoff_trip_id bigint, pickup_trip_id bigint, wait_seconds bigint, distance double"


class DropoffPickupMatches(StreamJob):
    """Appends matches between on-time dropoffs and other trips' on-time pickups, regardless of arrival order.

    Each batch appends to an event log and joins only its new events against the affected hours of that log. Spark's
    stream-stream join would fetch each candidate from the state store individually and could not split a skewed cell.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        distance: float = 0.001,
        max_wait_seconds: int = 300,
        area: Grid = CITY_AREA,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._distance = distance
        self._max_wait = max_wait_seconds
        self._area = area
        self._log = EventLog(spark, f"{folder}/events", kinds=["is_pickup"])

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        dropoffs_df = self._events(
            timed_dropoffs(stream), "dropoff_ts", is_pickup=False
        )
        pickups_df = self._events(timed_pickups(stream), "pickup_ts", is_pickup=True)
        return [
            self._each_batch(
                dropoffs_df.unionByName(pickups_df), self._match, "matches"
            )
        ]

    def matches(self) -> DataFrame:
        """Return all matches found so far."""
        return self._finished_batches("matches", _MATCH_SCHEMA).drop("batch")

    def _events(self, df: DataFrame, timestamp_col: str, is_pickup: bool) -> DataFrame:
        on_time_df = clip_to_grid(df, self._area).filter(is_on_time(timestamp_col))
        event_time = epoch_seconds(col(timestamp_col))
        return on_time_df.select(
            "trip_id",
            lit(is_pickup).alias("is_pickup"),
            *PLANE_AXES,
            event_time.alias("t"),
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        affected = self._log.append(batch_df, batch_id, self._max_wait)
        events_df = affected.events.withColumnRenamed("trip_id", "id")
        dropoffs_df = events_df.filter("NOT is_pickup")
        pickups_df = events_df.filter("is_pickup")
        candidates_df = new_following_pairs(
            dropoffs_df, pickups_df, self._distance, self._max_wait, affected.size
        )
        matches_df = candidates_df.filter("earlier_id <> later_id")
        self._save_batch(
            matches_df.toDF(
                "dropoff_trip_id", "pickup_trip_id", "wait_seconds", "distance"
            ),
            "matches",
            batch_id,
        )
