"""Streaming alerts for pickups inside rectangular geofences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.geofences import fence_hits
from quadrat.operators.parsing import timed_pickups
from quadrat.streaming.job import StreamJob


class GeofenceAlerts(StreamJob):
    """Appends one alert per matching geofence and trip, regardless of late or duplicate delivery.

    Deduplication state holds only emitted alerts; trips that match no geofence add no state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        geofences: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._fences = geofences

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        matches_df = fence_hits(
            self._fences,
            timed_pickups(stream).select("trip_id", "pickup_ts", *PLANE_AXES),
        )
        return [
            self._append(matches_df.dropDuplicates(["fence_id", "trip_id"]), "alerts")
        ]

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._table(
            "alerts",
            "fence_id bigint, trip_id bigint, pickup_ts timestamp_ntz, x double, y double",
        )
