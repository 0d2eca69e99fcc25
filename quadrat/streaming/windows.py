"""Sliding-window pickup counts per cell, for a live map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.clock import epoch_seconds
from quadrat.operators.grid import CELL_COLUMNS, Grid, clip_to_grid
from quadrat.operators.parsing import timed_pickups
from quadrat.streaming.events import DailyTable, epoch_day, is_on_time
from quadrat.streaming.job import StreamJob
from quadrat.study import CITY_AREA

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "30 minutes"
_WINDOW_SCHEMA = "window_start timestamp_ntz, cell_x bigint, cell_y bigint, pickups bigint, day bigint"


class CellWindows(StreamJob):
    """Counts on-time pickups per cell and window, regardless of arrival order, and quarantines early or late ones.

    Each batch merges its counts into the affected day partitions, so a window is visible as soon as it has a pickup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        area: Grid = CITY_AREA,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._area = area
        self._counts = DailyTable(spark, f"{folder}/windows", _WINDOW_SCHEMA)

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        pickups_df = clip_to_grid(timed_pickups(stream), self._area).select(
            "trip_id", "pickup_ts", *CELL_COLUMNS, "received_at"
        )
        return [self._each_batch(pickups_df, self._count, "windows")]

    def windows(self) -> DataFrame:
        """Return the current pickup count for each window and cell."""
        return self._counts.read().drop("day")

    def untimely(self) -> DataFrame:
        """Return the pickups in the area that were received after the allowed delay or before their event time."""
        schema = "trip_id bigint, pickup_ts timestamp_ntz, cell_x bigint, cell_y bigint, received_at timestamp_ntz"
        return self._finished_batches("untimely", schema).drop("batch")

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            return df.groupBy("day", "window_start", *CELL_COLUMNS).agg(
                F.sum("pickups").alias("pickups")
            )

        self._save_batch(
            batch_df.filter(~is_on_time("pickup_ts")), "untimely", batch_id
        )
        windowed_df = (
            batch_df.filter(is_on_time("pickup_ts"))
            .select(
                window("pickup_ts", WINDOW_LENGTH, WINDOW_SLIDE)["start"].alias(
                    "window_start"
                ),
                *CELL_COLUMNS,
            )
            .withColumns({"t": epoch_seconds(col("window_start")), "pickups": lit(1)})
        )
        self._counts.merge(
            sum_counts(windowed_df.withColumn("day", epoch_day("t"))),
            batch_id,
            sum_counts,
        )
