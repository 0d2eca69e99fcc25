"""Streaming hot-zone and hot-cell reports that accept out-of-order and arbitrarily late trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.grid import Grid, cell_counts
from quadrat.operators.hotspots import hottest_saved_cells
from quadrat.operators.joins import box_join
from quadrat.operators.parsing import valid_pickups, timed_pickups
from quadrat.operators.zones import distinct_zones
from quadrat.sources.sinks import write_table
from quadrat.sources.versioned import VersionedTables
from quadrat.streaming.job import StreamJob
from quadrat.study import CITY_CUBE, HOT_CELL_COUNT


class LiveHotZones(StreamJob):
    """Maintains the deduplicated trip ``count`` and latest received time for each zone ``rectangle``.

    Duplicates can arrive arbitrarily late, so trip IDs are retained in state indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zones: DataFrame,
        interval: str | None = None,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._zones = zones
        self._saved = VersionedTables(spark, f"{folder}/report")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        trips_df = (
            valid_pickups(stream)
            .select("trip_id", *PLANE_AXES, "received_at")
            .dropDuplicates(["trip_id"])
        )
        counts_df = (
            box_join(distinct_zones(self._zones), trips_df)
            .groupBy("rectangle")
            .agg(
                F.sum("listings").alias("count"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        writer = counts_df.writeStream.outputMode("complete")
        return [
            self._launch(
                writer.foreachBatch(
                    lambda df, batch_id: self._saved.publish(batch_id, zones=df)
                ),
                "zones",
            )
        ]

    def report(self) -> DataFrame:
        """Return the zone counts as of the last batch."""
        return self._saved.read(
            "zones", "rectangle string, count bigint, last_received_at timestamp_ntz"
        )


class LiveHotCells(StreamJob):
    """Ranks the hottest cells in the space-time cube. State holds one count per cell, updated and rescored per batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        grid: Grid = CITY_CUBE,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._grid = grid
        self._saved = VersionedTables(spark, f"{folder}/report")

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        counts_df = cell_counts(timed_pickups(stream), self._grid)
        return [
            self._launch(
                counts_df.writeStream.outputMode("complete").foreachBatch(self._rank),
                "cells",
            )
        ]

    def report(self) -> DataFrame:
        """Return the ranked cells as of the last batch."""
        cell_schema = ", ".join(f"{name} bigint" for name in self._grid.columns)
        return self._saved.read(
            "cells", f"cell_rank int, {cell_schema}, g_score double"
        )

    def _rank(self, counts_df: DataFrame, batch_id: int) -> None:
        top_cells_df = hottest_saved_cells(
            write_table(counts_df, f"{self.folder}/counts"), self._grid, HOT_CELL_COUNT
        )
        self._saved.publish(
            batch_id,
            cells=top_cells_df.select("cell_rank", *self._grid.columns, "g_score"),
        )
