"""Daily pickup counts per grid cell, updated incrementally with each load."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quadrat.functions.clock import timestamp_ntz_literal
from quadrat.operators.grid import CELL_COLUMNS, Grid, clip_to_grid
from quadrat.operators.parsing import timed_pickups
from quadrat.sources.versioned import VersionedTables
from quadrat.study import CITY_AREA

_KEY = ("pickup_date", *CELL_COLUMNS)
_SCHEMA = "pickup_date date, cell_x bigint, cell_y bigint, pickups bigint, last_received_at timestamp_ntz"


def split_monthly_loads(trips: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a ``(yyyy-MM, trips)`` pair for each calendar month of ``received_at``, oldest first.

    Duplicates of a trip retain its original ``received_at``, so they all fall into the same load.
    """
    received_at = col("received_at")
    for year, month in sorted(
        trips.select(F.year(received_at), F.month(received_at)).distinct().collect()
    ):
        start = timestamp_ntz_literal(datetime(year, month, 1))
        end = start + expr("INTERVAL 1 MONTH")
        yield f"{year:04d}-{month:02d}", trips.filter(
            (received_at >= start) & (received_at < end)
        )


class DailyCountStore:
    """Store for ``pickups`` and ``last_received_at`` per ``pickup_date`` and cell.

    Counts and merged load ids are committed atomically, so a load is either fully applied and recorded, or not
    applied at all.
    """

    def __init__(self, spark: SparkSession, path: str, area: Grid = CITY_AREA) -> None:
        self._tables = VersionedTables(spark, path)
        self._area = area

    def merge(self, load_id: str, trips: DataFrame) -> bool:
        """Merge a load of raw trips without rereading earlier loads. Return False if it was already merged."""
        merged_load_ids = self.loads()
        if load_id in merged_load_ids:
            return False
        pickups = clip_to_grid(timed_pickups(trips), self._area)
        deduped = pickups.selectExpr(
            "trip_id", "date(pickup_ts) AS pickup_date", *CELL_COLUMNS, "received_at"
        ).distinct()
        combined = deduped.selectExpr(
            *_KEY, "1L AS pickups", "received_at AS last_received_at"
        ).unionByName(self.counts())
        counts = combined.groupBy(*_KEY).agg(
            F.sum("pickups").alias("pickups"),
            F.max("last_received_at").alias("last_received_at"),
        )
        self._tables.publish([*merged_load_ids, load_id], counts=counts)
        return True

    def loads(self) -> list[str]:
        """Return the ids of the merged loads, in merge order."""
        return self._tables.progress() or []

    def counts(self) -> DataFrame:
        """Return the current counts, or an empty DataFrame before the first load."""
        return self._tables.read("counts", _SCHEMA)
