"""Session-level thresholds that control operator execution strategies. They do not affect results."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Setting(NamedTuple):
    """An integer session setting that can be changed at runtime."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = Setting("spark.quadrat.broadcastBytes", 64 * 1024 * 1024)
"""Maximum bytes to broadcast per join. Larger inputs fall back to a salted shuffle join."""

ROWS_PER_SLICE = Setting("spark.quadrat.rowsPerSlice", 2_000)
"""Row count on either side of a join above which a key is split across multiple tasks."""

CROWD_ROWS = Setting("spark.quadrat.crowdRows", 1_024)
"""Cells whose shape and point counts both exceed this are counted from aggregates rather than pairwise."""

EDGES_PER_TASK = Setting("spark.quadrat.edgesPerTask", 2_000_000)
"""Maximum number of graph edges that a task holds in memory at a time."""
