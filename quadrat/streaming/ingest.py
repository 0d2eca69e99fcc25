"""Streaming ingestion of raw trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from quadrat.operators.parsing import classify_trip_lines
from quadrat.streaming.job import StreamJob

_LINEAGE_SCHEMA = "line_id bigint, file_name string"


class TripIngest(StreamJob):
    """Ingests each line exactly once, appending valid lines as parsed pickups and quarantining the rest."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        return [self._each_batch(classify_trip_lines(stream), self._sort_out, "lines")]

    def pickups(self) -> DataFrame:
        """Return the parsed pickups. ``line_id`` is null for lines read from text files."""
        return self._finished_batches(
            "pickups", f"{_LINEAGE_SCHEMA}, pickup_ts timestamp_ntz, x double, y double"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their raw text and ``status``."""
        return self._finished_batches(
            "quarantine", f"{_LINEAGE_SCHEMA}, line string, status string"
        )

    def summary(self) -> DataFrame:
        """Return the ``line_count`` per file and status, with the first and last pickup times for valid lines."""
        pickups_df = self.pickups().withColumn("status", lit("ok"))
        lines_df = pickups_df.unionByName(self.quarantine(), allowMissingColumns=True)
        return lines_df.groupBy("file_name", "status").agg(
            count("*").alias("line_count"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )

    def _sort_out(self, batch_df: DataFrame, batch_id: int) -> None:
        self._save_batch(
            batch_df.filter("status = 'ok'").drop("line", "status"), "pickups", batch_id
        )
        self._save_batch(
            batch_df.filter("status <> 'ok'").drop("pickup_ts", "x", "y"),
            "quarantine",
            batch_id,
        )
