"""Parsed pickups from a trip archive, partitioned by month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quadrat.functions.clock import validate_month, format_month
from quadrat.operators.grid import Grid, assign_cells
from quadrat.operators.parsing import classify_trips, valid_pickups, with_time
from quadrat.plans.frames import create_local_df
from quadrat.sources.folders import exists, list_subfolders, write_note
from quadrat.sources.sinks import write_partitions, write_table
from quadrat.sources.versioned import VersionedTables

_SCHEMA = (
    "trip_id bigint, pickup_ts timestamp_ntz, x double, y double, pickup_month string"
)
_PREFIX = "pickup_month="
_LAST_MONTH = "9999-12"


@dataclass(frozen=True)
class MonthlyPickupStore:
    """Stores deduplicated trips, partitioning valid ones by pickup month and quarantining the rest.

    A month is loaded once its partition has a marker file, which is written after the data. A reloaded month is staged
    first and read from staging until its partition is fully rewritten, so an interruption never loses data.
    """

    spark: SparkSession
    path: str

    def load(self, trips: DataFrame, through: str = _LAST_MONTH) -> None:
        """Incrementally load trips up to and including the month ``through``.

        New months are written in one pass. Late-arriving trips are appended to loaded months without rewriting
        existing files. Invalid trips are quarantined only on a full load, with the default ``through``.
        """
        self._finish_reload()
        month_col = col("pickup_month")
        loaded_months = [month for month in self.months() if month <= through]
        new_df = self._pickups(
            trips,
            (month_col <= validate_month(through)) & ~month_col.isin(loaded_months),
        )
        write_partitions(new_df, f"{self.path}/pickups", ["pickup_month"])
        for written_month in self._month_folders():
            if written_month <= through and written_month not in loaded_months:
                write_note(self.spark, self._marker(written_month))
        if loaded_months:
            late_df = self._pickups(trips, month_col.isin(loaded_months)).subtract(
                self.pickups().filter(month_col.isin(loaded_months))
            )
            late_df.write.mode("append").partitionBy("pickup_month").parquet(
                f"{self.path}/pickups"
            )
        if through == _LAST_MONTH:
            rejected_df = (
                classify_trips(trips)
                .filter("status <> 'ok'")
                .selectExpr(*trips.columns, "status AS reason")
            )
            if exists(self.spark, f"{self.path}/quarantine"):
                rejected_df = rejected_df.subtract(
                    self.spark.read.schema(rejected_df.schema).parquet(
                        f"{self.path}/quarantine"
                    )
                )
            rejected_df.distinct().write.mode("append").parquet(
                f"{self.path}/quarantine"
            )

    def reload(self, trips: DataFrame, month: str) -> None:
        """Overwrite a month's partition with its pickups from ``trips``, even if that leaves it empty."""
        self._finish_reload()
        candidates_df = trips.filter(
            col("pickup_time").contains(f"{validate_month(month)}-")
        )
        self._replacement().publish(
            month, pickups=self._pickups(candidates_df, col("pickup_month") == month)
        )
        self._finish_reload()

    def months(self) -> list[str]:
        """Return the loaded months, oldest first."""
        committed_months = {
            month
            for month in self._month_folders()
            if exists(self.spark, self._marker(month))
        }
        return sorted(committed_months | {self._replacement().progress()} - {None})

    def pickups(self) -> DataFrame:
        """Return the pickups for all loaded months."""
        staging = self._replacement()
        staged_month = staging.progress()
        staged_df = (
            staging.read("pickups")
            if staged_month
            else create_local_df(self.spark, [], _SCHEMA)
        )
        if not (
            committed_months := [
                month for month in self.months() if month != staged_month
            ]
        ):
            return staged_df
        stored_df = self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/pickups")
        return stored_df.filter(col("pickup_month").isin(committed_months)).unionByName(
            staged_df
        )

    def summary(self, area: Grid) -> DataFrame:
        """Return each loaded month's pickup count, first and last pickup times, and count within ``area``."""
        return (
            assign_cells(self.pickups(), area)
            .groupBy("pickup_month")
            .agg(
                count("*").alias("pickups"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("pickup_ts").alias("last_pickup"),
                count_if(area.holds()).alias("in_area"),
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the raw trips that failed validation, with the rejection ``reason``."""
        return self.spark.read.parquet(f"{self.path}/quarantine")

    def _replacement(self) -> VersionedTables:
        """Return the staging store for reloads. Its progress is the month being reloaded, or None between reloads."""
        return VersionedTables(self.spark, f"{self.path}/replacement")

    def _finish_reload(self) -> None:
        staging = self._replacement()
        if month := staging.progress():
            write_table(
                staging.read("pickups").drop("pickup_month"), self._folder(month)
            )
            write_note(self.spark, self._marker(month))
            staging.publish(None)

    @staticmethod
    def _pickups(trips: DataFrame, predicate: Column) -> DataFrame:
        filtered_df = (
            with_time(trips)
            .withColumn("pickup_month", format_month(col("pickup_ts")))
            .filter(predicate)
        )
        return (
            valid_pickups(filtered_df)
            .select("trip_id", "pickup_ts", "x", "y", "pickup_month")
            .distinct()
        )

    def _month_folders(self) -> list[str]:
        names = list_subfolders(self.spark, f"{self.path}/pickups")
        return [
            name.removeprefix(_PREFIX) for name in names if name.startswith(_PREFIX)
        ]

    def _folder(self, month: str) -> str:
        return f"{self.path}/pickups/{_PREFIX}{validate_month(month)}"

    def _marker(self, month: str) -> str:
        return f"{self._folder(month)}/_LOADED"
