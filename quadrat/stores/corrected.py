"""Tables that track corrections to a static set of trips. Fixes may arrive out of order or be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.corrections import (
    PICKUP_COLUMNS,
    fixes_to_versions,
    is_known_fix,
    latest_versions,
    trips_to_versions,
)
from quadrat.operators.parsing import valid_pickups
from quadrat.operators.zones import hot_zones
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import balanced_join
from quadrat.sources.versioned import VersionedTables


class CorrectedPickups:
    """Store for the latest pickup time and point of each trip."""

    def __init__(self, spark: SparkSession, path: str, trips: DataFrame) -> None:
        self._tables = VersionedTables(spark, path)
        self._trips = trips

    def merge(self, fixes: DataFrame) -> None:
        """Upsert fixes into the saved table, shuffling only affected trips. The first merge uses all source trips."""
        rejected = fixes.filter(~is_known_fix())
        if self._tables.exists():
            updates = eager_checkpoint(latest_versions(fixes_to_versions(fixes)))
            updated_ids = updates.selectExpr("trip_id", "true AS _is_fixed")
            existing = balanced_join(
                self._tables.read("versions"), updated_ids, ["trip_id"], "left"
            )
            unmatched, matched = (
                existing.filter(cond).drop("_is_fixed")
                for cond in ("_is_fixed IS NULL", "_is_fixed")
            )
            merged = unmatched.unionByName(
                latest_versions(matched.unionByName(updates))
            )
            rejected = rejected.unionByName(self.rejected_fixes())
        else:
            merged = latest_versions(
                trips_to_versions(self._trips).unionByName(fixes_to_versions(fixes))
            )
        self._tables.publish(versions=merged, rejected=rejected.distinct())

    def pickups(self) -> DataFrame:
        """Return the non-deleted trips as of the last merge, each with the ``fix_id`` that last modified it."""
        return (
            self._tables.read("versions")
            .filter("NOT is_deleted")
            .select(*PICKUP_COLUMNS, "fix_id")
        )

    def rejected_fixes(self) -> DataFrame:
        """Return the fixes rejected for an unknown kind, across all merges."""
        return self._tables.read("rejected")


class CorrectedZoneCounts:
    """Hot-zone counts of distinct trips, updated incrementally from only the trips affected by fixes.

    The latest fix for each corrected trip is saved with the counts and determines where it is currently counted.
    """

    def __init__(
        self, spark: SparkSession, path: str, trips: DataFrame, zones: DataFrame
    ) -> None:
        self._tables = VersionedTables(spark, path)
        self._trips = trips
        self._zones = zones

    def recount(self) -> None:
        """Recompute the counts from the source trips, discarding any applied fixes."""
        pickups = valid_pickups(self._trips).select("trip_id", *PLANE_AXES).distinct()
        counts = hot_zones(self._zones, pickups).withColumn(
            "count_before", col("count")
        )
        self._tables.publish(
            counts=counts, applied=trips_to_versions(self._trips).filter(lit(False))
        )

    def apply(self, fixes: DataFrame) -> None:
        """Apply fixes by subtracting each affected trip from its previous zones and adding it to its new ones."""
        if not self._tables.exists():
            self.recount()
        applied = self._tables.read("applied")
        updates = eager_checkpoint(latest_versions(fixes_to_versions(fixes)))
        existing = trips_to_versions(self._trips).unionByName(applied)
        before = eager_checkpoint(
            latest_versions(
                balanced_join(existing, updates.select("trip_id"), ["trip_id"])
            )
        )
        after = latest_versions(before.unionByName(updates))
        changelog = before.selectExpr("*", "-1L AS weight").unionByName(
            after.selectExpr("*", "1L AS weight")
        )
        count_deltas = hot_zones(
            self._zones, valid_pickups(changelog.filter("NOT is_deleted"))
        )
        counts = (
            self.counts()
            .unionByName(count_deltas.selectExpr("*", "0L AS count_before"))
            .groupBy("rectangle")
            .agg(
                F.sum("count").alias("count"),
                F.sum("count_before").alias("count_before"),
            )
            .filter("count > 0 OR count_before > 0")
        )
        self._tables.publish(
            counts=counts, applied=latest_versions(applied.unionByName(updates))
        )

    def counts(self) -> DataFrame:
        """Return the current ``count`` and the uncorrected ``count_before`` for each ``rectangle`` string."""
        return self._tables.read("counts")
