"""Model trips and their corrections as versioned records, resolved by last-write-wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from quadrat.functions.logic import or_false
from quadrat.operators.ranking import top_ranked

PICKUP_COLUMNS = ("trip_id", "pickup_time", "pickup_point")


def is_known_fix() -> Column:
    """Return whether ``fix_kind`` is a supported operation (upsert or delete). The result is never null."""
    return or_false(col("fix_kind").isin("upsert", "delete"))


def trips_to_versions(trips: DataFrame) -> DataFrame:
    """Convert trips to initial versions, which any fix supersedes."""
    return trips.selectExpr(
        *PICKUP_COLUMNS,
        "bigint(NULL) AS fix_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS issued_at",
        "false AS is_deleted",
    )


def fixes_to_versions(fixes: DataFrame) -> DataFrame:
    """Convert supported fixes to versions. Deletes are kept as tombstones to supersede late-arriving older fixes."""
    return fixes.filter(is_known_fix()).selectExpr(
        *PICKUP_COLUMNS, "fix_id", "issued_at", "fix_kind = 'delete' AS is_deleted"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each trip by ``issued_at``, breaking ties by the highest ``fix_id``."""
    newest_first = [desc_nulls_last("issued_at"), desc_nulls_last("fix_id")]
    return top_ranked(versions, newest_first, 1, "_age", by=["trip_id"]).drop("_age")
