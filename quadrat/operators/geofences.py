"""Match pickups with rectangular geofences that are active during a time interval."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from quadrat.functions.clock import epoch_seconds, timestamp_ntz_literal
from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES, SPACE_TIME_AXES
from quadrat.operators.joins import box_join
from quadrat.plans.lineage import eager_checkpoint


def fence_hits(fences: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return each pickup with the ``fence_id`` of every fence containing it between ``starts_at`` and ``ends_at``.

    The end is exclusive and null means unbounded. Time is a third axis of the join, so a pickup is compared only
    with fences active around the same time, however long the fence history grows. ``pickups`` may be a stream.
    """
    bounded_fences = fences.select(
        "fence_id",
        *BOX_COLUMNS,
        coalesce("starts_at", timestamp_ntz_literal(datetime.min)).alias("_opens"),
        coalesce("ends_at", timestamp_ntz_literal(datetime.max)).alias("_closes"),
    ).filter("_opens < _closes")
    boxes = bounded_fences.withColumns(
        {"min_t": epoch_seconds(col("_opens")), "max_t": epoch_seconds(col("_closes"))}
    )
    pairs = box_join(
        boxes, pickups.withColumn("t", epoch_seconds(col("pickup_ts"))), SPACE_TIME_AXES
    )
    return pairs.filter("_opens <= pickup_ts AND pickup_ts < _closes").select(
        "fence_id", *pickups.columns
    )


def fence_totals(fences: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return the ``pickups`` count and the ``first_pickup`` and ``last_pickup`` timestamps for each ``fence_id``.

    Fences without a box get a count of 0. Fences are deduplicated by box and time interval before the join.
    """
    keyed_fences = fences.withColumn(
        "watch", struct(*BOX_COLUMNS, "starts_at", "ends_at")
    )
    distinct_fences = eager_checkpoint(
        keyed_fences.groupBy("watch").agg(F.min("fence_id").alias("fence_id"))
    )
    hits = fence_hits(
        distinct_fences.select("fence_id", "watch.*"),
        pickups.select(*PLANE_AXES, "pickup_ts"),
    )
    totals = hits.groupBy("fence_id").agg(
        count("*").alias("pickups"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )
    totals_by_key = distinct_fences.join(totals, "fence_id").drop("fence_id")
    return (
        keyed_fences.select("fence_id", "watch")
        .join(totals_by_key, "watch", "left")
        .drop("watch")
        .fillna(0, ["pickups"])
    )
