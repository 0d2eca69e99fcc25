"""Zone-level reports. Zones are named rectangles that may overlap, leave gaps or be duplicated.

``zones`` has ``zone_id``, the ``rectangle`` string and the bounding box columns. If the zones are small enough to
broadcast, each report scans the points once and shuffles only its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile,
    struct,
    unix_date,
)

from quadrat.functions.geometry import BOX_COLUMNS, PLANE_AXES, box_area
from quadrat.functions.statistics import getis_ord_score
from quadrat.functions.text import COORDINATE_LIMIT
from quadrat.operators.counting import box_matches, totals
from quadrat.operators.grid import count_moments
from quadrat.operators.joins import box_join, with_covering_shapes
from quadrat.operators.overlaps import overlapping_pairs
from quadrat.operators.ranking import top_ranked, with_descending_rank
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import balanced_join


def distinct_zones(zones: DataFrame) -> DataFrame:
    """Deduplicate zones by ``rectangle`` to avoid redundant join work, counting occurrences in ``listings``."""
    return eager_checkpoint(
        zones.groupBy("rectangle", *BOX_COLUMNS).agg(count("*").alias("listings"))
    )


def expand_to_zone_ids(results: DataFrame, zones: DataFrame) -> DataFrame:
    """Expand results keyed by ``rectangle`` into results keyed by ``zone_id``."""
    return (
        zones.select("zone_id", "rectangle")
        .join(results, "rectangle")
        .drop("rectangle")
    )


def hot_zones(
    zones: DataFrame, points: DataFrame, include_empty: bool = False
) -> DataFrame:
    """Return the point ``count`` per ``rectangle`` string, multiplied by its number of occurrences in ``zones``."""
    counts = count_points_per_rectangle(zones, points, include_empty)
    return counts.selectExpr("rectangle", "listings * points AS count")


def count_points_per_rectangle(
    zones: DataFrame, points: DataFrame, include_empty: bool
) -> DataFrame:
    """Return each distinct ``rectangle`` string with its ``listings`` and the number of ``points`` it contains."""
    unique_zones = distinct_zones(zones)
    group_keys = ["rectangle", "listings"]
    matches = box_matches(unique_zones, points)
    if include_empty:
        return totals(unique_zones, matches, group_keys, "points")
    return matches.groupBy(*group_keys).agg(F.sum("weight").alias("points"))


def zone_densities(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``pickups``, ``area``, ``density`` and ``density_rank`` per zone; the last two are null if area is 0."""
    zone_counts = zones.withColumn("area", box_area()).join(
        count_points_per_rectangle(zones, points, include_empty=True), "rectangle"
    )
    densities = zone_counts.selectExpr(
        "zone_id", "points AS pickups", "area", "try_divide(points, area) AS density"
    )
    return with_descending_rank(densities, "density", "density_rank")


def zone_scores(zones: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* ``g_score`` per distinct ``rectangle``, using intersecting zones as ``neighbors``."""
    units = eager_checkpoint(
        zones.groupBy("rectangle", *BOX_COLUMNS).agg(F.min("zone_id").alias("unit"))
    )
    counts = eager_checkpoint(
        totals(units, box_matches(units, points), ["unit", "rectangle"], "count")
    )

    edges_expr = "array(named_struct('to', left_id, 'unit', right_id), named_struct('to', right_id, 'unit', left_id))"
    neighbor_edges = overlapping_pairs(units, "unit").selectExpr(
        f"inline({edges_expr})"
    )
    edges = neighbor_edges.unionByName(units.selectExpr("unit AS `to`", "unit"))
    neighborhoods = (
        balanced_join(edges, counts.select("unit", "count"), ["unit"])
        .groupBy(col("to").alias("unit"))
        .agg(F.sum("count").alias("block_sum"), count("*").alias("block_cells"))
    )
    moments = count_moments(counts).select(struct("cells", "mean", "deviation"))
    zone_stats = (
        counts.join(neighborhoods, "unit")
        .withColumn("_moments", moments.scalar())
        .select("*", "_moments.*")
    )
    return zone_stats.select(
        "rectangle",
        col("count").alias("pickups"),
        col("block_cells").alias("neighbors"),
        getis_ord_score(col("cells")).alias("g_score"),
    )


def with_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``zone_id`` of the smallest containing zone (ties broken by lowest id) and the ``zone_matches`` count.

    All rows are preserved; unmatched points get a null ``zone_id`` and 0 matches.
    """
    unique_zones = zones.groupBy(*BOX_COLUMNS).agg(
        F.min("zone_id").alias("zone_id"), count("*").alias("listings")
    )
    zones_with_area = unique_zones.select(
        box_area().alias("area"), "zone_id", "listings", *BOX_COLUMNS
    )
    return with_covering_shapes(points, zones_with_area, "_zones").selectExpr(
        *points.columns,
        "array_min(_zones).zone_id AS zone_id",
        "aggregate(_zones.listings, 0L, (total, listings) -> total + listings) AS zone_matches",
    )


def flows_between_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trip_count`` and ``median_seconds`` for each pair of ``from_zone_id`` and ``to_zone_id``.

    ``trips`` has ``from_x, from_y, to_x, to_y, seconds``. Trips with null seconds are counted but excluded from
    the median, which is computed exactly from a histogram of whole seconds.
    """
    for prefix in ("from", "to"):
        zoned_trips = with_zone(
            trips.withColumnsRenamed({f"{prefix}_{axis}": axis for axis in PLANE_AXES}),
            zones,
        )
        matched_trips = zoned_trips.filter("zone_id IS NOT NULL").drop(
            *PLANE_AXES, "zone_matches"
        )
        trips = matched_trips.withColumnRenamed("zone_id", f"{prefix}_zone_id")
    group_keys = ["from_zone_id", "to_zone_id"]
    histogram = trips.groupBy(*group_keys, "seconds").count()
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("trip_count"),
        percentile("seconds", 0.5, col("count")).alias("median_seconds"),
    )


def top_zones_by_day(zones: DataFrame, pickups: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rectangles by count per ``pickup_date``, with the day-over-day ``count_change``."""
    dated_pickups = pickups.selectExpr(*PLANE_AXES, "date(pickup_ts) AS pickup_date")
    matches = box_join(distinct_zones(zones), dated_pickups)
    counts = matches.groupBy("pickup_date", "rectangle").agg(
        F.sum("listings").alias("count")
    )
    prev_day = (
        Window.partitionBy("rectangle")
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-1, -1)
    )
    with_delta = counts.withColumn(
        "count_change", col("count") - coalesce(F.sum("count").over(prev_day), lit(0))
    )
    ranked = top_ranked(
        with_delta, [desc("count"), "rectangle"], k, "zone_rank", by=["pickup_date"]
    )
    return ranked.select(
        "pickup_date", "zone_rank", "rectangle", "count", "count_change"
    )


def weekly_profiles(zones: DataFrame, pickups: DataFrame) -> DataFrame:
    """Return ``pickups``, ``share`` and ``lift`` over the overall share for each zone and hour of the week.

    A catch-all zone with a null ``rectangle`` matches every pickup, so the overall shares come from the same scan.
    """
    bounds = [
        f"{sign}{COORDINATE_LIMIT}D AS {name}"
        for sign, name in zip("--++", BOX_COLUMNS)
    ]
    catch_all_zone = zones.sparkSession.range(1, numPartitions=1).selectExpr(*bounds)
    binned = pickups.selectExpr(
        *PLANE_AXES,
        "weekday(pickup_ts) + 1 AS day_of_week",
        "hour(pickup_ts) AS hour_of_day",
    )
    overall_share_expr = "max(if(rectangle IS NULL, share, NULL)) OVER (PARTITION BY day_of_week, hour_of_day)"
    profiles = (
        box_join(
            distinct_zones(zones).unionByName(catch_all_zone, allowMissingColumns=True),
            binned,
        )
        .groupBy("rectangle", "day_of_week", "hour_of_day")
        .agg(count("*").alias("pickups"))
        .selectExpr(
            "*", "pickups / sum(pickups) OVER (PARTITION BY rectangle) AS share"
        )
        .selectExpr("*", f"share / {overall_share_expr} AS lift")
    )
    return expand_to_zone_ids(profiles, zones)
