"""Proximity jobs: nearest neighbours, clustering, pickup co-occurrence and stand coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline

from quadrat.functions.clock import epoch_seconds
from quadrat.functions.geometry import PLANE_AXES, Point
from quadrat.functions.text import number_argument
from quadrat.jobs import inputs
from quadrat.jobs.searches import CENTER, JOIN_DISTANCE
from quadrat.operators.counting import spatiotemporal_neighbor_counts, neighbor_counts
from quadrat.operators.coverage import greedy_cover
from quadrat.operators.density_clusters import dbscan
from quadrat.operators.filters import points_nearest_to
from quadrat.operators.grid import Grid, clip_to_grid
from quadrat.operators.joins import great_circle_join
from quadrat.operators.matching import greedy_matching
from quadrat.operators.nearest import nearest_join, with_nearest_site
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_table
from quadrat.sources.tables import Source
from quadrat.study import CITY_AREA


def nearest_points(
    spark: SparkSession, source: Source, center: str = CENTER, k: int = 50
) -> DataFrame:
    """Return the ``k`` points nearest to ``center``, for when no search radius is known in advance."""
    nearest = points_nearest_to(
        inputs.points(spark, source), Point.parse(center), k, tie_break="point_id"
    )
    return nearest.select("near_rank", "point_id", "distance")


def nearest_sites(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return each point's ``k`` nearest sites, with no distance limit."""
    points = inputs.points(spark, source).select("point_id", *PLANE_AXES)
    return nearest_join(
        points, inputs.points(spark, source, "sites"), "site_id", k
    ).drop(*PLANE_AXES)


def distance_join_km(
    spark: SparkSession, source: Source, kilometres: float = 5.0
) -> DataFrame:
    """Join points to sites within a great-circle distance, including across the antimeridian and the poles."""
    points = inputs.points_to_pair(spark, source).select("point_id", *PLANE_AXES)
    sites = inputs.points(spark, source, "sites").select("site_id", *PLANE_AXES)
    return great_circle_join(points, sites, kilometres).select(
        "point_id", "site_id", "distance_km"
    )


def merge_point_sets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    distance: float = JOIN_DISTANCE,
) -> DataFrame:
    """Merge points and sites by greedy one-to-one matching, closest pairs first, and write the places table.

    Every point gets a row, with ``matched_site_id`` and ``distance`` set if it has a match within the distance limit.
    Only unmatched sites get their own row. Ties are broken by lowest point id, then lowest site id.
    """
    points = inputs.points(spark, source).selectExpr(
        "'points' AS source", "point_id AS id", *PLANE_AXES, "label"
    )
    sites = inputs.points(spark, source, "sites").selectExpr(
        "'sites' AS source", "site_id AS id", *PLANE_AXES, "label"
    )
    matches = greedy_matching(points, sites, number_argument(distance))
    joined = points.join(
        matches.selectExpr("left_id AS id", "right_id AS matched_site_id", "distance"),
        "id",
        "left",
    )
    unmatched_sites = sites.join(
        matches.selectExpr("right_id AS id"), "id", "left_anti"
    )
    places = joined.unionByName(unmatched_sites, allowMissingColumns=True)
    columns = [
        "source",
        "id AS source_id",
        *PLANE_AXES,
        "label",
        "matched_site_id",
        "distance",
    ]
    return write_table(
        places.selectExpr(*columns), resolve_output_folder(spark, output, "places")
    )


def pair_distance_profile(
    spark: SparkSession,
    source: Source,
    radii: Sequence[float] = (0.01, 0.02, 0.05, 0.1, 0.2),
) -> DataFrame:
    """Count unordered neighbour ``pairs`` and isolated points at each radius, to help choose a distance threshold."""
    counts = neighbor_counts(inputs.points(spark, source), radii)
    struct_exprs = [f"""struct(
            {index + 1} AS radius_no,
            {radius}D AS radius,
            coalesce(sum(CAST(copies AS DECIMAL(18, 0)) * neighbors[{index}]), 0) DIV 2 AS pairs,
            coalesce(sum(copies) FILTER (WHERE neighbors[{index}] = 0), 0) AS isolated_points,
            sum(copies) AS points
        )""" for index, radius in enumerate(radii)]
    profile = counts.selectExpr(f"array({', '.join(struct_exprs)}) AS profile").select(
        inline("profile")
    )
    return profile.selectExpr(
        "* EXCEPT (points)", "2D * pairs / points AS mean_neighbors"
    )


def density_clusters(
    spark: SparkSession, source: Source, radius: float = 0.02, min_points: int = 5
) -> DataFrame:
    """Cluster the points with DBSCAN, labelling each as core, border or noise.

    A core point has at least ``min_points`` rows within ``radius``. A cluster is a connected component of core
    points, identified by their lowest ``point_id``.
    """
    return dbscan(inputs.points(spark, source), "point_id", radius, min_points)


def pickup_companions(
    spark: SparkSession,
    source: Source,
    distance: float = 0.001,
    seconds: int = 300,
    area: Grid = CITY_AREA,
) -> DataFrame:
    """For each trip in the area, count the other trips picked up within ``distance`` and ``seconds`` of it.

    Trips are deduplicated, and both thresholds are inclusive.
    """
    pickups = clip_to_grid(inputs.pickups_with_time(spark, source), area)
    events = pickups.select(
        "trip_id", *PLANE_AXES, epoch_seconds(col("pickup_ts")).alias("t")
    ).distinct()
    return spatiotemporal_neighbor_counts(events, "trip_id", distance, seconds)


def stand_catchments(
    spark: SparkSession, source: Source, area: Grid = CITY_AREA
) -> DataFrame:
    """Assign each pickup in the area to its nearest stand, and report the count and mean and max distance per stand.

    Ties are broken by lowest ``stand_id``. A stand with no assigned pickups has a count of 0 and null distances.
    """
    stands = inputs.points(spark, source, "stands")
    assigned = with_nearest_site(
        inputs.pickups_in_area(spark, source, area).select(*PLANE_AXES),
        stands,
        "stand_id",
        area.extent,
    )
    rows = assigned.select("stand_id", "distance").unionByName(
        stands.select("stand_id"), allowMissingColumns=True
    )
    return rows.groupBy("stand_id").agg(
        count("distance").alias("pickups"),
        avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def stand_placement(
    spark: SparkSession, source: Source, reach: float = 0.01, stands: int = 20
) -> DataFrame:
    """Select stands greedily, each time adding the one with the most uncovered pickups within ``reach``.

    Ties are broken by lowest ``stand_id``. Selection stops early when no stand increases coverage.
    """
    candidates = inputs.points(spark, source, "stands")
    selected = greedy_cover(
        candidates, inputs.pickups(spark, source), "stand_id", reach, stands
    )
    return selected.withColumnsRenamed(
        {"new_points": "new_pickups", "covered_points": "covered_pickups"}
    )
