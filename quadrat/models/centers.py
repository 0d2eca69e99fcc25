"""k-means clustering of 2D points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from quadrat.functions.geometry import PLANE_AXES, Point
from quadrat.models.summary import choose_initial_centers, summarize_tiles
from quadrat.plans.frames import create_local_df

# Fitting stops when moving every center to its cluster mean would reduce the error by less than this fraction.
TOLERANCE = 0.008
MAX_PASSES = 200
_MODEL_SCHEMA = "cluster_no int, center_x double, center_y double, points bigint, squared_error double"


def fit_centers(points: DataFrame, k: int, tile_size: float) -> DataFrame:
    """Fit ``k`` centers, or one per distinct position if there are fewer, with exact point counts and squared errors.

    Lloyd's algorithm first converges on tiles of side ``tile_size``, then refines the centers on the raw points.
    Refinement usually takes a single pass, which is needed for the exact statistics anyway.
    """
    tiles = summarize_tiles(points, tile_size)
    clusters = []
    if initial_centers := choose_initial_centers(tiles, k):
        coarse_clusters = _run_lloyd(tiles, initial_centers, k, TOLERANCE * 0.75)
        raw_points = points.selectExpr(*PLANE_AXES, "1L AS weight")
        clusters = _run_lloyd(
            raw_points,
            [Point(row.center_x, row.center_y) for row in coarse_clusters],
            k,
            TOLERANCE,
        )
    rows = [
        (row.cluster_no, row.center_x, row.center_y, row.weight, row.error)
        for row in clusters
    ]
    return create_local_df(points.sparkSession, rows, _MODEL_SCHEMA)


def assign_to_centers(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``cluster_no``, coordinates and ``squared_distance`` of the nearest center in a fitted model."""
    centers = model.orderBy("cluster_no").select("center_x", "center_y").collect()
    return _with_nearest_center(points, [Point(*center) for center in centers])


def _with_nearest_center(points: DataFrame, centers: Sequence[Point]) -> DataFrame:
    distances = ", ".join(
        f"(x - {x}D) * (x - {x}D) + (y - {y}D) * (y - {y}D)" for x, y in centers
    )
    xs, ys = (", ".join(f"{value}D" for value in values) for values in zip(*centers))
    nearest = "struct(int(array_position(_distances, array_min(_distances))), array_min(_distances))"
    return (
        points.selectExpr("*", f"array({distances}) AS _distances")
        .selectExpr(
            *points.columns,
            f"inline(array({nearest})) AS (cluster_no, squared_distance)",
        )
        .selectExpr(
            "*",
            f"array({xs})[cluster_no - 1] AS center_x",
            f"array({ys})[cluster_no - 1] AS center_y",
        )
    )


def _run_lloyd(
    points: DataFrame, centers: list[Point], k: int, tolerance: float
) -> list[Row]:
    """Run Lloyd's algorithm on weighted points.

    Empty clusters are dropped, and missing centers are reseeded at the farthest points of the highest-error clusters.
    """
    # Clamp to [min, max] so that the mean of identical values has no rounding error.
    means = [
        f"least(greatest(sum(weight * {a}) / sum(weight), min({a})), max({a})) AS mean_{a}"
        for a in PLANE_AXES
    ]
    agg_exprs = [
        "sum(weight) AS weight",
        "sum(weight * squared_distance) AS error",
        "max(squared_distance) AS reach",
        *means,
        *[f"max_by({axis}, squared_distance) AS far_{axis}" for axis in PLANE_AXES],
    ]
    for _ in range(MAX_PASSES):
        centers = sorted(set(centers))
        by_cluster = _with_nearest_center(points, centers).groupBy(
            "cluster_no", "center_x", "center_y"
        )
        clusters = sorted(by_cluster.agg(*map(expr, agg_exprs)).collect())

        gain = sum(
            row.weight
            * ((row.mean_x - row.center_x) ** 2 + (row.mean_y - row.center_y) ** 2)
            for row in clusters
        )
        to_split = sorted(
            (row for row in clusters if row.reach > 0), key=lambda row: -row.error
        )[: k - len(clusters)]
        if (
            len(clusters) == len(centers)
            and not to_split
            and gain <= tolerance * sum(row.error for row in clusters)
        ):
            return clusters
        centers = [Point(row.mean_x, row.mean_y) for row in clusters] + [
            Point(row.far_x, row.far_y) for row in to_split
        ]
    raise RuntimeError(f"k-means did not converge in {MAX_PASSES} passes")
