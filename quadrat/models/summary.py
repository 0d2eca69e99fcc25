"""Aggregate points into weighted per-tile summaries that models can iterate over cheaply."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    lit,
    log,
    pmod,
    var_pop,
    xxhash64,
)

from quadrat.functions.geometry import PLANE_AXES, Point, cell_index
from quadrat.plans.lineage import eager_checkpoint

SEEDING_PASSES = 4
DRAWS_PER_SEED = 3
TRIES_PER_SEED = 8


def summarize_tiles(points: DataFrame, tile_size: float) -> DataFrame:
    """Compute ``weight`` (point count), mean ``x, y`` and ``var_x, var_y, cov_xy`` per tile of side ``tile_size``."""
    tile_keys = [
        cell_index(axis, tile_size).alias(f"tile_{axis}") for axis in PLANE_AXES
    ]
    summary = points.groupBy(*tile_keys).agg(
        count("*").alias("weight"),
        *[avg(axis).alias(axis) for axis in PLANE_AXES],
        *[var_pop(axis).alias(f"var_{axis}") for axis in PLANE_AXES],
        covar_pop(*PLANE_AXES).alias("cov_xy"),
    )
    return eager_checkpoint(summary)


def choose_initial_centers(tiles: DataFrame, k: int, seed: int = 0) -> list[Point]:
    """Choose up to ``k`` initial centers using weighted k-means|| (Bahmani et al., 2012) over all tiles.

    Each pass samples tiles in proportion to weight times squared distance to the nearest existing candidate. Each
    tile's weight is then assigned to its nearest candidate, and the centers are chosen from the weighted candidates.
    """
    candidates: list[Point] = []
    for iteration in range(SEEDING_PASSES):
        sampling_weight = col("weight") * (
            array_min(_squared_distances(candidates)) if candidates else 1
        )
        uniform = (
            pmod(xxhash64(lit(seed), lit(iteration), "tile_x", "tile_y"), 2**40) + 0.5
        ) / 2**40
        ranked = tiles.select(
            *PLANE_AXES, (sampling_weight / -log(uniform)).alias("priority")
        ).orderBy(desc("priority"))
        candidates += [
            Point(x, y)
            for x, y, priority in ranked.head(DRAWS_PER_SEED * k)
            if priority > 0
        ]
    if not candidates:
        return []

    with_distances = tiles.withColumn("distances", _squared_distances(candidates))
    candidate_weights = with_distances.groupBy(
        expr("array_position(distances, array_min(distances)) - 1")
    ).sum("weight")
    indices, weights = zip(*sorted(candidate_weights.collect()))
    return _greedy_kmeans_plus_plus(
        np.array(candidates)[list(indices)], np.array(weights), k, seed
    )


def _squared_distances(centers: Sequence[Point]) -> Column:
    center_structs = ", ".join(f"struct({x}D AS x, {y}D AS y)" for x, y in centers)
    return expr(
        f"transform(array({center_structs}), p -> (x - p.x) * (x - p.x) + (y - p.y) * (y - p.y))"
    )


def _greedy_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[Point]:
    """Choose up to ``k`` centers using greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng, centers = np.random.default_rng(seed), []
    errors = np.full(len(points), np.inf)
    sampling_weights = weights
    while len(centers) < k and sampling_weights.sum() > 0:
        candidates = points[
            rng.choice(
                len(points), TRIES_PER_SEED, p=sampling_weights / sampling_weights.sum()
            )
        ]
        candidate_errors = np.minimum(
            errors, ((points - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = (candidate_errors @ weights).argmin()
        centers.append(Point(*candidates[best].tolist()))
        errors = candidate_errors[best]
        sampling_weights = candidate_errors[best] * weights
    return centers
