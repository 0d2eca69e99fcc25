"""Gaussian mixture model for 2D points, with a variance floor to prevent component collapse.

MLlib's mixture has no variance floor, so a heavily duplicated position would collapse a component to a point.
This module runs EM on tile summaries (Verbeek, Nunnink and Vlassis, 2006): points in a tile share responsibilities
but keep their exact moments. Each iteration is a single aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from quadrat.functions.geometry import PLANE_AXES
from quadrat.models.summary import choose_initial_centers, summarize_tiles
from quadrat.plans.frames import create_local_df, ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint

VARIANCE_FLOOR = 1.001e-8
# EM has converged when an iteration improves the mean log-likelihood by less than this.
TOLERANCE = 0.02
MAX_PASSES = 200
_MODEL_SCHEMA = "component_no int, weight double, mean_x double, mean_y double, var_x double, var_y double, cov_xy double"


class Component(NamedTuple):
    """A weighted bivariate Gaussian component of the mixture."""

    weight: float
    mean_x: float
    mean_y: float
    var_x: float
    var_y: float
    cov_xy: float


def fit_mixture(points: DataFrame, k: int, step: float) -> DataFrame:
    """Fit a Gaussian mixture and return its ``k`` components in descending order of weight.

    Return an empty DataFrame if there are fewer than ``k`` distinct positions.
    """
    tiles = eager_checkpoint(ensure_parallelism(summarize_tiles(points, step)))
    if tiles.count() < k and points.select(*PLANE_AXES).distinct().count() < k:
        return create_local_df(points.sparkSession, [], _MODEL_SCHEMA)

    components, log_likelihood = _initialize_components(tiles, k), -math.inf
    for _ in range(MAX_PASSES):
        prev_log_likelihood = log_likelihood
        components, log_likelihood = _run_em_step(tiles, components)
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            model_rows = [
                (rank, *component)
                for rank, component in enumerate(sorted(components, reverse=True), 1)
            ]
            return create_local_df(points.sparkSession, model_rows, _MODEL_SCHEMA)
    raise RuntimeError(f"the mixture did not converge in {MAX_PASSES} passes")


def score_with_mixture(points: DataFrame, model: DataFrame) -> DataFrame:
    """Add each point's ``log_density`` (natural log) and most likely ``component_no`` under a fitted model."""
    components = [
        Component(*row)
        for row in model.orderBy("component_no").select(*Component._fields).collect()
    ]
    scored = _with_log_density(
        points.selectExpr("*", "0D AS var_x", "0D AS var_y", "0D AS cov_xy"), components
    )
    return scored.selectExpr(
        *points.columns,
        "log_density",
        "int(array_position(_terms, _top)) AS component_no",
    )


def _initialize_components(tiles: DataFrame, k: int) -> list[Component]:
    """Initialize high-variance components at well-separated centers.

    If ``k > 1`` and the densest tile holds more than ``1 / (2k)`` of the points, one component is instead
    centered on that tile with low variance.
    """
    stats = tiles.agg(
        F.sum("weight").alias("points"),
        F.max(struct("weight", "x", "y")).alias("fullest"),
        F.expr("var_pop(x) + var_pop(y)").alias("variance"),
    ).first()
    narrow_components = []
    if stats.fullest.weight * 2 * k > stats.points and k > 1:
        narrow_components.append(
            Component(
                1 / k,
                stats.fullest.x,
                stats.fullest.y,
                *[100 * VARIANCE_FLOOR] * 2,
                0.0,
            )
        )
    variance = stats.variance / (4 * k) + VARIANCE_FLOOR
    centers = islice(
        cycle(choose_initial_centers(tiles, k - len(narrow_components))),
        k - len(narrow_components),
    )
    return narrow_components + [
        Component(1 / k, *center, variance, variance, 0.0) for center in centers
    ]


def _with_log_density(tiles: DataFrame, components: Sequence[Component]) -> DataFrame:
    """Add ``_terms``, their maximum ``_top``, and their log-sum-exp ``log_density``.

    ``_terms`` holds each component's ``log(weight * density)``, averaged over the points in the tile.
    """
    component_structs = []
    for weight, mean_x, mean_y, var_x, var_y, cov_xy in components:
        determinant = var_x * var_y - cov_xy * cov_xy
        coefficients = {
            "peak": math.log(weight / (2 * math.pi * math.sqrt(determinant))),
            "x": mean_x,
            "y": mean_y,
            "xx": var_y / determinant / 2,
            "yy": var_x / determinant / 2,
            "xy": -cov_xy / determinant,
        }
        component_structs.append(
            f"struct({', '.join(f'{value}D AS {name}' for name, value in coefficients.items())})"
        )
    log_term_expr = """c.peak
        - c.xx * ((x - c.x) * (x - c.x) + var_x)
        - c.yy * ((y - c.y) * (y - c.y) + var_y)
        - c.xy * ((x - c.x) * (y - c.y) + cov_xy)"""
    return (
        tiles.selectExpr(
            "*",
            f"transform(array({', '.join(component_structs)}), c -> {log_term_expr}) AS _terms",
        )
        .selectExpr("*", "array_max(_terms) AS _top")
        .selectExpr(
            "*",
            "_top + ln(aggregate(_terms, 0D, (total, term) -> total + exp(term - _top))) AS log_density",
        )
    )


def _run_em_step(
    tiles: DataFrame, components: Sequence[Component]
) -> tuple[list[Component], float]:
    """Run one EM iteration and return the updated components and the mean log-likelihood before the update."""
    # Center moments on the previous means for numerical stability: coordinates are large and variances are tiny.
    x_means_sql, y_means_sql = (
        ", ".join(f"{getattr(c, field)}D" for c in components)
        for field in ("mean_x", "mean_y")
    )
    responsibilities = (
        _with_log_density(tiles, components)
        .selectExpr("*", "posexplode(_terms) AS (component, term)")
        .selectExpr(
            "*",
            "weight * exp(term - log_density) AS share",
            f"x - array({x_means_sql})[component] AS dx",
            f"y - array({y_means_sql})[component] AS dy",
        )
    )
    moments = {
        "dx": "dx",
        "dy": "dy",
        "xx": "dx * dx + var_x",
        "yy": "dy * dy + var_y",
        "xy": "dx * dy + cov_xy",
    }
    agg_exprs = [
        f"sum(share * ({expr})) AS {name}"
        for name, expr in {**moments, "n": "1", "fit": "log_density"}.items()
    ]
    rows = sorted(
        responsibilities.groupBy("component").agg(*map(F.expr, agg_exprs)).collect()
    )
    n_points = sum(row.n for row in rows)
    return [
        _update_component(c, row, n_points) for c, row in zip(components, rows)
    ], sum(row.fit for row in rows) / n_points


def _update_component(component: Component, stats: Row, points: float) -> Component:
    min_weight = 1e-15
    if stats.n < min_weight * points:
        return component._replace(weight=min_weight)
    dx, dy = stats.dx / stats.n, stats.dy / stats.n
    return Component(
        weight=stats.n / points,
        mean_x=component.mean_x + dx,
        mean_y=component.mean_y + dy,
        var_x=stats.xx / stats.n - dx * dx + VARIANCE_FLOOR,
        var_y=stats.yy / stats.n - dy * dy + VARIANCE_FLOOR,
        cov_xy=stats.xy / stats.n - dx * dy,
    )
