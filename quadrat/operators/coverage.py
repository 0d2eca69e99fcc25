"""Greedy maximum coverage: select the sites that cover the most points within a radius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, desc, explode, lit, sort_array

from quadrat.functions.geometry import (
    POINT_TO_CENTER_COLUMNS,
    PLANE_AXES,
    circle_bounding_box,
)
from quadrat.operators.joins import with_covering_shapes
from quadrat.plans.frames import create_local_df
from quadrat.plans.lineage import eager_checkpoint


def greedy_cover(
    sites: DataFrame, points: DataFrame, site_key: str, radius: float, max_sites: int
) -> DataFrame:
    """Select up to ``max_sites`` sites, each covering the most still-uncovered points within ``radius``.

    Ties go to the lower key. Points covered by the same set of sites are interchangeable, so one scan reduces them
    to a count per set. Since n circles form only O(n^2) such sets, each iteration is a small aggregation.
    """
    distinct_sites = sites.groupBy(*PLANE_AXES).agg(F.min(site_key).alias("site"))
    circles = distinct_sites.withColumnsRenamed(POINT_TO_CENTER_COLUMNS).withColumns(
        circle_bounding_box(radius)
    )
    within_radius = (
        f"sqrt(pow(x - shape.center_x, 2) + pow(y - shape.center_y, 2)) <= {radius}D"
    )
    point_coverage = with_covering_shapes(
        points.select(*PLANE_AXES), circles, "circles", within_radius
    )
    site_set_counts = eager_checkpoint(
        point_coverage.groupBy(sort_array("circles.site").alias("sites")).count()
    )

    selected, covered_count = [], 0
    while len(selected) < max_sites:
        selected_ids = lit([site for _, site, _, _ in selected]).cast("array<bigint>")
        uncovered = site_set_counts.filter(
            ~arrays_overlap("sites", selected_ids)
        ).select(explode("sites").alias("site"), "count")
        best = (
            uncovered.groupBy("site")
            .agg(F.sum("count").alias("gain"))
            .orderBy(desc("gain"), "site")
            .first()
        )
        if best is None:
            break
        covered_count += best.gain
        selected.append((len(selected) + 1, best.site, best.gain, covered_count))
    schema = f"pick_no int, {site_key} bigint, new_points bigint, covered_points bigint"
    return create_local_df(sites.sparkSession, selected, schema)
