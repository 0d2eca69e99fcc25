"""Jobs that build map layers from pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    lit,
    row_number,
    size,
    struct,
    to_json,
    unix_date,
)

from quadrat.functions.geometry import BOX_COLUMNS
from quadrat.jobs import inputs
from quadrat.operators.grid import Grid
from quadrat.operators.hotspots import getis_ord
from quadrat.operators.regions import polygon_wkt, region_polygons, with_regions
from quadrat.operators.surfaces import (
    hill_climb_to_peaks,
    kernel_density,
    quadtree_leaves,
    tile_pyramid,
)
from quadrat.plans.lineage import eager_checkpoint
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_lines, write_table
from quadrat.sources.tables import Source
from quadrat.study import CITY_AREA, Z_SCORE_95, STREET_STEP


def cell_pyramid(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    area: Grid = CITY_AREA,
    levels: int = 8,
) -> DataFrame:
    """Aggregate the area's pickups into a heat map tile pyramid and write it partitioned by zoom level."""
    tiles = tile_pyramid(
        inputs.pickups_in_area(spark, source, area), STREET_STEP, levels
    )
    pyramid = tiles.withColumnsRenamed({"count": "pickups", "peak": "peak_pickups"})
    return write_table(
        pyramid,
        resolve_output_folder(spark, output, "pyramid"),
        partition_by=["zoom_level"],
    )


def pickup_density_surface(
    spark: SparkSession, source: Source, area: Grid = CITY_AREA, bandwidth: float = 0.02
) -> DataFrame:
    """Estimate kernel density, in pickups per square degree, from exact coordinates rather than cell counts."""
    return kernel_density(inputs.pickups(spark, source), area, bandwidth)


def hot_spot_basins(
    spark: SparkSession, source: Source, area: Grid = CITY_AREA
) -> DataFrame:
    """Assign the area's street-level tiles to local demand peaks by hill climbing."""
    return hill_climb_to_peaks(inputs.pickups_in_area(spark, source, area), STREET_STEP)


def quadtree_zones(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    parts: int = 200,
    max_depth: int = 20,
) -> DataFrame:
    """Build quadtree zones, smaller where pickups are dense, and write them as a zone file for hot-zone reports.

    A zone contains at most ``1 / parts`` of all pickups unless it has reached ``max_depth``.
    """
    zones = eager_checkpoint(
        quadtree_leaves(inputs.pickups(spark, source), parts, max_depth)
    )
    write_lines(
        zones,
        concat_ws(",", *BOX_COLUMNS),
        resolve_output_folder(spark, output, "quadtree-zones"),
    )
    return zones.withColumnRenamed("count", "pickups")


def hot_region_outlines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    area: Grid = CITY_AREA,
    min_score: float = Z_SCORE_95,
) -> DataFrame:
    """Convert each day's edge-connected regions of hot cells to polygons, including holes.

    Each date is scored independently, and its regions are numbered by descending ``peak_score``. The polygons
    are returned as WKT and written as newline-delimited GeoJSON features.
    """
    scores = getis_ord(
        inputs.daily_counts(spark, source, area),
        area,
        by=["pickup_date"],
        dense=min_score < 0,
    )
    cells = eager_checkpoint(
        with_regions(
            scores.filter(col("g_score") > min_score), area, unix_date("pickup_date")
        )
    )
    region_stats = cells.groupBy("pickup_date", "region").agg(
        count("*").alias("cells"),
        F.sum("count").alias("pickups"),
        F.max("g_score").alias("peak_score"),
    )
    region_no = row_number().over(
        Window.partitionBy("pickup_date").orderBy(desc("peak_score"), "region")
    )
    regions = region_stats.join(region_polygons(cells, area), "region")
    regions = eager_checkpoint(
        regions.withColumns({"region_no": region_no, "holes": size("rings") - 1})
    )

    properties = ["pickup_date", "region_no", "cells", "pickups", "peak_score", "holes"]
    geometry = struct(lit("Polygon").alias("type"), col("rings").alias("coordinates"))
    feature = struct(
        lit("Feature").alias("type"),
        geometry.alias("geometry"),
        struct(*properties).alias("properties"),
    )
    write_lines(
        regions, to_json(feature), resolve_output_folder(spark, output, "outlines")
    )
    return regions.select(*properties, polygon_wkt("rings").alias("outline"))
