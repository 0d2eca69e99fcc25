"""Spatial statistics jobs for hot spot significance, clustering and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from quadrat.functions.clock import DateRange
from quadrat.jobs import inputs
from quadrat.operators.grid import CELL_COLUMNS, Grid
from quadrat.operators.hotspots import getis_ord, global_moran, local_moran
from quadrat.operators.regions import with_regions
from quadrat.operators.scan import strongest_outbreaks
from quadrat.operators.significance import permutation_p_values, significant_scores
from quadrat.operators.trends import (
    hot_spot_trends,
    weekday_surges,
    weekly_hot_set_overlaps,
)
from quadrat.sources.tables import Source
from quadrat.study import (
    CITY_AREA,
    CITY_CUBE,
    HOT_CELL_COUNT,
    QUARTER,
    Z_SCORE_95,
    Z_SCORE_99,
)


def significant_cells(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Return the cube's hot and cold cells that are significant after false discovery rate (FDR) correction.

    ``confidence`` is the highest level (99, 95 or 90) at which the cell remains significant.
    """
    scores = getis_ord(inputs.cube_counts(spark, source, grid), grid)
    return significant_scores(scores.select(*grid.columns, "g_score"), tests=grid.size)


def hot_cell_permutation_test(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE, trials: int = 999
) -> DataFrame:
    """Run a permutation test on each block total, since pickups are too skewed for a normal approximation."""
    p_values = permutation_p_values(
        inputs.cube_counts(spark, source, grid), grid, trials
    )
    return p_values.withColumnRenamed("block_sum", "block_pickups")


def local_moran_cells(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Classify cells as clusters (HH, LL) or spatial outliers (HL, LH) using local Moran's I."""
    return local_moran(inputs.cube_counts(spark, source, grid), grid).withColumnRenamed(
        "count", "pickups"
    )


def daily_autocorrelation(
    spark: SparkSession, source: Source, area: Grid = CITY_AREA
) -> DataFrame:
    """Compute the spatial autocorrelation of each day's pickups using global Moran's I."""
    daily_moran = global_moran(
        inputs.daily_counts(spark, source, area), area, by=["pickup_date"]
    )
    return daily_moran.withColumnRenamed("total", "pickups")


def hot_regions(
    spark: SparkSession,
    source: Source,
    grid: Grid = CITY_CUBE,
    min_score: float = Z_SCORE_99,
) -> DataFrame:
    """Merge adjacent hot cells into space-time regions, with one row per region keyed by its highest-scoring cell."""
    hot_cells = getis_ord(inputs.cube_counts(spark, source, grid), grid).filter(
        col("g_score") > min_score
    )
    regions = with_regions(hot_cells, grid).groupBy("region")
    return regions.agg(
        F.min(struct(-col("g_score"), *grid.columns)).alias("peak"),
        F.max("g_score").alias("peak_score"),
        count("*").alias("cells"),
        F.sum("count").alias("pickups"),
        F.min("cell_z").cast("int").alias("first_day"),
        F.max("cell_z").cast("int").alias("last_day"),
    ).selectExpr(*[f"peak.{name}" for name in grid.columns], "* EXCEPT (region, peak)")


def emerging_hot_spots(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
) -> DataFrame:
    """Classify each cell that is hot on at least one day of the period as rising, fading or steady.

    Each day is scored independently. The trend comes from a Mann-Kendall test on the daily totals of the 3x3 block
    around the cell. Both tests use the 95% confidence level.
    """
    return hot_spot_trends(
        inputs.daily_counts(spark, source, area, period), area, period, Z_SCORE_95
    )


def hot_spot_stability(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
) -> DataFrame:
    """Compute the overlap between the hottest cells of every pair of weeks.

    Weeks are seven-day windows from the start of the period. ``jaccard`` is the Jaccard similarity of the two sets.
    """
    return weekly_hot_set_overlaps(
        inputs.daily_counts(spark, source, area, period), area, period, HOT_CELL_COUNT
    )


def cell_surges(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
    threshold: float = 3.0,
) -> DataFrame:
    """Find the days on which a cell's pickup count far exceeds its baseline for that weekday."""
    surges = weekday_surges(
        inputs.daily_counts(spark, source, area, period), period, threshold
    )
    return surges.selectExpr(
        *CELL_COLUMNS, "pickup_date", "count AS pickups", "usual", "surge"
    )


def space_time_scan(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
    picks: int = 10,
) -> DataFrame:
    """Find outbreaks of up to 5x5 cells and seven days that the spatial and temporal baselines do not explain."""
    daily_counts = inputs.daily_counts(spark, source, area, period)
    return strongest_outbreaks(
        daily_counts, area, period, picks, max_reach=2, max_days=7
    )
