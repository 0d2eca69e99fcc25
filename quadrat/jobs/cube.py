"""Hot-cell analysis: the individual steps, the end-to-end job and its variants.

Pickups are counted in a cube of space-time cells. A cell is hot when its neighborhood has far more pickups
than expected under a uniform distribution, as measured by the Getis-Ord Gi* score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quadrat.functions.clock import validate_month, format_month
from quadrat.functions.geometry import PLANE_AXES
from quadrat.functions.logic import or_false
from quadrat.jobs import inputs
from quadrat.operators import grid as grids
from quadrat.operators import hotspots
from quadrat.operators.grid import Grid
from quadrat.operators.parsing import classify_trips, timed_dropoffs, with_number
from quadrat.plans.lineage import eager_checkpoint
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_ordered_csv, write_ordered_csv_by_group
from quadrat.sources.tables import Source, read_table
from quadrat.study import CITY_CUBE, HOT_CELL_COUNT, STREET_HOURS, WORLD

MAX_PASSENGERS = 9


def assign_cells(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Return each trip's pickup coordinates and cell indices, where valid, with an ``in_cube`` flag."""
    trips = grids.assign_cells(classify_trips(read_table(spark, source, "trips")), grid)
    return trips.select(
        "trip_id", *PLANE_AXES, *grid.columns, or_false(grid.holds()).alias("in_cube")
    )


def clip_to_grid(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Return the parsed pickups inside the cube with their cells. These are the rows that the analysis counts."""
    pickups = grids.clip_to_grid(inputs.pickups_with_time(spark, source), grid)
    return pickups.select("trip_id", "pickup_ts", *PLANE_AXES, *grid.columns)


def cell_counts(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Count the ``pickups`` in each non-empty cell."""
    return inputs.cube_counts(spark, source, grid).withColumnRenamed("count", "pickups")


def grid_moments(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Compute the mean and population standard deviation of pickups per cell, including empty cells."""
    moments = grids.count_moments(inputs.cube_counts(spark, source, grid), grid.size)
    return moments.withColumnsRenamed({"total": "pickups", "mean": "mean_count"})


def neighborhood_sums(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE
) -> DataFrame:
    """Count the pickups and cells in each cell's neighborhood, omitting neighborhoods with no pickups."""
    neighborhoods = grids.block_sums(inputs.cube_counts(spark, source, grid), grid)
    return neighborhoods.selectExpr(
        *grid.columns, "block_sum AS block_pickups", "block_cells"
    )


def getis_ord(spark: SparkSession, source: Source, grid: Grid = CITY_CUBE) -> DataFrame:
    """Return the pickup count and Gi* score of every cell in the cube, including empty cells."""
    scores = hotspots.getis_ord(inputs.cube_counts(spark, source, grid), grid)
    return scores.selectExpr(*grid.columns, "count AS pickups", "g_score")


def hot_cells(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE, k: int = HOT_CELL_COUNT
) -> DataFrame:
    """Return the top ``k`` cells by Gi* score, with their scores. Ties are broken by ascending cell index."""
    top_cells = hotspots.hottest_cells(inputs.cube_counts(spark, source, grid), grid, k)
    return top_cells.select("cell_rank", *grid.columns, "g_score")


def hot_cell_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    grid: Grid = CITY_CUBE,
    k: int = HOT_CELL_COUNT,
) -> DataFrame:
    """Write ``hot_cells`` to a single CSV file, in rank order and without scores, and return the ranked cells."""
    report = eager_checkpoint(hot_cells(spark, source, grid, k).drop("g_score"))
    write_ordered_csv(
        report,
        resolve_output_folder(spark, output, "hot-cells"),
        ["cell_rank"],
        grid.columns,
    )
    return report


def monthly_hot_cells(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    month: str | None = None,
    grid: Grid = CITY_CUBE,
) -> DataFrame:
    """Rank the cells within each month in a single pass, and write a report partitioned by month.

    If ``month`` (``yyyy-MM``) is given, only that month is ranked and only its partition is overwritten.
    """
    pickups = inputs.pickups_with_time(spark, source).withColumn(
        "pickup_month", format_month(col("pickup_ts"))
    )
    if month:
        pickups = pickups.filter(col("pickup_month") == validate_month(month))
    counts = grids.cell_counts(pickups, grid, by=["pickup_month"])
    top_cells = hotspots.hottest_cells(
        counts, grid, HOT_CELL_COUNT, by=["pickup_month"]
    )
    report = eager_checkpoint(
        top_cells.select("pickup_month", "cell_rank", *grid.columns, "g_score")
    )

    output = resolve_output_folder(spark, output, "monthly-hot-cells")
    if month:
        write_ordered_csv(
            report, f"{output}/pickup_month={month}", ["cell_rank"], grid.columns
        )
    else:
        write_ordered_csv_by_group(
            "pickup_month", report, output, ["cell_rank"], grid.columns
        )
    return report


def fine_hot_cells(
    spark: SparkSession,
    source: Source,
    grid: Grid = STREET_HOURS,
    k: int = HOT_CELL_COUNT,
) -> DataFrame:
    """Return the top ``k`` hot cells of a grid too large to densify, by default street-level hourly cells."""
    top_cells = hotspots.hottest_sparse_cells(
        inputs.cube_counts(spark, source, grid), grid, k
    )
    return top_cells.selectExpr(
        "cell_rank", *grid.columns, "block_sum AS block_pickups", "g_score"
    )


def dropoff_hot_cells(
    spark: SparkSession, source: Source, grid: Grid = CITY_CUBE, k: int = HOT_CELL_COUNT
) -> DataFrame:
    """Return the top ``k`` hot cells by passengers dropped off, excluding trips with an invalid passenger count."""
    dropoffs = with_number(
        timed_dropoffs(read_table(spark, source, "trips")), "passenger_count", "riders"
    )
    valid_dropoffs = dropoffs.filter(
        f"riders BETWEEN 1 AND {MAX_PASSENGERS} AND riders = floor(riders)"
    )
    grouped = grids.clip_to_grid(valid_dropoffs, grid, "dropoff_ts").groupBy(
        *grid.columns
    )
    top_cells = hotspots.hottest_cells(
        grouped.agg(expr("sum(floor(riders)) AS count")), grid, k
    )
    return top_cells.selectExpr(
        "cell_rank", *grid.columns, "count AS passengers", "g_score"
    )


def point_hot_spots(
    spark: SparkSession, source: Source, grid: Grid = WORLD, k: int = 1_000
) -> DataFrame:
    """Return the top ``k`` hot cells of the global point dataset, which has no time axis."""
    top_cells = hotspots.hottest_sparse_cells(
        grids.cell_counts(inputs.points(spark, source), grid), grid, k
    )
    return top_cells.selectExpr(
        "cell_rank", *grid.columns, "block_sum AS block_points", "g_score"
    )
