"""Fast approximations with stated error bounds, for sizing and previewing the exact jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from quadrat.functions.clock import format_month
from quadrat.functions.geometry import (
    POINT_TO_CENTER_COLUMNS,
    BOX_COLUMNS,
    PLANE_AXES,
    box_contains,
    center_distance,
    circle_bounding_box,
)
from quadrat.jobs import inputs
from quadrat.operators import estimates
from quadrat.operators.grid import CELL_COLUMNS, Grid
from quadrat.operators.joins import box_join
from quadrat.operators.parsing import valid_pickups
from quadrat.operators.zones import (
    distinct_zones,
    expand_to_zone_ids,
    count_points_per_rectangle,
)
from quadrat.plans.frames import create_local_df
from quadrat.plans.lineage import eager_checkpoint
from quadrat.sources.tables import Source, read_table
from quadrat.study import CITY_AREA


def approx_range_join_count(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the range join's cardinality to within 10% and return it with the exact input row counts.

    Needs a single pass over the points if the rectangles contain at least four points on average.
    """
    rectangles = inputs.rectangles(spark, source).select("rect_id", *BOX_COLUMNS)
    points = inputs.points(spark, source).select("point_id", *PLANE_AXES)
    estimate = estimates.estimate_join_size(
        rectangles, points, box_contains(), boxes_per_colour=1_024
    )
    return create_local_df(
        spark,
        [estimate],
        "rectangle_rows bigint, point_rows bigint, pair_estimate bigint",
    )


def approx_distance_join_count(
    spark: SparkSession, source: Source, distances: Sequence[float] = (0.1, 1.0, 10.0)
) -> DataFrame:
    """Estimate the distance self-join's cardinality to within 10%, even if the join is too large to materialize."""
    if min(distances) < 0:
        raise ValueError("distances must not be negative")
    points = eager_checkpoint(
        inputs.points(spark, source).select("point_id", *PLANE_AXES)
    )
    centers = points.withColumnsRenamed(
        {**POINT_TO_CENTER_COLUMNS, "point_id": "center_id"}
    )
    rows, pair_count = [], 0
    for distance_no, distance in enumerate(sorted(distances), 1):
        circles = centers.withColumns(circle_bounding_box(distance))
        estimate = estimates.estimate_join_size(
            circles, points, center_distance() <= distance, boxes_per_colour=64
        )
        pair_count = min(
            max(pair_count, estimate.points, estimate.pairs), estimate.points**2
        )
        rows.append((distance_no, float(distance), estimate.points, pair_count))
    return create_local_df(
        spark,
        rows,
        "distance_no int, distance double, point_rows bigint, pair_estimate bigint",
    )


def approx_hot_zones(
    spark: SparkSession, source: Source, rate: float = 1.0
) -> DataFrame:
    """Preview the hot-zone counts, including empty zones, in one scan and without writing a report.

    By default every trip is counted. A lower ``rate`` parses and joins only a random sample of that fraction, giving
    an error of about ``sqrt(n / rate)`` for a zone with n pickups. A sample of 300,000 pickups keeps each zone's error
    within 5% of its count plus 0.05% of all pickups.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"the rate must be above 0 and at most 1, not {rate}")
    sample = valid_pickups(
        read_table(spark, source, "trips")
        .select("pickup_point")
        .sample(float(rate), seed=0)
    )
    counts = count_points_per_rectangle(
        inputs.zones(spark, source), sample, include_empty=True
    )
    return counts.selectExpr(
        "rectangle",
        "listings",
        f"bigint(rint(listings * points / {rate}D)) AS count_estimate",
    )


def approx_distinct_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct pickup locations per zone to within 5%, by month and overall.

    The overall count is computed by merging the monthly HyperLogLog sketches.
    """
    pickups = inputs.pickups_with_time(spark, source).selectExpr(
        *PLANE_AXES, "trunc(date(pickup_ts), 'month') AS month"
    )
    zones = inputs.zones(spark, source)
    distinct_counts = (
        box_join(distinct_zones(zones), pickups)
        .groupBy("rectangle", "month")
        .agg(estimates.distinct_position_sketch().alias("sketch"))
        .withColumn(
            "period_name", explode(array(format_month(col("month")), lit("all")))
        )
        .groupBy("rectangle", "period_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("spot_estimate"))
    )
    return expand_to_zone_ids(distinct_counts, zones)


def frequent_pickup_spots(
    spark: SparkSession, source: Source, one_in: int = 1_000
) -> DataFrame:
    """Find exact locations with at least ``1 / one_in`` of all pickups, such as stands and bad default coordinates."""
    heavy_hitters = estimates.find_heavy_hitters(
        inputs.pickups(spark, source), PLANE_AXES, one_in
    )
    return heavy_hitters.withColumnRenamed("count", "pickup_estimate")


def approx_pickup_envelope(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (1, 2, 5, 25, 50, 75, 95, 98, 99),
) -> DataFrame:
    """Estimate quantiles of the pickup coordinates, to help choose a bounding box that excludes outliers."""
    return estimates.coordinate_quantiles(
        inputs.pickups(spark, source), percents, rank_error=0.0001
    )


def cell_sample(
    spark: SparkSession, source: Source, per_cell: int = 20, area: Grid = CITY_AREA
) -> DataFrame:
    """Draw a stratified sample of up to ``per_cell`` trips per cell, with weights summing to the cell's trip count.

    Trips are deduplicated, and the sample is deterministic for a given set of trips.
    """
    return estimates.stratified_sample(
        inputs.pickups_in_area(spark, source, area), "trip_id", CELL_COLUMNS, per_cell
    )
