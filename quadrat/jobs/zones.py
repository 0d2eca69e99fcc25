"""Jobs that count and compare pickups by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, when

from quadrat.functions.clock import seconds_between
from quadrat.functions.geometry import PLANE_AXES
from quadrat.jobs import inputs
from quadrat.operators import zones
from quadrat.operators.parsing import with_time, with_trip_point
from quadrat.plans.lineage import eager_checkpoint
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_ordered_csv
from quadrat.sources.tables import Source, read_table


def hot_zones(
    spark: SparkSession, source: Source, include_empty: bool = False
) -> DataFrame:
    """Return the pickup ``count`` per zone ``rectangle``. A rectangle string that appears twice is counted twice."""
    return zones.hot_zones(
        inputs.zones(spark, source), inputs.pickups(spark, source), include_empty
    )


def hot_zones_sorted(
    spark: SparkSession, source: Source, include_empty: bool = False
) -> DataFrame:
    """Return ``hot_zones`` sorted by ``rectangle`` in ascending lexicographic (not numeric) order."""
    return hot_zones(spark, source, include_empty).orderBy("rectangle")


def hot_zone_analysis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write ``hot_zones`` to a single CSV file sorted by ``rectangle``, and return the rows with their ``line_no``."""
    line_no = row_number().over(Window.orderBy("rectangle"))
    report = eager_checkpoint(hot_zones(spark, source).withColumn("line_no", line_no))
    write_ordered_csv(
        report,
        resolve_output_folder(spark, output, "hot-zones"),
        ["line_no"],
        ["rectangle", "count"],
    )
    return report


def zone_density_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all zones by pickups per unit area to avoid a bias towards large zones."""
    ranked = zones.zone_densities(
        inputs.zones(spark, source), inputs.pickups(spark, source)
    )
    return ranked.withColumn("density_rank", col("density_rank").cast("int"))


def zone_hot_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Getis-Ord statistic per zone, treating zones that touch or overlap as neighbours."""
    return zones.zone_scores(inputs.zones(spark, source), inputs.pickups(spark, source))


def pickup_zone_assignment(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each trip with the smallest zone containing its pickup and the number of matching zones."""
    trips = with_trip_point(read_table(spark, source, "trips")).select(
        "trip_id", *PLANE_AXES
    )
    return zones.with_zone(trips, inputs.zones(spark, source)).drop(*PLANE_AXES)


def zone_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Build the origin-destination matrix between zones, with the median of each pair's positive travel times.

    Pickups and dropoffs are assigned to the smallest containing zone. Trips missing either zone are excluded.
    """
    trips = with_time(
        with_time(read_table(spark, source, "trips")), "dropoff_time", "dropoff_ts"
    )
    trips = with_trip_point(trips, "pickup_point", ("from_x", "from_y"))
    trips = with_trip_point(trips, "dropoff_point", ("to_x", "to_y"))
    seconds = seconds_between(col("pickup_ts"), col("dropoff_ts"))
    rides = trips.select(
        "from_x", "from_y", "to_x", "to_y", when(seconds > 0, seconds).alias("seconds")
    )
    return zones.flows_between_zones(rides, inputs.zones(spark, source))


def daily_top_zones(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` zones by pickup count, with the day-over-day change."""
    return zones.top_zones_by_day(
        inputs.zones(spark, source), inputs.pickups_with_time(spark, source), k
    )


def zone_week_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each zone's pickup distribution by hour of the week with the overall distribution.

    ``day_of_week`` is 1 for Monday. A ``lift`` above 1 means the hour's share is higher in the zone than overall.
    """
    return zones.weekly_profiles(
        inputs.zones(spark, source), inputs.pickups_with_time(spark, source)
    )
