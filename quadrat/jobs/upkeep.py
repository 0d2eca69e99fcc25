"""Jobs that build and update persisted tables. Each job is idempotent for a given ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quadrat.functions.geometry import Rectangle
from quadrat.jobs import inputs
from quadrat.jobs.searches import WINDOW
from quadrat.operators.surfaces import TILE_COLUMNS
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.tables import Source, read_table
from quadrat.stores.corrected import CorrectedPickups, CorrectedZoneCounts
from quadrat.stores.daily_counts import DailyCountStore, split_monthly_loads
from quadrat.stores.monthly_pickups import MonthlyPickupStore
from quadrat.stores.tiled_points import TiledPointStore
from quadrat.study import CITY_AREA


def fill_pickup_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Incrementally load new trips into the store and return a summary of every stored month."""
    store = MonthlyPickupStore(
        spark, resolve_output_folder(spark, output, "pickup-store")
    )
    store.load(read_table(spark, source, "trips"))
    return store.summary(CITY_AREA)


def update_daily_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Batch trips by month received, merge new batches into the daily cell counts, and return the table."""
    store = DailyCountStore(spark, resolve_output_folder(spark, output, "daily-counts"))
    for month, trips in split_monthly_loads(read_table(spark, source, "trips")):
        store.merge(month, trips)
    return store.counts()


def tiled_point_store(
    spark: SparkSession, source: Source, output: str | None = None, window: str = WINDOW
) -> DataFrame:
    """Write the points by tile and return the tile index, with each tile's count of points inside ``window``."""
    rectangle = Rectangle.parse(window)
    store = TiledPointStore(spark, resolve_output_folder(spark, output, "point-store"))
    store.replace(inputs.points(spark, source))
    match_counts = (
        store.range_query(rectangle)
        .groupBy(*TILE_COLUMNS)
        .agg(count("*").alias("window_points"))
    )
    return (
        store.directory()
        .join(match_counts, list(TILE_COLUMNS), "left")
        .fillna(0, ["window_points"])
    )


def merge_trip_fixes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge corrections and deletions into the trips, and return the current pickup table.

    The most recently issued upsert or delete is applied to each trip. Other fix kinds are not applied.
    """
    folder = resolve_output_folder(spark, output, "corrected-pickups")
    table = CorrectedPickups(spark, folder, read_table(spark, source, "trips"))
    table.merge(read_table(spark, source, "trip_fixes"))
    return table.pickups()


def hot_zones_after_fixes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply trip fixes to the stored hot-zone counts and return the counts before and after, with their difference.

    Duplicate trips are counted once. A full count runs only if no stored counts exist.
    """
    folder = resolve_output_folder(spark, output, "corrected-zones")
    report = CorrectedZoneCounts(
        spark, folder, read_table(spark, source, "trips"), inputs.zones(spark, source)
    )
    report.apply(read_table(spark, source, "trip_fixes"))
    return report.counts().selectExpr(
        "rectangle",
        "count_before",
        "count AS count_after",
        "count - count_before AS count_change",
    )
