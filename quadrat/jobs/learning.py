"""Jobs that train models on the trips. Predictive jobs return predictions and actuals for the held-out days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quadrat.functions.clock import DateRange, seconds_between
from quadrat.jobs import inputs
from quadrat.models.centers import fit_centers
from quadrat.models.forecasts import forecast_demand, forecast_hot_days
from quadrat.models.mixture import fit_mixture
from quadrat.models.travel_time import (
    MAX_TRAVEL_SECONDS,
    fit_travel_time,
    predict_travel_time,
)
from quadrat.operators.grid import CELL_COLUMNS, Grid, clip_to_grid
from quadrat.operators.parsing import timed_dropoffs
from quadrat.plans.lineage import eager_checkpoint, materialize_to_parquet
from quadrat.sources.folders import resolve_output_folder
from quadrat.sources.sinks import write_table
from quadrat.sources.tables import Source
from quadrat.study import CITY_AREA, QUARTER, Z_SCORE_95, STREET_STEP

FORECAST_START = date(2012, 3, 18)
TRAVEL_TEST_START = date(2012, 3, 1)


def pickup_kmeans(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = 20,
    area: Grid = CITY_AREA,
) -> DataFrame:
    """Fit k-means to the pickup locations and save the ``k`` centroids for use with ``assign_to_centers``."""
    model = fit_centers(
        inputs.pickups_in_area(spark, source, area), k, STREET_STEP
    ).withColumnRenamed("points", "pickups")
    return write_table(
        model.coalesce(1), resolve_output_folder(spark, output, "centers")
    )


def pickup_mixture(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    k: int = 12,
    area: Grid = CITY_AREA,
) -> DataFrame:
    """Fit and save a ``k``-component Gaussian mixture of pickup hot spots for use with ``score_with_mixture``."""
    model = fit_mixture(inputs.pickups_in_area(spark, source, area), k, STREET_STEP)
    return write_table(
        model.coalesce(1), resolve_output_folder(spark, output, "mixture")
    )


def cell_demand_forecast(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast each cell's daily pickups from ``start`` to the end of the period, training on the earlier days."""
    daily_counts = eager_checkpoint(inputs.daily_counts(spark, source, area, period))
    forecasts = forecast_demand(
        daily_counts,
        DateRange(period.first, start - timedelta(1)),
        DateRange(start, period.last),
    )
    keys = [*CELL_COLUMNS, "pickup_date"]
    return forecasts.join(daily_counts, keys, "left").selectExpr(
        *keys, "coalesce(count, 0) AS actual", "forecast"
    )


def next_day_hot_cells(
    spark: SparkSession,
    source: Source,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
    start: date = FORECAST_START,
) -> DataFrame:
    """Predict each cell's hot-spot probability one day ahead, for every day from ``start``."""
    return forecast_hot_days(
        inputs.daily_counts(spark, source, area, period),
        area,
        period,
        start,
        Z_SCORE_95,
    )


def travel_time_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    area: Grid = CITY_AREA,
    period: DateRange = QUARTER,
    test_start: date = TRAVEL_TEST_START,
) -> DataFrame:
    """Train and save a travel time model on the period's trips before ``test_start``, then predict on the rest.

    Uses deduplicated trips that start and end in the area and take at most three hours. Apply the saved model with
    ``predict_travel_time``.
    """
    trips = materialize_to_parquet(_read_completed_trips(spark, source, area, period))
    is_train = col("pickup_ts").cast("date") < test_start
    if trips.filter(is_train).isEmpty():
        return trips.selectExpr(
            "trip_id", "actual_seconds", "double(NULL) AS predicted_seconds"
        ).filter(lit(False))
    model = fit_travel_time(trips.filter(is_train))
    model.write().overwrite().save(resolve_output_folder(spark, output, "travel-time"))
    return predict_travel_time(trips.filter(~is_train), model).select(
        "trip_id", "actual_seconds", "predicted_seconds"
    )


def _read_completed_trips(
    spark: SparkSession, source: Source, area: Grid, period: DateRange
) -> DataFrame:
    """Read the period's distinct trips that start and end in the area and have a plausible duration."""
    in_period = inputs.pickups_with_time(spark, source).filter(
        period.holds(col("pickup_ts").cast("date"))
    )
    with_origin = clip_to_grid(in_period, area).withColumnsRenamed(
        {"x": "from_x", "y": "from_y"}
    )
    with_destination = clip_to_grid(
        timed_dropoffs(with_origin), area
    ).withColumnsRenamed({"x": "to_x", "y": "to_y"})
    duration = seconds_between(col("pickup_ts"), col("dropoff_ts"))
    valid_trips = with_destination.withColumn("actual_seconds", duration).filter(
        duration.between(1, MAX_TRAVEL_SECONDS)
    )
    return valid_trips.select(
        "trip_id", "from_x", "from_y", "to_x", "to_y", "pickup_ts", "actual_seconds"
    ).distinct()
