"""Profile the data quality of raw trips before they are analysed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from quadrat.functions.clock import format_month, add_seconds
from quadrat.operators.grid import Grid, assign_cells
from quadrat.operators.parsing import classify_trips


def count_trip_defects(trips: DataFrame, grid: Grid, late_seconds: int) -> DataFrame:
    """Count total rows, duplicates and failures of each quality check per ``vendor`` and ``received_month``."""
    defect_conditions = {
        "bad_times": expr("pickup_ts IS NULL"),
        "bad_points": expr("x IS NULL"),
        "zero_points": expr("x = 0 AND y = 0"),
        "outside_area": ~grid.holds(),
        "late_rows": col("received_at") > add_seconds(col("pickup_ts"), late_seconds),
    }
    return (
        assign_cells(classify_trips(trips), grid)
        .groupBy("vendor", format_month(col("received_at")).alias("received_month"))
        .agg(
            count("*").alias("trip_rows"),
            (count("*") - count_distinct("trip_id")).alias("repeated_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in defect_conditions.items()
            ],
        )
    )
