"""Analyse per-cell trends over a period. The input is one ``count`` per non-empty cell and ``pickup_date``."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    floor,
    map_from_entries,
    sign,
    sqrt,
    struct,
    when,
)

from quadrat.functions.clock import DateRange
from quadrat.functions.statistics import mann_kendall_s, mann_kendall_variance
from quadrat.operators.grid import CELL_COLUMNS, Grid, cell_counts
from quadrat.operators.hotspots import getis_ord, hottest_cells
from quadrat.plans.frames import create_local_df

DAYS_PER_WEEK = 7


def daily_cell_counts(
    pickups: DataFrame, grid: Grid, period: DateRange | None = None
) -> DataFrame:
    """Return the ``count`` of pickups per grid cell and ``pickup_date``, optionally filtered to ``period``."""
    dated_pickups = pickups.withColumn("pickup_date", col("pickup_ts").cast("date"))
    if period:
        dated_pickups = dated_pickups.filter(period.holds(col("pickup_date")))
    return cell_counts(dated_pickups, grid, by=["pickup_date"])


def hot_spot_trends(
    daily_counts: DataFrame, grid: Grid, period: DateRange, critical_score: float
) -> DataFrame:
    """Return ``hot_days`` and the Mann-Kendall trend of the block sum for each cell that is a hot spot on any day."""
    scores = getis_ord(daily_counts, grid, by=["pickup_date"], dense=False)
    sums_by_day = map_from_entries(
        collect_list(struct(period.index_of(col("pickup_date")), "block_sum"))
    )
    cells = scores.groupBy(*CELL_COLUMNS).agg(
        count_if(col("g_score") > critical_score).cast("int").alias("hot_days"),
        sums_by_day.alias("_by_day"),
    )
    series = (
        f"transform(sequence(0, {period.days - 1}), day -> coalesce(_by_day[day], 0))"
    )
    s, z = col("trend_s"), col("trend_z")
    z_score = when(s == 0, 0.0).otherwise(
        (s - sign(s)) / sqrt(mann_kendall_variance("_series"))
    )
    trend_label = (
        when(z > critical_score, "rising")
        .when(z < -critical_score, "fading")
        .otherwise("steady")
    )
    return (
        cells.filter("hot_days > 0")
        .withColumn("_series", expr(series))
        .withColumn("trend_s", mann_kendall_s("_series"))
        .withColumn("trend_z", z_score)
        .withColumn("trend", trend_label)
        .drop("_by_day", "_series")
    )


def weekly_hot_set_overlaps(
    daily_counts: DataFrame, grid: Grid, period: DateRange, k: int
) -> DataFrame:
    """Return the intersection size and Jaccard index of the ``k`` hottest cells for each pair of weeks (1-based)."""
    week = floor(period.index_of(col("pickup_date")) / DAYS_PER_WEEK).cast("int") + 1
    weekly_counts = daily_counts.groupBy(week.alias("week"), *CELL_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    top_cells = hottest_cells(weekly_counts, grid, k, by=["week"])
    top_cells_by_week = top_cells.groupBy("week").agg(
        collect_list(grid.cell_number()).alias("cells")
    )

    weeks = range(1, (period.days - 1) // DAYS_PER_WEEK + 2)
    week_pairs = create_local_df(
        daily_counts.sparkSession, combinations(weeks, 2), "week_a int, week_b int"
    )
    return (
        week_pairs.selectExpr("*", "explode(array(week_a, week_b)) AS week")
        .join(top_cells_by_week, "week", "left")
        .groupBy("week_a", "week_b")
        .agg(flatten(collect_list("cells")).alias("cells"))
        .selectExpr("*", "size(cells) - size(array_distinct(cells)) AS shared_cells")
        .selectExpr(
            "* EXCEPT (cells)",
            "try_divide(shared_cells, size(cells) - shared_cells) AS jaccard",
        )
    )


def weekday_surges(
    daily_counts: DataFrame, period: DateRange, threshold: float
) -> DataFrame:
    """Return the daily cell counts whose ``surge`` exceeds ``threshold``, which must be non-negative.

    The baseline, ``usual``, is the cell's median count on other dates with the same weekday. The surge is the excess
    over it in units of ``sqrt(usual + 1)``, about one Poisson standard deviation. A day without pickups cannot
    surge, so it needs no row.
    """
    if period.days < 2 * DAYS_PER_WEEK or threshold < 0:
        raise ValueError(
            "surges need a period of at least two weeks and a threshold that is not negative"
        )
    weekday = period.index_of(col("pickup_date")) % DAYS_PER_WEEK
    weekday_counts = collect_list("count").over(
        Window.partitionBy(*CELL_COLUMNS, "_weekday")
    )
    num_empty_days = (
        f"int(({period.days - 1} - _weekday) DIV {DAYS_PER_WEEK}) + 1 - size(_counts)"
    )
    leave_one_out = "filter(_all, (value, i) -> i + 1 <> array_position(_all, count))"
    return (
        daily_counts.withColumn("_weekday", weekday)
        .withColumn("_counts", weekday_counts)
        .filter(col("count") > threshold)
        .withColumn(
            "_all", expr(f"array_repeat(0L, {num_empty_days}) || sort_array(_counts)")
        )
        .withColumn("_others", expr(leave_one_out))
        .withColumn(
            "usual",
            expr(
                "(_others[int((size(_others) - 1) / 2)] + _others[int(size(_others) / 2)]) / 2"
            ),
        )
        .selectExpr(
            *daily_counts.columns,
            "inline(array(struct(usual, (count - usual) / sqrt(usual + 1) AS surge)))",
        )
        .filter(col("surge") > threshold)
    )
