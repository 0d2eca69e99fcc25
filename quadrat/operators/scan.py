"""The space-time permutation scan statistic (Kulldorff et al., 2005) on square windows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    map_from_entries,
    struct,
)

from quadrat.functions.clock import DateRange
from quadrat.operators.grid import CELL_COLUMNS, Grid, explode_to_neighbors
from quadrat.plans.frames import create_local_df, ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint

SHORTLIST = 5_000
_PICK_SCHEMA = (
    "pick_no int, cell_x bigint, cell_y bigint, reach int, start_date int, day_count int, "
    "pickups bigint, expected double, score double"
)


def strongest_outbreaks(
    daily_counts: DataFrame,
    grid: Grid,
    period: DateRange,
    max_clusters: int,
    max_reach: int,
    max_days: int,
) -> DataFrame:
    """Greedily select the highest-scoring non-overlapping space-time windows.

    A window covers the cells within radius ``reach`` of a centre over ``day_count`` days. Its expected count is its
    cells' overall share of pickups times the total for its days, and its score is the log-likelihood ratio of the
    excess. Spark scores all windows and collects the top candidates to the driver; whenever those are exhausted,
    the next batch is collected from the remaining windows.
    """
    daily_counts = eager_checkpoint(
        daily_counts.select(
            *CELL_COLUMNS, period.index_of(col("pickup_date")).alias("day"), "count"
        )
    )
    day_totals = dict(daily_counts.groupBy("day").agg(F.sum("count")).collect())
    squares = ensure_parallelism(
        eager_checkpoint(
            _daily_series_by_square(
                ensure_parallelism(daily_counts), grid, period, max_reach
            )
        )
    )
    windows = _score_windows(
        squares, [day_totals.get(day, 0) for day in range(period.days)], max_days
    )
    order_by = [desc("score"), "reach", "day_count", "first_day", *CELL_COLUMNS]

    clusters: list[Row] = []
    while len(clusters) < max_clusters:
        candidates = windows.orderBy(*order_by).limit(SHORTLIST).collect()
        for window in candidates:
            if len(clusters) < max_clusters and not any(
                _overlaps(window, cluster) for cluster in clusters
            ):
                clusters.append(window)
                windows = windows.filter(~_overlaps(windows, window))
        if len(candidates) < SHORTLIST:
            break

    ranked = create_local_df(
        daily_counts.sparkSession,
        [(rank, *cluster) for rank, cluster in enumerate(clusters, 1)],
        _PICK_SCHEMA,
    )
    return ranked.withColumn("start_date", period.date_at(col("start_date")))


def _overlaps(window: Row | DataFrame, cluster: Row) -> bool | Column:
    """Check whether a window, or each row of a DataFrame of windows, overlaps ``cluster`` in both space and time."""
    start = window["first_day"]
    end = window["first_day"] + window["day_count"]
    overlaps = (start < cluster.first_day + cluster.day_count) & (
        end > cluster.first_day
    )
    for axis in CELL_COLUMNS:
        offset = window[axis] - cluster[axis]
        combined_radius = window["reach"] + cluster.reach
        overlaps = overlaps & (offset <= combined_radius) & (-offset <= combined_radius)
    return overlaps


def _daily_series_by_square(
    daily_counts: DataFrame, grid: Grid, period: DateRange, max_reach: int
) -> DataFrame:
    """Return the daily count ``series`` and its sum, ``square_total``, for each centre and radius (``reach``)."""
    sums_by_radius = [
        expr(f"sum(if(steps <= {radius}, count, 0))") for radius in range(max_reach + 1)
    ]
    series = f"transform(sequence(0, {period.days - 1}), day -> coalesce(by_day[day][reach], 0))"
    return (
        explode_to_neighbors(daily_counts, grid, max_reach)
        .groupBy(*CELL_COLUMNS, "day")
        .agg(array(*sums_by_radius).alias("sums"))
        .groupBy(*CELL_COLUMNS)
        .agg(map_from_entries(collect_list(struct("day", "sums"))).alias("by_day"))
        .selectExpr("*", f"explode(sequence(0, {max_reach})) AS reach")
        .selectExpr(*CELL_COLUMNS, "reach", f"{series} AS series")
        .selectExpr(
            "*",
            "aggregate(series, 0L, (total, count) -> total + count) AS square_total",
        )
    )


def _score_windows(
    squares: DataFrame, day_totals: list[int], max_days: int
) -> DataFrame:
    """Return the windows of up to ``max_days`` days whose observed count exceeds the expected count, with scores."""
    total = f"{sum(day_totals)}L"
    prefix_sums = f"array({', '.join(f'{count}L' for count in accumulate(day_totals, initial=0))})"
    interval_total = (
        f"({prefix_sums}[first_day + day_count] - {prefix_sums}[first_day])"
    )
    observed = " + ".join(
        f"if(day_count > {day}, series[first_day + {day}], 0)"
        for day in range(max_days)
    )
    expected = f"try_divide(double(square_total) * {interval_total}, {total})"
    score = f"pickups * ln(pickups / expected) + ({total} - pickups) * ln(({total} - pickups) / ({total} - expected))"
    return (
        squares.selectExpr("*", "explode(sequence(0, size(series) - 1)) AS first_day")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_days}, size(series) - first_day))) AS day_count",
        )
        .selectExpr(
            *CELL_COLUMNS,
            "reach",
            "first_day",
            "day_count",
            f"{observed} AS pickups",
            f"{expected} AS expected",
        )
        .filter("pickups > expected")
        .selectExpr("*", f"{score} AS score")
    )
