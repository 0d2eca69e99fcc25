"""Per-cell forecasts. The input has one ``count`` per non-empty cell and ``pickup_date``."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, greatest, least, lit, weekday

from quadrat.functions.clock import DateRange
from quadrat.models.regression import fit_linear, linear_prediction
from quadrat.operators.grid import CELL_COLUMNS, Grid, cross_join_cells
from quadrat.operators.hotspots import getis_ord
from quadrat.operators.trends import DAYS_PER_WEEK
from quadrat.plans.lineage import eager_checkpoint

HALF_LIFE_DAYS = 14
# Smoothing prior: at this many pickups, a cell's weekday pattern has the same weight as the citywide pattern.
PRIOR_PICKUPS = 30
RECENT_DAYS = 14


def forecast_demand(
    daily_counts: DataFrame, train_period: DateRange, horizon: DateRange
) -> DataFrame:
    """Return a ``forecast`` for each day in ``horizon`` and each cell with a pickup in ``train_period``.

    Only data from ``train_period`` is used. The expected count is the cell's recent level times its weekday
    seasonality. The forecast is the median of a Poisson distribution with that mean, which minimizes absolute error.
    """
    if train_period.days < DAYS_PER_WEEK:
        raise ValueError("a forecast needs at least a week to learn from")
    history = daily_counts.filter(train_period.holds(col("pickup_date"))).withColumns(
        {
            "weekday": weekday("pickup_date"),
            "age": datediff(lit(train_period.last), "pickup_date"),
        }
    )

    # Citywide total, share and daily mean for each weekday.
    city_totals = Counter(
        dict(history.groupBy("weekday").agg(F.sum("count")).collect())
    )
    weekday_at_age = [
        (train_period.last - timedelta(age)).weekday()
        for age in range(train_period.days)
    ]
    city_share = [
        city_totals[day] / max(city_totals.total(), 1) for day in range(DAYS_PER_WEEK)
    ]
    city_mean = [
        city_totals[day] / weekday_at_age.count(day) for day in range(DAYS_PER_WEEK)
    ]
    city_decayed_total = sum(
        city_mean[day] * 0.5 ** (age / HALF_LIFE_DAYS)
        for age, day in enumerate(weekday_at_age)
    )

    cell_share = (
        f"sum(count * pow(0.5, age / {HALF_LIFE_DAYS})) / {city_decayed_total}D"
    )
    means = []
    for day in range(DAYS_PER_WEEK):
        observed = f"sum(if(weekday = {day}, count, 0))"
        expected = f"sum(count) * {city_share[day]}D"
        means.append(
            f"{cell_share} * {city_mean[day]}D * ({observed} + {PRIOR_PICKUPS}) / ({expected} + {PRIOR_PICKUPS})"
        )
    return (
        history.groupBy(*CELL_COLUMNS)
        .agg(F.expr(f"array({', '.join(means)}) AS means"))
        .withColumn("pickup_date", explode(horizon.dates()))
        .selectExpr("*", "means[weekday(pickup_date)] AS mean")
        .selectExpr(
            *CELL_COLUMNS,
            "pickup_date",
            "if(mean > ln(2), floor(mean + 1 / 3), 0D) AS forecast",
        )
    )


def forecast_hot_days(
    daily_counts: DataFrame,
    grid: Grid,
    period: DateRange,
    start: date,
    critical_score: float,
) -> DataFrame:
    """Return the actual ``is_hot`` and predicted ``hot_chance`` for each cell and day of ``period`` from ``start``.

    The probability is a linear combination of features from the cell's preceding days only. The model is fitted on
    the days before ``start`` by least squares, which corresponds to minimizing the Brier score.
    """
    if not period.first + timedelta(DAYS_PER_WEEK) < start <= period.last:
        raise ValueError(
            "forecasts must start within the period, after more than a week to learn from"
        )
    scores = getis_ord(daily_counts, grid, by=["pickup_date"], dense=False).select(
        *CELL_COLUMNS, "pickup_date", "g_score"
    )
    calendar = daily_counts.sparkSession.range(period.days).select(
        period.date_at(col("id")).alias("pickup_date")
    )
    cell_days = (
        cross_join_cells(calendar, grid)
        .join(scores, [*CELL_COLUMNS, "pickup_date"], "left")
        .fillna(0, ["g_score"])
    )

    features = _hot_day_signals(critical_score)
    examples = eager_checkpoint(
        cell_days.selectExpr("*", f"g_score > {critical_score}D AS is_hot")
        .selectExpr(
            *CELL_COLUMNS,
            "pickup_date",
            "is_hot",
            *[f"{expr} AS {name}" for name, expr in features.items()],
        )
        .filter("week_ago IS NOT NULL")
    )
    model = fit_linear(
        examples.filter(col("pickup_date") < start), list(features), "is_hot"
    )
    probability = greatest(
        least(linear_prediction(model, list(features)), lit(1.0)), lit(0.0)
    )
    holdout = examples.filter(col("pickup_date") >= start)
    return holdout.select(
        *CELL_COLUMNS, "pickup_date", "is_hot", probability.alias("hot_chance")
    )


def _hot_day_signals(critical_score: float) -> dict[str, str]:
    """Build window expressions over a cell's preceding days, each estimating its hotspot probability in [0, 1]."""
    window_spec = "PARTITION BY cell_x, cell_y ORDER BY pickup_date"
    week_window = (
        f"OVER ({window_spec} ROWS BETWEEN {DAYS_PER_WEEK} PRECEDING AND 1 PRECEDING)"
    )
    recent_window = (
        f"OVER ({window_spec} ROWS BETWEEN {RECENT_DAYS} PRECEDING AND 1 PRECEDING)"
    )

    def lag(expr: str, days: int) -> str:
        return f"lag({expr}, {days}) OVER ({window_spec})"

    def estimate_probability(score: str) -> str:
        """Approximate the hotspot probability, assuming normal scores with mean ``score`` and the recent variance."""
        return f"(1 + tanh(0.85 * ({score} - {critical_score}D) / (stddev_pop(g_score) {recent_window} + 0.01))) / 2"

    week_ago, two_weeks_ago = (
        lag("g_score", weeks * DAYS_PER_WEEK) for weeks in (1, 2)
    )
    return {
        "yesterday": lag("int(is_hot)", 1),
        "week_ago": lag("int(is_hot)", DAYS_PER_WEEK),
        "last_week": f"avg(int(is_hot)) {week_window}",
        "lately": f"avg(int(is_hot)) {recent_window}",
        "by_recent_scores": estimate_probability(f"avg(g_score) {recent_window}"),
        "by_weekday_scores": estimate_probability(
            f"coalesce(({week_ago} + {two_weeks_ago}) / 2, {week_ago})"
        ),
    }
