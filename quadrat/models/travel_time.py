"""Predict travel time from ``from_x, from_y`` to ``to_x, to_y`` for a trip starting at ``pickup_ts``.

Log travel time is regressed on distance, heading and daily traffic seasonality. The log transform makes effects
multiplicative and keeps predictions close to the median, which is robust to a few heavily delayed trips.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, greatest, least, lit

from quadrat.models.regression import fit_linear, linear_prediction

MAX_TRAVEL_SECONDS = 10_800
# Approximate fixed overhead per trip, expressed as an equivalent driving distance in degrees.
_LENGTH_OFFSET = 0.005

_BASE_FEATURES = {
    "_length": f"hypot(to_x - from_x, to_y - from_y) + {_LENGTH_OFFSET}D",
    "_phase": "2 * pi() * (hour(pickup_ts) * 60 + minute(pickup_ts)) / 1440",
    "_weekend": "int(weekday(pickup_ts) >= 5)",
}
_FOURIER_TERMS = [
    f"{func}({harmonic} * _phase)" for harmonic in (1, 2, 3) for func in ("sin", "cos")
]
_FEATURES = [
    "ln(_length)",
    "ln(_length) * ln(_length)",
    "abs(to_x - from_x) / _length",
    "abs(to_y - from_y) / _length",
    "_weekend",
    *_FOURIER_TERMS,
    *[f"_weekend * {term}" for term in _FOURIER_TERMS],
]


def fit_travel_time(trips: DataFrame) -> LinearRegressionModel:
    """Fit the travel time model. ``trips`` must be non-empty and have positive ``actual_seconds``."""
    return fit_linear(_with_base_features(trips), _FEATURES, "ln(actual_seconds)")


def predict_travel_time(trips: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_seconds``, clamped between 1 and ``MAX_TRAVEL_SECONDS``."""
    seconds = greatest(
        least(exp(linear_prediction(model, _FEATURES)), lit(MAX_TRAVEL_SECONDS)), lit(1)
    )
    return _with_base_features(trips).select(
        *trips.columns, seconds.alias("predicted_seconds")
    )


def _with_base_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _BASE_FEATURES.items()]
    )
