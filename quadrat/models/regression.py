"""Ridge regression on SQL expressions, fitted in a single pass by MLlib's normal equation solver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

RIDGE = 1e-3


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearRegressionModel:
    """Fit a ridge regression of ``label`` on ``features``, all given as SQL expressions. ``df`` must not be empty."""
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    train_df = df.select(
        feature_vector.alias("features"), expr(f"double({label})").alias("label")
    )
    return LinearRegression(solver="normal", regParam=RIDGE).fit(train_df)


def linear_prediction(model: LinearRegressionModel, features: Sequence[str]) -> Column:
    """Return the model's prediction as a SQL arithmetic expression, to avoid building vectors when scoring."""
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight}D * double({feature})"
        for weight, feature in zip(weights, features, strict=True)
    ]
    return expr(" + ".join([f"{model.intercept}D", *terms]))
