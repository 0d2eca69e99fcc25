"""Defaults for null values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def or_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def or_zero(value: Column | str) -> Column:
    """Coalesce a null value to 0."""
    return coalesce(value, lit(0))
