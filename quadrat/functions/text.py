"""Parsing and validation of raw geometry and timestamp strings.

A *number* is an ASCII decimal with optional sign, exponent and surrounding spaces, and a magnitude
below ``COORDINATE_LIMIT``. Geometry is a comma-separated list that starts with the required numbers; extra fields
are ignored. A *timestamp* is exactly ``yyyy-MM-dd HH:mm:ss`` on a valid date. Spark's casts are much more permissive
(``NaN``, ``1d``, a bare date), so text is matched against these patterns before it is cast.

The builders take and return Spark SQL expressions, so DataFrame operators and SQL functions share them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

COORDINATE_LIMIT = 1e7
NUMBER_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
TIME_PATTERN = r" *(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d *"


def strip_parens(text: str) -> str:
    """Remove every ``(`` and ``)`` from the text."""
    return f"replace(replace({text}, '('), ')')"


def starts_with_numbers(text: str, count: int) -> str:
    """Check that the first ``count`` comma-separated fields are numeric, regardless of magnitude."""
    return f"{text} RLIKE r'^{','.join([NUMBER_PATTERN] * count)}(?![^,])'"


def number_at(text: str, position: int) -> str:
    """Cast the comma-separated field at 1-based ``position`` to a double. Assumes that the field exists."""
    prefix = f"substring_index({text}, ',', {position})"
    field = prefix if position == 1 else f"substring_index({prefix}, ',', -1)"
    return f"try_cast({field} AS DOUBLE)"


def in_coordinate_range(numbers: Sequence[str]) -> str:
    """Check that every magnitude is below ``COORDINATE_LIMIT``, which excludes large no-data sentinels."""
    return " AND ".join(f"abs({number}) < {COORDINATE_LIMIT}D" for number in numbers)


def parse_timestamp(text: str) -> str:
    """Parse the text as ``TIMESTAMP_NTZ``, giving null if it is invalid. Invalid dates do not roll over."""
    return rf"CASE WHEN {text} RLIKE r'^{TIME_PATTERN}\z' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def number_argument(text: str | float) -> float:
    """Parse a numeric job parameter using the same rules as the data; raise ``ValueError`` if it is invalid."""
    if (
        not re.fullmatch(NUMBER_PATTERN, str(text), re.ASCII)
        or abs(float(text)) >= COORDINATE_LIMIT
    ):
        raise ValueError(f"{text!r} is not a number")
    return float(text)


def parse_numbers_argument(text: str, count: int) -> list[float]:
    """Read the first ``count`` comma-separated numbers of a job parameter."""
    fields = text.split(",")
    if len(fields) < count:
        raise ValueError(f"{text!r} does not have {count} comma-separated numbers")
    return [number_argument(field) for field in fields[:count]]
