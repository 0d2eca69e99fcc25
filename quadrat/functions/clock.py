"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    lit,
    sequence,
    substring_index,
    transform,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``F.lit`` alone would apply the local time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, treating every day as 24 hours."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(timestamp_ntz_literal(EPOCH), timestamp)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp + expr("INTERVAL 1 SECOND") * seconds


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``epoch_seconds``."""
    return add_seconds(timestamp_ntz_literal(EPOCH), seconds)


def format_month(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)


def validate_month(month: str) -> str:
    """Return ``month`` if it matches ``yyyy-MM``, else raise ``ValueError``; it is used in directory names."""
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written yyyy-MM, not {month!r}")
    return month


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, day: Column) -> Column:
        """Return whether the date falls within the range."""
        return day.between(self.first, self.last)

    def index_of(self, day: Column) -> Column:
        """Return the zero-based index of a date within the range."""
        return datediff(day, lit(self.first))

    def date_at(self, index: Column) -> Column:
        """Return the date at a zero-based index; the inverse of ``index_of``."""
        return date_add(lit(self.first), index.cast("int"))

    def dates(self) -> Column:
        """Return all dates in the range as an array column."""
        return transform(
            sequence(lit(0), lit(self.days - 1)), lambda index: self.date_at(index)
        )
