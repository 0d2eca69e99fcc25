"""Bounded spatial and spatiotemporal grids, and count aggregations over their cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, expr, lit

from quadrat.functions.clock import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from quadrat.functions.geometry import Rectangle, cell_index

CELL_COLUMNS = ("cell_x", "cell_y")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells of side ``step``, with inclusive index bounds and an optional time axis.

    ``cell_x`` and ``cell_y`` are ``floor(coordinate / step)``. With a ``z_range``, ``cell_z`` is the day of the
    month, so different months share the same cells. If ``origin`` is also set, it is the number of whole
    ``step_seconds`` intervals since the origin.
    """

    step: float
    x_range: tuple[int, int]
    y_range: tuple[int, int]
    z_range: tuple[int, int] | None = None
    origin: datetime | None = None
    step_seconds: int = SECONDS_PER_DAY

    def __post_init__(self) -> None:
        if not (self.step > 0 and self.step_seconds > 0):
            raise ValueError("a grid's steps must be positive")
        if any(first > last for first, last in self.ranges.values()):
            raise ValueError(f"a grid's ranges must ascend, but they are {self.ranges}")

    @property
    def ranges(self) -> dict[str, tuple[int, int]]:
        """The first and last index of each cell column."""
        spatial_ranges = {"cell_x": self.x_range, "cell_y": self.y_range}
        return (
            {**spatial_ranges, "cell_z": self.z_range}
            if self.z_range
            else spatial_ranges
        )

    @property
    def columns(self) -> list[str]:
        return list(self.ranges)

    @property
    def lengths(self) -> list[int]:
        return [last - first + 1 for first, last in self.ranges.values()]

    @property
    def size(self) -> int:
        return math.prod(self.lengths)

    @property
    def plane(self) -> Grid:
        """The same grid without its time axis."""
        return replace(self, z_range=None, origin=None)

    @property
    def extent(self) -> Rectangle:
        """The spatial bounding box of the grid."""
        (first_x, last_x), (first_y, last_y) = self.x_range, self.y_range
        return Rectangle(
            *[index * self.step for index in (first_x, first_y, last_x + 1, last_y + 1)]
        )

    def holds(self) -> Column:
        """Return a predicate that is true for rows whose cell is in the grid."""
        conditions = [
            f"{name} >= {first} AND {name} <= {last}"
            for name, (first, last) in self.ranges.items()
        ]
        return expr(" AND ".join(conditions))

    def block_cells(self) -> Column:
        """Return the number of grid cells within one step of the row's cell on every axis, including itself."""
        side_lengths = [
            f"(least({name} + 1, {last}) - greatest({name} - 1, {first}) + 1)"
            for name, (first, last) in self.ranges.items()
        ]
        return expr(f"int({' * '.join(side_lengths)})")

    def cell_number(self) -> Column:
        """Return the cell's linear index from 0 to ``size - 1``, in row-major order of the cell columns."""
        linear_index = "0L"
        for (name, (first, _)), length in zip(self.ranges.items(), self.lengths):
            linear_index = f"({linear_index}) * {length} + {name} - ({first})"
        return expr(linear_index)


def assign_cells(
    points: DataFrame, grid: Grid, time_column: str = "pickup_ts"
) -> DataFrame:
    """Add the cell columns, including for points outside the grid. ``time_column`` is only used for a time axis."""
    cell_columns = {
        "cell_x": cell_index("x", grid.step),
        "cell_y": cell_index("y", grid.step),
    }
    if grid.z_range and grid.origin:
        cell_columns["cell_z"] = cell_index(
            seconds_between(timestamp_ntz_literal(grid.origin), col(time_column)),
            grid.step_seconds,
        )
    elif grid.z_range:
        cell_columns["cell_z"] = dayofmonth(time_column).cast("long")
    return points.withColumns(cell_columns)


def clip_to_grid(
    points: DataFrame, grid: Grid, time_column: str = "pickup_ts"
) -> DataFrame:
    """Add the cell columns and drop points outside the grid."""
    return assign_cells(points, grid, time_column).filter(grid.holds())


def cell_counts(
    points: DataFrame,
    grid: Grid,
    by: Sequence[str] = (),
    time_column: str = "pickup_ts",
) -> DataFrame:
    """Return the ``count`` of points in each non-empty grid cell, per ``by`` group."""
    return clip_to_grid(points, grid, time_column).groupBy(*by, *grid.columns).count()


def cross_join_cells(df: DataFrame, grid: Grid) -> DataFrame:
    """Cross join each row with every cell of the grid."""
    index_exprs = [
        f"explode(sequence({first}L, {last}L)) AS {name}"
        for name, (first, last) in grid.ranges.items()
    ]
    return df.selectExpr("*", *index_exprs)


def explode_to_neighbors(cells: DataFrame, grid: Grid, max_steps: int = 1) -> DataFrame:
    """Replicate each row to every grid cell within ``max_steps`` of its own on each axis.

    The cell columns then identify the target cell, and ``steps`` is its Chebyshev distance from the source cell.
    """
    target_exprs = [
        f"explode(sequence(greatest({name} - {max_steps}, {first}), least({name} + {max_steps}, {last}))) AS _to_{name}"
        for name, (first, last) in grid.ranges.items()
    ]
    output_exprs = [
        f"_to_{name} AS {name}" if name in grid.columns else f"`{name}`"
        for name in cells.columns
    ]
    axis_distances = ", ".join(f"abs(_to_{name} - {name})" for name in grid.columns)
    return cells.selectExpr("*", *target_exprs).selectExpr(
        f"greatest({axis_distances}) AS steps", *output_exprs
    )


def block_sums(
    counts: DataFrame, grid: Grid, by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Return each cell's ``count``, the ``block_sum`` over itself and its neighbours, and ``block_cells``.

    Unless ``dense`` is set, only cells with a non-empty neighbourhood are returned, so the cost does not depend on
    the size of the grid.
    """
    keys = [*by, *grid.columns]
    contributions = explode_to_neighbors(counts, grid).selectExpr(
        *keys, "if(steps = 0, count, 0) AS own", "count"
    )
    if dense:
        groups = (
            counts.select(*by).distinct()
            if by
            else counts.sparkSession.range(1, numPartitions=1)
        )
        contributions = contributions.unionByName(
            cross_join_cells(groups, grid).selectExpr(*keys, "0L AS own", "0L AS count")
        )
    sums = contributions.groupBy(*keys).agg(
        F.sum("own").alias("count"), F.sum("count").alias("block_sum")
    )
    return sums.withColumn("block_cells", grid.block_cells())


def count_moments(
    counts: DataFrame, num_cells: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``cells``, ``occupied_cells``, ``total``, ``mean`` and population standard ``deviation`` of the counts.

    If ``num_cells`` is given, cells without a row count as 0; otherwise every cell is assumed to have a row. Squares
    are summed as decimals, so the deviation does not depend on partitioning and is exactly 0 when all counts are equal.
    """
    sums = counts.groupBy(*by).agg(
        (count("*") if num_cells is None else lit(num_cells).cast("long")).alias(
            "cells"
        ),
        expr("count_if(count <> 0) AS occupied_cells"),
        expr("coalesce(sum(count), 0) AS total"),
        expr("coalesce(sum(CAST(count AS DECIMAL(18, 0)) * count), 0) AS _squares"),
    )
    return sums.selectExpr(
        "* EXCEPT (_squares)",
        "try_divide(total, cells) AS mean",
        "try_divide(sqrt(cells * _squares - CAST(total AS DECIMAL(18, 0)) * total), cells) AS deviation",
    )
