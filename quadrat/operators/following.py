"""Join events to later events nearby, shuffling each event about once.

Space and time are divided into *cells* the size of an event's search window, and cells are grouped into *tiles*.
Events are shuffled by tile, so only those near a tile's edge are replicated. Cell keys are added after the shuffle.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    sequence,
    shiftright,
)

from quadrat.functions.geometry import (
    SPACE_TIME_AXES,
    center_distance,
    circle_bounding_box,
)
from quadrat.plans.sizing import estimate_task_count
from quadrat.plans.skew import SALT_COLUMNS, salt_join_sides

# A tile is 16 cells long on each axis. The minimum cell size is well above coordinate rounding error.
_TILE_BITS = 4
_MIN_CELL_SIZE = 1e-7


def new_following_pairs(
    earlier: DataFrame,
    later: DataFrame,
    max_distance: float,
    max_wait: int,
    row_count: int | None = None,
) -> DataFrame:
    """Return ``earlier_id, later_id, wait, distance`` for events within ``max_distance``, 0 to ``max_wait`` seconds apart.

    Both inputs have ``id, x, y, t, is_new`` and are read more than once. Every pair has at least one new event.
    Passing their combined ``row_count``, or an upper bound on it, saves one pass.
    """
    cell_size = max(2 * max_distance, _MIN_CELL_SIZE)
    cell_sizes = dict(zip(SPACE_TIME_AXES, (cell_size, cell_size, max(max_wait, 1))))
    bounds = {
        **circle_bounding_box(max(max_distance, 0)),
        "min_t": col("start"),
        "max_t": col("start") + max(max_wait, 0),
    }
    cell_ranges = {
        axis: [
            floor(bounds[f"{end}_{axis}"] / cell_sizes[axis]) for end in ("min", "max")
        ]
        for axis in SPACE_TIME_AXES
    }
    cell_columns = {
        f"cell_{axis}": floor(col(axis) / size) for axis, size in cell_sizes.items()
    }

    # A search window is smaller than a tile, so every tile it overlaps contains one of its corners.
    tiles = array_distinct(
        array(*[_tile_hash(*corner) for corner in product(*cell_ranges.values())])
    )
    probe_side = earlier.selectExpr(
        "id AS earlier_id", "x AS center_x", "y AS center_y", "t AS start", "is_new"
    )
    build_side = later.select(
        col("id").alias("later_id"),
        *SPACE_TIME_AXES,
        "is_new",
        _tile_hash(*cell_columns.values()).alias("tile"),
    )
    num_tasks = estimate_task_count(
        earlier.select("id").union(later.select("id")), row_count
    )
    probe_side, build_side = salt_join_sides(
        probe_side.withColumn("tile", explode(tiles)), build_side, ["tile"], num_tasks
    )

    probe_side = probe_side.withColumn(
        "is_new", expr("explode(if(is_new, array(true, false), array(true)))")
    )
    for axis, (first, last) in cell_ranges.items():
        probe_side = probe_side.withColumn(
            f"cell_{axis}", explode(sequence(first, last))
        )
    pairs = probe_side.join(
        build_side.withColumns(cell_columns).hint("shuffle_hash"),
        ["tile", *SALT_COLUMNS, "is_new", *cell_columns],
    )
    wait = (col("t") - col("start")).alias("wait")
    distance = center_distance().alias("distance")
    candidates = pairs.select("earlier_id", "later_id", wait, distance)
    return candidates.filter(
        col("wait").between(0, max_wait) & (col("distance") <= max_distance)
    )


def _tile_hash(*cell_indexes: Column) -> Column:
    """Hash the tile containing a cell. Collisions are harmless: they only send tiles to the same task."""
    return F.hash(*[shiftright(index, _TILE_BITS) for index in cell_indexes])
