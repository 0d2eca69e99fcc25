"""DuckDB reference queries for ``quadrat.jobs.cube``."""

from quadrat.jobs.inputs_sql import (
    CELL_OF_POINT,
    IN_AREA,
    POINTS,
    TRIPS,
    number,
    typed_trips,
)

CELL_COLUMNS = "cell_x, cell_y, cell_z"
AREA_CELLS = "range(-7450, -7369) xs(cell_x), range(4050, 4091) ys(cell_y)"
CUBE_CELLS = f"{AREA_CELLS}, range(1, 32) zs(cell_z)"
PLANE_OFFSETS = "range(-1, 2) dxs(dx), range(-1, 2) dys(dy)"
CUBE_OFFSETS = f"{PLANE_OFFSETS}, range(-1, 2) dzs(dz)"
IN_CUBE = f"({IN_AREA} AND cell_z IS NOT NULL)"


def gi_star(num_cells: int) -> str:
    """Build the Getis-Ord Gi* expression for a neighbourhood of ``w`` cells with sum ``l``.

    ``mean`` and ``s`` are the mean and standard deviation over all ``num_cells`` cells.
    """
    return f"(l - mean * w) / (nullif(s, 0) * sqrt(({num_cells}::DOUBLE * w - w * w) / ({num_cells} - 1)))"


def score_cubes(counts_sql: str, groups_sql: str = "(SELECT 0 AS map)") -> str:
    """Build a subquery that scores and ranks every cell of a dense cube for each ``map`` group.

    ``counts_sql`` must return the grouping key ``map``, the cell columns and the count ``c``.
    """
    return f"""(
        WITH dense AS MATERIALIZED (
            SELECT map, {CELL_COLUMNS}, coalesce(c, 0)::BIGINT AS c
            FROM (FROM {groups_sql}, {CUBE_CELLS}) LEFT JOIN ({counts_sql}) USING (map, {CELL_COLUMNS})
        ), moments AS (SELECT map, avg(c) AS mean, stddev_pop(c) AS s FROM dense GROUP BY ALL),
        blocks(map, {CELL_COLUMNS}, l, w) AS (
            SELECT map, cell_x + dx, cell_y + dy, cell_z + dz, sum(c)::BIGINT, count(*)
            FROM dense, {CUBE_OFFSETS} GROUP BY ALL
        )
        SELECT *, {gi_star(102_951)} AS g_score,
            row_number() OVER (PARTITION BY map ORDER BY g_score DESC, {CELL_COLUMNS})::INT AS cell_rank
        FROM dense JOIN blocks USING (map, {CELL_COLUMNS}) JOIN moments USING (map)
    )"""


def score_pickups(trips_sql: str) -> str:
    """Build the ``score_cubes`` subquery for a single cube of pickup counts from parsed trips."""
    return score_cubes(
        f"SELECT 0 AS map, {CELL_COLUMNS}, count(*) AS c FROM {trips_sql} WHERE {IN_CUBE} GROUP BY ALL"
    )


SCORED_CUBE = score_pickups(TRIPS)
IS_IN_TOP = "cell_rank <= 50 AND g_score IS NOT NULL"

TRIP_CELLS = f"SELECT trip_id, x, y, {CELL_COLUMNS}, coalesce({IN_CUBE}, false) AS in_cube FROM {TRIPS}"

PICKUPS_IN_CUBE = (
    f"SELECT trip_id, pickup_ts, x, y, {CELL_COLUMNS} FROM {TRIPS} WHERE {IN_CUBE}"
)

CELL_COUNTS = f"SELECT {CELL_COLUMNS}, count(*) AS pickups FROM {TRIPS} WHERE {IN_CUBE} GROUP BY ALL"

CUBE_MOMENTS = f"""
SELECT count(*) AS cells, count(*) FILTER (c > 0) AS occupied_cells, sum(c)::BIGINT AS pickups,
    avg(c) AS mean_count, stddev_pop(c) AS deviation
FROM {SCORED_CUBE}
"""

BLOCK_SUMS = f"SELECT {CELL_COLUMNS}, l AS block_pickups, w::INT AS block_cells FROM {SCORED_CUBE} WHERE l > 0"

CELL_SCORES = f"SELECT {CELL_COLUMNS}, c AS pickups, g_score FROM {SCORED_CUBE}"

TOP_CELLS_WITH_SCORES = (
    f"SELECT cell_rank, {CELL_COLUMNS}, g_score FROM {SCORED_CUBE} WHERE {IS_IN_TOP}"
)

TOP_CELLS = f"SELECT cell_rank, {CELL_COLUMNS} FROM {SCORED_CUBE} WHERE {IS_IN_TOP}"

_MONTHLY_COUNTS = f"""
SELECT strftime(pickup_ts, '%Y-%m') AS map, {CELL_COLUMNS}, count(*) AS c FROM {TRIPS} WHERE {IN_CUBE} GROUP BY ALL
"""

TOP_CELLS_BY_MONTH = f"""
SELECT map AS pickup_month, cell_rank, {CELL_COLUMNS}, g_score
FROM {score_cubes(_MONTHLY_COUNTS, f"(SELECT DISTINCT map FROM ({_MONTHLY_COUNTS}))")} WHERE {IS_IN_TOP}
"""

_PASSENGER_COUNTS = f"""
SELECT 0 AS map, {CELL_COLUMNS}, sum({number("passenger_count")}) AS c FROM {typed_trips(end="dropoff")}
WHERE {IN_CUBE} AND {number("passenger_count")} IN (1, 2, 3, 4, 5, 6, 7, 8, 9) GROUP BY ALL
"""

TOP_DROPOFF_CELLS = f"""
SELECT cell_rank, {CELL_COLUMNS}, c AS passengers, g_score FROM {score_cubes(_PASSENGER_COUNTS)} WHERE {IS_IN_TOP}
"""


def _top_sparse_cells(
    cells_sql: str,
    ranges: dict[str, tuple[int, int]],
    size: int,
    sum_alias: str,
    k: int,
) -> str:
    in_bounds = " AND ".join(
        f"cell_{axis} BETWEEN {lower} AND {upper}"
        for axis, (lower, upper) in ranges.items()
    )
    shifted_cols = ", ".join(f"cell_{axis} + d{axis} AS cell_{axis}" for axis in ranges)
    block_size = " * ".join(
        f"if(cell_{axis} IN {bounds}, 2, 3)" for axis, bounds in ranges.items()
    )
    keys = ", ".join(f"cell_{axis}" for axis in ranges)
    return f"""
    WITH counts AS (SELECT *, count(*) AS c FROM ({cells_sql}) WHERE {in_bounds} GROUP BY ALL),
    moments AS (SELECT sum(c) / {size} AS mean, sqrt(sum(c * c) / {size} - mean * mean) AS s FROM counts),
    shares AS (SELECT {shifted_cols}, c FROM counts, {CUBE_OFFSETS if "z" in ranges else PLANE_OFFSETS}),
    blocks AS (SELECT {keys}, sum(c)::BIGINT AS l, {block_size} AS w FROM shares WHERE {in_bounds} GROUP BY {keys})
    SELECT row_number() OVER (ORDER BY g_score DESC, {keys})::INT AS cell_rank, {keys}, l AS {sum_alias}, g_score
    FROM (SELECT *, {gi_star(size)} AS g_score FROM blocks, moments) WHERE s > 0 QUALIFY cell_rank <= {k}
    """


_STREET_HOURS = f"""
SELECT floor(x / 1e-3)::BIGINT AS cell_x, floor(y / 1e-3)::BIGINT AS cell_y,
    floor(date_diff('second', TIMESTAMP '2012-01-01', pickup_ts) / 3600)::BIGINT AS cell_z
FROM {TRIPS}
"""

TOP_STREET_HOURS = _top_sparse_cells(
    _STREET_HOURS,
    {"x": (-74500, -73700), "y": (40500, 40900), "z": (0, 2183)},
    701_502_984,
    "block_pickups",
    50,
)

TOP_WORLD_CELLS = _top_sparse_cells(
    f"SELECT {CELL_OF_POINT} FROM {POINTS}",
    {"x": (-18000, 17999), "y": (-9000, 8999)},
    648_000_000,
    "block_points",
    1000,
)
