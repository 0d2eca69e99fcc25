"""DuckDB reference queries for ``quadrat.jobs.maps``."""

from quadrat.jobs.cube_sql import AREA_CELLS, PLANE_OFFSETS
from quadrat.jobs.inputs_sql import PAIR_DISTANCE, IN_AREA, TRIPS

_STREET_TILES = f"""
SELECT floor(x / 1e-3)::BIGINT AS tile_x, floor(y / 1e-3)::BIGINT AS tile_y, count(*) AS c
FROM {TRIPS} WHERE {IN_AREA} GROUP BY ALL
"""

TILE_PYRAMID = f"""
SELECT level::INT AS zoom_level, floor(t.tile_x / 2 ^ level)::BIGINT AS tile_x,
    floor(t.tile_y / 2 ^ level)::BIGINT AS tile_y, sum(c)::BIGINT AS pickups, max(c) AS peak_pickups
FROM ({_STREET_TILES}) t, range(8) levels(level) GROUP BY 1, 2, 3
"""

KERNEL_DENSITY = f"""
WITH centers AS (SELECT *, (cell_x + 5e-1) * 1e-2 AS x, (cell_y + 5e-1) * 1e-2 AS y FROM {AREA_CELLS}),
sums AS (
    SELECT a.cell_x, a.cell_y, sum(3 / (pi() * 4e-4) * (1 - {PAIR_DISTANCE} ^ 2 / 4e-4) ^ 2) AS total
    FROM centers a LEFT JOIN (SELECT x, y FROM {TRIPS}) b ON {PAIR_DISTANCE} < 2e-2 GROUP BY ALL
)
SELECT cell_x, cell_y, if(total >= 1e-6, total, 0) AS density FROM sums
"""

BASINS = f"""
WITH RECURSIVE tiles AS ({_STREET_TILES}),
steps AS MATERIALIZED (SELECT tile_x, tile_y, tile_x + dx AS next_x, tile_y + dy AS next_y FROM tiles, {PLANE_OFFSETS}),
around AS (SELECT steps.*, c FROM steps JOIN tiles b ON b.tile_x = next_x AND b.tile_y = next_y),
heights AS (SELECT tile_x, tile_y, sum(c)::BIGINT AS height FROM around GROUP BY ALL),
leads AS MATERIALIZED (
    SELECT a.tile_x, a.tile_y, next_x, next_y, a.tile_x = next_x AND a.tile_y = next_y AS is_peak
    FROM around a JOIN heights b ON b.tile_x = next_x AND b.tile_y = next_y
    QUALIFY row_number() OVER (PARTITION BY a.tile_x, a.tile_y ORDER BY height DESC, next_x, next_y) = 1
), downhill AS (
    SELECT tile_x, tile_y, tile_x AS peak_x, tile_y AS peak_y, 0 AS hops FROM leads WHERE is_peak
    UNION ALL
    SELECT l.tile_x, l.tile_y, peak_x, peak_y, hops + 1
    FROM downhill d JOIN leads l ON next_x = d.tile_x AND next_y = d.tile_y WHERE NOT is_peak
)
SELECT * FROM heights JOIN downhill USING (tile_x, tile_y)
"""

QUADTREE_LEAVES = f"""
WITH RECURSIVE used AS (SELECT x, y FROM {TRIPS} WHERE x >= -180 AND x < 180 AND y >= -90 AND y < 90),
descent AS (
    SELECT x, y, 0 AS depth, 0::BIGINT AS tile_x, 0::BIGINT AS tile_y,
        -180e0 AS min_x, -90e0 AS min_y, 180e0 AS max_x, 90e0 AS max_y
    FROM used
    UNION ALL
    SELECT x, y, depth + 1, 2 * tile_x + (x >= mid_x)::INT, 2 * tile_y + (y >= mid_y)::INT,
        if(x >= mid_x, mid_x, min_x), if(y >= mid_y, mid_y, min_y),
        if(x >= mid_x, max_x, mid_x), if(y >= mid_y, max_y, mid_y)
    FROM (
        SELECT *, (min_x + max_x) / 2 AS mid_x, (min_y + max_y) / 2 AS mid_y FROM descent WHERE depth < 20
        QUALIFY count(*) OVER (PARTITION BY tile_x, tile_y) > (SELECT count(*) / 200 FROM used)
    )
)
SELECT * EXCLUDE (x, y), count(*) AS pickups FROM descent
GROUP BY ALL HAVING depth = 20 OR count(*) <= (SELECT count(*) / 200 FROM used)
"""
