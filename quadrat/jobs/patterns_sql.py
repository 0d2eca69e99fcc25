"""DuckDB SQL equivalents of the jobs in ``quadrat.jobs.patterns``."""

from quadrat.jobs.cube_sql import (
    AREA_CELLS,
    CELL_COLUMNS,
    PLANE_OFFSETS,
    SCORED_CUBE,
    gi_star,
)
from quadrat.jobs.inputs_sql import IN_AREA, IN_QUARTER, TRIPS

QUARTER_DATES = "(SELECT DATE '2012-01-01' + day::INT AS map FROM range(91) days(day))"
DAILY_COUNTS = f"""
SELECT pickup_date AS map, cell_x, cell_y, count(*) AS c FROM {TRIPS}
WHERE {IN_AREA} AND pickup_ts IS NOT NULL GROUP BY ALL
"""
_WEEKLY_COUNTS = f"""
SELECT (pickup_date - DATE '2012-01-01') // 7 + 1 AS map, cell_x, cell_y, count(*) AS c FROM {TRIPS}
WHERE {IN_AREA} AND {IN_QUARTER} GROUP BY ALL
"""


def score_areas(counts_sql: str, periods_sql: str) -> str:
    """Build a subquery that scores every cell in the area per period (``map``) from its cell counts (``c``)."""
    return f"""(
        WITH dense AS MATERIALIZED (
            SELECT map, cell_x, cell_y, coalesce(c, 0) AS c
            FROM (FROM {periods_sql}, {AREA_CELLS}) LEFT JOIN ({counts_sql}) USING (map, cell_x, cell_y)
        ), moments AS (SELECT map, avg(c) AS mean, stddev_pop(c) AS s FROM dense GROUP BY ALL),
        blocks(map, cell_x, cell_y, l, w) AS (
            SELECT map, cell_x + dx, cell_y + dy, sum(c)::BIGINT, count(*) FROM dense, {PLANE_OFFSETS} GROUP BY ALL
        )
        SELECT *, {gi_star(3_321)} AS g_score
        FROM dense JOIN blocks USING (map, cell_x, cell_y) JOIN moments USING (map)
    )"""


SCORED_DAYS = score_areas(DAILY_COUNTS, QUARTER_DATES)

LOCAL_MORAN = f"""
SELECT {CELL_COLUMNS}, c AS pickups, z * around AS moran_i, if(z > 0, 'H', 'L') || if(around > 0, 'H', 'L') AS quadrant
FROM (SELECT *, (c - mean) / s AS z, ((l - c) / (w - 1) - mean) / s AS around FROM {SCORED_CUBE} WHERE s > 0)
"""

DAILY_MORAN = f"""
SELECT map AS pickup_date, sum(c)::BIGINT AS pickups,
    3321 / sum(w - 1) * sum((c - mean) * (l - c - (w - 1) * mean)) / nullif(sum((c - mean) ^ 2), 0) AS moran_i
FROM {score_areas(DAILY_COUNTS, f"(SELECT DISTINCT map FROM ({DAILY_COUNTS}))")} GROUP BY map
"""

HOT_REGIONS = f"""
WITH RECURSIVE hot AS MATERIALIZED (SELECT * FROM {SCORED_CUBE} WHERE g_score > 2.58),
links AS MATERIALIZED (
    SELECT a.cell_rank, b.cell_rank AS other FROM hot a JOIN hot b
    ON abs(a.cell_x - b.cell_x) + abs(a.cell_y - b.cell_y) + abs(a.cell_z - b.cell_z) <= 1
), reached(cell_rank, seed) AS (
    SELECT cell_rank, cell_rank FROM links GROUP BY cell_rank HAVING min(other) = cell_rank
    UNION SELECT other, seed FROM reached JOIN links USING (cell_rank)
), regions AS (
    SELECT peak, count(*) AS cells, sum(c)::BIGINT AS pickups,
        min(cell_z)::INT AS first_day, max(cell_z)::INT AS last_day
    FROM (SELECT cell_rank, min(seed) AS peak FROM reached GROUP BY ALL) JOIN hot USING (cell_rank) GROUP BY ALL
)
SELECT {CELL_COLUMNS}, g_score AS peak_score, regions.* EXCLUDE (peak) FROM regions JOIN hot ON peak = cell_rank
"""

HOT_SPOT_TRENDS = f"""
WITH days AS MATERIALIZED (
    SELECT *, count(*) FILTER (g_score > 1.96) OVER (PARTITION BY cell_x, cell_y) AS hot_days
    FROM {SCORED_DAYS} QUALIFY hot_days > 0
), signs AS (
    SELECT cell_x, cell_y, a.hot_days::INT AS hot_days, sum(sign(b.l - a.l))::INT AS trend_s
    FROM days a JOIN days b USING (cell_x, cell_y) WHERE a.map < b.map GROUP BY ALL
), variances AS (
    SELECT cell_x, cell_y, (91 * 90 * 187 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
    FROM (SELECT cell_x, cell_y, l, count(*) AS t FROM days GROUP BY ALL) GROUP BY ALL
)
SELECT signs.*, if(trend_s = 0, 0, (trend_s - sign(trend_s)) / sqrt(v)) AS trend_z,
    CASE WHEN trend_z > 1.96 THEN 'rising' WHEN trend_z < -1.96 THEN 'fading' ELSE 'steady' END AS trend
FROM signs JOIN variances USING (cell_x, cell_y)
"""

WEEKLY_HOT_SET_OVERLAPS = f"""
WITH weeks AS (SELECT week::INT AS map FROM range(1, 14) numbers(week)),
hot AS MATERIALIZED (
    SELECT map, cell_x, cell_y FROM {score_areas(_WEEKLY_COUNTS, "weeks")} WHERE s > 0
    QUALIFY row_number() OVER (PARTITION BY map ORDER BY g_score DESC, cell_x, cell_y) <= 50
), members AS (
    SELECT a.map AS week_a, b.map AS week_b, cell_x, cell_y, count(cell_x) AS weeks_hot
    FROM weeks a JOIN weeks b ON a.map < b.map LEFT JOIN hot ON hot.map IN (a.map, b.map) GROUP BY ALL
)
SELECT week_a, week_b, (count(*) FILTER (weeks_hot = 2))::INT AS shared_cells,
    shared_cells / nullif(count(cell_x), 0) AS jaccard
FROM members GROUP BY week_a, week_b
"""

WEEKDAY_SURGES = f"""
SELECT *, (pickups - usual) / sqrt(usual + 1) AS surge
FROM (
    SELECT cell_x, cell_y, map AS pickup_date, c AS pickups, median(c::DOUBLE) OVER (
        PARTITION BY cell_x, cell_y, isodow(map)
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS usual
    FROM {SCORED_DAYS}
)
WHERE surge > 3
"""
