"""DuckDB reference queries for ``quadrat.jobs.areas``."""

from quadrat.jobs.inputs_sql import (
    BOXES_TOUCH,
    FENCES,
    IN_BOX,
    POINTS,
    RECTANGLES,
    TRIPS,
)

RANKED_RECTANGLE_COUNTS = f"""
SELECT rect_id, count(point_id) AS point_count, rank() OVER (ORDER BY count(point_id) DESC) AS hot_rank
FROM {RECTANGLES} LEFT JOIN {POINTS} ON {IN_BOX} GROUP BY rect_id
"""

UNCOVERED_POINTS = (
    f"SELECT point_id, x, y FROM {POINTS} ANTI JOIN {RECTANGLES} ON {IN_BOX}"
)

OVERLAPPING_RECTANGLES = f"""
SELECT a.rect_id AS left_id, b.rect_id AS right_id,
    (least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x)) * (least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y))
    AS overlap_area
FROM {RECTANGLES} a JOIN {RECTANGLES} b ON {BOXES_TOUCH} AND a.rect_id < b.rect_id
"""

RECTANGLE_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.rect_id, b.rect_id AS other FROM {RECTANGLES} a JOIN {RECTANGLES} b ON {BOXES_TOUCH}
), reached(rect_id, seed) AS (
    SELECT rect_id, rect_id FROM links GROUP BY rect_id HAVING min(other) = rect_id
    UNION SELECT other, seed FROM reached JOIN links USING (rect_id)
)
SELECT rect_id, min(seed) AS group_id, count(*) OVER (PARTITION BY min(seed)) AS group_size
FROM reached GROUP BY rect_id
"""

TILE_COVERAGE = f"""
WITH pieces AS MATERIALIZED (
    SELECT tile_x, tile_y, greatest(min_x, tile_x) AS west, least(max_x, tile_x + 1) AS east,
        greatest(min_y, tile_y) AS south, least(max_y, tile_y + 1) AS north
    FROM {RECTANGLES}
        JOIN range(-180, 180) xs(tile_x) ON min_x < tile_x + 1 AND max_x > tile_x
        JOIN range(-90, 90) ys(tile_y) ON min_y < tile_y + 1 AND max_y > tile_y
    WHERE west < east AND south < north
), slabs AS (
    SELECT *, lead(x) OVER (PARTITION BY tile_x, tile_y ORDER BY x) - x AS width
    FROM (SELECT DISTINCT tile_x, tile_y, unnest([west, east]) AS x FROM pieces)
), patches AS (
    SELECT tile_x, tile_y, width * (lead(y) OVER upward - y) AS area, sum(step) OVER upward AS depth
    FROM (
        SELECT tile_x, tile_y, x, width, unnest([south, north]) AS y, unnest([1, -1]) AS step
        FROM slabs JOIN pieces USING (tile_x, tile_y) WHERE west <= x AND x < east
    )
    WINDOW upward AS (PARTITION BY tile_x, tile_y, x ORDER BY y)
)
SELECT tile_x, tile_y, rectangle_rows,
    fsum(if(depth > 0, area, 0)) AS covered_area, fsum(if(depth > 1, area, 0)) AS overlap_area
FROM patches JOIN (SELECT tile_x, tile_y, count(*) AS rectangle_rows FROM pieces GROUP BY ALL) USING (tile_x, tile_y)
GROUP BY ALL
"""

FENCE_HITS = f"""
SELECT fence_id, trip_id, pickup_ts, x, y
FROM {FENCES} JOIN {TRIPS} ON {IN_BOX}
    AND pickup_ts >= coalesce(starts_at, TIMESTAMP '-infinity') AND pickup_ts < coalesce(ends_at, TIMESTAMP 'infinity')
"""

PICKUPS_PER_FENCE = f"""
SELECT fence_id, count(trip_id) AS pickups, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM geofences LEFT JOIN ({FENCE_HITS}) USING (fence_id) GROUP BY ALL
"""
