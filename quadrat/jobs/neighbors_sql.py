"""DuckDB reference queries for ``quadrat.jobs.neighbors``."""

from quadrat.jobs.inputs_sql import (
    PAIR_DISTANCE,
    DISTANCE_FROM_CENTER,
    IN_AREA,
    POINTS,
    SITES,
    STANDS,
    TRIPS,
)

POINTS_NEAREST_CENTER = f"""
SELECT row_number() OVER (ORDER BY distance, point_id)::INT AS near_rank, point_id, distance
FROM (SELECT point_id, {DISTANCE_FROM_CENTER} AS distance FROM {POINTS}) QUALIFY near_rank <= 50
"""

THREE_NEAREST_SITES = f"""
WITH nearest AS (
    SELECT point_id, min({{'distance': {PAIR_DISTANCE}, 'site_id': site_id}}, 3) AS three
    FROM {POINTS} a, {SITES} b GROUP BY ALL
)
SELECT point_id, generate_subscripts(three, 1)::INT AS near_rank,
    unnest(three).site_id AS site_id, unnest(three).distance AS distance
FROM nearest
"""

GREAT_CIRCLE_PAIRS = f"""
SELECT point_id, site_id, 2 * 6371 * asin(sqrt(least(1,
    sin(radians(b.y - a.y) / 2) ^ 2 + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2
))) AS distance_km
FROM {POINTS} a, {SITES} b
WHERE abs(a.x) <= 180 AND abs(a.y) <= 90 AND abs(b.x) <= 180 AND abs(b.y) <= 90 AND distance_km <= 5
"""

PAIRS_BY_RADIUS = f"""
WITH radii(radius_no, radius) AS (VALUES (1, 1e-2), (2, 2e-2), (3, 5e-2), (4, 1e-1), (5, 2e-1)),
near AS (SELECT a.point_id, {PAIR_DISTANCE} AS distance FROM {POINTS} a JOIN {POINTS} b ON {PAIR_DISTANCE} <= 2e-1),
counted AS (SELECT radius_no, point_id, count(*) - 1 AS others FROM radii JOIN near ON distance <= radius GROUP BY ALL)
SELECT radius_no, radius, (coalesce(sum(others), 0) // 2)::BIGINT AS pairs,
    count(*) FILTER (others = 0) AS isolated_points, avg(others) AS mean_neighbors
FROM radii LEFT JOIN counted USING (radius_no) GROUP BY ALL
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE near AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS other FROM {POINTS} a JOIN {POINTS} b ON {PAIR_DISTANCE} <= 2e-2
), cores AS (SELECT point_id FROM near GROUP BY ALL HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT * FROM near WHERE point_id IN (FROM cores) AND other IN (FROM cores)),
reached(point_id, seed) AS (
    SELECT point_id, point_id FROM links GROUP BY point_id HAVING min(other) = point_id
    UNION SELECT other, seed FROM reached JOIN links USING (point_id)
), clusters AS (SELECT point_id AS other, min(seed) AS cluster FROM reached GROUP BY ALL)
SELECT point_id, CASE WHEN count(*) >= 5 THEN 'core' WHEN count(cluster) > 0 THEN 'border' ELSE 'noise' END AS kind,
    min(cluster) AS cluster_id
FROM near LEFT JOIN clusters USING (other) GROUP BY point_id
"""

COMPANION_COUNTS = f"""
WITH used AS MATERIALIZED (
    SELECT DISTINCT trip_id, x, y, epoch(pickup_ts) AS t, floor(t / 300) AS slot
    FROM {TRIPS} WHERE pickup_ts IS NOT NULL AND {IN_AREA}
), around AS MATERIALIZED (SELECT x, y, t, unnest([slot - 1, slot, slot + 1]) AS slot FROM used)
SELECT trip_id, count(*) FILTER (abs(a.t - b.t) <= 300 AND {PAIR_DISTANCE} <= 1e-3) - 1 AS companions
FROM used a JOIN around b USING (slot) GROUP BY ALL
"""

STAND_CATCHMENTS = f"""
WITH places AS (SELECT x, y, count(*) AS trips FROM {TRIPS} WHERE {IN_AREA} GROUP BY ALL),
served AS (
    SELECT trips, min({{'distance': {PAIR_DISTANCE}, 'stand_id': stand_id}}) AS best
    FROM places a, {STANDS} b GROUP BY a.x, a.y, trips
)
SELECT stand_id, coalesce(sum(trips), 0)::BIGINT AS pickups,
    sum(trips * best.distance) / sum(trips) AS mean_distance, max(best.distance) AS max_distance
FROM {STANDS} LEFT JOIN served ON stand_id = best.stand_id GROUP BY ALL
"""
