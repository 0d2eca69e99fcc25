"""DuckDB SQL equivalents of the jobs in ``quadrat.jobs.zones``."""

from quadrat.jobs.inputs_sql import (
    BOXES_TOUCH,
    IN_BOX,
    TRIPS,
    ZONES,
    strip_parens,
    parse_coordinates,
    parse_timestamp,
)

_ZONE_AREA = "abs(x2 - x1) * abs(y2 - y1)"


def zone_counts(trips_sql: str) -> str:
    """Build a query that counts parsed trips per zone rectangle string, omitting empty zones."""
    return f"SELECT rectangle, count(*) AS count FROM {ZONES} JOIN {trips_sql} ON {IN_BOX} GROUP BY ALL"


def _smallest_zones(points_sql: str) -> str:
    return f"""(
        SELECT x, y, first(zone_id ORDER BY {_ZONE_AREA}, zone_id) AS zone_id, count(*) AS zone_matches
        FROM (SELECT DISTINCT x, y FROM {points_sql}) JOIN {ZONES} ON {IN_BOX} GROUP BY ALL
    )"""


ZONE_COUNTS = zone_counts(TRIPS)

SORTED_ZONE_COUNTS = f"{ZONE_COUNTS} ORDER BY rectangle"

NUMBERED_ZONE_COUNTS = f"SELECT *, row_number() OVER (ORDER BY rectangle)::INT AS line_no FROM ({ZONE_COUNTS})"

ZONE_DENSITIES = f"""
SELECT *, CASE WHEN density IS NOT NULL THEN rank() OVER (ORDER BY density DESC NULLS LAST) END::INT AS density_rank
FROM (
    SELECT zone_id, count(trip_id) AS pickups, {_ZONE_AREA} AS area, pickups / nullif(area, 0) AS density
    FROM {ZONES} LEFT JOIN {TRIPS} ON {IN_BOX} GROUP BY zone_id, area
)
"""

ZONE_SCORES = f"""
WITH units AS (
    SELECT rectangle, min_x, min_y, max_x, max_y, count(trip_id) AS pickups
    FROM (SELECT DISTINCT * EXCLUDE (zone_id) FROM {ZONES}) LEFT JOIN {TRIPS} ON {IN_BOX} GROUP BY ALL
), blocks AS (
    SELECT a.rectangle, a.pickups, count(*) AS w, sum(b.pickups) AS l
    FROM units a JOIN units b ON {BOXES_TOUCH} GROUP BY ALL
), moments AS (SELECT count(*) AS n, avg(pickups) AS mean, stddev_pop(pickups) AS s FROM units)
SELECT rectangle, pickups, w AS neighbors,
    CASE WHEN s > 0 AND w < n THEN (l - mean * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS g_score
FROM blocks, moments
"""

PICKUP_ZONES = f"""
SELECT trip_id, zone_id, coalesce(zone_matches, 0) AS zone_matches
FROM {TRIPS} LEFT JOIN {_smallest_zones(TRIPS)} USING (x, y)
"""

ZONE_FLOWS = f"""
WITH rides AS MATERIALIZED (
    SELECT x, y, {parse_coordinates(strip_parens("dropoff_point"), "to_x", "to_y")},
        date_diff('second', pickup_ts, {parse_timestamp("dropoff_time")}) AS seconds
    FROM {TRIPS}
)
SELECT a.zone_id AS from_zone_id, b.zone_id AS to_zone_id, count(*) AS trip_count,
    median(seconds::DOUBLE) FILTER (seconds > 0) AS median_seconds
FROM rides
JOIN {_smallest_zones("rides")} a USING (x, y)
JOIN {_smallest_zones("(SELECT to_x AS x, to_y AS y FROM rides)")} b ON to_x = b.x AND to_y = b.y
GROUP BY ALL
"""

DAILY_TOP_ZONES = f"""
WITH counts AS (
    SELECT pickup_date, rectangle, count(*) AS count FROM {ZONES} JOIN {TRIPS} ON {IN_BOX}
    WHERE pickup_ts IS NOT NULL GROUP BY ALL
)
SELECT a.pickup_date,
    row_number() OVER (PARTITION BY a.pickup_date ORDER BY a.count DESC, a.rectangle)::INT AS zone_rank,
    a.rectangle, a.count, a.count - coalesce(b.count, 0) AS count_change
FROM counts a LEFT JOIN counts b ON a.rectangle = b.rectangle AND a.pickup_date = b.pickup_date + 1
QUALIFY zone_rank <= 10
"""

ZONE_WEEK_PROFILES = f"""
WITH used AS (
    SELECT x, y, isodow(pickup_ts)::INT AS day_of_week, hour(pickup_ts)::INT AS hour_of_day
    FROM {TRIPS} WHERE x IS NOT NULL AND pickup_ts IS NOT NULL
), overall AS (
    SELECT day_of_week, hour_of_day, count(*) / (SELECT count(*) FROM used) AS usual FROM used GROUP BY 1, 2
), counts AS (
    SELECT zone_id, day_of_week, hour_of_day, count(*) AS pickups FROM {ZONES} JOIN used ON {IN_BOX} GROUP BY ALL
)
SELECT counts.*, pickups / sum(pickups) OVER (PARTITION BY zone_id) AS share, share / usual AS lift
FROM counts JOIN overall USING (day_of_week, hour_of_day)
"""
