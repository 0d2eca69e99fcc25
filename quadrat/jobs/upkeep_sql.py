"""DuckDB SQL equivalents of the jobs in ``quadrat.jobs.upkeep``."""

from quadrat.jobs.inputs_sql import IN_AREA, IN_WINDOW, POINTS, typed_trips
from quadrat.jobs.zones_sql import zone_counts

DISTINCT_TRIPS = typed_trips("(SELECT DISTINCT * FROM trips)")

MONTHLY_PICKUPS = f"""
SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS pickups, min(pickup_ts) AS first_pickup,
    max(pickup_ts) AS last_pickup, count(*) FILTER ({IN_AREA}) AS in_area
FROM {DISTINCT_TRIPS} WHERE x IS NOT NULL AND pickup_ts IS NOT NULL GROUP BY ALL
"""

DAILY_CELL_COUNTS = f"""
SELECT pickup_date, cell_x, cell_y, count(*) AS pickups, max(received_at) AS last_received_at
FROM {DISTINCT_TRIPS} WHERE {IN_AREA} AND pickup_ts IS NOT NULL GROUP BY ALL
"""

TILE_DIRECTORY = f"""
SELECT floor(x)::BIGINT AS tile_x, floor(y)::BIGINT AS tile_y, count(*) AS point_count,
    min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y, count(*) FILTER ({IN_WINDOW}) AS window_points
FROM {POINTS} GROUP BY ALL
"""

CORRECTED_PICKUPS = """
WITH winners AS (
    SELECT * FROM trip_fixes WHERE fix_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC, fix_id DESC) = 1
)
SELECT trip_id, pickup_time, pickup_point, fix_id FROM winners WHERE fix_kind = 'upsert'
UNION SELECT trip_id, pickup_time, pickup_point, NULL FROM trips ANTI JOIN winners USING (trip_id)
"""

CORRECTED_ZONE_COUNTS = f"""
SELECT rectangle, coalesce(a.count, 0) AS count_before, coalesce(b.count, 0) AS count_after,
    count_after - count_before AS count_change
FROM ({zone_counts(DISTINCT_TRIPS)}) a
FULL JOIN ({zone_counts(typed_trips(f"({CORRECTED_PICKUPS})"))}) b USING (rectangle)
"""
