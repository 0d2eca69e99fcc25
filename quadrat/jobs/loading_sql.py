"""DuckDB reference queries for ``quadrat.jobs.loading``."""

from quadrat.jobs.inputs_sql import (
    IN_AREA,
    RECTANGLES,
    TRIPS,
    strip_parens,
    parse_coordinates,
    with_corners,
    typed_trips,
)

SPLIT_LINES = """(
    SELECT *, string_split(line, ';')[2] AS pickup_time, string_split(line, ';')[6] AS pickup_point FROM trip_lines
)"""

CLASSIFIED_POINTS = f"""
SELECT point_id,
    CASE WHEN coalesce(point, '') = '' THEN 'missing' WHEN x IS NULL THEN 'malformed' ELSE 'ok' END AS status,
    x, y, label
FROM (SELECT *, {parse_coordinates("point")} FROM points)
"""

CLASSIFIED_RECTANGLES = f"""
SELECT rect_id, c.rectangle, CASE
    WHEN coalesce(c.rectangle, '') = '' THEN 'missing'
    WHEN c.x1 + c.y1 + c.x2 + c.y2 IS NULL THEN 'malformed'
    WHEN c.x1 <= c.x2 AND c.y1 <= c.y2 THEN 'ok'
    WHEN c.x1 >= c.x2 AND c.y1 >= c.y2 THEN 'reversed'
    ELSE 'crossed'
END AS status, min_x, min_y, max_x, max_y
FROM {with_corners("rectangles")} c LEFT JOIN {RECTANGLES} USING (rect_id)
"""

CLASSIFIED_TRIP_LINES = f"""
SELECT line_id, file_name, status,
    if(status = 'ok', pickup_ts, NULL) AS pickup_ts, if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y
FROM (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN len(string_split(line, ';')) < 6 THEN 'short'
        WHEN pickup_ts IS NULL THEN 'bad_time'
        WHEN x IS NULL THEN 'bad_point'
        ELSE 'ok'
    END AS status
    FROM {typed_trips(SPLIT_LINES)}
)
"""

VALID_RECTANGLES = (
    f"SELECT rect_id, rectangle, min_x, min_y, max_x, max_y FROM {RECTANGLES}"
)

PICKUP_POINTS = (
    f"SELECT trip_id, {strip_parens('pickup_point')} AS point, x, y FROM {TRIPS}"
)

PICKUP_CALENDAR = f"""
SELECT trip_id, pickup_ts, day(pickup_ts)::INT AS day_of_month, dayofyear(pickup_ts)::INT AS day_of_year FROM {TRIPS}
"""

TRIP_DEFECTS = f"""
SELECT vendor, strftime(received_at, '%Y-%m') AS received_month, count(*) AS trip_rows,
    count(*) - count(DISTINCT trip_id) AS repeated_rows,
    count(*) FILTER (pickup_ts IS NULL) AS bad_times,
    count(*) FILTER (x IS NULL) AS bad_points,
    count(*) FILTER (x = 0 AND y = 0) AS zero_points,
    count(*) FILTER (NOT {IN_AREA}) AS outside_area,
    count(*) FILTER (received_at > pickup_ts + INTERVAL 24 HOUR) AS late_rows
FROM {TRIPS} GROUP BY ALL
"""
