"""DuckDB SQL equivalents of the jobs in ``quadrat.jobs.searches``."""

from quadrat.jobs.inputs_sql import (
    PAIR_DISTANCE,
    DISTANCE_FROM_CENTER,
    IN_BOX,
    IN_WINDOW,
    POINTS,
    RECTANGLES,
    SITES,
    with_corners,
    number,
)

POINTS_IN_WINDOW = (
    f"SELECT point_id, point, label, x, y FROM {POINTS} WHERE {IN_WINDOW}"
)

POINTS_NEAR_CENTER = f"SELECT point_id, point, label, {DISTANCE_FROM_CENTER} AS distance FROM {POINTS} WHERE distance <= 1"

RECTANGLE_POINT_PAIRS = f"SELECT rect_id, point_id, rectangle, point FROM {RECTANGLES} JOIN {POINTS} ON {IN_BOX}"

POINT_SITE_PAIRS = f"SELECT point_id, site_id, {PAIR_DISTANCE} AS distance FROM {POINTS} a JOIN {SITES} b ON {PAIR_DISTANCE} <= 1e-1"

NEIGHBOR_PAIRS = f"""
SELECT a.point_id AS left_id, b.point_id AS right_id FROM {POINTS} a JOIN {POINTS} b ON {PAIR_DISTANCE} <= 1e-1
"""

RESULT_COUNTS = f"""
SELECT 'rangequery' AS query, count(*) AS count FROM ({POINTS_IN_WINDOW})
UNION ALL SELECT 'rangejoinquery', count(*) FROM ({RECTANGLE_POINT_PAIRS})
UNION ALL SELECT 'distancequery', count(*) FROM ({POINTS_NEAR_CENTER})
UNION ALL SELECT 'distancejoinquery', count(*) FROM ({NEIGHBOR_PAIRS})
"""

SITE_PAIR_REPORT_LINES = f"""
SELECT 'distancejoinquery' AS line UNION ALL SELECT count(*)::VARCHAR FROM ({POINT_SITE_PAIRS})
"""

REQUEST_ANSWERS = f"""
WITH split AS (
    SELECT request_id, translate(query_name, 'ACDEGINQRSTUY', 'acdeginqrstuy') AS kind,
        regexp_extract_all(coalesce(params, ''), '[^ ]+') AS words
    FROM query_requests
), judged AS (
    SELECT *, {number("words[2]")} AS reach, CASE
        WHEN kind IS NULL OR kind NOT IN ('rangequery', 'distancequery') THEN 'unknown_name'
        WHEN len(words) <> if(kind = 'rangequery', 1, 2) THEN 'wrong_arity'
        WHEN if(kind = 'rangequery', x1 + y1 + x2 + y2, x1 + y1 + reach) IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM {with_corners("split", "words[1]")}
)
SELECT request_id, status, CASE WHEN status = 'ok' THEN count(point_id) END AS result_count
FROM judged LEFT JOIN {POINTS} ON CASE
    WHEN kind = 'rangequery'
    THEN (x BETWEEN x1 AND x2 AND y BETWEEN y1 AND y2) OR (x BETWEEN x2 AND x1 AND y BETWEEN y2 AND y1)
    ELSE sqrt((x - x1) * (x - x1) + (y - y1) * (y - y1)) <= reach
END
GROUP BY request_id, status
"""
