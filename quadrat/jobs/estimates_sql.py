"""DuckDB reference queries for the exact values that ``quadrat.jobs.estimates`` computes or approximates."""

from quadrat.jobs.inputs_sql import PAIR_DISTANCE, IN_BOX, POINTS, TRIPS, ZONES

FREQUENT_SPOTS = f"""
SELECT x, y, count(*) AS pickup_estimate FROM {TRIPS} WHERE x IS NOT NULL
GROUP BY x, y QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""

PAIRS_BY_DISTANCE = f"""
SELECT unnest([count(*) FILTER (d <= 1e-1), count(*) FILTER (d <= 1), count(*) FILTER (d <= 10)]) AS pairs
FROM (SELECT {PAIR_DISTANCE} AS d FROM {POINTS} a, {POINTS} b)
"""

DISTINCT_SPOTS = f"""
SELECT zone_id, period_name, count(DISTINCT (x, y)) AS spots
FROM (
    SELECT zone_id, x, y, unnest([strftime(pickup_ts, '%Y-%m'), 'all']) AS period_name
    FROM {ZONES} JOIN {TRIPS} ON {IN_BOX} WHERE pickup_ts IS NOT NULL
)
GROUP BY ALL
"""
