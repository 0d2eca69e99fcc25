"""DuckDB SQL equivalents of the jobs in ``quadrat.jobs.statements``."""

from quadrat.jobs.inputs_sql import (
    PAIR_DISTANCE,
    IN_BOX,
    STANDS,
    TRIPS,
    ZONES,
    strip_parens,
)

ZONE_PICKUP_PAIRS = f"""
SELECT zone_id, trip_id, rectangle, {strip_parens("pickup_point")} AS point FROM {ZONES} JOIN {TRIPS} ON {IN_BOX}
"""

PICKUPS_NEAR_STANDS = f"""
SELECT stand_id, count(trip_id) AS pickups
FROM stands LEFT JOIN (SELECT stand_id, trip_id FROM {STANDS} a JOIN {TRIPS} b ON {PAIR_DISTANCE} <= 5e-3) USING (stand_id)
GROUP BY ALL
"""

CELL_PROFILES = f"""
SELECT cell_x::INT AS cell_x, cell_y::INT AS cell_y, cell_z::INT AS cell_z, count(*) AS trip_rows,
    count(DISTINCT {strip_parens("pickup_point")}) AS point_texts
FROM {TRIPS} GROUP BY 1, 2, 3
"""
