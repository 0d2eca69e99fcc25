"""Spatial jobs written in Spark SQL over the raw tables, using the functions in ``quadrat.functions.sql``.

Each spatial predicate is combined with a grid cell join key, which turns a cross join into an equi-join.
Values are passed as bound parameters, never interpolated into the SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit

from quadrat.functions.sql import register_sql_functions
from quadrat.functions.text import number_argument
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.sizing import estimate_row_bytes
from quadrat.settings import BROADCAST_BYTES
from quadrat.sources.tables import Source, read_table

ZONE_CELL_STATEMENT = (
    "SELECT zone_id, rectangle, rectangle_cells(rectangle) AS cells FROM {zones}"
)
STAND_CELL_STATEMENT = "SELECT stand_id, point AS stand, circle_cells(point, :reach) AS cells FROM {stands}"

# Join each trip to the shapes whose bounding box contains its pickup `point`.
_CANDIDATES = """(
    SELECT *
    FROM (
        SELECT *, floor(x / size) AS cell_x, floor(y / size) AS cell_y
        FROM (SELECT trip_id, strip_parens(pickup_point) AS point, parse_point(strip_parens(pickup_point)) AS place
            FROM {trips})
        LATERAL VIEW inline(array(place)) AS x, y
        LATERAL VIEW explode(CAST(:sizes AS ARRAY<DOUBLE>)) AS size
    )
    JOIN {listed} USING (size, cell_x, cell_y)
    WHERE x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
)"""

ZONE_PICKUP_STATEMENT = f"""
SELECT zone_id, trip_id, rectangle, point FROM {_CANDIDATES} WHERE ST_Contains(rectangle, point)
"""

STAND_PICKUP_STATEMENT = f"""
SELECT stand_id, sum(trips) AS pickups
FROM (
    SELECT stand_id, 1 AS trips FROM {_CANDIDATES} WHERE ST_Within(stand, point, :reach)
    UNION ALL
    SELECT stand_id, 0 FROM {{stands}}
)
GROUP BY stand_id
"""

TRIP_CELL_STATEMENT = """
SELECT cell_x, cell_y, cell_z, count(*) AS trip_rows, count(DISTINCT point) AS point_texts
FROM (
    SELECT CalculateX(pickup_point) AS cell_x, CalculateY(pickup_point) AS cell_y, CalculateZ(pickup_time) AS cell_z,
        strip_parens(pickup_point) AS point
    FROM {trips}
)
GROUP BY cell_x, cell_y, cell_z
"""


def sql_contains(spark: SparkSession, source: Source) -> DataFrame:
    """Join each zone to the pickups it contains."""
    register_sql_functions(spark)
    zone_cells, cell_sizes = _listed(
        spark.sql(ZONE_CELL_STATEMENT, zones=read_table(spark, source, "zones"))
    )
    trips = ensure_parallelism(read_table(spark, source, "trips"))
    return spark.sql(
        ZONE_PICKUP_STATEMENT, {"sizes": cell_sizes}, listed=zone_cells, trips=trips
    )


def sql_within(spark: SparkSession, source: Source, reach: float = 0.005) -> DataFrame:
    """Count the pickups within distance ``reach`` of each stand. Only the per-stand totals are shuffled."""
    register_sql_functions(spark)
    stands = read_table(spark, source, "stands")
    trips = read_table(spark, source, "trips")
    params = {"reach": number_argument(reach)}
    stand_cells, cell_sizes = _listed(
        spark.sql(STAND_CELL_STATEMENT, params, stands=stands)
    )
    return spark.sql(
        STAND_PICKUP_STATEMENT,
        {**params, "sizes": cell_sizes},
        listed=stand_cells,
        stands=stands,
        trips=trips,
    )


def sql_trip_cells(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and distinct point strings per cell, including cells outside the cube and invalid values."""
    register_sql_functions(spark)
    return spark.sql(TRIP_CELL_STATEMENT, trips=read_table(spark, source, "trips"))


def _listed(shapes: DataFrame) -> tuple[DataFrame, Column]:
    """Return the exploded ``cells``, with a broadcast hint if they are small enough, and the distinct cell sizes."""
    shape_cells = shapes.selectExpr("* EXCEPT (cells)", "inline(cells)")
    cell_sizes, estimated_bytes = shape_cells.agg(
        collect_set("size"), F.sum(estimate_row_bytes(shape_cells))
    ).first()
    can_broadcast = (estimated_bytes or 0) <= BROADCAST_BYTES.of(shape_cells)
    return shape_cells.hint("broadcast" if can_broadcast else "merge"), lit(
        sorted(cell_sizes)
    )
