"""Exact nearest-neighbour joins with no limit on distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from quadrat.functions.geometry import (
    CENTER_TO_POINT_COLUMNS,
    CENTER_COLUMNS,
    PLANE_AXES,
    Rectangle,
    cell_index,
    center_distance,
    circle_bounding_box,
    max_distance_to_interval,
    min_distance_to_interval,
    length,
)
from quadrat.functions.text import COORDINATE_LIMIT, in_coordinate_range
from quadrat.operators.crowds import (
    TraversalStrategy,
    candidates,
    max_distance_to_node,
    min_distance_to_node,
)
from quadrat.operators.filters import inside
from quadrat.operators.ranking import top_ranked
from quadrat.plans.lineage import eager_checkpoint, materialize_to_parquet
from quadrat.plans.sizing import fits_broadcast
from quadrat.plans.skew import balanced_join

UNBOUNDED_RADIUS = 4 * COORDINATE_LIMIT
# Candidates have to be sorted, not just filtered, so tree traversal of a dense cell pays off even for a few circles.
CIRCLE_COUNT_THRESHOLD = 4
# Up to this many sites are indexed by tile. RASTER_SIDES gives the tiles per side at each refinement level.
MAX_RASTER_SITES = 20_000
RASTER_SIDES = (4, 16, 128)
# Tolerance, as a fraction of the tile side, for points that floating-point error puts just outside their tile.
_TILE_MARGIN = 1e-3


def nearest_join(
    points: DataFrame, sites: DataFrame, site_key: str, k: int
) -> DataFrame:
    """Join each point to its ``k`` nearest sites, adding ``near_rank``, ``site_key`` and ``distance``.

    Ties go to the lower key. Each distinct position first gets a search radius known to contain ``k`` sites, and one
    join of these circles with the sites then finds the nearest. If a circle covers a dense cluster, as it does for a
    remote point, its radius is tightened during tree traversal.
    """
    is_valid = in_coordinate_range(PLANE_AXES)
    ranked_sites = top_ranked(
        sites.filter(is_valid).select(site_key, *PLANE_AXES),
        [site_key],
        k,
        "_copy",
        by=PLANE_AXES,
    )
    candidate_sites = eager_checkpoint(
        ranked_sites.selectExpr(site_key, *PLANE_AXES, "1L AS weight")
    )
    circles = eager_checkpoint(
        _build_search_circles(
            points.filter(is_valid).select(*PLANE_AXES).distinct(), candidate_sites, k
        )
    )

    def tighten_radius(pairs: DataFrame) -> DataFrame:
        radius_bound = F.min(when(col("weight") >= k, max_distance_to_node())).over(
            Window.partitionBy(*CENTER_COLUMNS)
        )
        within_radius = min_distance_to_node() <= col("radius")
        return materialize_to_parquet(
            pairs.filter(within_radius)
            .withColumn("radius", least("radius", radius_bound))
            .filter(within_radius)
        )

    strategy = TraversalStrategy(
        tighten_radius, settled=lit(False), few_shapes=CIRCLE_COUNT_THRESHOLD
    )
    candidate_pairs = candidates(
        circles.withColumns(circle_bounding_box(col("radius"))),
        candidate_sites,
        strategy,
    )
    pairs_in_radius = candidate_pairs.withColumn("distance", center_distance()).filter(
        "distance <= radius"
    )
    site_distances = pairs_in_radius.select(
        *CENTER_COLUMNS, site_key, "distance"
    ).withColumnsRenamed(CENTER_TO_POINT_COLUMNS)
    nearest = eager_checkpoint(
        top_ranked(
            site_distances, ["distance", site_key], k, "near_rank", by=PLANE_AXES
        )
    )
    return balanced_join(points, nearest, PLANE_AXES).select(
        *points.columns, "near_rank", site_key, "distance"
    )


def with_nearest_site(
    points: DataFrame, sites: DataFrame, site_key: str, extent: Rectangle
) -> DataFrame:
    """Like ``nearest_join`` with ``k = 1``, optimized for very many points inside ``extent`` and few sites.

    The extent is split into tiles, each mapped to the few sites that can be nearest to a point in it. That lookup
    table is broadcast to avoid shuffling the points. Falls back to ``nearest_join`` if there are too many sites.
    Either way, points with null coordinates are dropped, and a point outside the extent fails the job.
    """
    points = _assert_within_extent(points, extent)
    sites = eager_checkpoint(
        sites.groupBy(*PLANE_AXES).agg(F.min(site_key).alias(site_key))
    )
    if sites.count() <= MAX_RASTER_SITES:
        tile_sites = eager_checkpoint(_candidate_sites_by_tile(sites, site_key, extent))
        if fits_broadcast(tile_sites):
            return _nearest_by_tile(points, tile_sites, site_key, extent)
    return nearest_join(points, sites, site_key, 1).drop("near_rank")


def _assert_within_extent(points: DataFrame, extent: Rectangle) -> DataFrame:
    dx, dy = (
        size * _TILE_MARGIN / 2
        for size in _tile_size(extent, RASTER_SIDES[-1]).values()
    )
    is_inside = inside(
        Rectangle(
            extent.min_x - dx, extent.min_y - dy, extent.max_x + dx, extent.max_y + dy
        )
    )
    error_message = format_string(
        f"the point %s,%s is outside the extent {tuple(extent)}", *PLANE_AXES
    )
    return points.filter(
        when(~is_inside, raise_error(error_message)).otherwise(is_inside)
    )


def _build_search_circles(positions: DataFrame, sites: DataFrame, k: int) -> DataFrame:
    """Set each position's search radius to the distance of the k-th nearest of its neighbouring sites in Z-order."""
    combined = positions.unionByName(
        sites.selectExpr(*PLANE_AXES, "struct(x, y) AS _site"), allowMissingColumns=True
    )
    partitioned = (
        combined.withColumns(_z_order())
        .repartitionByRange("_coarse", "_fine")
        .withColumn("_stretch", spark_partition_id())
    )
    window_clause = "IGNORE NULLS OVER (PARTITION BY _stretch ORDER BY _coarse, _fine)"
    neighbours = [
        f"{func}(_site, {offset}) {window_clause}"
        for func in ("lag", "lead")
        for offset in range(1, k + 1)
    ]
    distances = "transform(array_compact(_beside), s -> sqrt((s.x - x) * (s.x - x) + (s.y - y) * (s.y - y)))"
    radius = f"coalesce(get(sort_array({distances}), {k - 1}), {UNBOUNDED_RADIUS}D)"
    return (
        partitioned.selectExpr("*", f"array({', '.join(neighbours)}) AS _beside")
        .filter("_site IS NULL")
        .selectExpr("x AS center_x", "y AS center_y", f"{radius} AS radius")
    )


def _z_order() -> dict[str, Column]:
    """Return the Z-order (Morton) code of ``x, y`` as two longs. Parsing bits as base 4 spaces them for interleaving."""
    x, y = (f"floor(({axis} + {COORDINATE_LIMIT}D) * {2**30})" for axis in PLANE_AXES)
    words = {"_coarse": f"DIV {2**28}", "_fine": f"% {2**28}"}
    return {
        name: expr(
            f"2 * bigint(conv(bin({x} {word}), 4, 10)) + bigint(conv(bin({y} {word}), 4, 10))"
        )
        for name, word in words.items()
    }


def _tile_size(extent: Rectangle, tiles_per_side: int) -> dict[str, float]:
    return {
        "x": (extent.max_x - extent.min_x) / tiles_per_side,
        "y": (extent.max_y - extent.min_y) / tiles_per_side,
    }


def _candidate_sites_by_tile(
    sites: DataFrame, site_key: str, extent: Rectangle
) -> DataFrame:
    """Assign sites to successively finer tiles, pruning a site when another is nearer to every point in the tile."""
    origin = {"x": extent.min_x, "y": extent.min_y}
    tile_sites = sites.selectExpr("*", "0L AS _tile_x", "0L AS _tile_y")
    for coarse, fine in zip((1, *RASTER_SIDES), RASTER_SIDES):
        split_factor, intervals = fine // coarse, []
        for axis, size in _tile_size(extent, fine).items():
            tile_col = f"_tile_{axis}"
            children = expr(
                f"sequence({tile_col} * {split_factor}, {tile_col} * {split_factor} + {split_factor - 1})"
            )
            tile_sites = tile_sites.withColumn(tile_col, explode(children))
            edges = (-_TILE_MARGIN, 1 + _TILE_MARGIN)
            lower, upper = (
                expr(f"{origin[axis]}D + ({tile_col} + {edge}D) * {size}D")
                for edge in edges
            )
            intervals.append((col(axis), lower, upper))
        min_distance = length(
            *[min_distance_to_interval(*interval) for interval in intervals]
        )
        max_distance = length(
            *[max_distance_to_interval(*interval) for interval in intervals]
        )
        is_candidate = min_distance <= F.min(max_distance).over(
            Window.partitionBy("_tile_x", "_tile_y")
        )
        tile_sites = tile_sites.withColumn("_can_win", is_candidate).filter("_can_win")
    return tile_sites.select("_tile_x", "_tile_y", site_key, *PLANE_AXES)


def _nearest_by_tile(
    points: DataFrame, tile_sites: DataFrame, site_key: str, extent: Rectangle
) -> DataFrame:
    origin = {"x": extent.min_x, "y": extent.min_y}
    tiles_per_side = RASTER_SIDES[-1]
    tile_cols = {
        f"_tile_{axis}": greatest(
            least(cell_index(col(axis) - origin[axis], size), lit(tiles_per_side - 1)),
            lit(0),
        )
        for axis, size in _tile_size(extent, tiles_per_side).items()
    }

    def shares_tile(alias: str) -> Column:
        return expr(
            f"point._tile_x = {alias}._tile_x AND point._tile_y = {alias}._tile_y"
        )

    def distance_to(alias: str) -> Column:
        return length(expr(f"point.x - {alias}.x"), expr(f"point.y - {alias}.y"))

    # Use an anti join to keep the site with no better alternative, avoiding a groupBy and its shuffle.
    site_distance = distance_to("site")
    other_distance = distance_to("rival")
    other_is_better = when(
        expr(f"rival.{site_key} < site.{site_key}"), other_distance <= site_distance
    ).otherwise(other_distance < site_distance)
    return (
        points.withColumns(tile_cols)
        .alias("point")
        .join(broadcast(tile_sites).alias("site"), shares_tile("site"))
        .join(
            broadcast(tile_sites).alias("rival"),
            shares_tile("rival") & other_is_better,
            "left_anti",
        )
        .select("point.*", f"site.{site_key}", site_distance.alias("distance"))
        .drop(*tile_cols)
    )
