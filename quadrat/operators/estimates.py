"""Estimates, sketches and samples. All are reproducible, and each documents its error bound."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from quadrat.functions.geometry import PLANE_AXES
from quadrat.operators.meshes import (
    Mesh,
    box_cells,
    fit_meshes,
    join_on_cells,
    point_cells,
)
from quadrat.operators.ranking import top_ranked
from quadrat.plans.lineage import eager_checkpoint
from quadrat.plans.skew import merge_join

# With this many sampled pairs, a 10% relative error is six standard deviations.
MIN_SAMPLED_PAIRS = 3_600
# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
BUCKETS_PER_HEAVY_HITTER = 64
_EMPTY_MESH = -1


class JoinSize(NamedTuple):
    """The exact row counts of a join's inputs, and the estimated number of output ``pairs``."""

    boxes: int
    points: int
    pairs: int


def estimate_join_size(
    boxes: DataFrame, points: DataFrame, condition: Column, boxes_per_colour: int
) -> JoinSize:
    """Estimate how many point-in-box pairs satisfy ``condition``. Each input must have a unique column.

    Each row is hashed to a colour and only rows of the same colour are joined (Pagh and Tsourakakis, 2012). Sampling
    is then pairwise independent, so the error depends only on the number of sampled matches, even if one box or
    position accounts for most of them. A point is compared with at most ``boxes_per_colour`` boxes regardless of
    join size. Too few matches trigger a retry with fewer colours, so a small join ends with an exact count.
    """
    # Colour sampling leaves few comparisons, so large cells with little box replication are cheapest.
    meshed_boxes, meshes = fit_meshes(boxes, halvings=-3)
    box_count = sum(mesh.boxes for mesh in meshes)
    # An empty mesh yields exactly one unmatched row per point, which gives the point count in the same pass.
    meshes.append(Mesh(_EMPTY_MESH, meshes[0].cell_sizes))
    num_colours = max(box_count // boxes_per_colour, 1)
    while True:
        build_side = box_cells(
            meshed_boxes.withColumn(
                "_cell_colour", pmod(xxhash64(lit("box"), *boxes.columns), num_colours)
            )
        )
        coloured_points = points.withColumn(
            "_cell_colour", pmod(xxhash64(lit("point"), *points.columns), num_colours)
        )
        # The colour already acts as a salt in the join key.
        probe_side = point_cells(coloured_points, meshes)
        axes = (*PLANE_AXES, "colour")
        joined = join_on_cells(
            probe_side, build_side, meshes, axes, "left", shuffled_join=merge_join
        )
        point_count, match_count = joined.agg(
            count_if(col("_mesh") == _EMPTY_MESH), count_if(condition)
        ).first()
        if match_count >= MIN_SAMPLED_PAIRS or num_colours == 1:
            return JoinSize(box_count, point_count, match_count * num_colours)
        num_colours = max(
            num_colours * max(match_count, 1) // (2 * MIN_SAMPLED_PAIRS), 1
        )


def distinct_position_sketch() -> Column:
    """Aggregate a group's distinct ``x, y`` positions into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(xxhash64(*PLANE_AXES), SKETCH_BITS)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int
) -> DataFrame:
    """Return the values of ``columns`` in at least ``1 / inverse_support`` of the rows, with their exact ``count``.

    The first scan counts rows in a fixed number of hash buckets. A heavy hitter's bucket is also heavy, and at most
    ``inverse_support`` buckets can be, so the second scan groups only their rows instead of shuffling every
    distinct value.
    """
    bucketed = df.select(
        *columns,
        pmod(xxhash64(*columns), BUCKETS_PER_HEAVY_HITTER * inverse_support).alias(
            "_bucket"
        ),
    )
    bucket_counts = eager_checkpoint(bucketed.groupBy("_bucket").count())
    is_heavy = (
        col("count") * inverse_support >= bucket_counts.agg(F.sum("count")).scalar()
    )
    candidates = bucketed.join(
        broadcast(bucket_counts.filter(is_heavy)), "_bucket", "left_semi"
    )
    return candidates.groupBy(*columns).count().filter(is_heavy)


def coordinate_quantiles(
    points: DataFrame, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return the approximate ``coordinate`` for each ``axis`` and ``pct``, within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = points.agg(
        *[
            percentile_approx(axis, fractions, int(1 / rank_error)).alias(axis)
            for axis in PLANE_AXES
        ]
    )
    by_axis = summary.unpivot([], list(PLANE_AXES), "axis", "coordinate").withColumn(
        "pct", lit(list(percentiles))
    )
    return by_axis.select("axis", inline(arrays_zip("pct", "coordinate")))


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct keys per stratum, each with its sampling ``weight``.

    The keys with the lowest hashes are selected, so the sample is independent of row order and partitioning.
    """
    distinct_keys = df.select(key, *strata).distinct()
    hashed_keys = distinct_keys.withColumn("_lot", xxhash64(lit(seed), key))
    sampled = top_ranked(hashed_keys, ["_lot", key], size, "_draw", by=strata)
    stratum_sizes = distinct_keys.groupBy(*strata).count()
    return sampled.join(stratum_sizes, list(strata)).selectExpr(
        key, *strata, f"count / least(count, {size}) AS weight"
    )
