"""Match two sets of points one to one, closest pairs first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct

from quadrat.functions.geometry import PLANE_AXES
from quadrat.functions.in_task import first_free_pairs
from quadrat.operators.counting import distance_pair_count
from quadrat.operators.joins import distance_join
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.lineage import Scratch, eager_checkpoint, scratch
from quadrat.plans.skew import balanced_join
from quadrat.settings import EDGES_PER_TASK

# The radius is divided by RADIUS_STEP until it yields at most CANDIDATES_PER_ROW candidates per unmatched row.
RADIUS_STEP = 8
CANDIDATES_PER_ROW = 64
_SORT_KEYS = ["distance", "left_id", "right_id"]
# Distinct coordinates this close to zero can have distance zero, because their squared difference underflows.
_UNDERFLOW_CONDITION = " OR ".join(
    f"{axis} <> 0 AND abs({axis}) < 1e-140" for axis in PLANE_AXES
)
_ID_BLOCK_BITS = 16


def greedy_matching(
    left: DataFrame, right: DataFrame, max_distance: float
) -> DataFrame:
    """Match points (``id, x, y``) within ``max_distance`` of each other, returning ``distance, left_id, right_id``.

    Equivalent to sorting all candidate pairs by those three columns and accepting each pair whose points are both
    still unmatched. Matching runs in rounds of increasing radius over the remaining points, so that the closest
    pairs in a dense area are removed before its more distant candidates are generated.
    """
    with scratch(left.sparkSession) as steps:
        left, right = steps.store(left.select("id", *PLANE_AXES)), steps.store(
            right.select("id", *PLANE_AXES)
        )
        can_match_colocated = (
            max_distance >= 0
            and left.union(right).filter(_UNDERFLOW_CONDITION).isEmpty()
        )
        matches = steps.advance(
            "matches",
            _match_colocated_points(left, right).filter(lit(can_match_colocated)),
        )
        radius = None
        while radius != max_distance:
            unmatched_left = left.join(
                matches.selectExpr("left_id AS id"), "id", "left_anti"
            )
            unmatched_right = right.join(
                matches.selectExpr("right_id AS id"), "id", "left_anti"
            )
            left, right = steps.advance("left", unmatched_left), steps.advance(
                "right", unmatched_right
            )
            radius = _next_radius(
                left, right, radius or max_distance / RADIUS_STEP**10, max_distance
            )
            candidates = distance_join(ensure_parallelism(left), right, radius).select(
                *_SORT_KEYS
            )
            matches = _match_candidates(candidates, matches, steps)
        return eager_checkpoint(matches)


def _next_radius(
    left: DataFrame, right: DataFrame, min_radius: float, max_distance: float
) -> float:
    radius = max_distance
    max_candidates = max(
        CANDIDATES_PER_ROW * (left.count() + right.count()), EDGES_PER_TASK.of(left)
    )
    while (
        radius / RADIUS_STEP > min_radius
        and distance_pair_count(left, right, radius).first()[0] > max_candidates
    ):
        radius /= RADIUS_STEP
    return radius


def _match_colocated_points(left: DataFrame, right: DataFrame) -> DataFrame:
    """At each shared position, match the n-th lowest left id with the n-th lowest right id."""
    pairs = _rank_within_position(left, "left_id").join(
        _rank_within_position(right, "right_id"), [*PLANE_AXES, "turn"]
    )
    return pairs.selectExpr("0D AS distance", "left_id", "right_id")


def _rank_within_position(points: DataFrame, id_alias: str) -> DataFrame:
    """Rank points by id within each position, as ``turn``. Partitioning by id block avoids skew from hot positions."""
    with_block = points.withColumn("block", shiftright("id", _ID_BLOCK_BITS))
    block_keys = [*PLANE_AXES, "block"]
    offset_expr = "sum(count) OVER (PARTITION BY x, y ORDER BY block) - count AS before"
    offsets = eager_checkpoint(
        with_block.groupBy(*block_keys)
        .count()
        .selectExpr(*block_keys, offset_expr)
        .filter("before > 0")
    )
    rank_expr = "coalesce(before, 0) + row_number() OVER (PARTITION BY x, y, block ORDER BY id) AS turn"
    return balanced_join(with_block, offsets, block_keys, "left").selectExpr(
        f"id AS {id_alias}", *PLANE_AXES, rank_expr
    )


def _match_candidates(
    candidates: DataFrame, matches: DataFrame, steps: Scratch
) -> DataFrame:
    """Match mutual nearest neighbours until the remaining candidates fit in one task, then match those greedily."""
    candidates = steps.advance("candidates", candidates)
    while candidates.count() > EDGES_PER_TASK.of(candidates):
        best_pair = F.min(struct(*_SORT_KEYS)).alias("first")
        best_by_left, best_by_right = (
            candidates.groupBy(id_col).agg(best_pair).select("first.*")
            for id_col in ("left_id", "right_id")
        )
        new_matches = steps.advance(
            "found", best_by_left.join(best_by_right, _SORT_KEYS)
        )
        matches = steps.advance("matches", matches.unionByName(new_matches))
        remaining = candidates.join(new_matches, "left_id", "left_anti").join(
            new_matches, "right_id", "left_anti"
        )
        candidates = steps.advance("candidates", remaining)
    sorted_pairs = candidates.coalesce(1).sortWithinPartitions(*_SORT_KEYS)
    return steps.advance(
        "matches",
        matches.unionByName(
            sorted_pairs.mapInArrow(first_free_pairs, sorted_pairs.schema)
        ),
    )
