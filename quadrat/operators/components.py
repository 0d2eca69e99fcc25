"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quadrat.functions.in_task import link_to_lowest
from quadrat.plans.lineage import Scratch, eager_checkpoint, scratch
from quadrat.plans.skew import JoinFunction, choose_join_strategy
from quadrat.settings import EDGES_PER_TASK

_EDGE_SCHEMA = "left_id bigint, right_id bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``left_id, right_id``) with its ``component``, the smallest reachable node id.

    Use a self-loop to include an isolated node. Each task first reduces its own edges to star graphs. While too many
    edges remain for a single task, neighbors are merged by randomized contraction (Bögeholz, Brand and Todor, 2020),
    which takes a logarithmic number of iterations even on long chains.
    """
    with scratch(edges.sparkSession) as staging:
        typed_edges = edges.selectExpr(
            "bigint(left_id) AS left_id", "bigint(right_id) AS right_id"
        )
        return eager_checkpoint(_label_components(typed_edges, staging, depth=0))


def _label_components(edges: DataFrame, staging: Scratch, depth: int) -> DataFrame:
    max_edges = EDGES_PER_TASK.of(edges)
    to_stars = partial(link_to_lowest, most_edges=max_edges)
    star_edges = staging.store(edges.mapInArrow(to_stars, _EDGE_SCHEMA))
    if star_edges.count() <= max_edges:
        return (
            star_edges.coalesce(1)
            .mapInArrow(to_stars, _EDGE_SCHEMA)
            .toDF("node", "component")
        )

    join = choose_join_strategy(star_edges)
    node_mapping = staging.store(_merge_neighbors(star_edges, depth, join, staging))
    left_remapped = join(star_edges, node_mapping.toDF("left_id", "a"), ["left_id"])
    remapped = join(
        left_remapped, node_mapping.toDF("right_id", "b"), ["right_id"]
    ).filter("a <> b")
    contracted = remapped.selectExpr(
        "least(a, b) AS left_id", "greatest(a, b) AS right_id"
    ).distinct()
    labelled = join(
        node_mapping,
        _label_components(contracted, staging, depth + 1).toDF("merged", "component"),
        ["merged"],
        "left",
    )
    return staging.store(
        labelled.selectExpr("node", "coalesce(component, merged) AS component")
    )


def _merge_neighbors(
    edges: DataFrame, seed: int, join: JoinFunction, staging: Scratch
) -> DataFrame:
    """Map each ``node`` to its ``merged`` id for one round of contraction.

    Nodes are grouped by their lowest-hash neighbor, including themselves, and each group takes its smallest node id.
    """
    endpoints = "explode(array(left_id, right_id))"
    neighbors = edges.selectExpr(f"{endpoints} AS node", f"{endpoints} AS pick")
    assignments = staging.store(
        neighbors.groupBy("node").agg(
            expr(f"min_by(pick, xxhash64(pick, {seed})) AS pick")
        )
    )
    representatives = assignments.groupBy("pick").agg(F.min("node").alias("merged"))
    return join(assignments, representatives, ["pick"]).select("node", "merged")
