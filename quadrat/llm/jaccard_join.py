"""An exact Jaccard self-join on word shingles using vertical partitioning (based on FS-Join; Rong et al., 2017).

The global shingle ordering is partitioned into fragments, which split each document into segments. The overlap of two
documents is computed per fragment, and the partial overlaps are summed per pair. Prefix filtering limits candidates to
pairs that share a shingle early enough in both documents to still reach the threshold. This loses no matches and
prevents boilerplate, which sorts late in the ordering, from generating candidates.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size forms a single
shingle. A null or blank text has no shingles and matches nothing, and texts are never truncated. Rows with a null
``doc_id`` are dropped; rows with the same id are deduplicated, keeping the maximum text value. Other columns
are ignored, and empty input produces empty output. Shingles are compared by a 56-bit hash.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    max_by,
    size,
    struct,
    to_json,
)

from quadrat.llm.corpus import build_corpus
from quadrat.llm.shingle_order import build_ordered_shingle_sets
from quadrat.operators.components import connected_components
from quadrat.plans.frames import create_local_df, union_all
from quadrat.plans.lineage import Scratch, scratch, materialize_to_parquet
from quadrat.plans.skew import balanced_join, salted_join
from quadrat.session import temporary_settings
from quadrat.settings import ROWS_PER_SLICE

_PAIR_COLUMNS = ["left_id", "right_id"]
# Each pair joins in a full document, so a document with more pairs than this is already a hot key.
_PAIRS_PER_SLICE = 100


class SimilarPairs(NamedTuple):
    """The full result of a similarity join, excluding pairs with identical shingle sets."""

    pairs: DataFrame
    """One row per matching pair of representatives, with ``left_id < right_id``, ``overlap`` and ``jaccard``."""
    members: DataFrame
    """Each ``doc_id`` with its ``n_shingles`` and ``representative``: the lowest id with the same non-empty set."""


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``: the lowest id in its connected component.

    Two documents share an edge if their similarity is at least ``threshold``. Large near-duplicate clusters are first
    connected to their most typical document. Pairs connected this way are never enumerated, so a cluster costs about
    one comparison per member.
    """
    with scratch(docs.sparkSession) as steps:
        join = _SimilarityJoin(docs, threshold, shingle_words, steps)
        leader_edges = join.links_to_leaders()
        remaining_edges = join.links_among(
            join.candidates(connected_components(leader_edges))
        )
        duplicate_edges = (
            join.members.filter("doc_id <> representative")
            .select("doc_id", "representative")
            .toDF(*_PAIR_COLUMNS)
        )
        components = connected_components(
            union_all(
                [leader_edges, remaining_edges.select(*_PAIR_COLUMNS), duplicate_edges]
            )
        )
        labelled = join.members.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return materialize_to_parquet(
            labelled.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets whose similarity is at least ``threshold``.

    Unlike ``find_near_duplicate_groups``, the cost grows with the number of matching pairs.
    """
    with scratch(docs.sparkSession) as steps:
        join = _SimilarityJoin(docs, threshold, shingle_words, steps)
        empty_components = create_local_df(
            docs.sparkSession, [], "node bigint, component bigint"
        )
        return SimilarPairs(
            materialize_to_parquet(join.links_among(join.candidates(empty_components))),
            materialize_to_parquet(join.members),
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row, with all columns, for the lowest ``doc_id`` in each group from ``find_near_duplicate_groups``."""
    canonical_ids = (
        find_near_duplicate_groups(docs, threshold, shingle_words)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = balanced_join(
        docs.select("doc_id", struct("*").alias("row")), canonical_ids, ["doc_id"]
    )
    if deduplicated.count() > canonical_ids.count():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("row.text"), to_json("row"))
        )
        deduplicated = deduplicated.withColumn("place", row_number).filter("place = 1")
    return deduplicated.select("row.*")


class _SimilarityJoin:
    """The intermediate DataFrames of one similarity join, valid for the lifetime of ``steps``."""

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, steps: Scratch
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs at least one word"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.steps = steps
        shingle_sets = steps.store(
            build_ordered_shingle_sets(
                build_corpus(docs), shingle_words, self.threshold
            )
        )
        self.members = steps.store(_assign_representatives(shingle_sets))
        self.sets = shingle_sets.filter("n_shared > 0")
        self.prefixes = steps.store(self._prefixes())

    def _prefixes(self) -> DataFrame:
        """Compute each representative's ``prefix``: the ranks that could be the first it shares with a match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = (
            f"({numerator} * n_shingles + {denominator - 1}) div {denominator}"
        )
        prefix_expr = f"slice(flatten(segments.ranks), 1, int(n_shared - {min_overlap} + 1)) AS prefix"
        prefixes = self.sets.selectExpr(
            "doc_id", "n_shingles AS size", "n_shared", "typicality", prefix_expr
        )
        return prefixes.join(
            self.members.filter("doc_id <> representative"), "doc_id", "left_anti"
        )

    def _entries(self, prefixes: DataFrame) -> DataFrame:
        """Explode prefixes to one row per ``rank``. ``reach`` is the maximum size of a match sharing no earlier rank."""
        numerator, denominator = self.threshold.as_integer_ratio()
        ranks = prefixes.selectExpr(
            "* EXCEPT (prefix)", "posexplode(prefix) AS (place, rank)"
        )
        return ranks.withColumn(
            "reach",
            expr(
                f"(n_shared - place) * {numerator + denominator} div {numerator} - size"
            ),
        )

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum the partial overlaps of each candidate pair and return the pairs that meet the threshold."""
        endpoints = self.steps.store(pairs).select(
            *_PAIR_COLUMNS, explode(array(*_PAIR_COLUMNS)).alias("doc_id")
        )
        with temporary_settings(
            pairs.sparkSession, {ROWS_PER_SLICE.key: str(_PAIRS_PER_SLICE)}
        ):
            pair_segments = salted_join(
                endpoints,
                self.sets.select("doc_id", "n_shingles", "segments"),
                ["doc_id"],
            )
        partial_overlaps = (
            pair_segments.select(*_PAIR_COLUMNS, "n_shingles", inline("segments"))
            .groupBy(*_PAIR_COLUMNS, "fragment")
            .agg(
                collect_list("ranks").alias("both"), F.sum("n_shingles").alias("sizes")
            )
            .filter("size(both) = 2")
            .withColumn("overlap", expr("size(array_intersect(both[0], both[1]))"))
        )
        total_overlaps = partial_overlaps.groupBy(*_PAIR_COLUMNS, "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        matches = total_overlaps.filter(
            f"{denominator} * overlap >= {numerator} * (sizes - overlap)"
        )
        return matches.selectExpr(
            *_PAIR_COLUMNS, "overlap", "overlap / (sizes - overlap) AS jaccard"
        )

    def links_to_leaders(self) -> DataFrame:
        """Match each document against its leader: the most typical document with its most frequent prefix shingle.

        Unmatched documents are retried against each other until their estimated pair count is at most the total
        prefix length, or until an iteration eliminates less than a quarter of the pairs.
        """
        edges = create_local_df(
            self.sets.sparkSession, [], "left_id bigint, right_id bigint"
        )
        unmatched = self.prefixes
        pair_budget = self.prefixes.agg(F.sum(size("prefix"))).first()[0] or 0
        prev_pair_count = math.inf
        while True:
            leader = max_by("doc_id", struct("typicality", "doc_id")).alias("leader")
            entries = self._entries(unmatched)
            shingle_stats = (
                entries.filter("reach >= size")
                .groupBy("rank")
                .agg(count("*").alias("holders"), leader)
            )
            frequent_shingles = self.steps.advance(
                "crowds", shingle_stats.filter("holders > 2")
            )
            pair_count = (
                frequent_shingles.agg(expr("sum(holders / 2 * (holders - 1))")).first()[
                    0
                ]
                or 0
            )
            if pair_count <= pair_budget or pair_count > 0.75 * prev_pair_count:
                return edges
            prev_pair_count = pair_count
            best_leader = max_by("leader", struct("holders", "rank")).alias("right_id")
            candidates = (
                entries.join(frequent_shingles, "rank")
                .groupBy(col("doc_id").alias("left_id"))
                .agg(best_leader)
            )
            new_edges = self.steps.advance(
                "found",
                self.links_among(candidates.filter("left_id <> right_id")).select(
                    *_PAIR_COLUMNS
                ),
            )
            edges = self.steps.advance("links", edges.unionByName(new_edges))
            processed_ids = (
                new_edges.select("left_id")
                .union(frequent_shingles.select("leader"))
                .toDF("doc_id")
                .distinct()
            )
            unmatched = self.steps.advance(
                "waiting", unmatched.join(processed_ids, "doc_id", "left_anti")
            )

    def candidates(self, components: DataFrame) -> DataFrame:
        """Generate all candidate pairs whose documents are not already in the same component.

        Components are joined first, aggregated to one row per shingle, and only matching ones are expanded to
        documents. The smaller document of a pair must satisfy ``reach >= size``, which keeps the left side small.
        """
        labelled = self.prefixes.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        entries = self._entries(self.steps.store(labelled)).selectExpr(
            "rank",
            "coalesce(component, doc_id) AS group",
            "size",
            "reach",
            "doc_id AS id",
        )
        left_entries = entries.filter("reach >= size")

        def aggregate_groups(df: DataFrame) -> DataFrame:
            return df.groupBy("rank", "group").agg(
                F.min("size").alias("size"), F.max("reach").alias("reach")
            )

        def expand_groups(pairs: DataFrame, side: str, df: DataFrame) -> DataFrame:
            pruned_pairs = pairs.filter(_passes_size_filter()).drop(
                f"{side}_size", f"{side}_reach"
            )
            return pruned_pairs.join(
                _prefix_columns(df, side), ["rank", f"{side}_group"]
            )

        group_pairs = _prefix_columns(aggregate_groups(left_entries), "left").join(
            _prefix_columns(aggregate_groups(entries), "right"), "rank"
        )
        pairs = expand_groups(
            expand_groups(
                group_pairs.filter("left_group <> right_group"), "right", entries
            ),
            "left",
            left_entries,
        )
        filtered_pairs = pairs.filter(_passes_size_filter()).filter(
            "left_size < right_size OR left_size = right_size AND left_id < right_id"
        )
        return filtered_pairs.select(
            least(*_PAIR_COLUMNS).alias("left_id"),
            greatest(*_PAIR_COLUMNS).alias("right_id"),
        ).distinct()


def _assign_representatives(shingle_sets: DataFrame) -> DataFrame:
    # Fall back to doc_id as the join key when the digest is null; a null key shared by most rows would skew the join.
    keyed = shingle_sets.selectExpr(
        "doc_id", "n_shingles", "coalesce(hex(digest), string(doc_id)) AS key"
    )
    by_digest = shingle_sets.filter("digest IS NOT NULL").groupBy(
        F.hex("digest").alias("key")
    )
    representatives = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    ).filter("copies > 1")
    labelled = balanced_join(keyed, representatives, ["key"], "left")
    return labelled.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
    )


def _prefix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{side}_{name}" for name in df.columns if name != "rank"}
    )


def _passes_size_filter() -> Column:
    return expr("right_size <= left_reach AND left_size <= right_reach")
