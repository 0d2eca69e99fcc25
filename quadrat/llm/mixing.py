"""Sample a corpus to match target source, language and topic shares jointly, using only DataFrame operations.

Documents are grouped into cells, one per combination of dimension values. Iterative proportional fitting, or raking
(Deming and Stephan, 1940), scales the cell weights to each dimension's targets in turn until all are met. Each weight,
capped at 1, is then the sampling probability for the cell's documents.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    lower,
    shiftrightunsigned,
    size,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from quadrat.llm.corpus import sanitize_text
from quadrat.plans.lineage import scratch, materialize_to_parquet
from quadrat.plans.skew import balanced_join
from quadrat.settings import Setting

Targets = Mapping[str, Mapping[str | None, float] | float]
"""Maps each column to either relative weights by value (unlisted values get 0) or an exponent. With an exponent, each
value's weight is its token count raised to that power, so 1 preserves the shares and 0 makes them uniform."""

CELLS_PER_TASK = Setting("spark.quadrat.llm.cellsPerTask", 200_000)
"""Maximum number of cells to rake in one task without shuffles. Larger tables need an aggregation and join per step."""

# Lowercase keywords that identify each topic.
TOPIC_KEYWORDS = {
    "commerce": ("price", "discount", "shipping", "invoice", "customer"),
    "legal": ("license", "licensed", "copyright", "rights", "warranty", "liability"),
    "science": ("theorem", "experiment", "hypothesis", "equation", "molecule"),
    "software": ("token", "function", "server", "compiler", "database"),
}

_SWEEPS_PER_CHECK = 5


def with_token_count_and_topic(
    docs: DataFrame, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens``, the number of alphanumeric runs in ``text``, and the ``topic`` matching the most keywords.

    Ties go to the topic that sorts last. Null texts and texts without keywords get the topic ``general``.
    """
    keywords = lit(sorted({word for words in topics.values() for word in words})).cast(
        "array<string>"
    )
    hits = {
        name: size(array_intersect("topic", lit(list(words))))
        for name, words in topics.items()
    }
    hits["general"] = lit(0.5)
    topic_scores = [
        struct(count.alias("hits"), lit(name).alias("name"))
        for name, count in hits.items()
    ]
    # Reuse ``topic`` for the intermediate terms and matched keywords to avoid overwriting another column.
    return (
        docs.withColumn("topic", split(lower(sanitize_text()), r"[^\p{L}\p{M}\p{N}]+"))
        .withColumn("n_tokens", size(array_remove("topic", "")).cast("long"))
        .withColumn("topic", array_intersect("topic", keywords))
        .withColumn("topic", array_max(array(*topic_scores))["name"])
    )


def mix_sources(
    docs: DataFrame, targets: Targets, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    Samples about ``token_share`` of the total ``n_tokens`` without replacement, allocated by ``rake_cells``. Each
    row's random value depends only on ``doc_id`` and ``seed``, so sampling is deterministic and rows with the same id,
    including null, get the same value. All rows and columns are preserved, except that columns named like the new ones
    are replaced. Empty input gives empty output. ``docs`` is read twice, so materialize it first if it is expensive.
    """
    cells = rake_cells(docs, targets, token_share).select(
        _cell_key(targets), "probability"
    )
    keyed_docs = docs.drop("probability", "selected").select(
        struct("*").alias("row"), _cell_key(targets)
    )
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id"), 11) / lit(
        2.0**53
    )
    selected = (uniform_hash < col("probability")).alias("selected")
    return balanced_join(keyed_docs, cells, ["cell"]).select(
        "row.*", "probability", selected
    )


def rake_cells(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Compute the total ``tokens`` and sampling ``probability`` for each combination of the ``targets`` columns.

    Null is treated as a regular value, and null or negative ``n_tokens`` count as 0. A value with fewer tokens than
    its target is fully sampled, and the remaining budget is split among the others by weight. Warns if the targets
    conflict or are not met within ``tolerance`` in ``max_sweeps``; the first column's targets then take precedence.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "name at least one column, and a token share above 0 and at most 1"
        )
    keys = [f"key_{index}" for index in range(len(targets))]
    key_cols = [
        concat_ws("", concat(lit("="), name)).alias(key)
        for name, key in zip(targets, keys)
    ]
    tokens = F.sum(greatest("n_tokens", lit(0))).cast("double").alias("tokens")
    with scratch(docs.sparkSession) as steps:
        table = _CellTable(
            docs.groupBy(struct(*targets).alias("values"), *key_cols).agg(tokens),
            token_share,
            steps,
        )
        for key, target in zip(keys, targets.values()):
            table.set_target(key, _target_weight(key, target))
        error = math.inf
        for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
            previous_error, error = error, table.rake(keys[::-1], _SWEEPS_PER_CHECK)
            if error <= tolerance * table.budget or error > 0.99 * previous_error:
                break
        if error > tolerance * table.budget:
            warnings.warn(
                f"the targets are missed by {error:.0f} of {table.budget:.0f} tokens",
                stacklevel=2,
            )
        return materialize_to_parquet(
            table.cells.selectExpr(
                "values.*", "tokens", "least(weight, 1) AS probability"
            )
        )


def _cell_key(targets: Targets) -> Column:
    return to_json(struct(*targets)).alias("cell")


def _target_weight(key: str, target: Mapping | float) -> Column:
    """Build the target weight expression for a value with ``supply`` available tokens.

    The ``key`` column holds the value prefixed with ``=``, or an empty string for null.
    """
    if not isinstance(target, Mapping):
        return when(col("supply") > 0, F.pow("supply", lit(float(target)))).otherwise(
            0.0
        )
    if any(not 0 <= weight < math.inf for weight in target.values()):
        raise ValueError("target weights must be finite and not negative")
    weights = {
        "" if value is None else f"={value}": float(weight)
        for value, weight in target.items()
    }
    return coalesce(
        *[when(col(key) == encoded, weight) for encoded, weight in weights.items()],
        lit(0.0),
    )


class _CellTable:
    """Raking state: each cell's ``tokens``, current ``weight`` and marginal target for each key."""

    _DRAWN = "sum(tokens * least(weight, 1))"

    def __init__(self, counts: DataFrame, token_share: float, steps: Scratch):
        counts = steps.store(counts)
        num_cells, total_tokens = counts.agg(F.count("*"), F.sum("tokens")).first()
        self.steps = steps
        self.is_small = num_cells <= CELLS_PER_TASK.of(counts)
        self.budget = token_share * (total_tokens or 0)
        self.counts = self._laid_out(counts)
        self.cells = counts.withColumn("weight", lit(float(token_share)))

    def set_target(self, key: str, weight: Column) -> None:
        """Set each value's token target to its weight times a common rate, capped at its available tokens."""
        marginal = self.counts.groupBy(key).agg(F.sum("tokens").alias("supply"))
        rate = 0.0
        while True:
            is_capped = col("supply") <= rate * weight
            capped_tokens, uncapped_weight = marginal.agg(
                F.sum(when(is_capped, marginal.supply)), F.sum(when(~is_capped, weight))
            ).first()
            next_rate = (
                (self.budget - (capped_tokens or 0)) / uncapped_weight
                if uncapped_weight
                else rate
            )
            if next_rate <= rate * (1 + 1e-9):
                break
            rate = next_rate
        self.cells = self.cells.join(
            marginal.select(key, least("supply", rate * weight).alias(f"{key}_target")),
            key,
        )

    def rake(self, keys: Sequence[str], num_sweeps: int) -> float:
        """Scale the weights to each key's targets in turn and return the largest per-key L1 error, in tokens."""
        for step, key in enumerate(list(keys) * num_sweeps):
            if step == 0 or not self.is_small:
                self._save()
            scaled_weight = expr(
                f"weight * coalesce(try_divide({key}_target, drawn), 0)"
            )
            self.cells = (
                self._with_drawn(key).withColumn("weight", scaled_weight).drop("drawn")
            )
        self._save()
        residuals = [
            self.cells.groupBy(key).agg(
                expr(f"max({key}_target) - {self._DRAWN} AS gap")
            )
            for key in keys
        ]
        return max(
            residual.agg(F.sum(F.abs("gap"))).first()[0] or 0.0
            for residual in residuals
        )

    def _with_drawn(self, key: str) -> DataFrame:
        if self.is_small:
            return self.cells.withColumn(
                "drawn", expr(f"{self._DRAWN} OVER (PARTITION BY {key})")
            )
        return balanced_join(
            self.cells,
            self.cells.groupBy(key).agg(expr(f"{self._DRAWN} AS drawn")),
            [key],
        )

    def _save(self) -> None:
        self.cells = self._laid_out(self.steps.advance("cells", self.cells))

    def _laid_out(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.is_small else cells
