"""Test Gi* scores for statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from quadrat.functions.statistics import two_sided_p
from quadrat.operators.grid import Grid, block_sums
from quadrat.operators.ranking import value_positions
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint

# Oversampling factor, large enough to yield the required number of distinct cells even in a single-block grid.
_PICKS_PER_CELL = 32


def significant_scores(
    scores: DataFrame, tests: int, confidence_levels: Sequence[int] = (99, 95, 90)
) -> DataFrame:
    """Return the rows whose ``g_score`` passes the false discovery rate procedure of Benjamini and Hochberg (1995).

    ``confidence`` is the highest of the given percentages at which a row is significant among ``tests`` two-sided
    tests, and ``kind`` is hot or cold.
    """
    scores = eager_checkpoint(scores.withColumn("_strength", F.abs("g_score")))
    ranked_p_values = value_positions(scores, "_strength").withColumn(
        "_p", two_sided_p(col("_strength"))
    )
    levels = sorted(confidence_levels, reverse=True)
    rank_fraction = f"(rows_above + rows_equal) / {tests}"
    cutoff_exprs = [
        f"min(_strength) FILTER (WHERE _p <= {(100 - level) / 100}D * {rank_fraction}) AS at_{level}"
        for level in levels
    ]
    cutoffs = ranked_p_values.selectExpr(*cutoff_exprs).select(struct("*"))
    when_clauses = " ".join(
        f"WHEN _strength >= _cutoffs.at_{level} THEN {level}" for level in levels
    )
    return (
        scores.withColumn("_cutoffs", cutoffs.scalar())
        .selectExpr(
            "*",
            "if(g_score > 0, 'hot', 'cold') AS kind",
            f"CASE {when_clauses} END AS confidence",
        )
        .filter("confidence IS NOT NULL")
        .drop("_strength", "_cutoffs")
    )


def permutation_p_values(
    counts: DataFrame, grid: Grid, trials: int = 999, seed: int = 0
) -> DataFrame:
    """Return the ``block_sum`` and conditional permutation ``p_value`` of each cell with a non-empty block.

    The cell's count is held fixed while the others are permuted, so a trial only has to sample its neighbours.
    All cells share each trial's sample. The few cells that appear in it substitute a spare cell for themselves.
    """
    counts = eager_checkpoint(counts)
    samples = eager_checkpoint(_sample_neighbors(counts, grid, trials, seed))
    blocks = block_sums(ensure_parallelism(counts), grid).selectExpr(
        "*", "block_sum - count AS _need"
    )
    blocks = eager_checkpoint(blocks.withColumn("_cell", grid.cell_number()))

    # Both sample tables are bounded by the number of trials, so they can be broadcast.
    sample_sums = samples.groupBy("block_cells").agg(
        collect_list("_sum").alias("_sums")
    )
    exceedance_counts = (
        blocks.select("block_cells", "_need")
        .distinct()
        .join(broadcast(sample_sums), "block_cells")
        .selectExpr(
            "block_cells", "_need", "size(filter(_sums, s -> s >= _need)) AS _hits"
        )
    )
    samples_by_cell = (
        samples.selectExpr(
            "block_cells", "explode(_cells) AS _cell", "struct(_sum, _spare) AS _draw"
        )
        .groupBy("block_cells", "_cell")
        .agg(collect_list("_draw").alias("_own"))
    )
    self_sample_correction = "aggregate(_own, 0, (n, d) -> n + int(d._sum - count + d._spare >= _need) - int(d._sum >= _need))"
    return (
        blocks.join(exceedance_counts, ["block_cells", "_need"])
        .join(broadcast(samples_by_cell), ["block_cells", "_cell"], "left")
        .selectExpr(
            *grid.columns,
            "block_sum",
            f"(1 + _hits + coalesce({self_sample_correction}, 0)) / {trials + 1} AS p_value",
        )
    )


def _sample_neighbors(
    counts: DataFrame, grid: Grid, trials: int, seed: int
) -> DataFrame:
    """Sample distinct ``_cells`` per trial and block size, with the ``_sum`` of their counts and a ``_spare`` count."""
    block_sizes = sorted(
        {
            math.prod(sides)
            for sides in product(
                *[{min(2, length), min(3, length)} for length in grid.lengths]
            )
        }
    )
    num_draws = (
        _PICKS_PER_CELL * block_sizes[-1] if grid.size < 1_000 else 2 * block_sizes[-1]
    )
    random_cells = f"transform(sequence(1, {num_draws}), pick -> pmod(xxhash64({seed}, id, pick), {grid.size}))"
    sampled_cells = counts.sparkSession.range(trials).selectExpr(
        "id AS _trial",
        f"posexplode(slice(array_distinct({random_cells}), 1, {block_sizes[-1]})) AS (_slot, _cell)",
    )
    sampled_counts = sampled_cells.join(
        counts.select(grid.cell_number().alias("_cell"), "count"), "_cell", "left"
    ).fillna(0, ["count"])
    return (
        sampled_counts.withColumn("block_cells", explode(lit(block_sizes)))
        .groupBy("_trial", "block_cells")
        .agg(
            expr("collect_list(if(_slot < block_cells - 1, _cell, NULL)) AS _cells"),
            expr("sum(if(_slot < block_cells - 1, count, 0)) AS _sum"),
            expr("sum(if(_slot = block_cells - 1, count, 0)) AS _spare"),
        )
    )
