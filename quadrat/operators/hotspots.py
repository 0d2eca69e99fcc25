"""Hot-spot statistics over the ``count`` of grid cells.

Each function takes the occupied cells only, reads them once, and treats every other cell of the grid as 0.
With ``by``, statistics are computed separately for each group of those columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, shiftright, struct

from quadrat.functions.statistics import getis_ord_score
from quadrat.operators.grid import Grid, block_sums, count_moments
from quadrat.operators.ranking import top_ranked
from quadrat.plans.frames import ensure_parallelism
from quadrat.plans.lineage import eager_checkpoint


def getis_ord(
    counts: DataFrame, grid: Grid, by: Sequence[str] = (), dense: bool = True
) -> DataFrame:
    """Return the columns of ``block_sums`` plus the Gi* ``g_score``, which is null if all counts are equal.

    With ``dense=False``, cells whose whole block is empty are omitted; their scores are all negative.
    """
    scored = _blocks_with_moments(counts, grid, by, dense).withColumn(
        "g_score", getis_ord_score(grid.size)
    )
    return scored.drop("mean", "deviation")


def hottest_cells(
    counts: DataFrame, grid: Grid, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of ``getis_ord`` by score, with ``cell_rank``; ties go to the lower cell index."""
    return _top_scoring_cells(getis_ord(counts, grid, by), grid, k, by)


def hottest_saved_cells(counts: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Like ``hottest_cells`` without the checkpoint, for counts that are cheap to read twice, such as a saved table."""
    blocks = _saved_blocks_with_moments(counts, grid, by=(), dense=True)
    return _top_scoring_cells(
        blocks.withColumn("g_score", getis_ord_score(grid.size)).drop(
            "mean", "deviation"
        ),
        grid,
        k,
    )


def hottest_sparse_cells(counts: DataFrame, grid: Grid, k: int) -> DataFrame:
    """Like ``hottest_cells``, but limited to cells with a non-empty block, for grids of any size.

    Scoring only the highest-count cells gives a lower bound on the true k-th best score. A block can reach that bound
    only if one of its cells meets a minimum count, so only the neighbourhoods of such cells are summed. Blocks at the
    edge of those neighbourhoods are underestimated, but they could not have made the top ``k`` anyway.
    """
    counts = eager_checkpoint(counts)
    moments = count_moments(counts, grid.size).first()

    def get_top_cells(cells: DataFrame) -> DataFrame:
        blocks = block_sums(cells, grid).withColumns(
            {name: lit(moments[name]) for name in ("mean", "deviation")}
        )
        return _top_scoring_cells(
            blocks.withColumn("g_score", getis_ord_score(grid.size)), grid, k
        )

    max_block_cells = math.prod(min(length, 3) for length in grid.lengths)
    initial_top_cells = get_top_cells(
        counts.orderBy(desc("count")).limit(max_block_cells * k)
    )
    kth_best = initial_top_cells.filter(col("cell_rank") == k).first()
    if kth_best is not None and kth_best.g_score > 0:
        excess = (
            kth_best.g_score
            * moments.deviation
            * math.sqrt(
                (grid.size - max_block_cells) / (max_block_cells * (grid.size - 1))
            )
        )
        min_count = math.ceil((moments.mean + excess) * (1 - 1e-9))
        if min_count > 1:
            return get_top_cells(
                _filter_near_seeds(
                    counts, counts.filter(col("count") >= min_count), grid
                )
            )
    return get_top_cells(ensure_parallelism(counts))


def local_moran(counts: DataFrame, grid: Grid) -> DataFrame:
    """Compute local Moran's I (Anselin, 1995) per cell as ``moran_i``; returns no rows if all counts are equal.

    ``quadrant`` labels the cell, then the average of its neighbours, as High or Low relative to the mean.
    """
    cells = _blocks_with_moments(counts, grid, by=(), dense=True).filter(
        "deviation > 0"
    )
    standardised = cells.selectExpr(
        *grid.columns,
        "count",
        "(count - mean) / deviation AS _own",
        "((block_sum - count) / (block_cells - 1) - mean) / deviation AS _lag",
    )
    return standardised.selectExpr(
        "* EXCEPT (_own, _lag)",
        "_own * _lag AS moran_i",
        "if(_own > 0, 'H', 'L') || if(_lag > 0, 'H', 'L') AS quadrant",
    )


def global_moran(counts: DataFrame, grid: Grid, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``total`` count and global Moran's I per group, using queen contiguity (shared edge or corner).

    The sum over neighbours of (a - mean)(b - mean) is expanded algebraically, so that empty cells need no rows.
    """
    num_pairs = math.prod(3 * length - 2 for length in grid.lengths) - grid.size
    occupied = _blocks_with_moments(counts, grid, by, dense=False).filter("count <> 0")
    sums = occupied.groupBy(*by, "mean", "deviation").agg(
        F.sum("count").alias("total"),
        expr(
            "double(sum(CAST(count AS DECIMAL(18, 0)) * (block_sum - count))) AS _products"
        ),
        expr("sum(count * (block_cells - 1)) AS _ends"),
    )
    covariance = f"_products - 2 * mean * _ends + {num_pairs} * mean * mean"
    return sums.selectExpr(
        *by,
        "total",
        f"try_divide({covariance}, {num_pairs} * deviation * deviation) AS moran_i",
    )


def _top_scoring_cells(
    scores: DataFrame, grid: Grid, k: int, by: Sequence[str] = ()
) -> DataFrame:
    return top_ranked(
        scores.filter("g_score IS NOT NULL"),
        [desc("g_score"), *grid.columns],
        k,
        "cell_rank",
        by,
    )


def _filter_near_seeds(cells: DataFrame, seeds: DataFrame, grid: Grid) -> DataFrame:
    """Return a superset of the cells within two steps of a seed, by semi-joining on tiles four cells wide."""
    tile_cols = [f"_tile_{name}" for name in grid.columns]
    for name, tile_col in zip(grid.columns, tile_cols):
        seeds = seeds.selectExpr(
            "*",
            f"explode(array(shiftright({name} - 2, 2), shiftright({name} + 2, 2))) AS {tile_col}",
        )
    tiled = cells.withColumns(
        {
            tile_col: shiftright(name, 2)
            for name, tile_col in zip(grid.columns, tile_cols)
        }
    )
    return tiled.join(seeds.select(*tile_cols).distinct(), tile_cols, "left_semi").drop(
        *tile_cols
    )


def _blocks_with_moments(
    counts: DataFrame, grid: Grid, by: Sequence[str], dense: bool
) -> DataFrame:
    return _saved_blocks_with_moments(
        eager_checkpoint(counts.select(*by, *grid.columns, "count")), grid, by, dense
    )


def _saved_blocks_with_moments(
    counts: DataFrame, grid: Grid, by: Sequence[str], dense: bool
) -> DataFrame:
    blocks = block_sums(ensure_parallelism(counts), grid, by, dense)
    moments = count_moments(counts, grid.size, by).select(
        *by, struct("mean", "deviation").alias("_moments")
    )
    joined = (
        blocks.join(moments, list(by))
        if by
        else blocks.withColumn("_moments", moments.scalar())
    )
    return joined.select(*blocks.columns, "_moments.*")
