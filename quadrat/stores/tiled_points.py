"""Spatially partitioned point storage, so range queries scan only data near the query rectangle."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from quadrat.functions.geometry import PLANE_AXES, Rectangle
from quadrat.operators.filters import points_in_rectangle
from quadrat.operators.surfaces import TILE_COLUMNS
from quadrat.sources.sinks import write_table

BLOCK_DEGREES = 16
# Clamp coordinates far outside the valid degree range to the outermost blocks to bound the partition count.
MAX_BLOCK_INDEX = 12
_BLOCK = ("block_x", "block_y")
_SCHEMA = "point_id bigint, x double, y double, label string, tile_x bigint, tile_y bigint, block_x int, block_y int"


@dataclass(frozen=True)
class TiledPointStore:
    """Stores points partitioned into blocks of one-degree tiles and sorted by tile, along with a tile index.

    Partition pruning skips distant files, and the sort order lets Parquet statistics skip most of the remaining data.
    """

    spark: SparkSession
    path: str

    def replace(self, points: DataFrame) -> None:
        """Overwrite the store with ``point_id, x, y, label`` rows. Dense tiles are split across multiple files."""
        tiled_df = points.select("point_id", *PLANE_AXES, "label")
        for axis in PLANE_AXES:
            block_expr = f"greatest(least(floor({axis} / {BLOCK_DEGREES}), {MAX_BLOCK_INDEX}), -{MAX_BLOCK_INDEX})"
            tiled_df = tiled_df.selectExpr(
                "*",
                f"floor({axis}) AS tile_{axis}",
                f"int({block_expr}) AS block_{axis}",
            )
        sort_keys = [*_BLOCK, *TILE_COLUMNS, *PLANE_AXES, "point_id"]
        sorted_df = tiled_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        stored_df = write_table(sorted_df, f"{self.path}/points", partition_by=_BLOCK)
        bbox_aggs = [
            expr(f"{bound}({axis}) AS {bound}_{axis}")
            for bound in ("min", "max")
            for axis in PLANE_AXES
        ]
        write_table(
            stored_df.groupBy(*TILE_COLUMNS).agg(
                count("*").alias("point_count"), *bbox_aggs
            ),
            f"{self.path}/directory",
        )

    def directory(self) -> DataFrame:
        """Return the tile index: one row per non-empty tile, with its ``point_count`` and its points' bounding box."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def range_query(self, rectangle: Rectangle) -> DataFrame:
        """Return the stored points inside or on the boundary of the rectangle, with their tile coordinates."""
        min_x, min_y, max_x, max_y = map(_block_index, rectangle)
        stored_df = self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/points")
        pruned_df = stored_df.filter(
            col("block_x").between(min_x, max_x) & col("block_y").between(min_y, max_y)
        )
        return points_in_rectangle(pruned_df, rectangle).drop(*_BLOCK)


def _block_index(coordinate: float) -> int:
    return math.floor(
        max(min(coordinate / BLOCK_DEGREES, MAX_BLOCK_INDEX), -MAX_BLOCK_INDEX)
    )
