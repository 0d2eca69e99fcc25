"""Materialize intermediate results to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quadrat.session import temporary_settings
from quadrat.sources.folders import (
    create_session_folder,
    get_shared_folder,
    temporary_folder,
)
from quadrat.sources.sinks import write_table

# Upstream shuffle files are never reread once a table is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def eager_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that will be read multiple times, to avoid recomputing it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``eager_checkpoint``, but write Parquet. Use for results that must outlive their ``scratch`` block.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies, until computing the
    estimate takes longer than processing the data. A table reports its actual size. It is deleted when Spark exits.
    """
    return _write_step(df, create_session_folder(df.sparkSession))


class Scratch:
    """Storage for the intermediate tables of one ``scratch`` block."""

    def __init__(self, folder: str):
        self._folder = folder
        self._writes: Counter[str | None] = Counter()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and retain it until the block exits."""
        self._writes[None] += 1
        return _write_step(df, f"{self._folder}/{self._writes[None]}")

    def advance(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a loop variable's next value. It may depend on the previous one; older ones are overwritten."""
        self._writes[name] += 1
        return _write_step(df, f"{self._folder}/{name}-{self._writes[name] % 2}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch storage for intermediate tables, which are deleted when the ``with`` block exits."""
    with temporary_folder(spark) as folder:
        yield Scratch(folder)


def _write_step(df: DataFrame, path: str) -> DataFrame:
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_table(df, path)
