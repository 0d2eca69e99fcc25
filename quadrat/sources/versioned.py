"""Versioned Parquet tables that are replaced atomically."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrat.plans.frames import create_local_df
from quadrat.sources.folders import exists, read_text_file, write_note
from quadrat.sources.sinks import write_table

SLOTS = 3


@dataclass(frozen=True)
class VersionedTables:
    """A single-writer store that retains the most recent versions of a group of related tables.

    A new version overwrites the oldest slot and is committed only once its manifest is written. The current version
    therefore stays readable while the next is computed from it, and an interrupted write leaves it intact.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._current() is not None

    def read(self, name: str, empty_schema: str | None = None) -> DataFrame:
        """Read a table from the current version.

        If no version exists, return an empty DataFrame with ``empty_schema``, or raise if none is given.
        """
        manifest = self._current()
        if manifest is None:
            if empty_schema is None:
                raise FileNotFoundError(f"nothing has been published in {self.path}")
            return create_local_df(self.spark, [], empty_schema)
        schema = StructType.fromJson(manifest["schemas"][name])
        return self.spark.read.schema(schema).parquet(
            f"{self._slot(manifest['version'])}/{name}"
        )

    def progress(self) -> Any:
        """Return the current version's progress metadata, such as the loads it includes."""
        manifest = self._current()
        return None if manifest is None else manifest["progress"]

    def publish(self, progress: Any = None, **tables: DataFrame) -> None:
        """Atomically commit ``tables`` and JSON-serializable ``progress`` metadata as a new version."""
        current_manifest = self._current()
        version = 0 if current_manifest is None else current_manifest["version"] + 1
        for name, df in tables.items():
            write_table(df, f"{self._slot(version)}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        manifest = {"version": version, "progress": progress, "schemas": schemas}
        write_note(
            self.spark, f"{self._slot(version)}/manifest.json", json.dumps(manifest)
        )

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % SLOTS}"

    def _current(self) -> dict | None:
        manifests = []
        for path in (f"{self._slot(slot)}/manifest.json" for slot in range(SLOTS)):
            # Skip truncated manifests: their versions were never committed.
            with suppress(json.JSONDecodeError):
                if exists(self.spark, path):
                    manifests.append(json.loads(read_text_file(self.spark, path)))
        return max(manifests, key=lambda manifest: manifest["version"], default=None)
