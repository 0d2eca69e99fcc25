"""Base class for streaming jobs, handling checkpoints, output tables and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quadrat.plans.frames import create_local_df
from quadrat.session import temporary_settings
from quadrat.sources.folders import exists, list_subfolders, write_note
from quadrat.sources.sinks import write_table

# Keep state off-heap with changelog checkpointing. No sink waits on a watermark, so disable no-data micro-batches.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_BATCH_PREFIX = "batch="
_BATCH_MARKER = "_COMPLETE"


class StreamJob(ABC):
    """A streaming job that stores checkpoints and output in ``folder``. A new instance on the same folder resumes it.

    Without a trigger ``interval``, such as ``"1 minute"``, its queries process all available data and then stop.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on a stream of raw rows."""

    def run(self, stream: DataFrame) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped too."""
        queries = self.start(stream)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(self.spark, STREAM_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
            )

    def _each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None], name: str
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID, caching the batch so repeated actions parse it once."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self._launch(df.writeStream.foreachBatch(process_cached_batch), name)

    def _append(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append to a table using Spark's file sink, whose metadata log provides exactly-once semantics."""
        return self._launch(
            df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{table_name}"
            ),
            table_name,
        )

    def _table(self, table_name: str, schema: str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if nothing has been written yet."""
        path = f"{self.folder}/{table_name}"
        if not exists(self.spark, path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _save_batch(self, df: DataFrame, table_name: str, batch_id: int) -> None:
        """Write and commit a batch. Replays are idempotent because a batch overwrites its own partition."""
        folder = f"{self.folder}/{table_name}/{_BATCH_PREFIX}{batch_id}"
        write_table(df, folder)
        write_note(self.spark, f"{folder}/{_BATCH_MARKER}")

    def _finished_batches(self, table_name: str, schema: str) -> DataFrame:
        """Read the rows committed by ``_save_batch``, with their batch ID in the ``batch`` column."""
        last_batch_id = self._last_batch(table_name)
        return self._table(table_name, f"{schema}, batch bigint").filter(
            col("batch") <= last_batch_id
        )

    def _last_batch(self, table_name: str) -> int:
        """Return the latest batch ID that ``_save_batch`` has committed to a table, or -1 if there is none."""
        folder = f"{self.folder}/{table_name}"
        batch_ids = [
            int(subfolder.removeprefix(_BATCH_PREFIX))
            for subfolder in list_subfolders(self.spark, folder)
        ]
        for batch_id in sorted(batch_ids, reverse=True):
            if exists(
                self.spark, f"{folder}/{_BATCH_PREFIX}{batch_id}/{_BATCH_MARKER}"
            ):
                return batch_id
        return -1
