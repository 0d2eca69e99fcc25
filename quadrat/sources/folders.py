"""Utilities for the cluster's shared file system, using the Hadoop FileSystem API to support any URI scheme."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="quadrat-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark).rstrip('/')}/quadrat/{prefix}-{uuid.uuid4().hex}"
    )


def create_session_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder and register it for deletion when Spark exits."""
    folder = resolve_output_folder(spark, None, "step")
    file_system, path = _hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from ``create_session_folder`` and delete it when the ``with`` block exits."""
    folder = create_session_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = _hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a manifest."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if ``folder`` does not exist."""
    file_system, path = _hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )


def _hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
