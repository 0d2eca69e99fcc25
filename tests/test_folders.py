"""Test that intermediate results and default outputs are written to the cluster's shared folder."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from quadrat.plans.lineage import scratch, materialize_to_parquet
from quadrat.sources.folders import resolve_output_folder, get_shared_folder
from tests.support import list_intermediate_folders


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.configure_mock(master="yarn", getCheckpointDir=lambda: None)
    return session


def test_materialize_to_parquet_writes_to_shared_folder(spark):
    files = materialize_to_parquet(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_each_run_gets_unique_output_folder_under_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    folders = {resolve_output_folder(session, None, "report") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith("hdfs:///shared/quadrat/report-") for folder in folders
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_does_not_fall_back_to_local_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_scratch_retains_two_tables_across_iterations_and_cleans_up_on_failure(spark):
    initial_folders = list_intermediate_folders(spark)
    with pytest.raises(InterruptedError), scratch(spark) as scratch_tables:
        df = spark.range(1)
        for _ in range(5):
            df = scratch_tables.advance("rows", df.selectExpr("id + 1 AS id"))
        assert (
            df.first().id == 5
            and len(list_intermediate_folders(spark) - initial_folders) == 2
        )
        raise InterruptedError
    assert list_intermediate_folders(spark) <= initial_folders
