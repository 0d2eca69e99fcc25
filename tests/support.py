"""Helpers shared by the tests."""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quadrat.plans.frames import create_local_df
from quadrat.sources.folders import get_shared_folder
from quadrat.sources.tables import SCHEMAS


def sample_data_path(name: str) -> str:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, folder: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL output, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"{field.name} differs"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def point_table(
    spark: SparkSession, points: Iterable[Sequence[float]], id_col: str = "point_id"
) -> DataFrame:
    """Create a DataFrame of typed points with sequential IDs starting at 0."""
    return create_local_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        f"{id_col} bigint, x double, y double",
    )


def box_table(spark: SparkSession, boxes: Iterable[Sequence[float]]) -> DataFrame:
    """Create a DataFrame of typed boxes with sequential IDs starting at 0."""
    schema = "box_id bigint, min_x double, min_y double, max_x double, max_y double"
    return create_local_df(spark, [(n, *box) for n, box in enumerate(boxes)], schema)


def make_trip(
    trip_id: int,
    pickup_time: str | None = "2012-01-15 12:00:00",
    point: str | None = "(-73.985,40.755)",
    **overrides,
) -> dict:
    """Build a raw trip row."""
    return {
        "trip_id": trip_id,
        "pickup_time": pickup_time,
        "pickup_point": point,
        "received_at": datetime(2012, 1, 15, 13),
        **overrides,
    }


def arrow_table(table_name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build a raw Arrow table from rows keyed by column name or in column order. Missing values are null."""
    arrow_types = {
        "bigint": pa.int64(),
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
    }
    schema = pa.schema(
        [
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def raw_table(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    """Return the result of ``arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def write_tables(folder: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write raw tables to ``folder`` as Parquet and return its path for use as job input."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def report_lines(folder: Path | str) -> list[str]:
    """Read the lines of the single part file in a report folder."""
    (part_file,) = Path(folder).glob("part-*")
    return part_file.read_text(encoding="utf-8").splitlines()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written, checkpointed, collected or counted in this context."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_recording(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
            patch.setattr(df_class, name, with_plan_recording(getattr(df_class, name)))
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        yield plans


def list_intermediate_folders(spark: SparkSession) -> set[Path]:
    """Return the table and checkpoint directories under the shared folder."""
    return {
        file.parent
        for file in Path(get_shared_folder(spark).removeprefix("file:")).rglob("part-*")
    }
