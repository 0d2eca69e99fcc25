"""Helpers for building and loading small test datasets. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quadrat.plans.frames import create_local_df
from tests.support import sample_data_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï çödé  𝒳 \x00 İß",
    "a\n\na\n \n \na\r\n",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(
    seed: int, words: int = 60, syllables: str = "ka lo mi ne su ta ri po ve da"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(words)
    )


def make_documents_df(
    spark: SparkSession, rows: Mapping | Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with a constant string column for each name in ``extra_columns``."""
    df = create_local_df(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        "doc_id bigint, text string",
    )
    return with_extra_columns(df, *extra_columns)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def read_sample_column(
    table: str, key: str, column: str, scale: str = "sf0.001"
) -> dict:
    columns = pq.read_table(f"{sample_data_path(scale)}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def run_sample_sql(sql: str, table: str, scale: str = "sf0.001") -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_data_path(scale)}/{table}.parquet"
        ).create_view(table)
        return sorted(connection.sql(sql).fetchall())
