"""Shared fixtures: a local Spark session, DuckDB over the same tables, and
helpers to build small source folders and compare results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from reelframe.sources.schemas import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["movies", "ratings", "tags", "links", "genre_quotas"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelframe-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or v is pd.NA:
        return "None"
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _cell(v.item())
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return "None" if math.isnan(v) else f"{round(v, 6):.6f}"
    if isinstance(v, int):
        return f"{float(v):.6f}"
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([_cell(x) for x in v])
    return str(v)


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of normalised strings (floats to 6 decimals)."""
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]
    return sorted(rows)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = canonical(actual), canonical(expected)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:3]}"


@pytest.fixture
def make_source(spark, tmp_path):
    """Write small tables (lists of tuples) as Parquet; return the folder."""
    counter = {"n": 0}

    def build(**tables) -> str:
        counter["n"] += 1
        folder = tmp_path / f"source{counter['n']}"
        for name in TABLES:
            rows = tables.get(name, [])
            df = spark.createDataFrame(rows, SCHEMAS[name])
            df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return build
