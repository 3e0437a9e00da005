"""Readers of the corpus tables in one source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (``documents``, ``labels``, ``benchmark``,
    ``conversations``) of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


# Most rows of a key table (ids, and a value or two) that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table for a broadcast join if it has at most ``rows``
    rows; a larger one is left to a shuffled join."""
    return F.broadcast(keys) if keys.count() <= rows else keys


def row_key() -> Column:
    """Key of a document row that also tells repeated ids with different texts apart."""
    return F.xxhash64("doc_id", "text")
