"""Materialise an intermediate result in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelframe.sources.lake import Lake, ensure_checkpoint_dir


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under the shared checkpoint folder and return its path.

    It lives on shared storage, so it survives executor loss, and is removed
    with its content when the session's JVM ends.
    """
    base = ensure_checkpoint_dir(spark)
    path = f"{base}/reelframe-work/{label}-{uuid.uuid4().hex}"
    Lake(spark, path).make_temporary()
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return a DataFrame reading it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once (an un-cached ``checkpoint()`` evaluates its plan twice) and keeps the
    result columnar, so later scans prune columns. Every call writes a new
    folder, which the session removes when it ends.
    """
    path = f"{new_work_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
