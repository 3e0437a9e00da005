"""Top-k selection: global, per group under a quota, and fill to a size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (Spark plans TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def exclude(df: DataFrame, picked: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``picked``'s keys.

    ``picked`` must be small and bounded (a top-k result), so it is broadcast.
    """
    return df.join(F.broadcast(picked.select(key)), key, "left_anti")


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: list[Column],
    limit: str,
    max_limit: int,
) -> DataFrame:
    """Rows whose rank within ``group`` (by ``order``) is at most column ``limit``.

    ``max_limit`` is a literal upper bound on ``limit``. Filtering on it lets
    Spark insert a group limit before and after the shuffle, so no group ever
    sends more than ``max_limit`` rows per task to the window, however large
    the group is.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return (
        df.withColumn("_rank", rank)
        .where(F.col("_rank") <= F.lit(max_limit))
        .where(F.col("_rank") <= F.col(limit))
        .drop("_rank")
    )


def fill_to_size(
    candidates: DataFrame,
    order: list[Column],
    target: int,
    already: DataFrame,
) -> DataFrame:
    """The first ``target - count(already)`` candidates in ``order`` (none if <= 0).

    ``limit`` needs a constant, so the first ``target`` candidates are taken,
    numbered over that bounded set, and cut at the data-dependent size carried
    by a one-row broadcast.
    """
    head = candidates.orderBy(*order).limit(target)
    numbered = head.withColumn("_n", F.row_number().over(Window.orderBy(*order)))
    room = already.agg((F.lit(target) - F.count(F.lit(1))).alias("_room"))
    return (
        numbered.crossJoin(F.broadcast(room))
        .where(F.col("_n") <= F.col("_room"))
        .drop("_n", "_room")
    )


def with_global_position(df: DataFrame, order: list[Column], out: str = "_pos") -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in ``order`` over the whole DataFrame.

    The rows are range-partitioned and sorted once; each row's position is the
    number of rows in earlier partitions (a prefix sum over one row per
    partition) plus its rank inside its partition. The sorted rows, with their
    partition number, are written to the shared checkpoint folder first, so
    both uses of the partition numbers see the same split. ``order`` must be a
    total order.
    """
    from reelframe.operators.materialize import materialize

    sorted_rows = materialize(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "positions"
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a bounded table, broadcast to every task
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        sorted_rows.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
