"""Incremental upserts of rating batches into the silver ratings table.

Every batch writes the latest valid rating per user and movie among its own
rows as a numbered part (``v=000001``, ...), with the names of the files it
came from. Readers take the latest rating over all parts, so the order of
batches does not matter and a repeated one changes nothing. Now and then the
parts are merged into one (``c=...``), which later reads start from. A part only
counts once Spark has committed it, so a stop in the middle of a batch leaves
its files to the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import is_valid_rating_row
from reelframe.operators.dedup import latest_rating_per_pair
from reelframe.plans.layers import as_timestamps
from reelframe.sources.lake import Lake, lake_for
from reelframe.sources.tables import RawTables

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
VERSION_PREFIX = "v="
MERGED_PREFIX = "c="
# Parts after which they are merged into one.
MERGE_EVERY = 16


def _version_name(batch_id: int, prefix: str = VERSION_PREFIX) -> str:
    return f"{prefix}{batch_id:06d}"


def committed_versions(lake: Lake, table: str, prefix: str = VERSION_PREFIX) -> list[int]:
    """Numbers of the completely written parts of ``table``."""
    out = []
    for child in lake.children(table):
        if child.startswith(prefix) and lake.committed(f"{table}/{child}"):
            out.append(int(child[len(prefix):]))
    return sorted(out)


def read_current(lake: Lake, table: str) -> DataFrame | None:
    """The latest rating of every pair over all committed parts; None before the first."""
    merged = committed_versions(lake, table, MERGED_PREFIX)
    upto = merged[-1] if merged else 0
    parts = [lake.read(f"{table}/{_version_name(upto, MERGED_PREFIX)}")] if merged else []
    parts += [lake.read(f"{table}/{_version_name(v)}") for v in committed_versions(lake, table) if v > upto]
    if not parts:
        return None
    rows = parts[0].select(*RATING_COLUMNS)
    for part in parts[1:]:
        rows = rows.unionAll(part.select(*RATING_COLUMNS))
    return latest_rating_per_pair(rows)


def merge_ratings_batch(lake: Lake, table: str, batch: DataFrame, batch_id: int) -> bool:
    """Upsert the valid rows of ``batch`` as part ``batch_id`` of ``table``.

    Returns False when that part is already committed (nothing to do). Times
    are stored as epoch seconds.
    """
    if batch_id in committed_versions(lake, table):
        return False
    updates = batch.where(is_valid_rating_row()).select(*RATING_COLUMNS)
    lake.write(latest_rating_per_pair(updates), f"{table}/{_version_name(batch_id)}")
    merged = committed_versions(lake, table, MERGED_PREFIX)
    if batch_id - (merged[-1] if merged else 0) >= MERGE_EVERY:
        lake.write(read_current(lake, table), f"{table}/{_version_name(batch_id, MERGED_PREFIX)}")
    return True


def applied_files(lake: Lake, table: str) -> set[str]:
    """Files whose rows are in a committed part of ``table``."""
    names = [f"{table}_files/{_version_name(v)}" for v in committed_versions(lake, table)]
    lists = [lake.read(n) for n in names if lake.committed(n)]
    return {row["file"] for files in lists for row in files.collect()}


def file_order_batches(ratings: DataFrame, batches: int) -> list[DataFrame]:
    """Cut one table into ``batches`` consecutive slices in scan order.

    Rows are numbered in scan order and cut at approximate quantiles of that
    number (``batches - 1`` values come back to the driver). Each slice
    re-reads the table, so this is for replaying a table as small batches; the
    job itself applies whole files.
    """
    numbered = ratings.withColumn("_row", F.monotonically_increasing_id())
    probs = [i / batches for i in range(1, batches)]
    cuts = numbered.approxQuantile("_row", probs, 0.001) if probs else []
    bounds = [None, *cuts, None]
    slices = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_row") >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.col("_row") < F.lit(int(hi)))
        slices.append(numbered.where(cond).drop("_row"))
    return slices


def incremental_ratings_merge(
    spark: SparkSession, source_dir: str, lake: Lake, batches: int = 4
) -> DataFrame:
    """Apply all rating files not applied yet, in up to ``batches`` upserts of
    consecutive files; return the target.

    Files are told apart by path and are taken not to change once written. A
    rerun after a stop applies what is missing, and files that arrive later
    join the target on the next run.
    """
    table = "silver/ratings_merged"
    raw = RawTables(spark, source_dir)
    done = applied_files(lake, table)
    files = [f for f in Lake(spark, raw.source_dir).data_files(raw.path("ratings")) if f not in done]
    size = max(-(-len(files) // batches), 1)
    number = max(committed_versions(lake, table), default=0)
    for i in range(0, len(files), size):
        number += 1
        batch = files[i : i + size]
        lake.write(spark.createDataFrame([(f,) for f in batch], "file string"), f"{table}_files/{_version_name(number)}")
        merge_ratings_batch(lake, table, raw.read("ratings", batch), number)
    current = read_current(lake, table)
    if current is None:
        return as_timestamps(spark.createDataFrame([], "userId long, movieId long, rating float, timestamp long"))
    return as_timestamps(current.select(*RATING_COLUMNS))


def run_incremental_ratings_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the rating files that are not in silver yet, in up to four batches; return it."""
    return incremental_ratings_merge(spark, source_dir, lake_for(spark, source_dir))
