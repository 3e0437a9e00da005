"""Sessionisation of event streams by an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events of one key that a task may hold; keys with more are split by time.
BUSY_KEY_ROWS = 100_000


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap: int,
    bucket: int = 86400,
) -> DataFrame:
    """Session start of every event: the events of one ``key`` ordered by ``ts``
    (epoch seconds) split where an event comes more than ``gap`` seconds after
    the previous one. Adds column ``session_start`` (epoch seconds).

    A very active key must not land in one task, so the work is split by
    (key, time bucket) and only one summary row per bucket crosses buckets:

    1. distinct (key, ts) points; a bucket holds at most ``bucket`` of them;
    2. inside a bucket, a point after the first starts a session when it is
       more than ``gap`` after its predecessor; a running max gives each
       point the latest such start at or before it;
    3. each bucket's first point carries a summary of the bucket (first and
       last point, latest inner start); over one key's summaries, ordered by
       bucket, the first point starts a session when the previous bucket's
       last point is more than ``gap`` earlier, and a running max carries the
       latest start into the next buckets;
    4. a point's session start is its inner start if any, else the start its
       bucket was entered with.

    Windows partition by (key, bucket) or run over one summary row per
    (key, bucket); no window or task ever holds all events of a key.
    """
    points = (
        events.select(key, ts)
        .distinct()
        .withColumn("_b", F.floor(F.col(ts) / F.lit(bucket)))
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts)
    whole_bucket = Window.partitionBy(key, "_b")
    inner_start = F.when(
        (F.col(ts) - F.lag(ts).over(in_bucket)) > F.lit(gap), F.col(ts)
    )
    marked = (
        points.withColumn("_inner", inner_start)
        .withColumn(
            "_local_start",
            F.max("_inner").over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn("_first", F.min(ts).over(whole_bucket))
        .withColumn("_last", F.max(ts).over(whole_bucket))
        .withColumn("_last_inner", F.max("_inner").over(whole_bucket))
    )
    # one row per (key, bucket): its first point
    summary = marked.where(F.col(ts) == F.col("_first")).select(
        key, "_b", "_first", "_last", "_last_inner"
    )
    key_order = Window.partitionBy(key).orderBy("_b")
    entry = summary.withColumn(
        "_first_starts",
        F.coalesce(
            (F.col("_first") - F.lag("_last").over(key_order)) > F.lit(gap), F.lit(True)
        ),
    ).withColumn(
        "_bucket_last_start",
        F.coalesce(
            F.col("_last_inner"), F.when(F.col("_first_starts"), F.col("_first"))
        ),
    ).withColumn(
        "_carried",
        F.max("_bucket_last_start").over(
            key_order.rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(
        key,
        "_b",
        F.when(F.col("_first_starts"), F.col("_first"))
        .otherwise(F.col("_carried"))
        .alias("_entry_start"),
    )
    point_sessions = marked.join(entry, [key, "_b"]).select(
        key, ts, F.coalesce("_local_start", "_entry_start").alias("session_start")
    )
    return events.join(point_sessions, [key, ts])


def summarise_sessions(
    events: DataFrame,
    key: str,
    item: str,
    ts: str,
    gap: int,
    weight: Column | None = None,
    busy_rows: int = BUSY_KEY_ROWS,
) -> DataFrame:
    """One row per session of ``key``: ``session_start``, ``session_end`` (epoch
    seconds), ``events`` (the sum of ``weight``, else the number of rows) and
    ``items`` (distinct values of ``item``).

    Events are shuffled once, by key, and a key's sessions are found where its
    events lie. Keys with more than ``busy_rows`` events, of which there are few,
    are split by time instead, so that no task holds all events of such a key.
    """
    rows = events.select(key, item, ts, (F.lit(1) if weight is None else weight).alias("_weight"))
    busy = F.broadcast(events.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows).select(key))
    return _sessions_by_key(rows.join(busy, key, "left_anti"), key, item, ts, gap).unionByName(
        _sessions_by_time(rows.join(busy, key, "left_semi"), key, item, ts, gap)
    )


def _sessions_by_key(rows: DataFrame, key: str, item: str, ts: str, gap: int) -> DataFrame:
    """Sessions of keys whose events fit in one task; every step keeps the first shuffle."""
    in_time = Window.partitionBy(key).orderBy(ts)
    before = F.lag(ts).over(in_time)
    started = rows.repartition(key).withColumn(
        "_start", F.when(before.isNull() | (F.col(ts) - before > gap), F.col(ts))
    )
    running = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session = Window.partitionBy(key, "session_start")
    summed = started.withColumn("session_start", F.max("_start").over(running)).select(
        key, "session_start", "_start", F.max(ts).over(session).alias("session_end"),
        F.sum("_weight").over(session).alias("events"),
        F.size(F.collect_set(F.struct(item)).over(session)).cast("long").alias("items"),
    )
    # one event of each session is its start
    return summed.where(F.col("_start").isNotNull()).drop("_start")


def _sessions_by_time(rows: DataFrame, key: str, item: str, ts: str, gap: int) -> DataFrame:
    """Sessions of keys with any number of events.

    Events are counted per second before sessions are attached, so an account
    that imports any number of items in one second brings a single row to the
    join. An item is new to a session if its previous event, kept with the
    counts, lies before the session's start; so items are counted by a sum.
    """
    earlier = F.lag(ts).over(Window.partitionBy(key, item).orderBy(ts))
    seconds = (
        rows.withColumn("_earlier", earlier)
        .groupBy(key, ts, "_earlier")
        .agg(F.sum("_weight").alias("_events"), F.count(F.lit(1)).alias("_items"))
    )
    new = F.col("_earlier").isNull() | (F.col("_earlier") < F.col("session_start"))
    return sessionize(seconds, key, ts, gap).groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"),
        F.sum("_events").alias("events"),
        F.sum(F.when(new, F.col("_items")).otherwise(0)).alias("items"),
    )
