"""Keep the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``order``.

    ``order`` lists columns compared left to right (later ones break ties), all
    descending. Implemented as a grouped ``max`` over a struct, so Spark
    aggregates map-side before the shuffle and a key held by many rows costs
    one partial row per task instead of a sort of all its rows.
    """
    values = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])


def latest_rating_per_pair(
    ratings: DataFrame,
    keys: tuple[str, str] = ("userId", "movieId"),
    ts: str = "timestamp",
    rating: str = "rating",
) -> DataFrame:
    """Latest half-star rating per (user, movie); equal times keep the higher rating.

    Valid ratings have ten values, so (time, rating) packs losslessly into one
    long, ``time * 16 + rating * 2``, whose maximum is the wanted row. A long
    ``max`` runs in Spark's hash aggregate with map-side combining, which is
    cheaper than sorting whole rows per key. ``ts`` is epoch seconds.
    """
    packed = F.col(ts) * F.lit(16) + (F.col(rating) * F.lit(2)).cast("long")
    best = ratings.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *keys,
        (F.pmod(F.col("_best"), F.lit(16)) / F.lit(2)).cast("float").alias(rating),
        F.floor(F.col("_best") / F.lit(16)).alias(ts),
    )
