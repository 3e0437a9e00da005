"""Rating history: every rating with the period it was in force, and what others
had said by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.plans.layers import VALID_RATINGS_SQL, Layers
from reelframe.settings import SECONDS_PER_DAY
from reelframe.sources.lake import lake_for

HISTORY_TABLE = "silver/rating_history"
# Ratings of one movie that a task may hold; movies with more are split by day.
BUSY_MOVIE_ROWS = 100_000


def rating_moments(valid_ratings: DataFrame) -> DataFrame:
    """One row per user, movie and second; of several ratings the greatest counts.

    The rows are shuffled by user and movie, which also serves ``rating_periods``.
    """
    return valid_ratings.repartition("userId", "movieId").groupBy("userId", "movieId", "timestamp").agg(F.max("rating").alias("rating"))


def rating_periods(moments: DataFrame) -> DataFrame:
    """Each rating from its time to the next one by the same user of the same movie."""
    start = F.timestamp_seconds("timestamp")
    following = F.lead("timestamp").over(Window.partitionBy("userId", "movieId").orderBy("timestamp"))
    return moments.withColumn("_next", following).select(
        "userId", "movieId", "rating", start.alias("valid_from"), F.timestamp_seconds("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def extended_history(history: DataFrame, late_ratings: DataFrame) -> DataFrame:
    """The history after further valid ratings, which may split or end periods.

    Equal to the history of all ratings at once, so files may arrive in any order.
    """
    known = history.select("userId", "movieId", "rating", F.unix_seconds("valid_from").alias("timestamp"))
    return rating_periods(rating_moments(known.unionByName(late_ratings.select(*known.columns))))


def ratings_at(history: DataFrame, instant) -> DataFrame:
    """The ratings in force at ``instant`` (a timestamp or a column): at most one per user and movie."""
    moment = F.lit(instant)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def rating_context(history: DataFrame, busy_rows: int = BUSY_MOVIE_ROWS) -> DataFrame:
    """Each rating next to the number and mean of its movie's ratings in force just before it.

    A rating adds a user and stars to its movie when its period begins and takes
    them away when the period ends. Each rating sums the changes of earlier
    seconds, where its movie's rows lie after a single shuffle. Movies with more
    than ``busy_rows`` ratings are split by day, and the sums of their earlier
    days are added, so no task sorts all ratings of such a movie. Stars are
    summed in halves, as whole numbers.
    """
    halves = (F.col("rating") * 2).cast("long")
    begins = F.struct(F.unix_seconds("valid_from").alias("second"), F.lit(1).alias("users"), halves.alias("halves"))
    ends = F.struct(F.unix_seconds("valid_to").alias("second"), F.lit(-1).alias("users"), (-halves).alias("halves"))
    changes = history.select(
        "userId", "movieId", "rating",
        F.inline(F.when(F.col("valid_to").isNull(), F.array(begins)).otherwise(F.array(begins, ends))),
    )
    busy = history.groupBy("movieId").agg(F.count("*").alias("_n")).where(F.col("_n") > busy_rows)
    day = F.floor(F.col("second") / SECONDS_PER_DAY)
    sliced = changes.join(F.broadcast(busy), "movieId", "left").withColumn("slice", F.when(F.col("_n").isNotNull(), day).otherwise(0))
    days = sliced.where(F.col("_n").isNotNull()).groupBy("movieId", "slice").agg(
        F.sum("users").alias("_users"), F.sum("halves").alias("_halves")
    )
    earlier_days = Window.partitionBy("movieId").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "movieId", "slice", F.sum("_users").over(earlier_days).alias("_users"), F.sum("_halves").over(earlier_days).alias("_halves")
    )
    earlier = Window.partitionBy("movieId", "slice").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    summed = sliced.withColumn("_in_users", F.sum("users").over(earlier)).withColumn("_in_halves", F.sum("halves").over(earlier))
    total = lambda own, carry: F.coalesce(own, F.lit(0)) + F.coalesce(carry, F.lit(0))
    totals = summed.where(F.col("users") > 0).join(carried, ["movieId", "slice"], "left").select(
        "userId", "movieId", "rating", F.timestamp_seconds("second").alias("rated_at"),
        total("_in_users", "_users").alias("earlier_count"), total("_in_halves", "_halves").alias("_stars"),
    )
    mean = F.when(F.col("earlier_count") > 0, F.col("_stars") / 2 / F.col("earlier_count"))
    return totals.withColumn("earlier_avg", mean).drop("_stars")


# --------------------------------------------------------------------- jobs
def run_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rating with the period it was in force, written as the history table."""
    history = rating_periods(rating_moments(Layers.of(spark, source_dir).valid_ratings))
    return lake_for(spark, source_dir).write(history, HISTORY_TABLE)


def run_rating_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rating next to its movie's mean just before it."""
    return rating_context(run_rating_history(spark, source_dir))


# ---------------------------------------------- the same results in plain SQL
_PERIODS_CTE = f"""
moments AS (SELECT userId, movieId, timestamp, max(rating) AS rating FROM ({VALID_RATINGS_SQL}) AS v GROUP BY ALL),
periods AS (SELECT *, lead(timestamp) OVER (PARTITION BY userId, movieId ORDER BY timestamp) AS until FROM moments)
"""

RATING_HISTORY_SQL = f"""
WITH {_PERIODS_CTE}
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS valid_from,
       make_timestamp(until * 1000000) AS valid_to, until IS NULL AS is_current FROM periods
"""

RATING_CONTEXT_SQL = f"""
WITH {_PERIODS_CTE}
SELECT r.userId, r.movieId, any_value(r.rating) AS rating, make_timestamp(r.timestamp * 1000000) AS rated_at,
       count(e.rating) AS earlier_count, avg(e.rating) AS earlier_avg
FROM periods r LEFT JOIN periods e ON e.movieId = r.movieId AND e.timestamp < r.timestamp
  AND (e.until IS NULL OR e.until >= r.timestamp)
GROUP BY r.userId, r.movieId, r.timestamp
"""
