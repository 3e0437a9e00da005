"""Aggregate tables: per-movie metrics, gold summaries, the movie dimension,
user genre profiles and the most used tags per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import genre_tokens, normalised_tag
from reelframe.operators.joins import salted_join
from reelframe.operators.stats import describe_numeric
from reelframe.plans.layers import (
    COMMON_CTES_SQL,
    MOVIE_GENRE_METRICS_SQL,
    SILVER_TAGS_SQL,
    Layers,
)


def movie_metrics(silver_ratings: DataFrame) -> DataFrame:
    """Mean rating and number of ratings per rated movie."""
    return silver_ratings.groupBy("movieId").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )


def metrics_summary(gold: DataFrame) -> DataFrame:
    """count / mean / stddev / min / max of the three gold measures."""
    return describe_numeric(gold, ["avg_rating", "rating_count", "tag_count"])


def genre_quality(gold: DataFrame) -> DataFrame:
    """Unweighted mean of movie means per genre (3 decimals) and movie count."""
    return (
        gold.groupBy("genre")
        .agg(
            F.round(F.avg("avg_rating"), 3).alias("mean_avg_rating"),
            F.count(F.lit(1)).alias("movie_count"),
        )
        .orderBy(F.desc("mean_avg_rating"), F.asc("genre"))
    )


def movie_dimension(
    movies_with_year: DataFrame,
    links: DataFrame,
    metrics: DataFrame,
    silver_tags: DataFrame,
) -> DataFrame:
    """One wide row per movie: year, genre list, external ids, rating and tag totals.

    Every joined side is aggregated to one row per movie first, so the joins
    are movie-grain whatever the skew of the event tables.
    """
    tag_counts = (
        silver_tags.where(F.col("tag").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("tag_count"))
    )
    genre_list = F.coalesce(genre_tokens("genres"), F.array().cast("array<string>"))
    return (
        movies_with_year.select(
            "movieId", "title", "release_year", genre_list.alias("genre_list")
        )
        .join(links.select("movieId", "imdbId", "tmdbId"), "movieId", "left")
        .join(metrics, "movieId", "left")
        .join(tag_counts, "movieId", "left")
        .select(
            "movieId",
            "title",
            "release_year",
            "genre_list",
            "imdbId",
            "tmdbId",
            "avg_rating",
            F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
            F.coalesce("tag_count", F.lit(0)).cast("long").alias("tag_count"),
        )
    )


def user_genre_profile(silver_ratings: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per (user, genre): rating count, mean rating and share of the user's ratings.

    The share's denominator counts the user's ratings of movies that have at
    least one genre token. Each rating meets its movie's whole token list once,
    in a join salted by user, so that a movie with a tenth of all ratings is
    spread over many tasks. A null token per list counts the ratings themselves.

    The lists are taken apart after the one shuffle by user: a task before it
    sees about one rating of each user, so summing there would only shuffle more.
    """
    tokens = bridge.groupBy("movieId").agg(F.collect_list("genre").alias("_genres"))
    tokens = tokens.where(F.size("_genres") > 0).withColumn(
        "_genres", F.array_append("_genres", F.lit(None).cast(bridge.schema["genre"].dataType))
    )
    facts = salted_join(
        silver_ratings.select("userId", "movieId", "rating"), tokens, "movieId", ["userId"]
    )
    counts = (
        facts.select("userId", "rating", "_genres").repartition("userId")
        .select("userId", "rating", F.explode("_genres").alias("genre"))
        .groupBy("userId", "genre")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    )
    rated = F.max(F.when(F.col("genre").isNull(), F.col("rating_count"))).over(Window.partitionBy("userId"))
    return (
        counts.withColumn("share", F.col("rating_count") / rated)
        .where(F.col("genre").isNotNull())
        .select("userId", "genre", "rating_count", "avg_rating", "share")
    )


def top_tags_per_movie(silver_tags: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tags of each movie applied by the most distinct users.

    Tags are compared after trimming white space and lower-casing; null and
    blank tags are dropped. Ties go to the smaller tag text.
    """
    users = (
        silver_tags.select("movieId", "userId", normalised_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy("movieId", "tag")
        .agg(F.countDistinct("userId").alias("users"))
    )
    order = Window.partitionBy("movieId").orderBy(F.desc("users"), F.asc("tag"))
    return (
        users.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(k))
        .select("movieId", "tag", "users", F.col("rank").cast("int"))
    )



def tag_sentiment(silver_tags: DataFrame, silver_ratings: DataFrame) -> DataFrame:
    """Per tag: how the users who apply it rate the tagged movies, next to how
    everyone rates them.

    An application is a user, movie and normalised tag; repeats count once. The
    movies' means are joined to the tagged ratings by user-salted keys, so a
    movie with many tags is spread over tasks.
    """
    applications = (
        silver_tags.select("userId", "movieId", normalised_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != "")).distinct()
    )
    means = movie_metrics(silver_ratings).select("movieId", F.col("avg_rating").alias("_movie"))
    own = applications.join(silver_ratings.select("userId", "movieId", "rating"), ["userId", "movieId"], "left")
    return salted_join(own, means, "movieId", ["userId"], how="left").groupBy("tag").agg(
        F.count("*").alias("applications"), F.count("rating").alias("rated_applications"),
        F.avg("rating").alias("tagger_avg"), F.avg(F.when(F.col("rating").isNotNull(), F.col("_movie"))).alias("movie_avg"),
    )


# --------------------------------------------------------------------- jobs
def run_tag_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags that praise and tags that criticise, by their users' own ratings."""
    layers = Layers.of(spark, source_dir)
    return tag_sentiment(layers.silver_tags, layers.silver_ratings_epoch)


def run_movie_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and rating count per rated movie, from silver ratings."""
    return movie_metrics(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_metrics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five summary rows over the gold measures."""
    return metrics_summary(Layers.of(spark, source_dir).gold)


def run_genre_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres ranked by the unweighted mean of their movies' mean ratings."""
    return genre_quality(Layers.of(spark, source_dir).gold)


def run_movie_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide movie dimension with years, genres, ids and totals."""
    layers = Layers.of(spark, source_dir)
    return movie_dimension(
        layers.movies_with_year,
        layers.raw.links,
        movie_metrics(layers.silver_ratings_epoch),
        layers.valid_tags,
    )


def run_user_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and genre: count, mean and share of the user's ratings."""
    layers = Layers.of(spark, source_dir)
    return user_genre_profile(layers.silver_ratings_epoch, layers.bridge)


def run_top_tags_per_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five most widely used normalised tags per movie."""
    return top_tags_per_movie(Layers.of(spark, source_dir).valid_tags)


# ---------------------------------------------- the same results in plain SQL
MOVIE_METRICS_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT movieId, avg(rating) AS avg_rating, count(rating) AS rating_count
FROM silver GROUP BY movieId
"""

METRICS_SUMMARY_SQL = f"""
WITH gold AS ({MOVIE_GENRE_METRICS_SQL})
SELECT 'count' AS summary, CAST(count(avg_rating) AS DOUBLE) AS avg_rating,
       CAST(count(rating_count) AS DOUBLE) AS rating_count,
       CAST(count(tag_count) AS DOUBLE) AS tag_count FROM gold
UNION ALL SELECT 'mean', avg(avg_rating), avg(rating_count), avg(tag_count) FROM gold
UNION ALL SELECT 'stddev', stddev_samp(avg_rating), stddev_samp(rating_count),
                 stddev_samp(tag_count) FROM gold
UNION ALL SELECT 'min', min(avg_rating), min(rating_count), min(tag_count) FROM gold
UNION ALL SELECT 'max', max(avg_rating), max(rating_count), max(tag_count) FROM gold
"""

GENRE_QUALITY_SQL = f"""
WITH gold AS ({MOVIE_GENRE_METRICS_SQL})
SELECT genre, round(avg(avg_rating), 3) AS mean_avg_rating, count(*) AS movie_count
FROM gold GROUP BY genre ORDER BY mean_avg_rating DESC, genre
"""

MOVIE_DIMENSION_SQL = f"""
WITH {COMMON_CTES_SQL},
silver_tags AS ({SILVER_TAGS_SQL}),
metrics AS (SELECT movieId, avg(rating) AS avg_rating, count(*) AS rating_count
            FROM silver GROUP BY movieId),
tagged AS (SELECT movieId, count(*) AS tag_count FROM silver_tags
           WHERE tag IS NOT NULL GROUP BY movieId)
SELECT m.movieId, m.title, m.release_year,
       coalesce(list_filter(string_split(m.genres, '|'),
                            lambda x: x <> '(no genres listed)'), []) AS genre_list,
       l.imdbId, l.tmdbId, r.avg_rating,
       CAST(coalesce(r.rating_count, 0) AS BIGINT) AS rating_count,
       CAST(coalesce(t.tag_count, 0) AS BIGINT) AS tag_count
FROM movie_years m LEFT JOIN links l USING (movieId)
LEFT JOIN metrics r USING (movieId) LEFT JOIN tagged t USING (movieId)
"""

USER_GENRE_PROFILE_SQL = f"""
WITH {COMMON_CTES_SQL},
facts AS (SELECT s.userId, b.genre, s.rating FROM silver s JOIN bridge b USING (movieId)),
rated AS (SELECT userId, count(*) AS n FROM silver
          WHERE movieId IN (SELECT movieId FROM bridge) GROUP BY userId)
SELECT f.userId, f.genre, count(*) AS rating_count, avg(f.rating) AS avg_rating,
       count(*) / any_value(r.n) AS share
FROM facts f JOIN rated r USING (userId) GROUP BY f.userId, f.genre
"""

TOP_TAGS_PER_MOVIE_SQL = f"""
WITH silver_tags AS ({SILVER_TAGS_SQL}),
norm AS (
  SELECT movieId, userId,
         lower(regexp_replace(tag,
           '^[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+$',
           '', 'g')) AS tag
  FROM silver_tags WHERE tag IS NOT NULL),
users AS (SELECT movieId, tag, count(DISTINCT userId) AS users FROM norm
          WHERE tag <> '' GROUP BY movieId, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY movieId
                                        ORDER BY users DESC, tag) AS rank FROM users)
SELECT movieId, tag, users, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
"""

TAG_SENTIMENT_SQL = f"""
WITH {COMMON_CTES_SQL},
silver_tags AS ({SILVER_TAGS_SQL}),
norm AS (
  SELECT DISTINCT movieId, userId,
         lower(regexp_replace(tag,
           '^[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+$',
           '', 'g')) AS tag
  FROM silver_tags WHERE tag IS NOT NULL),
means AS (SELECT movieId, avg(rating) AS mean FROM silver GROUP BY movieId)
SELECT n.tag, count(*) AS applications, count(s.rating) AS rated_applications, avg(s.rating) AS tagger_avg,
       avg(m.mean) FILTER (WHERE s.rating IS NOT NULL) AS movie_avg
FROM norm n LEFT JOIN silver s USING (userId, movieId) LEFT JOIN means m ON m.movieId = n.movieId
WHERE n.tag <> '' GROUP BY n.tag
"""
