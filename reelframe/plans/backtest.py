"""Tests of the catalog's selection rules: chosen from the past and judged by what
came later, and chosen without the ratings that the outlier detectors flag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_date
from reelframe.operators.dedup import latest_rating_per_pair
from reelframe.operators.materialize import materialize
from reelframe.plans.anomalies import (
    DAILY_VOLUME_OUTLIERS_SQL,
    UNIFORM_RATING_OUTLIERS_SQL,
    USER_VOLUME_OUTLIERS_SQL,
    daily_volume_outliers,
    uniform_rating_outliers,
    user_volume_outliers,
)
from reelframe.plans.catalog import CATALOG_SQL, CatalogPlan
from reelframe.plans.insights import recency_cutoff
from reelframe.plans.layers import SILVER_RATINGS_EPOCH_SQL, VALID_RATINGS_SQL, Layers
from reelframe.settings import SECONDS_PER_DAY

SECTIONS = ["recent_blockbuster", "hidden_gem", "genre_fill"]
NOT_SELECTED = "not_selected"


def catalog_from(layers: Layers, silver_epoch: DataFrame) -> DataFrame:
    """The catalog that the usual rules choose from other silver ratings."""
    restricted = Layers(layers.raw)
    restricted.silver_ratings_epoch = silver_epoch
    return CatalogPlan(restricted).catalog


def later_reception(movies: DataFrame, catalog: DataFrame, later: DataFrame) -> DataFrame:
    """Per catalog section, and for the movies left out: movies, later ratings,
    their mean and their users. Always one row for each."""
    sections = movies.select("movieId").join(
        F.broadcast(catalog.select("movieId", F.col("selection_reason").alias("section"))), "movieId", "left"
    ).fillna(NOT_SELECTED, ["section"])
    sizes = sections.groupBy("section").agg(F.count("*").alias("movies"))
    # users first, so that no section's users meet in one task
    users = later.join(sections, "movieId").groupBy("section", "userId").agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    received = users.groupBy("section").agg(
        F.sum("n").alias("later_ratings"), F.sum("stars").alias("_stars"), F.count("*").alias("later_users")
    )
    every = movies.sparkSession.createDataFrame([(s,) for s in [*SECTIONS, NOT_SELECTED]], "section string")
    joined = every.join(sizes, "section", "left").join(received, "section", "left")
    return joined.fillna(0, ["movies", "later_ratings", "later_users"]).select(
        "section", "movies", "later_ratings", (F.col("_stars") / F.col("later_ratings")).alias("avg_later_rating"),
        "later_users",
    )


def catalog_backtest(layers: Layers) -> DataFrame:
    """Choose the catalog from the ratings before the latest year, and see how that
    year's ratings treat it. Without any rating there are no rows."""
    latest = recency_cutoff(layers.silver_ratings_epoch).first()
    if latest is None:
        return layers.spark.createDataFrame(
            [], "section string, movies long, later_ratings long, avg_later_rating double, later_users long"
        )
    # a plain number, so that the filters reach the file scan
    start = (date(latest["latest_year"], 1, 1) - date(1970, 1, 1)).days * SECONDS_PER_DAY
    past = latest_rating_per_pair(layers.valid_ratings.where(F.col("timestamp") < start))
    later = latest_rating_per_pair(layers.valid_ratings.where(F.col("timestamp") >= start))
    return later_reception(layers.movies, catalog_from(layers, past), later)


def without_outliers(silver_epoch: DataFrame) -> DataFrame:
    """Silver ratings whose user, movie and day no detector flags."""
    users = user_volume_outliers(silver_epoch).where("is_anomaly").select("userId")
    movies = uniform_rating_outliers(silver_epoch).where("is_suspicious").select("movieId")
    days = daily_volume_outliers(silver_epoch).where("is_anomaly").select("date")
    dated = silver_epoch.withColumn("date", utc_date("timestamp"))
    kept = dated.join(users, "userId", "left_anti").join(movies, "movieId", "left_anti").join(days, "date", "left_anti")
    return kept.select(*silver_epoch.columns)


def catalog_without_outliers(layers: Layers) -> DataFrame:
    """Every movie of the catalog or of the one chosen without flagged ratings,
    with its section and number of ratings in each."""
    silver = materialize(layers.silver_ratings_epoch, "silver")
    clean = materialize(without_outliers(silver), "clean-ratings")
    usual = catalog_from(layers, silver).select("movieId", F.col("selection_reason").alias("section"))
    other = catalog_from(layers, clean).select("movieId", F.col("selection_reason").alias("clean_section"))
    chosen = materialize(usual.join(other, "movieId", "full"), "both-catalogs")  # at most two catalogs

    def counted(ratings: DataFrame, name: str) -> DataFrame:
        return ratings.join(F.broadcast(chosen), "movieId", "left_semi").groupBy("movieId").agg(F.count("*").alias(name))

    result = layers.movies.select("movieId", "title").join(F.broadcast(chosen), "movieId")
    return (
        result.join(counted(silver, "rating_count"), "movieId", "left")
        .join(counted(clean, "clean_rating_count"), "movieId", "left")
        .fillna(0, ["rating_count", "clean_rating_count"])
        .select("movieId", "title", "section", "clean_section", "rating_count", "clean_rating_count")
    )


# --------------------------------------------------------------------- jobs
def run_catalog_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the latest year's ratings treat a catalog chosen without them."""
    return catalog_backtest(Layers.of(spark, source_dir))


def run_catalog_without_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How flagged users, movies and days sway the catalog."""
    return catalog_without_outliers(Layers.of(spark, source_dir))


# ---------------------------------------------- the same results in plain SQL
# Both choose a catalog anew from a table that takes the place of ``ratings``.
CATALOG_BACKTEST_SQL = f"""
WITH events AS (SELECT *, year(make_timestamp(timestamp * 1000000)) AS y FROM ({VALID_RATINGS_SQL}) AS v),
latest AS (SELECT max(y) AS y FROM events),
later AS (SELECT userId, movieId, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM events WHERE y = (SELECT y FROM latest)) AS e WHERE rn = 1),
ratings AS (SELECT userId, movieId, rating, timestamp FROM events WHERE y < (SELECT y FROM latest)),
chosen AS ({CATALOG_SQL}),
sections AS (SELECT m.movieId, coalesce(c.selection_reason, 'not_selected') AS section
             FROM movies m LEFT JOIN chosen c ON c.movieId = m.movieId),
names AS (SELECT unnest(['recent_blockbuster', 'hidden_gem', 'genre_fill', 'not_selected']) AS section)
SELECT n.section, count(DISTINCT s.movieId) AS movies, count(l.rating) AS later_ratings,
       avg(l.rating) AS avg_later_rating, count(DISTINCT l.userId) AS later_users
FROM names n LEFT JOIN sections s ON s.section = n.section LEFT JOIN later l ON l.movieId = s.movieId
WHERE (SELECT y FROM latest) IS NOT NULL GROUP BY n.section
"""

CATALOG_WITHOUT_OUTLIERS_SQL = f"""
WITH everyone AS ({SILVER_RATINGS_EPOCH_SQL}),
usual AS ({CATALOG_SQL}),
users AS ({USER_VOLUME_OUTLIERS_SQL}), films AS ({UNIFORM_RATING_OUTLIERS_SQL}), days AS ({DAILY_VOLUME_OUTLIERS_SQL}),
ratings AS (
  SELECT * FROM everyone
  WHERE userId NOT IN (SELECT userId FROM users WHERE is_anomaly)
    AND movieId NOT IN (SELECT movieId FROM films WHERE is_suspicious)
    AND DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) NOT IN (SELECT date FROM days WHERE is_anomaly)),
clean AS ({CATALOG_SQL})
SELECT m.movieId, m.title, u.selection_reason AS section, c.selection_reason AS clean_section,
       (SELECT count(*) FROM everyone e WHERE e.movieId = m.movieId) AS rating_count,
       (SELECT count(*) FROM ratings r WHERE r.movieId = m.movieId) AS clean_rating_count
FROM movies m LEFT JOIN usual u ON u.movieId = m.movieId LEFT JOIN clean c ON c.movieId = m.movieId
WHERE u.movieId IS NOT NULL OR c.movieId IS NOT NULL
"""
