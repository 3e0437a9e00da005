"""General table operations over the ratings tables: projections by SQL
expression, predicate filters, renames, de-duplication, null handling, outer,
semi and anti joins, dense grids, rollups and cubes, approximate aggregates
and sessionisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_year
from reelframe.operators.sessions import summarise_sessions
from reelframe.plans.layers import COMMON_CTES_SQL, SILVER_RATINGS_SQL, VALID_RATINGS_SQL, Layers
from reelframe.plans.marts import movie_metrics
from reelframe.settings import NO_GENRES, SESSION_GAP_SECONDS

# SQL expressions projecting a valid rating row (epoch seconds in ``timestamp``).
RATING_EXPRESSIONS = [
    "userId",
    "movieId",
    "CAST(rating * 2 AS INT) AS half_stars",
    "date_from_unix_date(CAST(floor(timestamp / 86400) AS INT)) AS rated_date",
    "year(date_from_unix_date(CAST(floor(timestamp / 86400) AS INT))) AS rated_year",
]

RATING_RENAMES = {
    "userId": "user_id",
    "movieId": "movie_id",
    "timestamp": "rated_at",
    "ratedAt": "rated_at",  # absent from the input: renaming it is a no-op
}


def expression_select(valid_ratings: DataFrame) -> DataFrame:
    """Half-star units, UTC date and UTC year of each valid rating row."""
    return valid_ratings.selectExpr(*RATING_EXPRESSIONS)


def predicate_filter(
    movies: DataFrame, title_pattern: str = "%Harbor%", genres_pattern: str = "%Drama%"
) -> DataFrame:
    """Movies whose title and genres match SQL LIKE patterns (case-sensitive)."""
    return movies.filter(
        F.col("title").like(title_pattern) & F.col("genres").like(genres_pattern)
    )


def rename_columns(df: DataFrame, renames: dict[str, str] = RATING_RENAMES) -> DataFrame:
    """Rename columns; names missing from ``df`` are ignored."""
    return df.withColumnsRenamed(renames)


def drop_duplicates(valid_ratings: DataFrame) -> DataFrame:
    """One arbitrary row per (user, movie)."""
    return valid_ratings.dropDuplicates(["userId", "movieId"])


def dispersion(silver: DataFrame) -> DataFrame:
    """Count, mean, sample variance and sample deviation of the ratings."""
    return silver.agg(
        F.count("rating").alias("n"),
        F.avg("rating").alias("mean_rating"),
        F.var_samp("rating").alias("var_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )


def drop_nulls(
    df: DataFrame, how: str = "any", thresh: int | None = None, subset: list[str] | None = None
) -> DataFrame:
    """Rows without a null in any column (``how="any"``) or without nulls only
    (``how="all"``). ``thresh`` keeps rows with at least that many non-null
    values instead; ``subset`` limits the columns looked at."""
    return df.na.drop(how=how, thresh=thresh, subset=subset)


def fill_nulls(movies: DataFrame) -> DataFrame:
    """Movies with a null title as '' and null genres as the no-genre sentinel."""
    return movies.na.fill({"title": "", "genres": NO_GENRES})


def rated_movie_ids(valid_ratings: DataFrame) -> DataFrame:
    """Distinct movie ids with a valid rating (aggregated map-side, so a movie
    holding a tenth of all ratings is one row per task before the shuffle)."""
    return valid_ratings.select("movieId").distinct()


def movies_with_ratings(movies: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    return movies.join(rated_movie_ids(valid_ratings), "movieId", "left_semi")


def movies_without_ratings(movies: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    return movies.join(rated_movie_ids(valid_ratings), "movieId", "left_anti")


def outer_joins(movies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every movie id of the catalog or the rated set, flagged by side."""
    left = movies.select("movieId", "title", F.lit(True).alias("_in_catalog"))
    right = metrics.select("movieId", "rating_count", F.lit(True).alias("_is_rated"))
    return left.join(right, "movieId", "full").select(
        "movieId",
        "title",
        "rating_count",
        F.coalesce("_in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("_is_rated", F.lit(False)).alias("is_rated"),
    )


def _movie_year_facts(silver_epoch: DataFrame) -> DataFrame:
    """Silver ratings pre-aggregated per (movie, UTC year): count and sum."""
    return silver_epoch.groupBy("movieId", utc_year("timestamp").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_s")
    )


def _genre_year_facts(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    return _movie_year_facts(silver_epoch).join(bridge.select("movieId", "genre"), "movieId")


def genre_year_grid(
    quotas: DataFrame, silver_epoch: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Rating counts for every (quota genre, rating year), zero where none.

    The grid is the product of two small dimensions (quota genres and distinct
    years), not of fact rows; the facts are aggregated before they meet it.
    """
    years = silver_epoch.select(utc_year("timestamp").alias("year")).distinct()
    grid = quotas.select("genre").distinct().crossJoin(years)
    counts = (
        _genre_year_facts(silver_epoch, bridge)
        .groupBy("genre", "year")
        .agg(F.sum("_n").alias("rating_count"))
    )
    return grid.join(counts, ["genre", "year"], "left").select(
        "genre",
        F.col("year").cast("int"),
        F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
    )


def _grouped_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("_n").cast("long").alias("rating_count"),
        F.sum("_s").alias("rating_sum"),
    ).select(
        F.col("year").cast("int"), "genre", "grouping_level", "rating_count", "rating_sum"
    )


def rollup_totals(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    """Counts and sums per (year, genre), per year, and overall."""
    facts = _genre_year_facts(silver_epoch, bridge)
    return _grouped_totals(facts.rollup("year", "genre"))


def cube_totals(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    """Counts and sums for every combination of year and genre subtotals."""
    facts = _genre_year_facts(silver_epoch, bridge)
    return _grouped_totals(facts.cube("year", "genre"))


def approx_distinct_users(
    silver_epoch: DataFrame, bridge: DataFrame, lg_k: int = 12
) -> DataFrame:
    """Approximate distinct raters per genre.

    A HyperLogLog sketch of user ids is built per movie, joined to the bridge
    (one row per movie, so no skew) and unioned per genre; the error is about
    1.6% at ``lg_k`` = 12.
    """
    per_movie = silver_epoch.groupBy("movieId").agg(
        F.hll_sketch_agg("userId", lg_k).alias("_sketch")
    )
    return (
        per_movie.join(bridge.select("movieId", "genre"), "movieId")
        .groupBy("genre")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select("genre", F.hll_sketch_estimate("_sketch").alias("approx_users"))
    )


def rating_quantiles(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    """Median and 90th-percentile rating per genre.

    Valid ratings take ten values, so the quantiles come exactly from each
    genre's rating histogram: ratings are counted per (movie, value), joined
    to the bridge and summed per (genre, value); a running sum over at most ten
    values per genre finds the smallest value whose cumulative share reaches q.
    """
    per_value = (
        silver_epoch.groupBy("movieId", "rating")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(bridge.select("movieId", "genre"), "movieId")
        .groupBy("genre", "rating")
        .agg(F.sum("_n").alias("_n"))
    )
    running = Window.partitionBy("genre").orderBy("rating").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = per_value.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy("genre"))
    )

    def first_reaching(q: float):
        return F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col("rating")))

    return cumulative.groupBy("genre").agg(
        F.first("_total").cast("long").alias("rating_count"),
        first_reaching(0.5).cast("double").alias("p50"),
        first_reaching(0.9).cast("double").alias("p90"),
    )


def rating_sessions(valid_ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per-user sessions of rating events separated by more than ``gap`` seconds."""
    return summarise_sessions(valid_ratings, "userId", "movieId", "timestamp", gap).select(
        "userId",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "events",
        F.col("items").alias("movies"),
    )


# --------------------------------------------------------------------- jobs
def run_expression_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ratings projected to half stars, UTC date and UTC year."""
    return expression_select(Layers.of(spark, source_dir).valid_ratings)


def run_predicate_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies whose title contains 'Harbor' and genres contain 'Drama'."""
    return predicate_filter(Layers.of(spark, source_dir).movies)


def run_rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ratings under snake_case column names."""
    return rename_columns(Layers.of(spark, source_dir).valid_ratings)


def run_drop_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One arbitrary valid rating row per (user, movie)."""
    return drop_duplicates(Layers.of(spark, source_dir).valid_ratings)


def run_dispersion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, variance and deviation of the silver ratings."""
    return dispersion(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_drop_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rating rows without nulls."""
    return drop_nulls(Layers.of(spark, source_dir).raw.ratings)


def run_fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies with missing titles and genres filled with defaults."""
    return fill_nulls(Layers.of(spark, source_dir).movies)


def run_movies_with_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog movies that have a valid rating (semi-join)."""
    layers = Layers.of(spark, source_dir)
    return movies_with_ratings(layers.movies, layers.valid_ratings)


def run_movies_without_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog movies without any valid rating (anti-join)."""
    layers = Layers.of(spark, source_dir)
    return movies_without_ratings(layers.movies, layers.valid_ratings)


def run_outer_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog and rated movies reconciled by a full outer join."""
    layers = Layers.of(spark, source_dir)
    return outer_joins(layers.movies, movie_metrics(layers.silver_ratings_epoch))


def run_cross_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense (quota genre x rating year) grid of rating counts."""
    layers = Layers.of(spark, source_dir)
    return genre_year_grid(layers.raw.genre_quotas, layers.silver_ratings_epoch, layers.bridge)


def run_rollup_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating counts and sums rolled up by year, then genre."""
    layers = Layers.of(spark, source_dir)
    return rollup_totals(layers.silver_ratings_epoch, layers.bridge)


def run_cube_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating counts and sums for every subtotal of year and genre."""
    layers = Layers.of(spark, source_dir)
    return cube_totals(layers.silver_ratings_epoch, layers.bridge)


def run_approx_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct raters per genre."""
    layers = Layers.of(spark, source_dir)
    return approx_distinct_users(layers.silver_ratings_epoch, layers.bridge)


def run_approx_rating_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th-percentile rating per genre."""
    layers = Layers.of(spark, source_dir)
    return rating_quantiles(layers.silver_ratings_epoch, layers.bridge)


def run_rating_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating sessions per user split by 30 minutes of inactivity."""
    return rating_sessions(Layers.of(spark, source_dir).valid_ratings)


# ---------------------------------------------- the same results in plain SQL
EXPRESSION_SELECT_SQL = f"""
SELECT userId, movieId, CAST(rating * 2 AS INTEGER) AS half_stars,
       DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS rated_date,
       CAST(year(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS INTEGER)
         AS rated_year
FROM ({VALID_RATINGS_SQL}) AS v
"""

PREDICATE_FILTER_SQL = """
SELECT movieId, title, genres FROM movies
WHERE title LIKE '%Harbor%' AND genres LIKE '%Drama%'
"""

RENAME_COLUMNS_SQL = f"""
SELECT userId AS user_id, movieId AS movie_id, rating, timestamp AS rated_at
FROM ({VALID_RATINGS_SQL}) AS v
"""

DISPERSION_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT count(rating) AS n, avg(rating) AS mean_rating, var_samp(rating) AS var_rating,
       stddev_samp(rating) AS stddev_rating FROM silver
"""

DROP_NULLS_SQL = """
SELECT * FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL
"""

FILL_NULLS_SQL = """
SELECT movieId, coalesce(title, '') AS title, coalesce(genres, '(no genres listed)') AS genres
FROM movies
"""

MOVIES_WITH_RATINGS_SQL = f"""
SELECT * FROM movies WHERE movieId IN (SELECT movieId FROM ({VALID_RATINGS_SQL}) AS v)
"""

MOVIES_WITHOUT_RATINGS_SQL = f"""
SELECT * FROM movies WHERE movieId NOT IN (SELECT movieId FROM ({VALID_RATINGS_SQL}) AS v)
"""

OUTER_JOINS_SQL = f"""
WITH {COMMON_CTES_SQL},
metrics AS (SELECT movieId, count(*) AS rating_count FROM silver GROUP BY movieId)
SELECT coalesce(m.movieId, r.movieId) AS movieId, m.title, r.rating_count,
       m.movieId IS NOT NULL AS in_catalog, r.movieId IS NOT NULL AS is_rated
FROM movies m FULL OUTER JOIN metrics r ON m.movieId = r.movieId
"""

_YEAR_FACTS_CTE = f"""
{COMMON_CTES_SQL},
facts AS (SELECT b.genre, CAST(year(make_timestamp(s.timestamp * 1000000)) AS INTEGER) AS year,
                 CAST(s.rating AS DOUBLE) AS rating
          FROM silver s JOIN bridge b USING (movieId))
"""

CROSS_JOIN_SQL = f"""
WITH {_YEAR_FACTS_CTE},
years AS (SELECT DISTINCT CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year
          FROM silver)
SELECT q.genre, y.year,
       CAST((SELECT count(*) FROM facts f WHERE f.genre = q.genre AND f.year = y.year)
            AS BIGINT) AS rating_count
FROM (SELECT DISTINCT genre FROM genre_quotas) q CROSS JOIN years y
"""

ROLLUP_TOTALS_SQL = f"""
WITH {_YEAR_FACTS_CTE}
SELECT year, genre, CAST(grouping(year, genre) AS INTEGER) AS grouping_level,
       count(*) AS rating_count, sum(rating) AS rating_sum
FROM facts GROUP BY ROLLUP (year, genre)
HAVING (SELECT count(*) FROM facts) > 0
"""

CUBE_TOTALS_SQL = f"""
WITH {_YEAR_FACTS_CTE}
SELECT year, genre, CAST(grouping(year, genre) AS INTEGER) AS grouping_level,
       count(*) AS rating_count, sum(rating) AS rating_sum
FROM facts GROUP BY CUBE (year, genre)
HAVING (SELECT count(*) FROM facts) > 0
"""

# Exact distinct users per genre: the value the approximate job estimates.
EXACT_DISTINCT_USERS_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT b.genre, count(DISTINCT s.userId) AS approx_users
FROM silver s JOIN bridge b USING (movieId) GROUP BY b.genre
"""

RATING_QUANTILES_SQL = f"""
WITH {COMMON_CTES_SQL},
facts AS (SELECT b.genre, s.rating FROM silver s JOIN bridge b USING (movieId))
SELECT genre, count(*) AS rating_count,
       CAST(quantile_disc(rating, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_disc(rating, 0.9) AS DOUBLE) AS p90
FROM facts GROUP BY genre
"""

RATING_SESSIONS_SQL = f"""
WITH v AS ({VALID_RATINGS_SQL}),
gaps AS (SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w > 1800
                          OR lag(timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS new_session
         FROM v WINDOW w AS (PARTITION BY userId ORDER BY timestamp)),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY userId ORDER BY timestamp
                                              RANGE UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT userId, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp(max(timestamp) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT movieId) AS movies
FROM numbered GROUP BY userId, sid
"""


def semi_anti_joins(movies: DataFrame, valid_ratings: DataFrame) -> DataFrame:
    """Every catalog movie once, split by a semi join (rated) and an anti join
    (unrated) against the rated ids, labelled by ``is_rated``."""
    rated = movies_with_ratings(movies, valid_ratings).withColumn("is_rated", F.lit(True))
    unrated = movies_without_ratings(movies, valid_ratings).withColumn("is_rated", F.lit(False))
    return rated.unionByName(unrated)


def run_semi_anti_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog movies labelled rated or unrated via semi and anti joins."""
    layers = Layers.of(spark, source_dir)
    return semi_anti_joins(layers.movies, layers.valid_ratings)


SEMI_ANTI_JOINS_SQL = f"""
SELECT movieId, title, genres,
       movieId IN (SELECT movieId FROM ({VALID_RATINGS_SQL}) AS v) AS is_rated
FROM movies
"""


def tagged_ratings(silver_ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every silver rating with the number of tags its user gave the same movie.

    A left join on two conditions, user and movie; tags are counted per pair
    first, so no rating is repeated.
    """
    counts = tags.groupBy(F.col("userId").alias("_user"), F.col("movieId").alias("_movie")).agg(
        F.count("tag").alias("_tags")
    )
    same_pair = [F.col("userId") == F.col("_user"), F.col("movieId") == F.col("_movie")]
    return silver_ratings.join(counts, same_pair, "left").select(
        "userId", "movieId", "rating", F.coalesce("_tags", F.lit(0)).cast("long").alias("tag_count")
    )


def run_tagged_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings with the number of tags that the same user gave the same movie."""
    layers = Layers.of(spark, source_dir)
    return tagged_ratings(layers.silver_ratings_epoch, layers.raw.tags)


TAGGED_RATINGS_SQL = f"""
SELECT s.userId, s.movieId, s.rating, count(t.tag) AS tag_count
FROM ({SILVER_RATINGS_SQL}) AS s
LEFT JOIN tags AS t ON t.userId = s.userId AND t.movieId = s.movieId
GROUP BY s.userId, s.movieId, s.rating
"""
