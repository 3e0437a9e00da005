"""Analyses: genre popularity over time, recent releases, hidden gems and the
genres that are over-represented among the gems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import normalised_tag, utc_year
from reelframe.operators.stats import attach_row
from reelframe.plans.layers import COMMON_CTES_SQL, SILVER_TAGS_SQL, Layers
from reelframe.plans.marts import movie_metrics
from reelframe.settings import GEM_MAX_RATINGS, GEM_MIN_MEAN, GEM_MIN_RATINGS


def yearly_genre_counts(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    """Ratings per (genre token, UTC year), one count per bridge row.

    Ratings are first counted per (movie, year): the join to the bridge then
    works on small movie-year rows, so a blockbuster holding a tenth of all
    ratings is a handful of rows, not a skewed join key.
    """
    per_movie_year = silver_epoch.groupBy(
        "movieId", utc_year("timestamp").alias("year")
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_movie_year.join(bridge.select("movieId", "genre"), "movieId")
        .groupBy("genre", "year")
        .agg(F.sum("_n").alias("rating_count"))
    )


def genre_trends(silver_epoch: DataFrame, bridge: DataFrame, top: int = 10) -> DataFrame:
    """Yearly rating counts of the ``top`` most-rated genres with their rank."""
    yearly = yearly_genre_counts(silver_epoch, bridge)
    order = [F.desc("_total"), F.asc("genre")]
    ranked = (
        yearly.groupBy("genre")
        .agg(F.sum("rating_count").alias("_total"))
        .orderBy(*order)
        .limit(top)
        # a window over at most ``top`` rows
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("genre", "rank")
    )
    return (
        yearly.join(F.broadcast(ranked), "genre")
        .select(
            "genre",
            F.col("year").cast("int").alias("year"),
            F.col("rating_count").cast("long").alias("rating_count"),
            "rank",
        )
        .orderBy("rank", "year")
    )


def genre_totals(trends: DataFrame) -> DataFrame:
    """All-time total per ranked genre, in rank order."""
    return (
        trends.groupBy("genre", "rank")
        .agg(F.sum("rating_count").cast("long").alias("total_ratings"))
        .orderBy("rank")
    )


def recency_cutoff(silver_epoch: DataFrame, span: int = 1) -> DataFrame:
    """Latest UTC rating year and the first recent year (``span`` years earlier)."""
    return (
        silver_epoch.agg(F.max(utc_year("timestamp")).alias("latest_year"))
        .where(F.col("latest_year").isNotNull())
        .select(
            F.col("latest_year").cast("int"),
            (F.col("latest_year") - span).cast("int").alias("cutoff_year"),
        )
    )


def recent_releases(
    metrics: DataFrame, movies_with_year: DataFrame, cutoff: DataFrame
) -> DataFrame:
    """Rated movies released in or after the cutoff year, most rated first."""
    released = movies_with_year.select("movieId", "title", "release_year").where(
        F.col("release_year").isNotNull()
    )
    return (
        attach_row(metrics.join(released, "movieId"), cutoff.select("cutoff_year"))
        .where(F.col("release_year") >= F.col("cutoff_year"))
        .select("movieId", "avg_rating", "rating_count", "title", "release_year")
        .orderBy(F.desc("rating_count"), F.desc("avg_rating"), F.asc("movieId"))
    )


def recent_labels(recent: DataFrame, top: int = 10) -> DataFrame:
    """Chart labels of the first ``top`` recent releases: title minus ``" (YYYY)"``."""
    suffix = F.concat(F.lit(" ("), F.col("release_year").cast("string"), F.lit(")"))
    return recent.limit(top).select(
        "movieId",
        F.replace(F.col("title"), suffix, F.lit("")).alias("label"),
        "avg_rating",
        "rating_count",
    )


def hidden_gems(
    metrics: DataFrame,
    movies: DataFrame,
    min_ratings: int = GEM_MIN_RATINGS,
    max_ratings: int = GEM_MAX_RATINGS,
    min_mean: float = GEM_MIN_MEAN,
) -> DataFrame:
    """Movies with ``min_ratings <= n < max_ratings`` and a mean above ``min_mean``."""
    return (
        metrics.where(
            (F.col("rating_count") >= min_ratings)
            & (F.col("rating_count") < max_ratings)
            & (F.col("avg_rating") > min_mean)
        )
        .join(movies.select("movieId", "title"), "movieId")
        .select("movieId", "avg_rating", "rating_count", "title")
        .orderBy(F.desc("avg_rating"), F.asc("movieId"))
    )


def genre_lift(gems: DataFrame, metrics: DataFrame, bridge: DataFrame) -> DataFrame:
    """A genre's share of gem movies divided by its share of all ratings.

    hidden_count counts gem bridge rows of the genre, overall_count rating x
    bridge-row pairs (from per-movie counts, so no join on the skewed ratings).
    Only genres with a gem are kept, and both shares are taken over them.
    """
    tokens = bridge.select("movieId", "genre")
    hidden = (
        gems.select("movieId")
        .join(tokens, "movieId")
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("hidden_count"))
    )
    overall = (
        metrics.select("movieId", "rating_count")
        .join(tokens, "movieId")
        .groupBy("genre")
        .agg(F.sum("rating_count").alias("overall_count"))
    )
    kept = hidden.join(overall, "genre")
    totals = kept.agg(
        F.sum("hidden_count").alias("_hidden_total"),
        F.sum("overall_count").alias("_overall_total"),
    )
    return (
        attach_row(kept, totals)
        .select(
            "genre",
            F.col("hidden_count").cast("long"),
            F.col("overall_count").cast("long"),
            (F.col("hidden_count") / F.col("_hidden_total")).alias("hidden_ratio"),
            (F.col("overall_count") / F.col("_overall_total")).alias("overall_ratio"),
        )
        .withColumn(
            "over_representation", F.col("hidden_ratio") / F.col("overall_ratio")
        )
        .orderBy(F.desc("over_representation"), F.asc("genre"))
    )


def genre_tag_affinity(
    silver_tags: DataFrame, bridge: DataFrame, top: int = 5, min_support: int = 3
) -> DataFrame:
    """Tags most over-represented in each genre: a genre's vocabulary.

    Tags are normalised (trimmed, lower-cased; blank ones dropped). For a genre
    g and tag t, ``tag_count`` counts applications of t to movies of g (once per
    bridge row), ``lift`` is t's share of g's applications divided by t's share
    of all applications to movies with a genre. Pairs with fewer than
    ``min_support`` applications are left out; the ``top`` pairs per genre by
    lift (then count, then tag) are kept, with their ``rank``. Applications are
    counted per (movie, tag) before the bridge join, so a heavily tagged movie
    is one row per distinct tag.
    """
    per_movie = (
        silver_tags.select("movieId", normalised_tag("tag").alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy("movieId", "tag")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    facts = per_movie.join(bridge.select("movieId", "genre"), "movieId")
    pairs = facts.groupBy("genre", "tag").agg(F.sum("_n").alias("tag_count"))
    genre_totals = pairs.groupBy("genre").agg(F.sum("tag_count").alias("_genre_total"))
    # each application counted once overall, for movies with at least one genre
    with_genre = bridge.select("movieId").distinct()
    overall = per_movie.join(with_genre, "movieId", "left_semi")
    tag_totals = overall.groupBy("tag").agg(F.sum("_n").alias("_tag_total"))
    grand = overall.agg(F.sum("_n").alias("_all"))
    scored = attach_row(
        pairs.where(F.col("tag_count") >= min_support)
        .join(genre_totals, "genre")
        .join(tag_totals, "tag"),
        grand,
    ).withColumn(
        "lift",
        (F.col("tag_count") / F.col("_genre_total")) / (F.col("_tag_total") / F.col("_all")),
    )
    order = Window.partitionBy("genre").orderBy(
        F.desc("lift"), F.desc("tag_count"), F.asc("tag")
    )
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.lit(top))
        .select("genre", "tag", F.col("tag_count").cast("long"), "lift", F.col("rank").cast("int"))
    )


def rating_drift(silver_epoch: DataFrame, movies: DataFrame) -> DataFrame:
    """How a movie's reception moved: mean rating in its first and in its last
    UTC rating year, for catalog movies rated in at least two years."""
    yearly = silver_epoch.groupBy("movieId", utc_year("timestamp").alias("year")).agg(
        F.avg("rating").alias("_mean"), F.count(F.lit(1)).alias("_n")
    )
    ends = yearly.groupBy("movieId").agg(
        F.min_by(F.struct("year", "_mean", "_n"), "year").alias("_first"),
        F.max_by(F.struct("year", "_mean", "_n"), "year").alias("_last"),
    ).where(F.col("_first.year") < F.col("_last.year"))
    return ends.join(movies.select("movieId", "title"), "movieId").select(
        "movieId",
        "title",
        F.col("_first.year").cast("int").alias("first_year"),
        F.col("_last.year").cast("int").alias("last_year"),
        F.col("_first._mean").alias("first_mean"),
        F.col("_last._mean").alias("last_mean"),
        (F.col("_last._mean") - F.col("_first._mean")).alias("drift"),
        F.col("_first._n").alias("first_count"),
        F.col("_last._n").alias("last_count"),
    )


# --------------------------------------------------------------------- jobs
def run_genre_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly rating counts of the ten most-rated genres, with their rank."""
    layers = Layers.of(spark, source_dir)
    return genre_trends(layers.silver_ratings_epoch, layers.bridge)


def run_genre_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time totals of the ten top-ranked genres."""
    layers = Layers.of(spark, source_dir)
    return genre_totals(genre_trends(layers.silver_ratings_epoch, layers.bridge))


def run_recency_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest rating year and the first year counted as recent."""
    return recency_cutoff(Layers.of(spark, source_dir).silver_ratings_epoch)


def _recent_releases(layers: Layers) -> DataFrame:
    silver = layers.silver_ratings_epoch
    return recent_releases(movie_metrics(silver), layers.movies_with_year, recency_cutoff(silver))


def run_recent_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movies released in the recent years, most rated first."""
    return _recent_releases(Layers.of(spark, source_dir))


def run_recent_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart labels for the ten most-rated recent releases."""
    return recent_labels(_recent_releases(Layers.of(spark, source_dir)))


def run_hidden_gems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well-rated but little-known movies, best first."""
    layers = Layers.of(spark, source_dir)
    return hidden_gems(movie_metrics(layers.silver_ratings_epoch), layers.movies)


def run_genre_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-representation of each genre among the hidden gems."""
    layers = Layers.of(spark, source_dir)
    metrics = movie_metrics(layers.silver_ratings_epoch)
    return genre_lift(hidden_gems(metrics, layers.movies), metrics, layers.bridge)


def run_genre_tag_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five tags most over-represented in each genre."""
    layers = Layers.of(spark, source_dir)
    return genre_tag_affinity(layers.valid_tags, layers.bridge)


def run_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of mean rating between each movie's first and last rating year."""
    layers = Layers.of(spark, source_dir)
    return rating_drift(layers.silver_ratings_epoch, layers.movies)


# ---------------------------------------------- the same results in plain SQL
_FACTS_CTE = f"""
{COMMON_CTES_SQL},
facts AS (SELECT b.genre, CAST(year(make_timestamp(s.timestamp * 1000000)) AS INTEGER) AS year,
                 s.rating, s.userId
          FROM silver s JOIN bridge b USING (movieId))
"""

GENRE_TRENDS_SQL = f"""
WITH {_FACTS_CTE},
yearly AS (SELECT genre, year, count(*) AS rating_count FROM facts GROUP BY genre, year),
ranked AS (SELECT genre, CAST(row_number() OVER (ORDER BY sum(rating_count) DESC, genre)
                              AS INTEGER) AS rank
           FROM yearly GROUP BY genre ORDER BY rank LIMIT 10)
SELECT genre, year, rating_count, rank FROM yearly JOIN ranked USING (genre)
ORDER BY rank, year
"""

GENRE_TOTALS_SQL = f"""
WITH trends AS ({GENRE_TRENDS_SQL})
SELECT genre, rank, CAST(sum(rating_count) AS BIGINT) AS total_ratings
FROM trends GROUP BY genre, rank ORDER BY rank
"""

RECENCY_CUTOFF_SQL = f"""
WITH {COMMON_CTES_SQL},
y AS (SELECT CAST(max(year(make_timestamp(timestamp * 1000000))) AS INTEGER) AS latest_year
      FROM silver)
SELECT latest_year, latest_year - 1 AS cutoff_year FROM y WHERE latest_year IS NOT NULL
"""

_METRICS_CTE = f"""
{COMMON_CTES_SQL},
metrics AS (SELECT movieId, avg(rating) AS avg_rating, count(*) AS rating_count
            FROM silver GROUP BY movieId),
cutoff AS (SELECT max(year(make_timestamp(timestamp * 1000000))) - 1 AS cutoff_year FROM silver)
"""

RECENT_RELEASES_SQL = f"""
WITH {_METRICS_CTE}
SELECT m.movieId, m.avg_rating, m.rating_count, y.title, y.release_year
FROM metrics m JOIN movie_years y USING (movieId), cutoff
WHERE y.release_year IS NOT NULL AND y.release_year >= cutoff.cutoff_year
ORDER BY m.rating_count DESC, m.avg_rating DESC, m.movieId
"""

RECENT_LABELS_SQL = f"""
WITH recent AS ({RECENT_RELEASES_SQL} LIMIT 10)
SELECT movieId, replace(title, ' (' || CAST(release_year AS VARCHAR) || ')', '') AS label,
       avg_rating, rating_count
FROM recent
"""

HIDDEN_GEMS_SQL = f"""
WITH {_METRICS_CTE}
SELECT m.movieId, m.avg_rating, m.rating_count, mv.title
FROM metrics m JOIN movies mv USING (movieId)
WHERE m.rating_count >= 5 AND m.rating_count < 50 AND m.avg_rating > 4.0
ORDER BY m.avg_rating DESC, m.movieId
"""

GENRE_LIFT_SQL = f"""
WITH {_METRICS_CTE},
gems AS (SELECT m.movieId FROM metrics m JOIN movies mv USING (movieId)
         WHERE m.rating_count >= 5 AND m.rating_count < 50 AND m.avg_rating > 4.0),
hidden AS (SELECT genre, count(*) AS hidden_count FROM bridge
           WHERE movieId IN (SELECT movieId FROM gems) GROUP BY genre),
overall AS (SELECT b.genre, sum(m.rating_count) AS overall_count
            FROM metrics m JOIN bridge b USING (movieId) GROUP BY b.genre),
kept AS (SELECT genre, CAST(hidden_count AS BIGINT) AS hidden_count,
                CAST(overall_count AS BIGINT) AS overall_count
         FROM hidden JOIN overall USING (genre))
SELECT genre, hidden_count, overall_count,
       hidden_count / sum(hidden_count) OVER () AS hidden_ratio,
       overall_count / sum(overall_count) OVER () AS overall_ratio,
       (hidden_count / sum(hidden_count) OVER ())
         / (overall_count / sum(overall_count) OVER ()) AS over_representation
FROM kept ORDER BY over_representation DESC, genre
"""

GENRE_TAG_AFFINITY_SQL = f"""
WITH {COMMON_CTES_SQL},
silver_tags AS ({SILVER_TAGS_SQL}),
norm AS (
  SELECT movieId,
         lower(regexp_replace(tag,
           '^[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]+$',
           '', 'g')) AS tag
  FROM silver_tags WHERE tag IS NOT NULL),
apps AS (SELECT * FROM norm WHERE tag <> ''),
pairs AS (SELECT b.genre, a.tag, count(*) AS tag_count
          FROM apps a JOIN bridge b USING (movieId) GROUP BY b.genre, a.tag),
genre_totals AS (SELECT genre, sum(tag_count) AS gt FROM pairs GROUP BY genre),
overall AS (SELECT * FROM apps WHERE movieId IN (SELECT movieId FROM bridge)),
tag_totals AS (SELECT tag, count(*) AS tt FROM overall GROUP BY tag),
scored AS (
  SELECT p.genre, p.tag, p.tag_count,
         (p.tag_count / g.gt) / (t.tt / (SELECT count(*) FROM overall)) AS lift
  FROM pairs p JOIN genre_totals g USING (genre) JOIN tag_totals t USING (tag)
  WHERE p.tag_count >= 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre
                     ORDER BY lift DESC, tag_count DESC, tag) AS rank FROM scored)
SELECT genre, tag, tag_count, lift, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
"""

RATING_DRIFT_SQL = f"""
WITH {COMMON_CTES_SQL},
yearly AS (SELECT movieId, CAST(year(make_timestamp(timestamp * 1000000)) AS INTEGER) AS year,
                  avg(rating) AS m, count(*) AS n FROM silver GROUP BY 1, 2),
ends AS (SELECT movieId, min(year) AS fy, max(year) AS ly FROM yearly GROUP BY movieId
         HAVING min(year) < max(year))
SELECT e.movieId, mv.title, e.fy AS first_year, e.ly AS last_year,
       f.m AS first_mean, l.m AS last_mean, l.m - f.m AS drift,
       f.n AS first_count, l.n AS last_count
FROM ends e JOIN movies mv USING (movieId)
JOIN yearly f ON f.movieId = e.movieId AND f.year = e.fy
JOIN yearly l ON l.movieId = e.movieId AND l.year = e.ly
"""
