"""Catalog selection: a fixed-size catalog in three labelled sections.

1. ``recent_blockbuster`` - the best-scored recent releases with enough ratings;
2. ``hidden_gem``         - the best hidden gems the first section did not take;
3. ``genre_fill``         - per-genre quotas of the best remaining movies, then
   a backfill of the best remaining movies of any genre up to the section size.

Movies are scored by a blend of min-max-scaled mean rating and rating count.
Every ordering ends with ``movieId`` so ties resolve the same way on every run.
The pick sets are bounded by the section sizes, so they are broadcast when
later sections exclude them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import genre_tokens
from reelframe.operators.selection import exclude, fill_to_size, top_k, top_k_per_group
from reelframe.operators.stats import attach_row, equal_width_histogram
from reelframe.plans.insights import _METRICS_CTE, hidden_gems, recency_cutoff
from reelframe.plans.layers import Layers
from reelframe.plans.marts import movie_metrics
from reelframe.settings import (
    GEM_PICKS,
    GENRE_SECTION_SIZE,
    RECENT_MIN_RATINGS,
    RECENT_PICKS,
    SCORE_COUNT_WEIGHT,
    SCORE_MEAN_WEIGHT,
)
from reelframe.operators.materialize import materialize
from reelframe.sources.lake import lake_for

PICK_COLUMNS = [
    "movieId",
    "title",
    "genres",
    "avg_rating",
    "rating_count",
    "composite_score",
    "selection_reason",
]


def _by_score() -> list[Column]:
    return [F.desc("composite_score"), F.desc("rating_count"), F.asc("movieId")]


def _term(weight: float, value: str, lo: str, hi: str) -> Column:
    scaled = F.lit(weight) * (F.col(value) - F.col(lo)) / (F.col(hi) - F.col(lo))
    return F.when(F.col(hi) > F.col(lo), scaled).otherwise(F.lit(0.0))


def composite_scores(
    metrics: DataFrame,
    movies: DataFrame,
    mean_weight: float = SCORE_MEAN_WEIGHT,
    count_weight: float = SCORE_COUNT_WEIGHT,
) -> DataFrame:
    """Score = w_mean * scaled mean + w_count * scaled count, for catalog movies.

    The scaling bounds cover every rated movie, including ids missing from the
    catalog; a term whose range is empty contributes 0.
    """
    bounds = metrics.agg(
        F.min("avg_rating").alias("_lo_avg"),
        F.max("avg_rating").alias("_hi_avg"),
        F.min("rating_count").alias("_lo_n"),
        F.max("rating_count").alias("_hi_n"),
    )
    score = _term(mean_weight, "avg_rating", "_lo_avg", "_hi_avg") + _term(
        count_weight, "rating_count", "_lo_n", "_hi_n"
    )
    return attach_row(
        metrics.join(movies.select("movieId", "title", "genres"), "movieId"), bounds
    ).select(
        "movieId",
        "avg_rating",
        "rating_count",
        score.alias("composite_score"),
        "title",
        "genres",
    )


def _labelled(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("selection_reason", F.lit(reason)).select(*PICK_COLUMNS)


def recent_picks(
    scored: DataFrame,
    cutoff: DataFrame,
    k: int = RECENT_PICKS,
    min_ratings: int = RECENT_MIN_RATINGS,
) -> DataFrame:
    """The ``k`` best-scored recent releases with at least ``min_ratings`` ratings.

    ``scored`` carries each movie's ``release_year``.
    """
    candidates = attach_row(scored, cutoff.select("cutoff_year")).where(
        F.col("release_year").isNotNull()
        & (F.col("release_year") >= F.col("cutoff_year"))
        & (F.col("rating_count") >= min_ratings)
    )
    return _labelled(top_k(candidates, k, _by_score()), "recent_blockbuster")


def gem_picks(
    gems: DataFrame, recent: DataFrame, scored: DataFrame, k: int = GEM_PICKS
) -> DataFrame:
    """The ``k`` best gems by mean rating that the recent section did not take."""
    remaining = exclude(gems, recent, "movieId")
    chosen = top_k(remaining, k, [F.desc("avg_rating"), F.asc("movieId")])
    picked = scored.join(F.broadcast(chosen.select("movieId")), "movieId")
    return _labelled(picked, "hidden_gem")


def quota_picks(
    scored: DataFrame,
    bridge: DataFrame,
    quotas: DataFrame,
    taken: list[DataFrame],
    max_slots: int,
) -> DataFrame:
    """Per quota genre, its best ``slots`` movies among those not yet taken.

    Genres choose independently; a movie chosen by several genres appears once.
    ``max_slots`` bounds every genre's slots and lets Spark cut each genre to
    that many rows per task before the shuffle.
    """
    candidates = scored
    for picks in taken:
        candidates = exclude(candidates, picks, "movieId")
    in_genre = (
        bridge.select("movieId", "genre")
        .distinct()
        .join(quotas.select("genre", "slots"), "genre")
        .join(candidates.select("movieId", "composite_score", "rating_count"), "movieId")
    )
    winners = top_k_per_group(in_genre, "genre", _by_score(), "slots", max_slots)
    chosen = winners.select("movieId").distinct()
    return _labelled(candidates.join(chosen, "movieId", "left_semi"), "genre_fill")


def backfill_picks(
    scored: DataFrame,
    taken: list[DataFrame],
    quota: DataFrame,
    size: int = GENRE_SECTION_SIZE,
) -> DataFrame:
    """Best remaining movies of any genre, bringing the quota picks up to ``size``."""
    candidates = scored
    for picks in taken + [quota]:
        candidates = exclude(candidates, picks, "movieId")
    return _labelled(fill_to_size(candidates, _by_score(), size, quota), "genre_fill")


class CatalogPlan:
    """The four catalog sections over one set of layers, built once and shared.

    The sections exclude each other's picks, so the scored movies are read by
    every section. Silver ratings are reduced once to one row per movie (mean,
    count, latest time) and written to the shared checkpoint folder; the
    scores are written next to them, and the recency cutoff and the gems
    derive from the same rows, so each section works on small movie-grain
    tables only.
    """

    def __init__(self, layers: Layers, size: int = GENRE_SECTION_SIZE):
        per_movie = materialize(
            layers.silver_ratings_epoch.groupBy("movieId").agg(
                F.avg("rating").alias("avg_rating"),
                F.count("rating").alias("rating_count"),
                F.max("timestamp").alias("_latest"),
            ),
            "movie-stats",
        )
        self.metrics = per_movie.select("movieId", "avg_rating", "rating_count")
        self.cutoff = recency_cutoff(per_movie.select(F.col("_latest").alias("timestamp")))
        movies = layers.movies_with_year
        # every section reads the scores: write them once as well
        self.scored = materialize(
            composite_scores(self.metrics, movies).join(
                movies.select("movieId", "release_year"), "movieId"
            ),
            "scored-movies",
        )
        # gems are scored movies (rated and in the catalog) inside the gem window
        self.gems = hidden_gems(self.scored.select(*self.metrics.columns), movies)
        quotas = layers.raw.genre_quotas
        # Each section is at most its size in rows and is read by every later
        # section, so it is kept in memory once computed (recomputed from the
        # checkpointed scores if an executor is lost).
        self.recent = recent_picks(self.scored, self.cutoff).persist()
        self.gem = gem_picks(self.gems, self.recent, self.scored).persist()
        max_slots = quotas.agg(F.max("slots")).first()[0] or 0
        self.quota = quota_picks(
            self.scored, layers.bridge, quotas, [self.recent, self.gem], int(max_slots)
        ).persist()
        self.backfill = backfill_picks(
            self.scored, [self.recent, self.gem], self.quota, size
        ).persist()

    @property
    def catalog(self) -> DataFrame:
        return (
            self.recent.unionByName(self.gem)
            .unionByName(self.quota)
            .unionByName(self.backfill)
        )


def catalog_sections(catalog: DataFrame) -> DataFrame:
    """Number of catalog movies per selection reason, largest first."""
    return (
        catalog.groupBy("selection_reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("selection_reason"))
    )


def catalog_genre_coverage(catalog: DataFrame) -> DataFrame:
    """Catalog movies per genre token (repeated tokens count twice)."""
    return (
        catalog.select(F.explode(genre_tokens("genres")).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy(F.desc("movie_count"), F.asc("genre"))
    )


def catalog_score_histogram(catalog: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the catalog's composite scores."""
    return equal_width_histogram(catalog, "composite_score", bins, "composite_score")


# --------------------------------------------------------------------- jobs
def run_composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite score of every rated catalog movie."""
    layers = Layers.of(spark, source_dir)
    return composite_scores(movie_metrics(layers.silver_ratings_epoch), layers.movies)


def run_recent_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog section: best-scored recent releases."""
    return CatalogPlan(Layers.of(spark, source_dir)).recent


def run_gem_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog section: best hidden gems not already picked."""
    return CatalogPlan(Layers.of(spark, source_dir)).gem


def run_quota_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog section: per-genre quota picks."""
    return CatalogPlan(Layers.of(spark, source_dir)).quota


def run_backfill_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog section: backfill of the genre section up to its size."""
    return CatalogPlan(Layers.of(spark, source_dir)).backfill


def run_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the catalog, write it, and return the written table."""
    plan = CatalogPlan(Layers.of(spark, source_dir))
    return lake_for(spark, source_dir).write(plan.catalog, "gold/catalog")


def run_catalog_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of catalog movies per selection reason."""
    return catalog_sections(CatalogPlan(Layers.of(spark, source_dir)).catalog)


def run_catalog_genre_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of catalog movies per genre token."""
    return catalog_genre_coverage(CatalogPlan(Layers.of(spark, source_dir)).catalog)


def run_catalog_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty-bin histogram of catalog composite scores."""
    return catalog_score_histogram(CatalogPlan(Layers.of(spark, source_dir)).catalog)


# ---------------------------------------------- the same results in plain SQL
_SCORED_CTE = f"""
{_METRICS_CTE},
bounds AS (SELECT min(avg_rating) AS lo_a, max(avg_rating) AS hi_a,
                  min(rating_count) AS lo_n, max(rating_count) AS hi_n FROM metrics),
scored AS (
  SELECT m.movieId, m.avg_rating, m.rating_count,
         CASE WHEN hi_a > lo_a THEN 0.6 * (m.avg_rating - lo_a) / (hi_a - lo_a) ELSE 0 END
       + CASE WHEN hi_n > lo_n THEN 0.4 * (m.rating_count - lo_n) / (hi_n - lo_n) ELSE 0 END
           AS composite_score,
         mv.title, mv.genres
  FROM metrics m JOIN movies mv USING (movieId), bounds),
recent AS (
  SELECT s.* FROM scored s JOIN movie_years y USING (movieId), cutoff
  WHERE y.release_year IS NOT NULL AND y.release_year >= cutoff.cutoff_year
    AND s.rating_count >= 10
  ORDER BY s.composite_score DESC, s.rating_count DESC, s.movieId LIMIT 10),
gem AS (
  SELECT s.* FROM scored s WHERE s.movieId IN (
    SELECT m.movieId FROM metrics m JOIN movies mv USING (movieId)
    WHERE m.rating_count >= 5 AND m.rating_count < 50 AND m.avg_rating > 4.0
      AND m.movieId NOT IN (SELECT movieId FROM recent)
    ORDER BY m.avg_rating DESC, m.movieId LIMIT 10)),
remaining AS (SELECT * FROM scored WHERE movieId NOT IN (SELECT movieId FROM recent)
              AND movieId NOT IN (SELECT movieId FROM gem)),
quota AS (
  SELECT * FROM remaining WHERE movieId IN (
    SELECT movieId FROM (
      SELECT r.movieId, q.slots,
             row_number() OVER (PARTITION BY q.genre ORDER BY r.composite_score DESC,
                                r.rating_count DESC, r.movieId) AS rn
      FROM remaining r
      JOIN (SELECT DISTINCT movieId, genre FROM bridge) b USING (movieId)
      JOIN genre_quotas q ON q.genre = b.genre) AS t
    WHERE rn <= slots)),
backfill AS (
  SELECT * FROM remaining WHERE movieId NOT IN (SELECT movieId FROM quota)
  ORDER BY composite_score DESC, rating_count DESC, movieId
  LIMIT (SELECT greatest(0, 80 - count(*)) FROM quota)),
catalog AS (
  SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
         'recent_blockbuster' AS selection_reason FROM recent
  UNION ALL SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
         'hidden_gem' FROM gem
  UNION ALL SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
         'genre_fill' FROM quota
  UNION ALL SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
         'genre_fill' FROM backfill)
"""

COMPOSITE_SCORES_SQL = f"""
WITH {_SCORED_CTE}
SELECT movieId, avg_rating, rating_count, composite_score, title, genres FROM scored
"""

CATALOG_SQL = f"WITH {_SCORED_CTE} SELECT * FROM catalog"

RECENT_PICKS_SQL = (
    f"WITH {_SCORED_CTE} SELECT * FROM catalog WHERE selection_reason = 'recent_blockbuster'"
)

GEM_PICKS_SQL = f"WITH {_SCORED_CTE} SELECT * FROM catalog WHERE selection_reason = 'hidden_gem'"

QUOTA_PICKS_SQL = f"""
WITH {_SCORED_CTE}
SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
       'genre_fill' AS selection_reason FROM quota
"""

BACKFILL_PICKS_SQL = f"""
WITH {_SCORED_CTE}
SELECT movieId, title, genres, avg_rating, rating_count, composite_score,
       'genre_fill' AS selection_reason FROM backfill
"""

CATALOG_SECTIONS_SQL = f"""
WITH {_SCORED_CTE}
SELECT selection_reason, count(*) AS count FROM catalog
GROUP BY selection_reason ORDER BY count DESC, selection_reason
"""

CATALOG_GENRE_COVERAGE_SQL = f"""
WITH {_SCORED_CTE},
tokens AS (SELECT unnest(string_split(genres, '|')) AS genre FROM catalog)
SELECT genre, count(*) AS movie_count FROM tokens
WHERE genre <> '(no genres listed)' GROUP BY genre ORDER BY movie_count DESC, genre
"""

CATALOG_SCORE_HISTOGRAM_SQL = f"""
WITH {_SCORED_CTE},
b AS (SELECT CASE WHEN min(composite_score) = max(composite_score)
                  THEN min(composite_score) - 0.5 ELSE min(composite_score) END AS lo,
             CASE WHEN min(composite_score) = max(composite_score)
                  THEN max(composite_score) + 0.5 ELSE max(composite_score) END AS hi
      FROM catalog HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 20 AS w FROM b),
binned AS (SELECT CAST(least(floor((composite_score - lo) / w), 19) AS INTEGER) AS bin
           FROM catalog, w),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin, lo, w FROM w, range(20) AS g(bin))
SELECT 'composite_score' AS series, grid.bin, lo + grid.bin * w AS bin_start,
       lo + (grid.bin + 1) * w AS bin_end,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS BIGINT) AS row_count
FROM grid
"""
