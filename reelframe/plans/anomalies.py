"""Anomaly detectors: unusually active users, uniformly rated movies and
unusual days, a report over the three, and an iterative robust variant.

Each detector returns every group with its score and flag, not only the
outliers. Baselines are one-row aggregates attached by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import utc_date
from reelframe.operators.materialize import materialize
from reelframe.operators.stats import attach_row, equal_width_histogram, with_zscore
from reelframe.plans.catalog import (
    CATALOG_SCORE_HISTOGRAM_SQL,
    CatalogPlan,
    catalog_score_histogram,
)
from reelframe.plans.layers import COMMON_CTES_SQL, Layers
from reelframe.settings import UNIFORM_MIN_RATINGS, Z_THRESHOLD
from reelframe.sources.lake import lake_for


def _flag_two_sided(z: str, threshold: float) -> F.Column:
    return F.coalesce(F.abs(F.col(z)) > F.lit(threshold), F.lit(False))


def user_rating_counts(silver_epoch: DataFrame) -> DataFrame:
    """Number of silver ratings per user."""
    return silver_epoch.groupBy("userId").agg(F.count(F.lit(1)).alias("rating_count"))


def _score_users(counts: DataFrame, threshold: float) -> DataFrame:
    return with_zscore(counts, "rating_count").withColumn("is_anomaly", _flag_two_sided("z_score", threshold))


def _scored_users(silver_epoch: DataFrame, threshold: float) -> DataFrame:
    return _score_users(user_rating_counts(silver_epoch), threshold)


def user_volume_outliers(silver_epoch: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Users whose rating count is more than ``threshold`` deviations from the mean,
    highest score first."""
    return _scored_users(silver_epoch, threshold).orderBy(F.desc("z_score"), F.asc("userId"))


def uniform_rating_outliers(
    silver_epoch: DataFrame,
    threshold: float = Z_THRESHOLD,
    min_ratings: int = UNIFORM_MIN_RATINGS,
) -> DataFrame:
    """Movies whose rating spread is more than ``threshold`` deviations below
    the mean spread, among movies with at least ``min_ratings`` ratings,
    lowest score first."""
    return _scored_movies(silver_epoch, threshold, min_ratings).orderBy(
        F.asc("variance_z_score"), F.asc("movieId")
    )


def _rating_spread() -> list[F.Column]:
    return [
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("rating_stddev"),
    ]


def _score_movies(spreads: DataFrame, threshold: float, min_ratings: int) -> DataFrame:
    eligible = spreads.where(F.col("rating_count") >= min_ratings)
    return with_zscore(eligible, "rating_stddev", "variance_z_score").withColumn(
        "is_suspicious",
        F.coalesce(F.col("variance_z_score") < F.lit(-threshold), F.lit(False)),
    )


def _scored_movies(silver_epoch: DataFrame, threshold: float, min_ratings: int) -> DataFrame:
    return _score_movies(silver_epoch.groupBy("movieId").agg(*_rating_spread()), threshold, min_ratings)


def daily_volume_outliers(silver_epoch: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """UTC days whose rating volume is more than ``threshold`` deviations from the mean."""
    return _scored_days(silver_epoch, threshold).orderBy(F.desc("z_score"), F.asc("date"))


def _score_days(daily: DataFrame, threshold: float) -> DataFrame:
    return with_zscore(daily, "rating_count").withColumn("is_anomaly", _flag_two_sided("z_score", threshold))


def _scored_days(silver_epoch: DataFrame, threshold: float) -> DataFrame:
    daily = silver_epoch.groupBy(utc_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("rating_count")
    )
    return _score_days(daily, threshold)


def grouped_counts(silver_epoch: DataFrame) -> dict[str, DataFrame]:
    """Rating count, mean and deviation per ``userId``, ``movieId`` and ``date``, from
    one pass over the ratings: only the small grouped rows are written and read again."""
    keys = ["userId", "movieId", "date"]
    dated = silver_epoch.select("userId", "movieId", utc_date("timestamp").alias("date"), "rating")
    grouped = materialize(
        dated.groupingSets([[F.col(k)] for k in keys], *keys).agg(*_rating_spread()), "grouped-counts"
    )
    # silver ratings have no nulls in the keys, so a row's key is the one that is set
    return {k: grouped.where(F.col(k).isNotNull()).select(k, "rating_count", "avg_rating", "rating_stddev") for k in keys}


def volume_spike_causes(silver_epoch: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """For each day with unusually many ratings, whether one user or one movie
    accounts for the ratings beyond the mean day's.

    Ratings are counted per user and per movie of the flagged days before the
    largest is taken, so no day's ratings meet in one task.
    """
    scored = _scored_days(silver_epoch, threshold)
    mean = scored.agg(F.avg("rating_count").alias("_mean"))
    # one row per calendar day at most
    days = attach_row(scored.where(F.col("z_score") > threshold), mean).select(
        "date", "rating_count", (F.col("rating_count") - F.col("_mean")).alias("extra_ratings")
    )
    ratings = silver_epoch.withColumn("date", utc_date("timestamp")).join(F.broadcast(days.select("date")), "date", "left_semi")

    def largest(key: str, label: str) -> DataFrame:
        counts = ratings.groupBy("date", key).agg(F.count("*").alias("n"))
        top = counts.groupBy("date").agg(F.max(F.struct("n", (-F.col(key)).alias("_id"))).alias("_top"))
        return top.select("date", (-F.col("_top._id")).alias(f"top_{key}"), F.col("_top.n").alias(f"top_{label}_ratings"))

    cause = F.when(F.col("top_user_ratings") >= F.col("extra_ratings"), "user").when(
        F.col("top_movie_ratings") >= F.col("extra_ratings"), "movie"
    )
    return days.join(largest("userId", "user"), "date").join(largest("movieId", "movie"), "date").withColumn(
        "cause", cause.otherwise("spread")
    )


def flag_rate(detector: str, table: DataFrame, flag: str) -> DataFrame:
    """One row: the detector name, flagged rows, all rows and the flagged share."""
    return table.agg(
        F.lit(detector).alias("detector"),
        F.count_if(F.col(flag)).alias("flagged"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn(
        "flagged_share",
        F.when(F.col("total") > 0, F.col("flagged") / F.col("total")),
    )


def suspicious_titles(uniform: DataFrame, movies: DataFrame) -> DataFrame:
    """Titles and statistics of the movies flagged as uniformly rated."""
    return (
        uniform.where(F.col("is_suspicious"))
        .join(movies.select("movieId", "title"), "movieId")
        .select("title", "rating_count", "avg_rating", "rating_stddev", "variance_z_score")
    )


def robust_user_outliers(
    silver_epoch: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag users against a baseline that excludes users flagged in earlier rounds.

    Each round takes the mean and sample deviation of the counts of users not
    yet flagged and flags those further than ``threshold`` deviations away. A
    user's flag depends only on its count, and it is flagged in the first round
    whose interval excludes its count. So the rounds run over the distribution
    of counts (one row per distinct count, at most sqrt(2 x ratings) rows), and
    only each round's mean and deviation come back to the driver.
    """
    # read for the distribution and again for the result
    counts = materialize(user_rating_counts(silver_epoch), "user-counts")
    dist = (
        counts.groupBy("rating_count")
        .agg(F.count(F.lit(1)).alias("_users"))
        .persist()
    )
    rounds: list[tuple[float, float]] = []
    x = F.col("rating_count")

    def live_condition() -> F.Column:
        cond = F.lit(True)
        for mean, sd in rounds:
            cond = cond & (F.abs(x - F.lit(mean)) <= F.lit(threshold * sd))
        return cond

    def moments() -> tuple[int, int, int]:
        # exact integer sums: n, sum of counts, sum of squared counts
        row = dist.where(live_condition()).agg(
            F.sum("_users"),
            F.sum(F.col("_users") * x),
            F.sum(F.col("_users").cast("decimal(38,0)") * x * x),
        ).first()
        return int(row[0] or 0), int(row[1] or 0), int(row[2] or 0)

    final_mean = final_sd = None
    try:
        n, s1, s2 = moments()
        while True:  # every round but the last flags a user
            if n < 2:
                final_mean, final_sd = (s1 / n if n else None), None
                break
            mean = s1 / n
            # (n * s2 - s1^2) is exact in Python integers
            sd = ((n * s2 - s1 * s1) / (n * (n - 1))) ** 0.5
            final_mean, final_sd = mean, sd
            if sd == 0:
                break
            rounds.append((mean, sd))
            n_next, s1_next, s2_next = moments()
            if n_next == n:  # this round flagged nobody
                rounds.pop()
                break
            n, s1, s2 = n_next, s1_next, s2_next
    finally:
        dist.unpersist()

    flagged_round = F.lit(None).cast("int")
    for i, (mean, sd) in reversed(list(enumerate(rounds, start=1))):
        out = F.abs(F.col("rating_count") - F.lit(mean)) > F.lit(threshold * sd)
        flagged_round = F.when(out, F.lit(i)).otherwise(flagged_round)
    if final_sd:
        z = (F.col("rating_count") - F.lit(final_mean)) / F.lit(final_sd)
    else:
        z = F.lit(None).cast("double")
    return (
        counts.withColumn("flagged_round", flagged_round)
        .select(
            "userId",
            "rating_count",
            z.cast("double").alias("z_score"),
            F.col("flagged_round").isNotNull().alias("is_anomaly"),
            "flagged_round",
        )
        .orderBy(F.desc("z_score"), F.asc("userId"))
    )


def user_activity_histogram(silver_epoch: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ratings per user."""
    return equal_width_histogram(
        user_rating_counts(silver_epoch), "rating_count", bins, "ratings_per_user"
    )


# --------------------------------------------------------------------- jobs
def run_user_volume_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with an unusual number of ratings (two-sided z-score)."""
    return user_volume_outliers(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_uniform_rating_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies whose ratings vary unusually little."""
    return uniform_rating_outliers(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_daily_volume_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with an unusual rating volume."""
    return daily_volume_outliers(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_outlier_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three detector tables; report flagged count, total and share."""
    counts = grouped_counts(Layers.of(spark, source_dir).silver_ratings_epoch)
    lake = lake_for(spark, source_dir)
    # stored tables carry no row order, so they are written unsorted
    users = lake.write(_score_users(counts["userId"].select("userId", "rating_count"), Z_THRESHOLD), "anomalies/user_volume")
    movies = lake.write(_score_movies(counts["movieId"], Z_THRESHOLD, UNIFORM_MIN_RATINGS), "anomalies/uniform_rating")
    days = lake.write(_score_days(counts["date"].select("date", "rating_count"), Z_THRESHOLD), "anomalies/daily_volume")
    return (
        flag_rate("user_volume", users, "is_anomaly")
        .unionByName(flag_rate("uniform_rating", movies, "is_suspicious"))
        .unionByName(flag_rate("daily_volume", days, "is_anomaly"))
    )


def run_suspicious_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles of the movies flagged for uniform ratings."""
    layers = Layers.of(spark, source_dir)
    return suspicious_titles(uniform_rating_outliers(layers.silver_ratings_epoch), layers.movies)


def run_robust_user_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy or light users against an iteratively cleaned baseline."""
    return robust_user_outliers(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_user_activity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty-bin histogram of ratings per user."""
    return user_activity_histogram(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_volume_spike_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What lies behind each day with unusually many ratings."""
    return volume_spike_causes(Layers.of(spark, source_dir).silver_ratings_epoch)


# ---------------------------------------------- the same results in plain SQL
USER_VOLUME_OUTLIERS_SQL = f"""
WITH {COMMON_CTES_SQL},
c AS (SELECT userId, count(*) AS rating_count FROM silver GROUP BY userId),
s AS (SELECT avg(rating_count) AS m, stddev_samp(rating_count) AS sd FROM c),
z AS (SELECT userId, rating_count,
             CASE WHEN sd > 0 THEN (rating_count - m) / sd END AS z_score FROM c, s)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM z
ORDER BY z_score DESC, userId
"""

UNIFORM_RATING_OUTLIERS_SQL = f"""
WITH {COMMON_CTES_SQL},
c AS (SELECT movieId, count(rating) AS rating_count, avg(rating) AS avg_rating,
             stddev_samp(rating) AS rating_stddev
      FROM silver GROUP BY movieId HAVING count(rating) >= 10),
s AS (SELECT avg(rating_stddev) AS m, stddev_samp(rating_stddev) AS sd FROM c),
z AS (SELECT movieId, rating_count, avg_rating, rating_stddev,
             CASE WHEN sd > 0 THEN (rating_stddev - m) / sd END AS variance_z_score
      FROM c, s)
SELECT *, coalesce(variance_z_score < -3, false) AS is_suspicious FROM z
ORDER BY variance_z_score, movieId
"""

DAILY_VOLUME_OUTLIERS_SQL = f"""
WITH {COMMON_CTES_SQL},
c AS (SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date,
             count(*) AS rating_count FROM silver GROUP BY 1),
s AS (SELECT avg(rating_count) AS m, stddev_samp(rating_count) AS sd FROM c),
z AS (SELECT date, rating_count,
             CASE WHEN sd > 0 THEN (rating_count - m) / sd END AS z_score FROM c, s)
SELECT *, coalesce(abs(z_score) > 3, false) AS is_anomaly FROM z
ORDER BY z_score DESC, date
"""

VOLUME_SPIKE_CAUSES_SQL = f"""
WITH {COMMON_CTES_SQL},
days AS ({DAILY_VOLUME_OUTLIERS_SQL}),
spikes AS (SELECT date, rating_count, rating_count - (SELECT avg(rating_count) FROM days) AS extra_ratings
           FROM days WHERE z_score > 3),
dated AS (SELECT *, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date FROM silver),
users AS (SELECT date, userId, count(*) AS n, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, userId) AS r
          FROM dated GROUP BY date, userId),
films AS (SELECT date, movieId, count(*) AS n, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, movieId) AS r
          FROM dated GROUP BY date, movieId)
SELECT s.*, u.userId AS top_userId, u.n AS top_user_ratings, f.movieId AS top_movieId, f.n AS top_movie_ratings,
       CASE WHEN u.n >= extra_ratings THEN 'user' WHEN f.n >= extra_ratings THEN 'movie' ELSE 'spread' END AS cause
FROM spikes s JOIN users u ON u.date = s.date AND u.r = 1 JOIN films f ON f.date = s.date AND f.r = 1
"""

OUTLIER_RATES_SQL = f"""
WITH u AS ({USER_VOLUME_OUTLIERS_SQL}), m AS ({UNIFORM_RATING_OUTLIERS_SQL}),
d AS ({DAILY_VOLUME_OUTLIERS_SQL})
SELECT 'user_volume' AS detector, count(*) FILTER (WHERE is_anomaly) AS flagged,
       count(*) AS total, count(*) FILTER (WHERE is_anomaly) / nullif(count(*), 0) AS flagged_share
FROM u
UNION ALL SELECT 'uniform_rating', count(*) FILTER (WHERE is_suspicious), count(*),
       count(*) FILTER (WHERE is_suspicious) / nullif(count(*), 0) FROM m
UNION ALL SELECT 'daily_volume', count(*) FILTER (WHERE is_anomaly), count(*),
       count(*) FILTER (WHERE is_anomaly) / nullif(count(*), 0) FROM d
"""

SUSPICIOUS_TITLES_SQL = f"""
WITH m AS ({UNIFORM_RATING_OUTLIERS_SQL})
SELECT mv.title, m.rating_count, m.avg_rating, m.rating_stddev, m.variance_z_score
FROM m JOIN movies mv USING (movieId) WHERE m.is_suspicious
"""

USER_ACTIVITY_HISTOGRAM_SQL = f"""
WITH {COMMON_CTES_SQL},
c AS (SELECT userId, count(*) AS x FROM silver GROUP BY userId),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM c HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM b),
binned AS (SELECT CAST(least(floor((x - lo) / w), 49) AS INTEGER) AS bin FROM c, w),
grid AS (SELECT CAST(g.bin AS INTEGER) AS bin, lo, w FROM w, range(50) AS g(bin))
SELECT 'ratings_per_user' AS series, grid.bin, lo + grid.bin * w AS bin_start,
       lo + (grid.bin + 1) * w AS bin_end,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS BIGINT) AS row_count
FROM grid
"""


def run_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both chart histograms as one table: ratings per user (50 bins) and
    catalog composite scores (20 bins), told apart by ``series``."""
    layers = Layers.of(spark, source_dir)
    users = user_activity_histogram(layers.silver_ratings_epoch)
    scores = catalog_score_histogram(CatalogPlan(layers).catalog)
    return users.unionByName(scores)


HISTOGRAMS_SQL = f"""
SELECT * FROM ({USER_ACTIVITY_HISTOGRAM_SQL}) AS users
UNION ALL
SELECT * FROM ({CATALOG_SCORE_HISTOGRAM_SQL}) AS scores
"""
