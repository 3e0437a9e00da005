"""Bronze, silver and gold layers of the ratings lake.

bronze  typed raw rows that pass validation; failures go to a quarantine with
        the name of the first failed check. Both live in one table partitioned
        by ``status`` (``valid`` / ``quarantine``), so the raw input is scanned
        once and readers of either part prune the other away.
silver  ratings reduced to the latest valid rating per (user, movie) with a
        timestamp, tags with a timestamp, the genre bridge (one row per genre
        token) and movies with their parsed release year.
gold    mean rating, rating count and tag count per (movie, genre token).

``Layers`` builds every layer lazily from the raw tables; the ``run_*``
functions are the jobs that write them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import (
    is_valid_rating_row,
    rating_reject_reason,
    release_year,
)
from reelframe.operators.dedup import latest_rating_per_pair
from reelframe.settings import NO_GENRES
from reelframe.sources.lake import Lake, lake_for
from reelframe.sources.tables import RawTables

STATUS_VALID = "valid"
STATUS_QUARANTINE = "quarantine"


# ---------------------------------------------------------------- validation
def _split_status(df: DataFrame, reason) -> DataFrame:
    return df.withColumn("reason", reason).withColumn(
        "status",
        F.when(F.col("reason").isNull(), F.lit(STATUS_VALID)).otherwise(
            F.lit(STATUS_QUARANTINE)
        ),
    )


def checked_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with ``reason`` (first failed check, null if valid) and ``status``."""
    return _split_status(ratings, rating_reject_reason())


def checked_tags(tags: DataFrame) -> DataFrame:
    """Tag rows; a row fails when its user, movie or time is null."""
    reason = (
        F.when(F.col("userId").isNull(), F.lit("null_userId"))
        .when(F.col("movieId").isNull(), F.lit("null_movieId"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
    )
    return _split_status(tags, reason)


def _checked_unique_id(df: DataFrame, key: str, required: list[str]) -> DataFrame:
    copies = F.count(F.lit(1)).over(Window.partitionBy(key))
    reason = F.when(F.col(key).isNull(), F.lit(f"null_{key}"))
    for c in required:
        reason = reason.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    reason = reason.when(copies > 1, F.lit(f"repeated_{key}"))
    return _split_status(df, reason)


def checked_movies(movies: DataFrame) -> DataFrame:
    """Movie rows; null ids and every row of an id that occurs twice fail."""
    return _checked_unique_id(movies, "movieId", [])


def checked_links(links: DataFrame) -> DataFrame:
    """Link rows; null movie or imdb ids and repeated movie ids fail."""
    return _checked_unique_id(links, "movieId", ["imdbId"])


def valid_part(checked: DataFrame, columns: list[str]) -> DataFrame:
    return checked.where(F.col("status") == STATUS_VALID).select(*columns)


def quarantine_part(checked: DataFrame, columns: list[str]) -> DataFrame:
    return checked.where(F.col("status") == STATUS_QUARANTINE).select(
        *columns, "reason"
    )


# ------------------------------------------------------------------- silver
def silver_ratings_epoch(valid_ratings: DataFrame) -> DataFrame:
    """Latest valid rating per (user, movie); ``timestamp`` stays epoch seconds."""
    return latest_rating_per_pair(valid_ratings)


def as_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace epoch seconds in ``column`` with the instant they denote."""
    return df.withColumn(column, F.timestamp_seconds(F.col(column)))


def genre_bridge(movies: DataFrame) -> DataFrame:
    """One row per genre token of each movie (movies' columns plus ``genre``)."""
    return movies.select(
        "movieId", "title", "genres", F.explode(F.split("genres", r"\|", -1)).alias("genre")
    ).where(F.col("genre") != F.lit(NO_GENRES))


def with_release_year(movies: DataFrame) -> DataFrame:
    """Movies plus ``release_year`` from a trailing ``(YYYY)`` in the title."""
    return movies.withColumn("release_year", release_year("title"))


def movie_genre_metrics(
    silver_ratings: DataFrame, silver_tags: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Gold: per (movie, genre token) the mean rating, rating and tag counts.

    Ratings and tags are aggregated per movie before any join, so they never
    multiply each other and the hot movies cost one row each in the joins. A
    token that occurs k times in a movie's genres multiplies its counts by k,
    as if each occurrence were a separate bridge row.
    """
    per_movie = silver_ratings.groupBy("movieId").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )
    tag_counts = (
        silver_tags.where(F.col("tag").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("tag_count"))
    )
    tokens = bridge.groupBy("movieId", "genre").agg(F.count(F.lit(1)).alias("_k"))
    return (
        tokens.join(per_movie, "movieId")
        .join(tag_counts, "movieId", "left")
        .select(
            "movieId",
            "genre",
            "avg_rating",
            (F.col("rating_count") * F.col("_k")).alias("rating_count"),
            (F.coalesce(F.col("tag_count"), F.lit(0)) * F.col("_k")).alias("tag_count"),
        )
    )


class Layers:
    """Lazily built layers over one set of raw tables.

    Every property is a DataFrame plan; nothing runs until an action. The
    same property object is reused by every job that asks for it, so a job
    that reads silver ratings twice plans the same subtree (and Spark reuses
    its exchanges).
    """

    RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
    TAG_COLUMNS = ["userId", "movieId", "tag", "timestamp"]
    MOVIE_COLUMNS = ["movieId", "title", "genres"]
    LINK_COLUMNS = ["movieId", "imdbId", "tmdbId"]

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, fmt: str | None = None) -> "Layers":
        return cls(RawTables(spark, source_dir, fmt))

    # bronze
    @cached_property
    def valid_ratings(self) -> DataFrame:
        # the same rows as the valid part of ``checked_ratings``, written as a
        # filter the Parquet reader can push down
        return self.raw.ratings.where(is_valid_rating_row())

    @cached_property
    def valid_tags(self) -> DataFrame:
        return self.raw.tags.where(
            F.col("userId").isNotNull()
            & F.col("movieId").isNotNull()
            & F.col("timestamp").isNotNull()
        )

    # silver (epoch seconds in ``timestamp``)
    @cached_property
    def silver_ratings_epoch(self) -> DataFrame:
        return silver_ratings_epoch(self.valid_ratings)

    @cached_property
    def silver_ratings(self) -> DataFrame:
        return as_timestamps(self.silver_ratings_epoch)

    @cached_property
    def silver_tags(self) -> DataFrame:
        return as_timestamps(self.valid_tags)

    @cached_property
    def movies(self) -> DataFrame:
        return self.raw.movies

    @cached_property
    def bridge(self) -> DataFrame:
        return genre_bridge(self.movies)

    @cached_property
    def movies_with_year(self) -> DataFrame:
        return with_release_year(self.movies)

    @cached_property
    def gold(self) -> DataFrame:
        return movie_genre_metrics(
            self.silver_ratings_epoch, self.valid_tags, self.bridge
        )


# --------------------------------------------------------------------- jobs
def _ingest(lake: Lake, checked: DataFrame, name: str, columns: list[str]) -> DataFrame:
    table = lake.write(
        checked.select(*columns, "reason", "status"), f"bronze/{name}", ["status"]
    )
    return valid_part(table, columns)


def ingest_ratings(layers: Layers, lake: Lake) -> DataFrame:
    """Write bronze ratings (valid rows) and their quarantine in one pass."""
    return _ingest(lake, checked_ratings(layers.raw.ratings), "ratings", Layers.RATING_COLUMNS)


def ingest_movies(layers: Layers, lake: Lake) -> DataFrame:
    return _ingest(lake, checked_movies(layers.raw.movies), "movies", Layers.MOVIE_COLUMNS)


def ingest_tags(layers: Layers, lake: Lake) -> DataFrame:
    return _ingest(lake, checked_tags(layers.raw.tags), "tags", Layers.TAG_COLUMNS)


def ingest_links(layers: Layers, lake: Lake) -> DataFrame:
    return _ingest(lake, checked_links(layers.raw.links), "links", Layers.LINK_COLUMNS)


def read_quarantine(lake: Lake, name: str) -> DataFrame:
    """Quarantined rows of bronze table ``name`` with their ``reason``."""
    table = lake.read(f"bronze/{name}")
    return table.where(F.col("status") == STATUS_QUARANTINE).drop("status")


def run_ingest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw ratings, quarantine failures, write and return bronze ratings."""
    return ingest_ratings(Layers.of(spark, source_dir), lake_for(spark, source_dir))


def run_ingest_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw movies (unique non-null ids), write and return bronze movies."""
    return ingest_movies(Layers.of(spark, source_dir), lake_for(spark, source_dir))


def run_ingest_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw tags (non-null ids and time), write and return bronze tags."""
    return ingest_tags(Layers.of(spark, source_dir), lake_for(spark, source_dir))


def run_ingest_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw links (unique movie ids, imdb ids set), write bronze links."""
    return ingest_links(Layers.of(spark, source_dir), lake_for(spark, source_dir))


def run_scan_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ratings with the column types stored in the file (no declared schema)."""
    return RawTables(spark, source_dir).read_inferred("ratings")


def run_silver_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid rating per (user, movie) as a timestamped silver table."""
    layers = Layers.of(spark, source_dir)
    return lake_for(spark, source_dir).write(layers.silver_ratings, "silver/ratings")


def run_silver_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags with timestamps (repeats kept) as the silver tags table."""
    layers = Layers.of(spark, source_dir)
    return lake_for(spark, source_dir).write(layers.silver_tags, "silver/tags")


def run_genre_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per movie genre token, written as the genre bridge table."""
    layers = Layers.of(spark, source_dir)
    return lake_for(spark, source_dir).write(layers.bridge, "silver/genre_bridge")


def run_release_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movies with the release year parsed from the end of the title."""
    return Layers.of(spark, source_dir).movies_with_year


def run_movie_genre_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold per (movie, genre): mean rating, rating count, tag count; written."""
    layers = Layers.of(spark, source_dir)
    return lake_for(spark, source_dir).write(layers.gold, "gold/movie_genre_metrics")


def medallion_refresh(layers: Layers, lake: Lake) -> DataFrame:
    """Build and write every layer in order; return the gold table.

    Each step reads the table the previous step wrote, so every layer starts
    from committed files and lineage stays short. Every write replaces its
    table, so a run stopped at any point and started again ends with the same
    tables and no repeated rows.
    """
    bronze_movies = ingest_movies(layers, lake)
    bronze_ratings = ingest_ratings(layers, lake)
    bronze_tags = ingest_tags(layers, lake)
    ingest_links(layers, lake)
    silver_epoch = silver_ratings_epoch(bronze_ratings)
    lake.write(as_timestamps(silver_epoch), "silver/ratings")
    silver_tags = lake.write(as_timestamps(bronze_tags), "silver/tags")
    bridge = lake.write(genre_bridge(bronze_movies), "silver/genre_bridge")
    lake.write(with_release_year(bronze_movies), "silver/movies")
    silver = lake.read("silver/ratings")
    gold = movie_genre_metrics(silver, silver_tags, bridge)
    return lake.write(gold, "gold/movie_genre_metrics")


def run_medallion_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entry point: bronze, silver and gold from the raw tables; returns gold."""
    return medallion_refresh(Layers.of(spark, source_dir), lake_for(spark, source_dir))


# ---------------------------------------------- the same results in plain SQL
# Independent statements of the layers in plain SQL over the raw tables
# (views named movies, ratings, tags, links, genre_quotas). Tests run them in
# DuckDB and compare with the Spark jobs; other modules compose them as CTEs.

VALID_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

# Silver ratings with epoch-second times.
SILVER_RATINGS_EPOCH_SQL = f"""
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY timestamp DESC, rating DESC) AS rn
  FROM ({VALID_RATINGS_SQL}) AS v) AS ranked
WHERE rn = 1
"""

SILVER_RATINGS_SQL = f"""
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp
FROM ({SILVER_RATINGS_EPOCH_SQL}) AS s
"""

SILVER_TAGS_SQL = """
SELECT userId, movieId, tag, make_timestamp(timestamp * 1000000) AS timestamp
FROM tags WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
"""

GENRE_BRIDGE_SQL = """
SELECT movieId, title, genres, genre FROM (
  SELECT movieId, title, genres, unnest(string_split(genres, '|')) AS genre
  FROM movies) AS t
WHERE genre <> '(no genres listed)'
"""

RELEASE_YEARS_SQL = r"""
SELECT movieId, title, genres,
       CAST(nullif(regexp_extract(title, '\((\d{4})\)\s*$', 1), '') AS INTEGER)
         AS release_year
FROM movies
"""

# CTE list giving ``silver`` (epoch seconds), ``bridge`` and ``movie_years``.
COMMON_CTES_SQL = f"""
silver AS ({SILVER_RATINGS_EPOCH_SQL}),
bridge AS ({GENRE_BRIDGE_SQL}),
movie_years AS ({RELEASE_YEARS_SQL})
"""

INGEST_RATINGS_SQL = VALID_RATINGS_SQL

INGEST_MOVIES_SQL = """
SELECT movieId, title, genres FROM movies
WHERE movieId IS NOT NULL
  AND movieId IN (SELECT movieId FROM movies GROUP BY movieId HAVING count(*) = 1)
"""

INGEST_TAGS_SQL = """
SELECT userId, movieId, tag, timestamp FROM tags
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
"""

INGEST_LINKS_SQL = """
SELECT movieId, imdbId, tmdbId FROM links
WHERE movieId IS NOT NULL AND imdbId IS NOT NULL
  AND movieId IN (SELECT movieId FROM links GROUP BY movieId HAVING count(*) = 1)
"""

SCAN_INFERRED_SQL = "SELECT * FROM ratings"

MOVIE_GENRE_METRICS_SQL = f"""
WITH {COMMON_CTES_SQL},
silver_tags AS ({SILVER_TAGS_SQL}),
per_movie AS (SELECT movieId, avg(rating) AS avg_rating, count(rating) AS n
              FROM silver GROUP BY movieId),
tagged AS (SELECT movieId, count(*) AS t FROM silver_tags
           WHERE tag IS NOT NULL GROUP BY movieId),
tokens AS (SELECT movieId, genre, count(*) AS k FROM bridge GROUP BY movieId, genre)
SELECT tokens.movieId, tokens.genre, per_movie.avg_rating,
       CAST(per_movie.n * tokens.k AS BIGINT) AS rating_count,
       CAST(coalesce(tagged.t, 0) * tokens.k AS BIGINT) AS tag_count
FROM tokens JOIN per_movie USING (movieId) LEFT JOIN tagged USING (movieId)
"""


# ------------------------------------------------------------ typed scans
def run_scan_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the movie table (declared schema, every row kept)."""
    return RawTables(spark, source_dir).movies


def run_scan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the rating events (declared schema, every row kept)."""
    return RawTables(spark, source_dir).ratings


def run_scan_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the tag applications (declared schema, every row kept)."""
    return RawTables(spark, source_dir).tags


def run_scan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed scan of the external-id links (declared schema, every row kept)."""
    return RawTables(spark, source_dir).links


def run_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid rating per (user, movie), times still in epoch seconds."""
    return Layers.of(spark, source_dir).silver_ratings_epoch


def run_event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rating events (repeats kept) with their times as timestamps."""
    return as_timestamps(Layers.of(spark, source_dir).valid_ratings)


SCAN_MOVIES_SQL = "SELECT movieId, title, genres FROM movies"
SCAN_RATINGS_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings"
SCAN_TAGS_SQL = "SELECT userId, movieId, tag, timestamp FROM tags"
SCAN_LINKS_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
LATEST_RATINGS_SQL = SILVER_RATINGS_EPOCH_SQL
EVENT_TIMES_SQL = f"""
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp
FROM ({VALID_RATINGS_SQL}) AS v
"""
