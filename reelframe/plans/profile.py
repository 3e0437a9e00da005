"""Profiling and data-quality audits of the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.columns import is_blank, is_half_star
from reelframe.plans.layers import COMMON_CTES_SQL, Layers
from reelframe.settings import NO_GENRES
from reelframe.sources.tables import RawTables


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def row_counts(layers: Layers) -> DataFrame:
    """Rows of each raw table, of silver ratings and of the genre bridge."""
    parts = [
        _count_row("movies", layers.raw.movies),
        _count_row("ratings", layers.raw.ratings),
        _count_row("tags", layers.raw.tags),
        _count_row("links", layers.raw.links),
        _count_row("silver_ratings", layers.silver_ratings_epoch),
        _count_row("genre_bridge", layers.bridge),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_audit(valid_ratings: DataFrame) -> DataFrame:
    """Valid rating rows removed by keeping one row per (user, movie)."""
    return (
        valid_ratings.groupBy("userId", "movieId")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates_removed"))
    )


def time_range(silver: DataFrame) -> DataFrame:
    """Earliest and latest silver rating time."""
    return silver.agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))


def year_parse_audit(movies_with_year: DataFrame) -> DataFrame:
    """Movies with and without a parsed release year."""
    return movies_with_year.agg(
        F.count("release_year").alias("parsed"),
        F.count_if(F.col("release_year").isNull()).alias("unparsed"),
    )


def genre_list(bridge: DataFrame) -> DataFrame:
    """Distinct genre tokens in code-point order."""
    return bridge.select("genre").distinct().orderBy("genre")


def _event_checks(
    table: str, grouped: DataFrame, sums: dict[str, F.Column], orphans: F.Column, movies: DataFrame
) -> DataFrame:
    """Failing rows of an event table's checks, from its rows grouped by value.

    ``sums`` has the failing rows of each check in a group, and ``orphans``
    those that fail if the group's movie is not in the catalog. They are summed
    per movie first, so the join to the catalog ids is movie-grain whatever the
    skew of the events.
    """
    ids = movies.select(F.col("movieId").alias("_id")).where("_id is not null").distinct()
    columns = {**sums, "orphan_movie": orphans}
    per_movie = grouped.groupBy("movieId").agg(*[F.sum(c).alias(name) for name, c in columns.items()])
    failing = {name: F.col(name) for name in sums}
    failing["orphan_movie"] = F.when(F.col("_id").isNull(), F.col("orphan_movie"))
    totals = per_movie.join(ids, F.col("movieId") == F.col("_id"), "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in failing.items()]
    )
    return _as_checks(table, totals)


def _as_checks(table: str, totals: DataFrame) -> DataFrame:
    """One row per column of the one-row ``totals``: table, check, failing rows."""
    checks = [
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("failing_rows"))
        for name in totals.columns
    ]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*checks)))


def _rating_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    any_null = (
        F.col("userId").isNull() | F.col("movieId").isNull()
        | F.col("rating").isNull() | F.col("timestamp").isNull()
    )
    valid = ~any_null & is_half_star("rating")
    rows = F.col("_n")
    values = ratings.groupBy("userId", "movieId", "rating", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
    moments = values.groupBy("userId", "movieId", "timestamp").agg(
        F.sum(F.when(any_null, rows)).alias("_null"),
        F.sum(F.when(~any_null & ~is_half_star("rating"), rows)).alias("_off"),
        F.sum(rows - 1).alias("_repeats"),
        F.sum(F.when(valid, rows)).alias("_valid"),
        (F.count_if(valid) >= 2).cast("long").alias("_conflict"),
    )
    sums = {
        "null_field": F.col("_null"), "off_scale": F.col("_off"), "exact_repeat": F.col("_repeats"),
        "same_time_conflict": F.col("_conflict"),
    }
    return _event_checks("ratings", moments, sums, F.col("_valid"), movies)


def _tag_checks(tags: DataFrame, movies: DataFrame) -> DataFrame:
    rows = F.col("_n")
    values = tags.groupBy(*tags.columns).agg(F.count(F.lit(1)).alias("_n"))
    sums = {
        "null_tag": F.when(F.col("tag").isNull(), rows),
        "blank_tag": F.when(F.col("tag").isNotNull() & is_blank("tag"), rows),
        "exact_repeat": rows - 1,
    }
    return _event_checks("tags", values, sums, rows, movies)


def data_quality_report(layers: Layers) -> DataFrame:
    """Rows failing each of the thirteen data-quality checks of the raw tables.

    Each table is read once for its own checks: ratings and tags are grouped by
    value, then summed up.
    """
    raw = layers.raw
    titles = layers.movies_with_year.agg(
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("release_year").isNull()).alias("no_year"),
        F.count_if(F.col("genres").isNull() | (F.col("genres") == NO_GENRES)).alias("no_genres"),
    )
    shared_imdb = (
        raw.links.where(F.col("imdbId").isNotNull()).groupBy("imdbId").agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("shared_imdb"))
    )
    return (
        _rating_checks(raw.ratings, raw.movies)
        .unionByName(_tag_checks(raw.tags, raw.movies))
        .unionByName(_as_checks("movies", titles))
        .unionByName(_as_checks("links", shared_imdb))
    )


# --------------------------------------------------------------------- jobs
def run_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the raw tables, silver ratings and the genre bridge."""
    return row_counts(Layers.of(spark, source_dir))


def run_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of valid rating rows that deduplication removes."""
    return duplicate_audit(Layers.of(spark, source_dir).valid_ratings)


def run_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest silver rating time."""
    return time_range(Layers.of(spark, source_dir).silver_ratings)


def run_year_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles with and without a parsable release year."""
    return year_parse_audit(Layers.of(spark, source_dir).movies_with_year)


def run_genre_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct genre tokens."""
    return genre_list(Layers.of(spark, source_dir).bridge)


def run_data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing-row counts of the thirteen raw-table checks."""
    return data_quality_report(Layers.of(spark, source_dir))


# ---------------------------------------------- the same results in plain SQL
ROW_COUNTS_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'links', count(*) FROM links
UNION ALL SELECT 'silver_ratings', count(*) FROM silver
UNION ALL SELECT 'genre_bridge', count(*) FROM bridge
"""

DUPLICATE_AUDIT_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT (SELECT count(*) FROM ratings
        WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
          AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
     - (SELECT count(*) FROM silver) AS duplicates_removed
"""

TIME_RANGE_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT make_timestamp(min(timestamp) * 1000000) AS earliest,
       make_timestamp(max(timestamp) * 1000000) AS latest FROM silver
"""

YEAR_PARSE_AUDIT_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT count(release_year) AS parsed, count(*) - count(release_year) AS unparsed
FROM movie_years
"""

GENRE_LIST_SQL = f"""
WITH {COMMON_CTES_SQL}
SELECT DISTINCT genre FROM bridge ORDER BY genre
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH {COMMON_CTES_SQL},
valid AS (SELECT * FROM ratings
          WHERE userId IS NOT NULL AND movieId IS NOT NULL AND timestamp IS NOT NULL
            AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
null_row AS (SELECT *, userId IS NULL OR movieId IS NULL OR rating IS NULL
                       OR timestamp IS NULL AS has_null FROM ratings)
SELECT 'ratings' AS table_name, 'null_field' AS "check",
       CAST(count(*) FILTER (WHERE has_null) AS BIGINT) AS failing_rows FROM null_row
UNION ALL SELECT 'ratings', 'off_scale', count(*) FILTER (WHERE NOT has_null
       AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM null_row
UNION ALL SELECT 'ratings', 'exact_repeat',
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'ratings', 'orphan_movie', count(*) FROM valid
       WHERE movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
UNION ALL SELECT 'ratings', 'same_time_conflict', count(*) FROM (
       SELECT userId, movieId, timestamp FROM valid GROUP BY ALL
       HAVING count(DISTINCT rating) >= 2)
UNION ALL SELECT 'tags', 'null_tag', count(*) FROM tags WHERE tag IS NULL
UNION ALL SELECT 'tags', 'blank_tag', count(*) FROM tags
       WHERE regexp_matches(tag, '^[\\s\\x{{0b}}\\x{{1c}}-\\x{{1f}}\\x{{85}}\\p{{Z}}]*$')
UNION ALL SELECT 'tags', 'exact_repeat',
       (SELECT count(*) FROM tags) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tags))
UNION ALL SELECT 'tags', 'orphan_movie', count(*) FROM tags
       WHERE movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
UNION ALL SELECT 'movies', 'null_title', count(*) FROM movies WHERE title IS NULL
UNION ALL SELECT 'movies', 'no_year', count(*) FROM movie_years WHERE release_year IS NULL
UNION ALL SELECT 'movies', 'no_genres', count(*) FROM movies
       WHERE genres IS NULL OR genres = '(no genres listed)'
UNION ALL SELECT 'links', 'shared_imdb', count(*) FROM links
       WHERE imdbId IN (SELECT imdbId FROM links GROUP BY imdbId HAVING count(*) > 1)
"""


# Columns that matter most in each table: a row without one is of little use.
KEY_COLUMNS = {"movies": ["title"], "links": ["tmdbId"], "ratings": ["userId", "movieId"], "tags": ["tag"]}


def null_rule_impact(tables: dict[str, DataFrame], key_columns: dict[str, list[str]] = KEY_COLUMNS) -> DataFrame:
    """Rows that each rule for dropping incomplete rows keeps and drops, per table.

    ``any`` drops rows with a null, ``all`` rows of nulls only, ``thresh`` rows
    with two or more nulls, ``subset`` rows with a null in a key column. Each
    table is read once for all rules.
    """
    reports = []
    for name, table in tables.items():
        nulls = sum(F.col(c).isNull().cast("int") for c in table.columns)
        missing_key = F.lit(False)
        for c in key_columns[name]:
            missing_key = missing_key | F.col(c).isNull()
        drops = {"any": nulls > 0, "all": nulls == len(table.columns), "thresh": nulls > 1, "subset": missing_key}
        counts = table.agg(F.count("*").alias("rows"), *[F.count_if(rule).alias(rule_name) for rule_name, rule in drops.items()])
        rows = [F.struct(F.lit(r).alias("rule"), (F.col("rows") - F.col(r)).alias("kept_rows"), F.col(r).alias("dropped_rows"))
                for r in drops]
        reports.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionAll(other)
    return report


def run_null_rule_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each raw table every null-dropping rule keeps."""
    raw = RawTables(spark, source_dir)
    return null_rule_impact({name: raw.read(name) for name in KEY_COLUMNS})


NULL_RULE_IMPACT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE NOT ({drop})) AS kept_rows, "
    f"count(*) FILTER (WHERE {drop}) AS dropped_rows FROM {table}"
    for table, columns, key in [
        ("movies", ["movieId", "title", "genres"], "title IS NULL"),
        ("links", ["movieId", "imdbId", "tmdbId"], "tmdbId IS NULL"),
        ("ratings", ["userId", "movieId", "rating", "timestamp"], "userId IS NULL OR movieId IS NULL"),
        ("tags", ["userId", "movieId", "tag", "timestamp"], "tag IS NULL"),
    ]
    for rule, drop in [
        ("any", " OR ".join(f"{c} IS NULL" for c in columns)),
        ("all", " AND ".join(f"{c} IS NULL" for c in columns)),
        ("thresh", " + ".join(f"({c} IS NULL)::INT" for c in columns) + " >= 2"),
        ("subset", key),
    ]
)
