"""Catalog entries that are the same film, with their ratings pooled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.components import connected_components
from reelframe.operators.dedup import latest_rating_per_pair
from reelframe.operators.joins import salted_join
from reelframe.operators.materialize import materialize
from reelframe.plans.layers import Layers


def shared_id_links(links: DataFrame, id_column: str) -> DataFrame:
    """(a, b) for every entry b that shares an external id, a being its lowest entry.

    A star per id joins its entries with one row each, however many share it.
    """
    known = links.where(F.col(id_column).isNotNull()).select("movieId", F.col(id_column).alias("_id")).distinct()
    lowest = known.groupBy("_id").agg(F.min("movieId").alias("a"), F.count("*").alias("_n")).where("_n > 1")
    return known.join(lowest, "_id").where("movieId != a").select("a", F.col("movieId").alias("b"))


def merged_entries(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movieId, film_id) of the movies that are another film's further entry or its
    first one; movies without a partner have no row. The film is named by its lowest id."""
    known = links.join(movies.select("movieId"), "movieId", "left_semi")
    edges = shared_id_links(known, "imdbId").unionAll(shared_id_links(known, "tmdbId"))
    return connected_components(edges).select(F.col("node").alias("movieId"), F.col("component").alias("film_id"))


def film_entities(valid_ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row per film: its entries, and the mean and number of its users' latest ratings.

    Only the few merged entries need another id before ratings are reduced to the
    latest per user and film; the others keep theirs.
    """
    merged = materialize(merged_entries(movies, links), "merged-entries")
    film = F.coalesce("film_id", "movieId").alias("film_id")
    entries = (
        movies.select("movieId").distinct().join(merged, "movieId", "left").groupBy(film)
        .agg(F.sort_array(F.collect_list("movieId")).alias("entries"))
    )
    events = salted_join(valid_ratings, merged, "movieId", ["userId"], how="left").select("userId", film, "rating", "timestamp")
    totals = latest_rating_per_pair(events, ("userId", "film_id")).groupBy("film_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("rating_count")
    )
    return entries.join(totals, "film_id", "left").select(
        "film_id", "entries", "avg_rating", F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count")
    )


def run_film_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with all their catalog entries, each user counted once per film."""
    layers = Layers.of(spark, source_dir)
    return film_entities(layers.valid_ratings, layers.movies, layers.raw.links)
