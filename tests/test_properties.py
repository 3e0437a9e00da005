"""Laws the jobs obey whatever the data: results do not depend on how the
input is partitioned, shares sum to one, histogram counts sum to the rows,
catalog ids are unique and its sections disjoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelframe.plans import anomalies, catalog, insights, marts, relational
from reelframe.plans.layers import Layers, movie_genre_metrics, silver_ratings_epoch

from .conftest import canonical, data_dir

SRC = data_dir("odd")


def same(a, b):
    assert canonical(a.toPandas()) == canonical(b.toPandas())


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    layers = Layers.of(spark, SRC)
    ratings = layers.valid_ratings
    shuffled = ratings.repartition(partitions, "timestamp")
    silver, silver2 = silver_ratings_epoch(ratings), silver_ratings_epoch(shuffled)
    same(silver, silver2)
    same(insights.genre_trends(silver, layers.bridge), insights.genre_trends(silver2, layers.bridge))
    same(
        anomalies.user_volume_outliers(silver), anomalies.user_volume_outliers(silver2)
    )
    same(relational.rating_sessions(ratings), relational.rating_sessions(shuffled))
    same(
        movie_genre_metrics(silver, layers.valid_tags, layers.bridge),
        movie_genre_metrics(silver2, layers.valid_tags.repartition(partitions), layers.bridge),
    )


def test_lift_ratios_sum_to_one(spark):
    out = insights.run_genre_lift(spark, SRC).agg(
        F.sum("hidden_ratio").alias("h"), F.sum("overall_ratio").alias("o")
    ).first()
    assert out.h == pytest.approx(1.0) and out.o == pytest.approx(1.0)


def test_histogram_counts_sum_to_users(spark):
    layers = Layers.of(spark, SRC)
    total = anomalies.run_user_activity_histogram(spark, SRC).agg(F.sum("row_count")).first()[0]
    assert total == layers.silver_ratings_epoch.select("userId").distinct().count()


def test_catalog_ids_unique_and_sections_disjoint(spark):
    plan = catalog.CatalogPlan(Layers.of(spark, SRC))
    rows = plan.catalog.collect()
    ids = [r.movieId for r in rows]
    assert len(ids) == len(set(ids)) and len(ids) <= 100
    sections = {}
    for r in rows:
        sections.setdefault(r.selection_reason, []).append(r.movieId)
    assert len(sections["recent_blockbuster"]) <= 10 and len(sections["hidden_gem"]) <= 10
    assert len(sections["genre_fill"]) <= 80
    assert all(0.0 <= r.composite_score <= 1.0 for r in rows)


def test_catalog_is_the_same_on_rerun(spark):
    first = catalog.run_catalog(spark, SRC).toPandas()
    second = catalog.run_catalog(spark, SRC).toPandas()
    assert canonical(first) == canonical(second)


def test_movies_with_and_without_ratings_partition_the_catalog(spark):
    layers = Layers.of(spark, SRC)
    rated = relational.run_movies_with_ratings(spark, SRC).select("movieId")
    unrated = relational.run_movies_without_ratings(spark, SRC).select("movieId")
    assert rated.intersect(unrated).count() == 0
    assert rated.count() + unrated.count() == layers.movies.count()


def test_cube_subtotals_add_up(spark):
    cube = relational.run_cube_totals(spark, SRC)
    levels = {r.grouping_level: r.n for r in cube.groupBy("grouping_level").agg(F.sum("rating_count").alias("n")).collect()}
    assert levels[1] == levels[3] and levels[2] == levels[3] and levels[0] == levels[3]


def test_user_genre_shares_are_consistent(spark):
    profile = marts.run_user_genre_profile(spark, SRC)
    # a token that a title repeats counts each time, so a share may exceed 1
    assert profile.where((F.col("share") <= 0) | (F.col("share") > 2)).count() == 0
