"""Physical-plan checks: work stays in the JVM, filters and column pruning
reach the Parquet scan, top-k per group is cut before the shuffle, and the
silver de-duplication is a hash aggregate rather than a sort."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from reelframe.operators.joins import salted_join
from reelframe.operators.sessions import _sessions_by_key
from reelframe.plans import anomalies, history, insights, layers, marts, relational
from reelframe.plans.layers import Layers
from reelframe.sources.lake import Lake
from reelframe.streaming import ratings as streaming

from .conftest import data_dir

SRC = data_dir("sf0.001")


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        insights.run_genre_trends,
        insights.run_genre_lift,
        marts.run_movie_dimension,
        marts.run_top_tags_per_movie,
        anomalies.run_user_volume_outliers,
        relational.run_rollup_totals,
        relational.run_approx_distinct,
        relational.run_rating_sessions,
        layers.run_release_years,
    ],
)
def test_no_python_evaluation(spark, job):
    text = formatted(job(spark, SRC))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_filters_and_pruning_reach_the_scan(spark):
    text = formatted(relational.run_predicate_filter(spark, SRC))
    assert "PushedFilters" in text and "StringContains(title,Harbor)" in text
    trends = formatted(insights.run_genre_trends(spark, SRC))
    # only the needed columns of movies are read (tags are never read)
    assert "ReadSchema: struct<movieId:bigint,genres:string>" in trends
    assert "tags.parquet" not in trends


def test_top_tags_limit_runs_before_the_window(spark):
    text = formatted(marts.run_top_tags_per_movie(spark, SRC))
    assert "WindowGroupLimit" in text


def test_silver_dedup_is_a_hash_aggregate(spark):
    text = formatted(Layers.of(spark, SRC).silver_ratings)
    assert "HashAggregate" in text and "Window" not in text


@pytest.mark.parametrize("how", ["inner", "left"])
def test_repeated_dimension_is_not_broadcast(spark, how):
    ratings = spark.createDataFrame([(u, u % 3) for u in range(40)], "userId long, movieId long")
    # a range has a known size, small enough to broadcast
    movies = spark.range(2).select(F.col("id").alias("movieId"), F.when(F.col("id") == 0, "a").otherwise("b").alias("title"))
    joined = salted_join(ratings, movies, "movieId", ["userId"], how=how)
    assert "Broadcast" not in formatted(joined)
    titles = {0: "a", 1: "b"}
    expected = {(u, titles.get(u % 3)) for u in range(40) if how == "left" or u % 3 in titles}
    assert {(r["userId"], r["title"]) for r in joined.collect()} == expected


def test_genre_stream_keeps_movies_in_a_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    drain = streaming._drain
    monkeypatch.setattr(streaming, "_drain", lambda stream, *rest: (plans.append(formatted(stream)), drain(stream, *rest)))
    counts = streaming.stream_genre_counts(spark, SRC, Lake(spark, str(tmp_path / "lake")), Layers.of(spark, SRC).bridge)
    assert counts.count() > 0 and plans and "Broadcast" not in plans[0]


def test_rating_periods_shuffle_ratings_once(spark):
    periods = history.rating_periods(history.rating_moments(Layers.of(spark, SRC).valid_ratings))
    assert len(re.findall(r"^\(\d+\) Exchange", formatted(periods), re.M)) == 1


def test_sessions_shuffle_the_events_of_most_users_once(spark):
    events = Layers.of(spark, SRC).valid_ratings.select("userId", "movieId", "timestamp", F.lit(1).alias("_weight"))
    text = formatted(_sessions_by_key(events, "userId", "movieId", "timestamp", 1800))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1


def test_genre_profiles_keep_movies_in_a_shuffle(spark):
    assert "Broadcast" not in formatted(marts.run_user_genre_profile(spark, SRC))


def test_genre_profiles_shuffle_ratings_by_user_once(spark):
    text = formatted(marts.run_user_genre_profile(spark, SRC))
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert not any("genre" in k for k in keys)
    assert sum(k.startswith("userId") and "movieId" not in k for k in keys) == 1
