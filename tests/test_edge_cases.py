"""Hand-worked cases: each builds tiny tables and checks a job's exact output."""

from __future__ import annotations

import pytest

from reelframe.plans import anomalies, catalog, insights, layers, marts, profile, relational
from reelframe.plans.layers import Layers, genre_bridge, with_release_year
from reelframe.operators.stats import equal_width_histogram

MOVIE = "Sample (2001)"


def rows(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [tuple(r) for r in df.collect()]


def test_latest_rating_wins_and_ties_keep_higher(make_source, spark):
    src = make_source(
        movies=[(1, MOVIE, "Drama")],
        ratings=[(1, 1, 4.5, 100), (1, 1, 3.0, 200), (2, 1, 2.0, 50), (2, 1, 5.0, 50), (2, 1, 5.0, 50)],
    )
    out = layers.run_silver_ratings(spark, src)
    got = {(r.userId, r.rating, r.timestamp.timestamp()) for r in out.collect()}
    assert got == {(1, 3.0, 200.0), (2, 5.0, 50.0)}


def test_silver_is_idempotent(make_source, spark):
    src = make_source(ratings=[(1, 1, 4.0, 10), (1, 1, 3.5, 20), (2, 3, 1.0, 5), (2, 3, 1.0, 5)])
    once = Layers.of(spark, src).silver_ratings_epoch
    twice = layers.silver_ratings_epoch(once)
    assert sorted(rows(once)) == sorted(rows(twice))


def test_invalid_ratings_are_quarantined_with_first_reason(make_source, spark):
    src = make_source(
        ratings=[
            (None, 1, 4.0, 1),
            (1, None, None, 1),
            (1, 1, None, 1),
            (1, 1, 4.0, None),
            (1, 1, 4.3, 1),
            (1, 1, 0.0, 1),
            (1, 1, 5.5, 1),
            (1, 1, 4.0, 1),
        ]
    )
    valid = layers.run_ingest_ratings(spark, src)
    assert rows(valid) == [(1, 1, 4.0, 1)]
    from reelframe.sources.lake import lake_for

    quarantine = layers.read_quarantine(lake_for(spark, src), "ratings")
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == sorted(
        ["null_userId", "null_movieId", "null_rating", "null_timestamp", "off_scale", "off_scale", "off_scale"]
    )
    # a rerun replaces the table instead of appending
    assert layers.run_ingest_ratings(spark, src).count() == 1


def test_repeated_movie_ids_are_all_quarantined(make_source, spark):
    src = make_source(movies=[(1, "A (2000)", "Drama"), (1, "B (2001)", "Comedy"), (2, None, None)])
    assert rows(layers.run_ingest_movies(spark, src)) == [(2, None, None)]


def test_genre_bridge_tokens(spark):
    movies = spark.createDataFrame(
        [(1, "t", "A|B"), (2, "t", "A|A"), (3, "t", "A||B"), (4, "t", "(no genres listed)"), (5, "t", None), (6, "t", " A")],
        "movieId long, title string, genres string",
    )
    got = rows(genre_bridge(movies).select("movieId", "genre"), ["movieId", "genre"])
    assert got == [(1, "A"), (1, "B"), (2, "A"), (2, "A"), (3, ""), (3, "A"), (3, "B"), (6, " A")]


@pytest.mark.parametrize(
    "title,year",
    [
        ("X (1995)", 1995),
        ("X (1995) ", 1995),
        ("X (1984) (1956)", 1956),
        ("X (2006-2007)", None),
        ("(1995) X", None),
        ("X", None),
        (None, None),
        ('Say "hi", ok (2010)', 2010),
    ],
)
def test_release_year(spark, title, year):
    movies = spark.createDataFrame([(1, title, "A")], "movieId long, title string, genres string")
    assert with_release_year(movies).first().release_year == year


def test_gold_counts_do_not_multiply(make_source, spark):
    src = make_source(
        movies=[(1, "M1", "A|B"), (2, "M2", "A"), (3, "M3", "A"), (4, "M4", "A|A")],
        ratings=[(1, 1, 4.0, 1), (2, 1, 5.0, 1), (1, 2, 3.0, 1), (1, 4, 4.0, 1)],
        tags=[(1, 1, "x", 1), (2, 1, "x", 2), (3, 1, None, 3), (1, 3, "y", 1), (1, 4, "z", 1)],
    )
    got = rows(layers.run_movie_genre_metrics(spark, src), ["movieId", "genre"])
    assert got == [(1, "A", 4.5, 2, 2), (1, "B", 4.5, 2, 2), (2, "A", 3.0, 1, 0), (4, "A", 4.0, 2, 2)]


def test_hidden_gem_window(make_source, spark):
    ratings = []
    for movie, n, value in [(1, 4, 4.5), (2, 5, 4.5), (3, 49, 4.5), (4, 50, 4.5), (5, 10, 4.0)]:
        ratings += [(u, movie, value, 1) for u in range(n)]
    movies = [(m, f"M{m} (2000)", "A") for m in range(1, 6)]
    src = make_source(movies=movies, ratings=ratings)
    assert sorted(r.movieId for r in insights.run_hidden_gems(spark, src).collect()) == [2, 3]


def test_genre_lift_worked_example(make_source, spark):
    ratings = [(u, 1, 4.5, 1) for u in range(5)]
    ratings += [(u, 2, 5.0, 1) for u in range(5)]
    ratings += [(u, 3, 3.0, 1) for u in range(20)]
    src = make_source(movies=[(1, "a", "A"), (2, "b", "A|B"), (3, "c", "B|C")], ratings=ratings)
    got = {r.genre: r.over_representation for r in insights.run_genre_lift(spark, src).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"] == pytest.approx((2 / 3) / (10 / 35))
    assert got["B"] == pytest.approx((1 / 3) / (25 / 35))


def test_composite_score_example(make_source, spark):
    ratings = [(100, 1, 5.0, 1)]
    ratings += [(u, 2, 3.0, 1) for u in range(11)]
    ratings += [(u, 3, 4.0, 1) for u in range(6)]
    src = make_source(movies=[(m, f"M{m}", "A") for m in (1, 2, 3)], ratings=ratings)
    got = {r.movieId: r.composite_score for r in catalog.run_composite_scores(spark, src).collect()}
    assert got == pytest.approx({1: 0.6, 2: 0.4, 3: 0.5})


def test_composite_score_single_movie_and_empty(make_source, spark):
    src = make_source(movies=[(1, "M", "A")], ratings=[(1, 1, 3.0, 1)])
    assert rows(catalog.run_composite_scores(spark, src).select("composite_score")) == [(0.0,)]
    empty = make_source(movies=[(1, "M", "A")])
    assert catalog.run_composite_scores(spark, empty).count() == 0
    assert insights.run_recency_cutoff(spark, empty).count() == 0


def test_quota_and_backfill_worked_example(spark):
    scored = spark.createDataFrame(
        [(1, "m1", "A|B", 4.0, 10, 0.9), (2, "m2", "A", 4.0, 10, 0.8), (3, "m3", "B", 4.0, 10, 0.7),
         (4, "m4", "(no genres listed)", 4.0, 10, 0.6), (5, "m5", "A", 4.0, 10, 0.5)],
        "movieId long, title string, genres string, avg_rating double, rating_count long, composite_score double",
    )
    bridge = genre_bridge(scored.select("movieId", "title", "genres"))
    quotas = spark.createDataFrame([("A", 2), ("B", 2)], "genre string, slots int")
    none = scored.limit(0)
    quota = catalog.quota_picks(scored, bridge, quotas, [none], 2)
    assert sorted(r.movieId for r in quota.collect()) == [1, 2, 3]
    backfill = catalog.backfill_picks(scored, [none], quota, size=4)
    assert [r.movieId for r in backfill.collect()] == [4]


@pytest.mark.parametrize("fn", [anomalies.user_volume_outliers, anomalies.daily_volume_outliers])
def test_zscore_example(spark, fn):
    # ten groups with one rating and one group with twelve
    if fn is anomalies.user_volume_outliers:
        data = [(u, u, 4.0, 1) for u in range(10)] + [(99, 100 + i, 4.0, 1) for i in range(12)]
    else:
        data = [(u, u, 4.0, 86400 * u) for u in range(10)] + [(99, 100 + i, 4.0, 86400 * 50) for i in range(12)]
    silver = spark.createDataFrame(data, "userId long, movieId long, rating float, timestamp long")
    top = fn(silver).first()
    assert top.z_score == pytest.approx(3.015113, abs=1e-6)
    assert top.is_anomaly


def test_zscore_undefined_is_null_and_unflagged(spark):
    silver = spark.createDataFrame([(1, 1, 4.0, 1), (2, 2, 4.0, 1)], "userId long, movieId long, rating float, timestamp long")
    out = anomalies.user_volume_outliers(silver).collect()
    assert all(r.z_score is None and r.is_anomaly is False for r in out)


def test_uniform_rating_needs_ten_ratings(spark):
    data = [(u, 1, 3.0, 1) for u in range(9)]
    data += [(u, m, float(1 + (u + m) % 5), 1) for m in range(2, 6) for u in range(10)]
    silver = spark.createDataFrame(data, "userId long, movieId long, rating float, timestamp long")
    ids = [r.movieId for r in anomalies.uniform_rating_outliers(silver).collect()]
    assert 1 not in ids and len(ids) == 4


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (10.0,)], "x double")
    assert [r.row_count for r in equal_width_histogram(df, "x", 5, "s").orderBy("bin").collect()] == [1, 1, 0, 0, 1]
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    out = equal_width_histogram(const, "x", 4, "s").orderBy("bin").collect()
    assert [r.row_count for r in out] == [0, 0, 2, 0]
    assert out[0].bin_start == pytest.approx(0.5) and out[-1].bin_end == pytest.approx(1.5)
    assert equal_width_histogram(const.limit(0), "x", 4, "s").count() == 0


def test_utc_calendar_ignores_session_zone(spark):
    silver = spark.createDataFrame([(1, 1, 4.0, 1514764800)], "userId long, movieId long, rating float, timestamp long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert insights.recency_cutoff(silver).first().latest_year == 2018
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rename_ignores_missing_columns(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4)], "userId long, movieId long, rating float, timestamp long")
    assert relational.rename_columns(df).columns == ["user_id", "movie_id", "rating", "rated_at"]


def test_recent_labels_strip_year(make_source, spark):
    src = make_source(
        movies=[(1, "X (2019) ", "A"), (2, "Y (2019) (2019)", "A")],
        ratings=[(1, 1, 4.0, 1577836800), (1, 2, 4.0, 1577836800)],
    )
    labels = {r.movieId: r.label for r in insights.run_recent_labels(spark, src).collect()}
    assert labels == {1: "X ", 2: "Y"}


def test_top_tags_normalise_and_count_users(make_source, spark):
    # made-up tag texts for the test
    src = make_source(
        tags=[(1, 7, "  Slow Burn ", 1), (2, 7, "slow burn", 2), (2, 7, "SLOW BURN", 3),
              (3, 7, "slow  burn", 4), (4, 7, " ", 5), (5, 7, None, 6)],
    )
    got = rows(marts.run_top_tags_per_movie(spark, src), ["rank"])
    assert got == [(7, "slow burn", 2, 1), (7, "slow  burn", 1, 2)]


def test_data_quality_report_has_all_checks(make_source, spark):
    src = make_source(
        movies=[(1, None, None), (2, "T (2000)", "(no genres listed)")],
        ratings=[(1, 1, 4.0, 1), (1, 1, 4.0, 1), (1, 1, 3.0, 1), (1, 9, 4.0, 1), (None, 1, 4.0, 1), (1, 1, 7.0, 1)],
        tags=[(1, 1, " ", 1), (1, 1, " ", 1), (1, 9, None, 1)],
        links=[(1, 5, None), (2, 5, 3)],
    )
    got = {(r.table_name, r.check): r.failing_rows for r in profile.run_data_quality_report(spark, src).collect()}
    assert got == {
        ("ratings", "null_field"): 1, ("ratings", "off_scale"): 1, ("ratings", "exact_repeat"): 1,
        ("ratings", "orphan_movie"): 1, ("ratings", "same_time_conflict"): 1,
        ("tags", "null_tag"): 1, ("tags", "blank_tag"): 2, ("tags", "exact_repeat"): 1,
        ("tags", "orphan_movie"): 1, ("movies", "null_title"): 1, ("movies", "no_year"): 1,
        ("movies", "no_genres"): 2, ("links", "shared_imdb"): 2,
    }


def test_latest_per_key_keeps_whole_newest_row(spark):
    from reelframe.operators.dedup import latest_per_key

    df = spark.createDataFrame(
        [(1, 10, "old", 1.0), (1, 20, "new", 2.0), (1, 20, "newer-tie", 3.0), (2, 5, "only", None)],
        "k long, t long, label string, x double",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "x"]).collect())
    assert got == [(1, 20, "newer-tie", 3.0), (2, 5, "only", None)]


def test_user_genre_profile_counts_repeated_tokens(make_source, spark):
    src = make_source(
        movies=[(1, "P (2000)", "A|A"), (2, "Q (2001)", "A|B"), (3, "R (2002)", "(no genres listed)")],
        ratings=[(7, 1, 4.0, 1), (8, 1, 2.0, 1), (8, 2, 5.0, 1), (8, 3, 1.0, 1), (9, 3, 1.0, 1)],
    )
    got = rows(marts.run_user_genre_profile(spark, src), ["userId", "genre"])
    assert got == [(7, "A", 2, 4.0, 2.0), (8, "A", 3, 3.0, 1.5), (8, "B", 1, 5.0, 0.5)]


def test_drop_nulls_variants(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, None), (None, None, None)], "k long, s string, x double")
    kept = lambda **how: sorted(str(r.k) for r in relational.drop_nulls(df, **how).collect())
    assert kept() == ["1"]
    assert kept(how="all") == kept(thresh=1) == kept(subset=["k"]) == ["1", "2"]


def test_tagged_ratings_keep_untagged_ones(make_source, spark):
    src = make_source(
        ratings=[(1, 1, 4.0, 1), (1, 1, 3.0, 5), (1, 2, 4.0, 1), (2, 1, 5.0, 1)],
        tags=[(1, 1, "x", 1), (1, 1, "y", 2), (2, 1, None, 1), (3, 3, "z", 1)],
    )
    assert rows(relational.run_tagged_ratings(spark, src), ["userId", "movieId"]) == [
        (1, 1, 3.0, 2), (1, 2, 4.0, 0), (2, 1, 5.0, 0)]
