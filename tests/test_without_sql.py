"""Jobs whose result SQL cannot state exactly: checked against brute force,
error bounds, round trips or held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import duckdb
import pandas as pd
import pytest

from reelframe.operators.sessions import summarise_sessions
from reelframe.plans import anomalies, incremental, models, relational
from reelframe.plans.layers import SILVER_RATINGS_EPOCH_SQL, Layers
from reelframe.sources.lake import Lake

from .conftest import data_dir, duck_over

DATASETS = ["sf0.001", "odd"]


def silver_pdf_of(ratings_folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{ratings_folder}/*.parquet')")
    return con.execute(SILVER_RATINGS_EPOCH_SQL).df()


def silver_pdf(source: str) -> pd.DataFrame:
    return duck_over(source).execute(SILVER_RATINGS_EPOCH_SQL).df()


def brute_force_robust(counts: pd.Series, threshold: float = 3.0):
    flagged = pd.Series(np.nan, index=counts.index)
    rnd = 0
    while True:
        live = counts[flagged.isna()]
        if len(live) < 2:
            mean, sd = (live.mean() if len(live) else None), None
            break
        mean, sd = live.mean(), live.std(ddof=1)
        if sd == 0:
            break
        new = live[(live - mean).abs() > threshold * sd]
        if new.empty:
            break
        rnd += 1
        flagged[new.index] = rnd
    return flagged, mean, sd


@pytest.mark.parametrize("dataset", DATASETS)
def test_robust_user_outliers_brute_force(spark, dataset):
    source = data_dir(dataset)
    counts = silver_pdf(source).groupby("userId").size()
    flagged, mean, sd = brute_force_robust(counts.astype(float))
    out = anomalies.run_robust_user_outliers(spark, source).toPandas().set_index("userId")
    assert len(out) == len(counts)
    got_round = out["flagged_round"].astype("float").reindex(counts.index)
    assert got_round.fillna(-1).tolist() == flagged.fillna(-1).tolist()
    z = (counts - mean) / sd
    assert np.allclose(out["z_score"].reindex(counts.index).astype(float), z, atol=1e-9)
    # a flag of the one-round detector implies a flag here
    plain = anomalies.run_user_volume_outliers(spark, source).toPandas().set_index("userId")
    assert (~plain["is_anomaly"] | out["is_anomaly"].reindex(plain.index)).all()


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_within_ten_percent(spark, dataset):
    source = data_dir(dataset)
    exact = duck_over(source).execute(relational.EXACT_DISTINCT_USERS_SQL).df().set_index("genre")
    approx = relational.run_approx_distinct(spark, source).toPandas().set_index("genre")
    assert set(approx.index) == set(exact.index)
    rel = (approx["approx_users"] - exact["approx_users"]).abs() / exact["approx_users"]
    assert rel.max() <= 0.10 and (approx["approx_users"] >= 1).all()


@pytest.mark.parametrize("dataset", DATASETS)
def test_rating_quantiles_within_bounds(spark, dataset):
    source = data_dir(dataset)
    facts = duck_over(source).execute(
        f"WITH s AS ({SILVER_RATINGS_EPOCH_SQL}), b AS (SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) "
        "SELECT b.genre, s.rating FROM s JOIN b USING (movieId) WHERE b.genre <> '(no genres listed)'"
    ).df()
    out = relational.run_approx_rating_quantiles(spark, source).toPandas().set_index("genre")
    assert set(out.index) == set(facts.genre)
    for genre, values in facts.groupby("genre")["rating"]:
        v = values.to_numpy()
        n = len(v)
        assert out.loc[genre, "rating_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            x = out.loc[genre, col]
            assert x in set(v.astype(float))
            assert (v < x).sum() <= q * n + 0.01 * n
            assert (v <= x).sum() >= q * n - 0.01 * n


def test_drop_duplicates_keeps_one_row_per_pair(spark):
    source = data_dir("odd")
    out = relational.run_drop_duplicates(spark, source).toPandas()
    silver = silver_pdf(source)
    assert len(out) == len(silver)
    assert not out.duplicated(["userId", "movieId"]).any()
    valid = Layers.of(spark, source).valid_ratings.toPandas()
    merged = out.merge(valid.drop_duplicates(), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rating_prediction_beats_global_mean(spark, dataset):
    source = data_dir(dataset)
    silver = silver_pdf(source)
    split = models.DEFAULT_SPLIT_EPOCH
    train = silver[silver.timestamp < split]
    test = silver[(silver.timestamp >= split) & silver.userId.isin(train.userId) & silver.movieId.isin(train.movieId)]
    out = models.run_rating_prediction(spark, source).toPandas()
    assert len(out) == len(test)
    assert out["prediction"].between(0.5, 5.0).all()
    rmse = math.sqrt(((out["prediction"] - out["rating"]) ** 2).mean())
    baseline = math.sqrt(((train["rating"].mean() - out["rating"]) ** 2).mean())
    assert rmse <= 0.95 * baseline


def test_prediction_ignores_test_ratings(spark):
    ratings = [(u, m, float(1 + (u * m) % 9) / 2 + 0.5, 1000 + u) for u in range(1, 20) for m in range(1, 8)]
    later = [(u, m, 5.0, models.DEFAULT_SPLIT_EPOCH + 10) for u in range(1, 5) for m in range(8, 9)]
    later += [(1, 1, 0.5, models.DEFAULT_SPLIT_EPOCH + 20)]
    base = spark.createDataFrame(ratings, "userId long, movieId long, rating float, timestamp long")
    with_later = spark.createDataFrame(ratings + later, "userId long, movieId long, rating float, timestamp long")
    changed = spark.createDataFrame(
        ratings + [(a, b, 0.5 if r == 5.0 else 5.0, t) for a, b, r, t in later],
        "userId long, movieId long, rating float, timestamp long",
    )
    p1 = models.rating_prediction(with_later).toPandas().sort_values(["userId", "movieId"])
    p2 = models.rating_prediction(changed).toPandas().sort_values(["userId", "movieId"])
    assert p1["prediction"].tolist() == pytest.approx(p2["prediction"].tolist())
    assert models.rating_prediction(base).count() == 0


def test_recommendations_match_brute_force(spark):
    source = data_dir("sf0.001")
    layers = Layers.of(spark, source)
    silver = layers.silver_ratings_epoch
    model = models.fit_bias_model(silver)
    bias = model.movie_bias.toPandas()
    catalog = layers.movies.select("movieId").toPandas()
    ranked = bias[bias.movieId.isin(catalog.movieId)].sort_values(["b_i", "movieId"], ascending=[False, True])
    rated = silver.select("userId", "movieId").toPandas()
    out = models.run_user_recommendations(spark, source).toPandas()
    expected = {}
    for user, seen in rated.groupby("userId")["movieId"]:
        unseen = ranked[~ranked.movieId.isin(set(seen))]
        expected[user] = unseen.movieId.head(10).tolist()
    got = {u: g.sort_values("rank").movieId.tolist() for u, g in out.groupby("userId")}
    assert got == expected
    assert out["predicted_rating"].between(0.5, 5.0).all()


def test_recommendations_do_not_depend_on_the_broadcast_part(spark):
    layers = Layers.of(spark, data_dir("sf0.001"))
    ratings = layers.silver_ratings_epoch
    model = models.fit_bias_model(ratings)
    movies = layers.movies.select("movieId")
    few, all_places = (
        sorted(map(tuple, models.recommend_top_n(model, ratings, movies, top_places=n).select("userId", "rank", "movieId").collect()))
        for n in (7, 10**6)
    )
    assert few == all_places and few


def test_taste_clusters_cover_every_rater_once(spark):
    source = data_dir("sf0.001")
    out = models.run_taste_clusters(spark, source).toPandas()
    users = silver_pdf(source).userId.nunique()
    assert len(out) == out.userId.nunique()
    assert len(out) == users
    assert out.cluster.between(0, 7).all() and out.cluster.nunique() > 1


def test_incremental_merge_any_cut_replay_and_resume(spark, tmp_path):
    source = data_dir("odd")
    expected = silver_pdf(source).sort_values(["userId", "movieId"]).reset_index(drop=True)
    raw = Layers.of(spark, source).raw.ratings
    for cuts in (1, 3):
        lake = Lake(spark, str(tmp_path / f"lake{cuts}"))
        slices = incremental.file_order_batches(raw, cuts)
        assert sum(s.count() for s in slices) == raw.count()
        for i, batch in enumerate(slices, start=1):
            assert incremental.merge_ratings_batch(lake, "t", batch, i)
        # replaying batches changes nothing
        assert not incremental.merge_ratings_batch(lake, "t", slices[0], 1)
        got = incremental.read_current(lake, "t").toPandas().sort_values(["userId", "movieId"]).reset_index(drop=True)
        assert got[["userId", "movieId", "rating", "timestamp"]].equals(expected[["userId", "movieId", "rating", "timestamp"]])
    # a batch applied again on top of later ones is harmless
    lake = Lake(spark, str(tmp_path / "again"))
    slices = incremental.file_order_batches(raw, 2)
    incremental.merge_ratings_batch(lake, "t", slices[0], 1)
    incremental.merge_ratings_batch(lake, "t", slices[1], 2)
    incremental.merge_ratings_batch(lake, "t", slices[0], 3)
    got = incremental.read_current(lake, "t").toPandas().sort_values(["userId", "movieId"]).reset_index(drop=True)
    assert len(got) == len(expected)


def test_sessions_brute_force(spark, make_source):
    events = [(1, 1, 4.0, 0), (1, 2, 4.0, 1800), (1, 3, 4.0, 3601), (1, 3, 4.0, 3601),
              (1, 4, 4.0, 86399), (1, 5, 4.0, 86400 + 1000), (2, 1, 4.0, 5), (2, 1, 3.0, 9000)]
    src = make_source(ratings=events)
    got = sorted(
        (r.userId, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.events, r.movies)
        for r in relational.run_rating_sessions(spark, src).collect()
    )
    # 86399 and 87400 are 1001 s apart, across a day boundary: one session
    assert got == [(1, 0, 1800, 2, 2), (1, 3601, 3601, 2, 1), (1, 86399, 87400, 2, 2),
                   (2, 5, 5, 1, 1), (2, 9000, 9000, 1, 1)]


def test_session_summaries_equal_brute_force(spark):
    # made-up events: repeats, many movies in one second, movies seen again in later sessions
    random = np.random.default_rng(4)
    events = [(int(u), int(m), int(t) * 50) for u, m, t in zip(
        random.integers(0, 4, 400), random.integers(0, 9, 400), random.integers(0, 500, 400))]
    events += [(9, m, 777) for m in range(300)]
    expected = []
    for user in {u for u, *_ in events}:
        session: list[tuple[int, int]] = []
        for t, m in [*sorted((t, m) for u, m, t in events if u == user), (10**9, 0)]:
            if session and t - session[-1][0] > 400:
                expected.append((user, session[0][0], session[-1][0], len(session), len({x for _, x in session})))
                session = []
            session.append((t, m))
    rows = spark.createDataFrame(events, "user long, item long, second long")
    out = summarise_sessions(rows, "user", "item", "second", gap=400)
    assert sorted(map(tuple, out.collect())) == sorted(expected)


def test_incremental_merge_takes_up_later_files(spark, tmp_path):
    source = data_dir("odd")
    ratings = Layers.of(spark, source).raw.ratings
    folder = tmp_path / "delivery"
    target = str(folder / "ratings.parquet")
    lake = Lake(spark, str(tmp_path / "lake"))
    columns = ["userId", "movieId", "rating", "timestamp"]

    def merged_equals_silver():
        got = incremental.incremental_ratings_merge(spark, str(folder), lake, batches=3)
        assert "timestamp" in got.columns
        current = incremental.read_current(lake, "silver/ratings_merged").toPandas()
        expected = silver_pdf_of(target)
        a, b = (x[columns].sort_values(columns[:2]).reset_index(drop=True) for x in (current, expected))
        assert a.equals(b)

    parts = ratings.randomSplit([0.5, 0.3, 0.2], seed=1)
    parts[0].repartition(4).write.parquet(target)
    merged_equals_silver()
    versions = incremental.committed_versions(lake, "silver/ratings_merged")
    merged_equals_silver()  # nothing new: nothing applied
    assert incremental.committed_versions(lake, "silver/ratings_merged") == versions
    for part in parts[1:]:
        part.repartition(2).write.mode("append").parquet(target)
        merged_equals_silver()
    assert len(incremental.committed_versions(lake, "silver/ratings_merged")) > len(versions)


def test_parts_are_merged_now_and_then(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MERGE_EVERY", 2)
    lake = Lake(spark, str(tmp_path / "lake"))
    schema = "userId long, movieId long, rating float, timestamp long"
    for i in range(1, 6):
        batch = spark.createDataFrame([(1, 1, 0.5 * i, i), (i, 2, 4.0, 9)], schema)
        incremental.merge_ratings_batch(lake, "t", batch, i)
    assert incremental.committed_versions(lake, "t", incremental.MERGED_PREFIX) == [2, 4]
    rows = {tuple(r) for r in incremental.read_current(lake, "t").select("userId", "movieId", "rating").collect()}
    assert rows == {(1, 1, 2.5)} | {(i, 2, 4.0) for i in range(1, 6)}


def test_taste_clusters_use_every_genre_and_user(spark):
    # made-up ratings: 25 genres, one film each, and a film without a genre
    ratings = [(u, u % 25, 4.0, u) for u in range(75)] + [(99, 100, 4.0, 1)]
    silver = spark.createDataFrame(ratings, "userId long, movieId long, rating float, timestamp long")
    bridge = spark.createDataFrame([(m, f"genre {m}") for m in range(25)], "movieId long, genre string")
    out = models.taste_clusters(silver, bridge, k=5).toPandas()
    assert sorted(out["userId"]) == sorted({r[0] for r in ratings})
    assert out.groupby(out["userId"] % 25)["cluster"].nunique().drop(99 % 25).eq(1).all()


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_sessions_of_busy_keys_equal_those_of_others(spark, busy_rows):
    # made-up events: user 0 has most of them, and 300 items in one second
    random = np.random.default_rng(8)
    events = [(int(u), int(m), int(t) * 50) for u, m, t in zip(
        random.choice([0, 0, 0, 1, 2], 400), random.integers(0, 9, 400), random.integers(0, 5000, 400))]
    rows = spark.createDataFrame(events + [(0, m, 777) for m in range(300)], "user long, item long, second long")
    together = summarise_sessions(rows, "user", "item", "second", gap=400)
    split = summarise_sessions(rows, "user", "item", "second", gap=400, busy_rows=busy_rows)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, together.collect()))


def test_taste_vectors_hold_every_share_at_its_genres_place(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 0), (1, 11, 3.0, 0), (2, 12, 5.0, 0), (3, 13, 1.0, 0), (4, 99, 2.0, 0)],
        "userId long, movieId long, rating float, timestamp long",
    )
    tokens = [(10, "Drama"), (10, "War"), (11, "Drama"), (11, "Drama"), (12, ""), (12, "Comedy"), (14, "Noir")]
    bridge = spark.createDataFrame(tokens, "movieId long, genre string")
    found = {r["userId"]: r["shares"].toArray().tolist() for r in models.taste_vectors(ratings, bridge).collect()}
    # after the leading 0: "", Comedy, Drama, Noir, War
    assert found == {
        1: [0, 0, 0, 1.5, 0, 0.5], 2: [0, 1, 1, 0, 0, 0], 3: [0, 0, 0, 0, 0, 0], 4: [0, 0, 0, 0, 0, 0],
    }
    without_genres = models.taste_vectors(ratings, bridge.where("false")).collect()
    assert [r["shares"].toArray().tolist() for r in without_genres] == [[0]] * 4
