"""Jobs on what users like, films under several ids, and rating periods, against
brute-force versions."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest

from reelframe.plans import films, history


def liked_frame(spark, liked):
    return spark.createDataFrame([(u, m) for u, movies in liked.items() for m in movies], "userId long, movieId long")


@pytest.fixture(scope="module")
def tastes():
    """Liked movies of made-up users; one of them likes nearly everything."""
    chance = random.Random(11)
    liked = {u: set(chance.choices(range(60), weights=range(60, 0, -1), k=chance.randint(1, 15))) for u in range(200)}
    liked[1000] = set(range(58))
    return liked


def greedy(liked, picks):
    waiting, chosen = dict(liked), []
    while len(chosen) < picks:
        fans: dict[int, int] = {}
        for movies in waiting.values():
            for movie in movies:
                fans[movie] = fans.get(movie, 0) + 1
        if not fans:
            break
        best = min(fans, key=lambda m: (-fans[m], m))
        chosen.append((best, fans[best]))
        waiting = {u: m for u, m in waiting.items() if best not in m}
    return chosen


def test_films_merge_over_chains_and_count_each_user_once(spark, make_source):
    source = make_source(
        movies=[(i, f"M{i}", "Drama") for i in (1, 2, 3, 4, 5, 6)],
        # 1-2 share an imdb id, 2-3 a tmdb id; 9 is no movie, so it links nothing; 6 has no links
        links=[(1, 10, None), (2, 10, 7), (3, 11, 7), (4, 12, None), (9, 12, 8), (5, 13, 8)],
        ratings=[
            (1, 1, 2.0, 100), (1, 3, 5.0, 200), (2, 2, 3.0, 50), (2, 1, 4.0, 50), (3, 4, 1.0, 1), (3, 4, 1.5, 2),
            (4, 9, 5.0, 1), (5, 3, 9.0, 5),
        ],
    )
    rows = {r["film_id"]: (r["entries"], r["avg_rating"], r["rating_count"]) for r in films.run_film_entities(spark, source).collect()}
    assert rows == {1: ([1, 2, 3], 4.5, 2), 4: ([4], 1.5, 1), 5: ([5], None, 0), 6: ([6], None, 0)}


def at(second):
    return datetime.fromtimestamp(second, timezone.utc).replace(tzinfo=None)


def test_late_ratings_split_periods_and_past_states_return(spark):
    schema = "userId long, movieId long, rating float, timestamp long"
    early = [(1, 1, 4.0, 100), (1, 1, 2.0, 300), (2, 1, 3.0, 100)]
    late = [(1, 1, 5.0, 200), (1, 1, 1.0, 300), (1, 1, 2.0, 300), (3, 2, 0.5, 50)]

    def build(rows):
        return history.rating_periods(history.rating_moments(spark.createDataFrame(rows, schema)))

    extended = history.extended_history(build(early), spark.createDataFrame(late, schema))
    assert sorted(extended.collect()) == sorted(build(late + early).collect())
    assert extended.count() == 5
    for second in (99, 100, 199, 200, 299, 300, 1000):
        state = {}
        for user, movie, rating, time in sorted(early + late, key=lambda r: (r[3], r[2])):
            if time <= second:
                state[user, movie] = rating
        rows = history.ratings_at(extended, at(second)).collect()
        assert {(r["userId"], r["movieId"]): r["rating"] for r in rows} == state and len(rows) == len(state)


@pytest.mark.parametrize("busy_rows", [0, 40, 10**6])
def test_rating_context_is_the_same_however_movies_are_split(spark, busy_rows):
    # made-up ratings over some days, with re-ratings and equal seconds
    chance = random.Random(5)
    given = {(chance.randrange(12), chance.randrange(3), chance.randrange(40) * 10_000): chance.randint(1, 10) / 2 for _ in range(150)}
    given |= {(20 + u, 0, 5): 3.0 for u in range(10)}
    ratings = spark.createDataFrame([(u, m, r, t) for (u, m, t), r in given.items()], "userId long, movieId long, rating float, timestamp long")
    out = history.rating_context(history.rating_periods(history.rating_moments(ratings)), busy_rows)
    rows = {(r["userId"], r["movieId"], r["rated_at"]): (r["earlier_count"], r["earlier_avg"]) for r in out.collect()}
    assert len(rows) == len(given)
    for user, movie, second in given:
        latest = {u: r for (u, m, t), r in sorted(given.items(), key=lambda g: g[0][2]) if m == movie and t < second}
        count, mean = rows[user, movie, at(second)]
        assert count == len(latest)
        assert mean == (pytest.approx(sum(latest.values()) / count) if latest else None)
