"""Learned models over the ratings: a bias (baseline) predictor, top-n
recommendations from it, and taste clusters of users.

The bias model predicts ``mean + user bias + movie bias``, each bias a damped
mean of residuals (shrunk towards 0 for users and movies with few ratings).
Fitting is a few grouped aggregates and joins on user or movie grain, so it
scales with the number of ratings and parallelises fully.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.operators.joins import salted_join
from reelframe.operators.selection import with_global_position
from reelframe.operators.stats import attach_row
from reelframe.plans.layers import Layers
from reelframe.operators.materialize import materialize

# 2023-01-01 00:00:00 UTC in epoch seconds: ratings before it train the model.
DEFAULT_SPLIT_EPOCH = 1672531200
MIN_RATING, MAX_RATING = 0.5, 5.0
# Places at the top of the movie ranking that are sent to every executor.
TOP_PLACES = 100_000


@dataclass
class BiasModel:
    """Fitted global mean (one-row DataFrame) and per-user and per-movie biases."""

    mean: DataFrame  # column _mu
    user_bias: DataFrame  # userId, b_u
    movie_bias: DataFrame  # movieId, b_i

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` for (userId, movieId) pairs known to the model."""
        raw = F.col("_mu") + F.col("b_u") + F.col("b_i")
        # only movies are hot enough to salt; the user table may be as large as
        # the pairs, so repeating it per salt would cost more than it spreads
        with_user = pairs.join(self.user_bias, "userId")
        with_both = salted_join(with_user, self.movie_bias, "movieId", ["userId"])
        return (
            attach_row(with_both, self.mean)
            .withColumn(
                "prediction", F.least(F.greatest(raw, F.lit(MIN_RATING)), F.lit(MAX_RATING))
            )
            .drop("_mu", "b_u", "b_i")
        )


def fit_bias_model(
    ratings: DataFrame,
    movie_damping: float = 10.0,
    user_damping: float = 5.0,
    sweeps: int = 1,
) -> BiasModel:
    """Fit damped movie and user biases.

    Movie biases are damped means of the residuals after the global mean; user
    biases are damped means of the residuals after the movie bias. Further
    ``sweeps`` re-estimate both in turn (alternating least squares); one sweep
    is the classic baseline predictor. ``ratings`` needs userId, movieId, rating.
    """
    facts = ratings.select("userId", "movieId", F.col("rating").cast("double").alias("r"))
    mean = facts.agg(F.avg("r").alias("_mu"))
    centred = attach_row(facts, mean).select(
        "userId", "movieId", (F.col("r") - F.col("_mu")).alias("_res")
    )

    def movie_pass(residual: F.Column, source: DataFrame) -> DataFrame:
        return source.groupBy("movieId").agg(
            (F.sum(residual) / (F.count(F.lit(1)) + movie_damping)).alias("b_i")
        )

    def user_pass(movie_bias: DataFrame) -> DataFrame:
        return (
            salted_join(centred, movie_bias, "movieId", ["userId"])
            .groupBy("userId")
            .agg((F.sum(F.col("_res") - F.col("b_i")) / (F.count(F.lit(1)) + user_damping)).alias("b_u"))
        )

    movie_bias = movie_pass(F.col("_res"), centred)
    user_bias = user_pass(movie_bias)
    for _ in range(sweeps - 1):
        movie_bias = movie_pass(
            F.col("_res") - F.col("b_u"), centred.join(user_bias, "userId")
        )
        user_bias = user_pass(movie_bias)
    return BiasModel(mean=mean, user_bias=user_bias, movie_bias=movie_bias)


def rating_prediction(silver_epoch: DataFrame, split_epoch: int = DEFAULT_SPLIT_EPOCH) -> DataFrame:
    """Predict ratings at or after ``split_epoch`` from the ratings before it.

    Only test pairs whose user and movie both appear in training are scored
    (the inner joins with the fitted biases keep exactly those).
    """
    train = silver_epoch.where(F.col("timestamp") < split_epoch)
    test = silver_epoch.where(F.col("timestamp") >= split_epoch)
    model = fit_bias_model(train)
    return model.predict(test.select("userId", "movieId", "rating")).select(
        "userId", "movieId", "rating", "prediction"
    )


def _chunked_positions(df: DataFrame, length: str, chunk: int) -> DataFrame:
    """Explode 1..``length`` into rows ``_pos`` without building one huge array."""
    chunks = df.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), F.floor((F.col(length) - 1) / chunk).cast("int"))),
    )
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(F.col("_chunk") * chunk + chunk, F.col(length))
    return chunks.withColumn("_pos", F.explode(F.sequence(lo.cast("long"), hi.cast("long")))).drop("_chunk")


def recommend_top_n(
    model: BiasModel,
    rated: DataFrame,
    candidates: DataFrame,
    n: int = 10,
    chunk: int = 4096,
    top_places: int = TOP_PLACES,
) -> DataFrame:
    """Each user's ``n`` unrated candidate movies with the highest prediction.

    Under the bias model a user's ranking of movies is the global ranking by
    movie bias, so a user with ``k`` rated movies finds the answer among the
    first ``n + k`` movies of that ranking. Candidate pairs are generated for
    exactly those positions (``n`` x users + ratings pairs in total, never all
    user-movie pairs), joined to the ranked movies, the rated ones removed and
    the first ``n`` kept per user. Every user asks for the first places, so the
    top ``top_places`` of the ranking are broadcast; only users with more ratings
    than that ask for later ones, which are joined by a shuffle.
    """
    ranked = candidates.select("movieId").join(model.movie_bias, "movieId")
    positions = with_global_position(ranked, [F.desc("b_i"), F.asc("movieId")])
    per_user = rated.groupBy("userId").agg(F.count(F.lit(1)).alias("_k")).withColumn(
        "_len", F.col("_k") + F.lit(n)
    )
    pairs = _chunked_positions(per_user.select("userId", "_len"), "_len", chunk)
    places = positions.select("_pos", "movieId", "b_i")
    in_top = F.col("_pos") <= top_places
    asked = pairs.where(in_top).join(F.broadcast(places.where(in_top)), "_pos").unionByName(
        pairs.where(~in_top).join(places.where(~in_top), "_pos")
    )
    picked = asked.join(rated.select("userId", "movieId"), ["userId", "movieId"], "left_anti")
    order = Window.partitionBy("userId").orderBy("_pos")
    top = picked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(n))
    return (
        attach_row(top.join(model.user_bias, "userId"), model.mean)
        .select(
            "userId",
            F.col("rank").cast("int"),
            "movieId",
            F.least(
                F.greatest(F.col("_mu") + F.col("b_u") + F.col("b_i"), F.lit(MIN_RATING)),
                F.lit(MAX_RATING),
            ).alias("predicted_rating"),
        )
    )


def user_recommendations(silver_epoch: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` unrated catalog movies per user by the bias model, with titles."""
    # the fit and the candidates read the reduced ratings several times
    ratings = materialize(silver_epoch.select("userId", "movieId", "rating"), "reduced-ratings")
    recs = recommend_top_n(fit_bias_model(ratings), ratings, movies.select("movieId"), n)
    return recs.join(movies.select("movieId", "title"), "movieId").select(
        "userId", "rank", "movieId", "title", "predicted_rating"
    )


def taste_clusters(
    silver_epoch: DataFrame, bridge: DataFrame, k: int = 8, max_iterations: int = 20, seed: int = 7
) -> DataFrame:
    """Cluster users by the share of their ratings in each genre.

    Every user with a rating is a vector of shares over all genre tokens, zeros
    for a user whose movies have no genre. Spark ML k-means forms at most ``k``
    clusters in at most ``max_iterations`` rounds.
    """
    from pyspark.ml.clustering import KMeans

    # k-means reads the vectors once per iteration: materialise them once
    vectors = materialize(taste_vectors(silver_epoch, bridge), "taste-vectors")
    if vectors.isEmpty():
        return vectors.select("userId", F.lit(0).alias("cluster"))
    # the block solver fails on fewer distinct users than clusters
    model = KMeans(
        k=k, seed=seed, maxIter=max_iterations, solver="row", featuresCol="shares", predictionCol="cluster"
    ).fit(vectors)
    return model.transform(vectors).select("userId", F.col("cluster").cast("int"))


def taste_vectors(silver_epoch: DataFrame, bridge: DataFrame) -> DataFrame:
    """(userId, shares) of every user with a rating: a 0, then the share of the
    user's ratings in each genre token, in the tokens' order.

    Tokens are counted by their place in that order. A user's vector is put
    together from the few genres they rated and the gaps between these, not by
    looking up every genre. The leading 0 keeps vectors valid without any genre.
    """
    from pyspark.ml.functions import array_to_vector

    from reelframe.plans.marts import user_genre_profile

    genres = bridge.agg(F.array_sort(F.collect_set("genre")).alias("_genres"))
    places = genres.select(F.posexplode("_genres").alias("_at", "genre"))
    placed = bridge.join(F.broadcast(places), "genre").select("movieId", (F.col("_at") + 1).alias("genre"))
    rated = user_genre_profile(silver_epoch, placed).groupBy("userId").agg(
        F.sort_array(F.collect_list(F.struct("genre", "share"))).alias("_rated")
    )
    users = silver_epoch.select("userId").distinct().join(rated, "userId", "left").select(
        "userId", F.coalesce("_rated", F.array().cast(rated.schema["_rated"].dataType)).alias("_rated")
    )

    def zeros(after: Column, before: Column) -> Column:
        return F.array_repeat(F.lit(0.0), before - after - 1)

    def place(i: Column) -> Column:
        return F.coalesce(F.get("_rated", i)["genre"], F.lit(-1))

    filled = F.flatten(F.transform("_rated", lambda r, i: F.concat(zeros(place(i - 1), r["genre"]), F.array(r["share"]))))
    rest = zeros(place(F.size("_rated") - 1), F.size("_genres") + 1)
    return users.crossJoin(F.broadcast(genres)).select(
        "userId", array_to_vector(F.concat(filled, rest)).alias("shares")
    )


# --------------------------------------------------------------------- jobs
def run_rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions for ratings from 2023 on, learned from earlier ratings."""
    return rating_prediction(Layers.of(spark, source_dir).silver_ratings_epoch)


def run_user_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommended unrated movies per user."""
    layers = Layers.of(spark, source_dir)
    return user_recommendations(layers.silver_ratings_epoch, layers.movies)


def run_taste_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users grouped into clusters of similar genre taste."""
    layers = Layers.of(spark, source_dir)
    return taste_clusters(layers.silver_ratings_epoch, layers.bridge)
