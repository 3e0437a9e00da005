"""Declared schemas of the raw input tables.

Reading with a declared schema skips the inference pass over the data and
pins the column types, whatever the file format.
"""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MOVIES = StructType(
    [
        StructField("movieId", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

RATINGS = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", FloatType()),
        StructField("timestamp", LongType()),
    ]
)

TAGS = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("tag", StringType()),
        StructField("timestamp", LongType()),
    ]
)

LINKS = StructType(
    [
        StructField("movieId", LongType()),
        StructField("imdbId", LongType()),
        StructField("tmdbId", LongType()),
    ]
)

GENRE_QUOTAS = StructType(
    [
        StructField("genre", StringType()),
        StructField("slots", IntegerType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "links": LINKS,
    "genre_quotas": GENRE_QUOTAS,
}
