"""Readers and generic operators: CSV with quoting, declared types, salted
joins equal to plain joins."""

from __future__ import annotations

import pytest

from reelframe.operators.joins import salted_join
from reelframe.sources.tables import RawTables


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_csv_reader_keeps_quotes_commas_and_spaces(spark, tmp_path):
    # made-up catalog rows for the test
    write_text(
        tmp_path / "movies.csv",
        'movieId,title,genres\n1,"say ""hi"", ok",Drama\n2,"Trailing (1999) ",Comedy|Drama\n3,"Été, L\' (2001)",\n',
    )
    got = RawTables(spark, str(tmp_path), "csv").movies.orderBy("movieId").collect()
    assert [tuple(r) for r in got] == [
        (1, 'say "hi", ok', "Drama"),
        (2, "Trailing (1999) ", "Comedy|Drama"),
        (3, "Été, L' (2001)", None),
    ]


def test_csv_reader_malformed_cell_becomes_null_and_leading_zeros_drop(spark, tmp_path):
    write_text(tmp_path / "ratings.csv", "userId,movieId,rating,timestamp\nbad,1,4.0,100\n2,3,4.5,200\n")
    write_text(tmp_path / "links.csv", "movieId,imdbId,tmdbId\n1,0114709,\n")
    raw = RawTables(spark, str(tmp_path), "csv")
    assert [tuple(r) for r in raw.ratings.orderBy("timestamp").collect()] == [(None, 1, 4.0, 100), (2, 3, 4.5, 200)]
    assert [tuple(r) for r in raw.links.collect()] == [(1, 114709, None)]
    assert dict(raw.ratings.dtypes) == {"userId": "bigint", "movieId": "bigint", "rating": "float", "timestamp": "bigint"}


def test_csv_round_trip_of_odd_movies(spark, tmp_path):
    from .conftest import data_dir

    movies = RawTables(spark, data_dir("odd")).movies
    movies.write.options(header=True, quote='"', escape='"', ignoreTrailingWhiteSpace=False,
                         ignoreLeadingWhiteSpace=False).csv(str(tmp_path / "movies.csv"))
    back = RawTables(spark, str(tmp_path), "csv").movies
    key = ["movieId"]
    a = sorted(tuple(r) for r in movies.orderBy(*key).collect())
    b = sorted(tuple(r) for r in back.orderBy(*key).collect())
    # CSV cannot tell an empty string from null; compare with that folded
    fold = lambda rows: [tuple("" if v is None else v for v in r) for r in rows]
    assert fold(a) == fold(b)


def test_inferred_scan_takes_file_types(spark, tmp_path):
    write_text(tmp_path / "ratings.csv", "userId,movieId,rating,timestamp\n1,2,4.5,1600000000\n")
    df = RawTables(spark, str(tmp_path), "csv").read_inferred("ratings")
    assert dict(df.dtypes) == {"userId": "int", "movieId": "int", "rating": "double", "timestamp": "int"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    fact = spark.createDataFrame(
        [(u, 1 if u % 3 else u % 7, float(u)) for u in range(300)] + [(999, None, 0.0)],
        "userId long, movieId long, x double",
    )
    dim = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C"), (5, "D")], "movieId long, genre string")
    def key(r):
        return tuple(str(v) for v in r)

    plain = sorted((tuple(r) for r in fact.join(dim, "movieId", how).collect()), key=key)
    salted = sorted(
        (tuple(r) for r in salted_join(fact, dim, "movieId", ["userId"], 7, how).collect()), key=key
    )
    assert plain == salted
