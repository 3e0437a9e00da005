"""CSV deliveries return every cell as it was."""

from __future__ import annotations

from reelframe.plans.delivery import refresh_from_delivery, write_delivery
from reelframe.plans.layers import read_quarantine, run_release_years
from reelframe.plans.marts import run_movie_dimension
from reelframe.sources.lake import Lake
from reelframe.sources.tables import FORMAT_SETTING, MULTI_LINE_SETTING, RawTables

from .conftest import assert_same_rows, data_dir

# made-up texts for the test: everything that could break a CSV cell
TEXTS = [
    "a,b", 'say "x"', "line\nbreak", "cr\rx", "crlf\r\nx", "back\\slash", "a\\", '\\"q\\"', "é😀", " outer ", "", '"', '""',
    None, "\t", "#c", "\n", " ", 'x"\n,"', "\\N", "null",
]


def test_cells_return_unchanged_over_many_files(spark, make_source, tmp_path):
    movies = [*((i, t, t) for i, t in enumerate(TEXTS)), (None, "x", None), (None, None, None)]
    source = make_source(movies=movies, tags=[(1, 1, t, 1) for t in TEXTS], links=[(1, 2, None)], ratings=[(None, 1, 3.5, 4)])
    folder = str(tmp_path / "delivery")
    write_delivery(RawTables(spark, source), folder, file_rows=5)
    back = RawTables(spark, folder, "csv", multi_line=True)
    for name in ["movies", "tags", "links", "ratings"]:
        assert_same_rows(back.read(name).toPandas(), RawTables(spark, source).read(name).toPandas())
    assert {r["title"] for r in back.movies.collect()} == set(TEXTS) | {"x"}


def test_delivery_gives_the_same_dimension_and_quarantines_bad_cells(spark, tmp_path):
    source, folder = data_dir("odd"), str(tmp_path / "delivery")
    write_delivery(RawTables(spark, source), folder)
    # a made-up damaged file: a word where a number belongs
    damaged = spark.createDataFrame([("userId,movieId,rating,timestamp",), ("7,many,3.5,100",)], "value string")
    damaged.coalesce(1).write.mode("append").text(f"{folder}/ratings.csv")
    lake = Lake(spark, str(tmp_path / "lake"))
    assert_same_rows(refresh_from_delivery(spark, folder, lake).toPandas(), run_movie_dimension(spark, source).toPandas())
    bad = read_quarantine(lake, "ratings").where("userId = 7 and timestamp = 100").collect()
    assert [r["reason"] for r in bad] == ["null_movieId"]


def test_every_job_can_read_cells_with_line_breaks(spark, make_source, tmp_path):
    source = make_source(movies=[(1, "line\nbreak (2020)", "Drama")])
    folder = str(tmp_path / "delivery")
    write_delivery(RawTables(spark, source), folder)
    spark.conf.set(FORMAT_SETTING, "csv")
    spark.conf.set(MULTI_LINE_SETTING, "true")
    try:
        assert [tuple(r) for r in run_release_years(spark, folder).collect()] == [(1, "line\nbreak (2020)", "Drama", 2020)]
    finally:
        spark.conf.unset(FORMAT_SETTING)
        spark.conf.unset(MULTI_LINE_SETTING)
