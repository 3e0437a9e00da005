"""Streaming jobs: the drained sinks equal the batch results whatever the
batch boundaries and arrival order, and a restart adds nothing."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelframe.plans.layers import Layers
from reelframe.sources.lake import Lake
from reelframe.streaming import ratings as streaming

from .conftest import assert_same_rows, data_dir, duck_over

DAY = 86400


@pytest.fixture
def split_source(spark, tmp_path):
    """Odd ratings as three files in time order, each file also carrying the
    previous file's last 30 days, so rows arrive after newer ones."""
    src = data_dir("odd")
    folder = tmp_path / "source"
    layers = Layers.of(spark, src)
    for name in ["movies", "tags", "links", "genre_quotas"]:
        layers.raw.read(name).write.parquet(str(folder / f"{name}.parquet"))
    ordered = layers.raw.ratings.toPandas().sort_values(
        ["timestamp", "userId", "movieId"], na_position="first", kind="stable"
    )
    thirds = np.array_split(ordered, 3)
    # rows from the last 30 days of a third arrive with the next file: late,
    # but within the 60 days the jobs accept
    parts = []
    carry = ordered.iloc[:0]
    for third in thirds:
        end = third["timestamp"].max()
        late = third[third["timestamp"] > end - 30 * DAY]
        parts.append(pd.concat([third.drop(late.index), carry]))
        carry = late
    parts[-1] = pd.concat([parts[-1], carry])
    (folder / "ratings.parquet").mkdir()
    schema = pa.schema([("userId", pa.int64()), ("movieId", pa.int64()), ("rating", pa.float32()), ("timestamp", pa.int64())])
    for order, part in enumerate(parts):
        table = pa.Table.from_pandas(part, schema=schema, preserve_index=False)
        pq.write_table(table, str(folder / "ratings.parquet" / f"part-{order}.parquet"))
        time.sleep(1.1)  # files are picked up in modification-time order
    return src, str(folder)


def test_read_stream_of_file_and_folder(spark, split_source):
    src, folder = split_source
    assert streaming.read_ratings_stream(spark, src).isStreaming
    assert streaming.read_ratings_stream(spark, folder).isStreaming


def test_streams_match_batch_results_over_many_batches(spark, split_source, tmp_path):
    src, folder = split_source
    expected_layers = Layers.of(spark, src)
    lake = Lake(spark, str(tmp_path / "lake"))

    def run_all():
        bronze = streaming.stream_ratings_ingest(spark, folder, lake, files_per_batch=1)
        silver = streaming.stream_latest_ratings(spark, folder, lake, files_per_batch=1)
        days = streaming.stream_daily_volume(spark, folder, lake, files_per_batch=1)
        genres = streaming.stream_genre_counts(
            spark, folder, lake, expected_layers.bridge, files_per_batch=1
        )
        return [x.toPandas() for x in (bronze, silver, days, genres)]

    first = run_all()
    valid = expected_layers.valid_ratings.toPandas()
    assert_same_rows(first[0], valid)
    assert_same_rows(first[1], expected_layers.silver_ratings.toPandas())
    daily = valid.assign(date=pd.to_datetime(valid.timestamp // DAY * DAY, unit="s").dt.date)
    expected_days = daily.groupby("date").size().rename("rating_count").reset_index()
    assert_same_rows(first[2], expected_days)
    assert first[3]["rating_count"].sum() == len(
        valid.merge(expected_layers.bridge.select("movieId").toPandas(), on="movieId")
    )
    # restarting from the saved progress adds nothing
    second = run_all()
    for a, b in zip(first, second):
        assert_same_rows(a, b)
    batches = Lake(spark, lake.root).children("stream/bronze_ratings")
    assert len(batches) == 3
    # every invalid row is quarantined exactly once
    raw_rows = expected_layers.raw.ratings.count()
    assert streaming.read_stream_quarantine(lake).count() == raw_rows - len(valid)


def test_charts_and_bursts_do_not_depend_on_batches(spark, split_source, tmp_path):
    src, folder = split_source
    lake = Lake(spark, str(tmp_path / "lake"))
    jobs = [
        (streaming.stream_weekly_charts, streaming.STREAMING_WEEKLY_CHARTS_SQL),
        (streaming.stream_rating_bursts, streaming.STREAMING_RATING_BURSTS_SQL),
    ]
    for job, sql in jobs:
        expected = duck_over(src).execute(sql).df()
        assert_same_rows(job(spark, folder, lake, files_per_batch=1).toPandas(), expected)
        # a restart from the saved progress changes nothing
        assert_same_rows(job(spark, folder, lake, files_per_batch=1).toPandas(), expected)


def test_late_row_joins_two_bursts(spark, tmp_path):
    folder = tmp_path / "source"
    schema = "userId long, movieId long, rating float, timestamp long"
    runs = [(1, m, 4.0, m * 100) for m in range(5)] + [(1, m, 4.0, 150_000 + m) for m in range(5, 10)]
    lake = Lake(spark, str(tmp_path / "lake"))
    spark.createDataFrame(runs, schema).coalesce(1).write.parquet(str(folder / "ratings.parquet"))
    assert streaming.stream_rating_bursts(spark, str(folder), lake).count() == 2
    late = [(1, 99, 4.0, 75_000), (2, 1, 1.0, 5)]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(str(folder / "ratings.parquet"))
    rows = streaming.stream_rating_bursts(spark, str(folder), lake).collect()
    assert [(r["userId"], r["events"], r["movies"]) for r in rows] == [(1, 11, 11)]


def test_burst_events_are_kept_as_they_come(spark, tmp_path):
    # made-up ratings: one is repeated
    rows = [(1, m, 4.0, m) for m in range(5)] + [(1, 0, 4.0, 0)]
    folder, lake = tmp_path / "source", Lake(spark, str(tmp_path / "lake"))
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating float, timestamp long")
    ratings.coalesce(1).write.parquet(str(folder / "ratings.parquet"))
    bursts = streaming.stream_rating_bursts(spark, str(folder), lake).collect()
    assert [(r["events"], r["movies"]) for r in bursts] == [(6, 5)]
    assert lake.read("stream/rating_events").count() == 6
