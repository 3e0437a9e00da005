"""Streaming jobs over rating events.

Every job reads the ratings table as a file stream with the declared schema,
keeps its progress in a checkpoint folder inside the lake, and writes each
micro-batch with ``foreachBatch`` into a folder named after the batch id.
A batch that is replayed after a failure overwrites its own folder with the
same rows, so every sink is exactly-once, and a restarted job continues from
the last committed batch.

Sinks that hold running aggregates are update logs: each batch writes the new
values of the keys it changed, and the table's current value of a key is its
row from the latest batch (merge on read). The streaming state store keeps
the running value per key, so the log only grows with changed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.columns import is_valid_rating_row, utc_date, utc_year
from reelframe.operators.joins import salted_join
from reelframe.operators.sessions import summarise_sessions
from reelframe.plans.incremental import merge_ratings_batch, read_current
from reelframe.plans.layers import (
    STATUS_VALID,
    Layers,
    as_timestamps,
    checked_ratings,
)
from reelframe.sources.lake import Lake, lake_for
from reelframe.settings import SECONDS_PER_DAY
from reelframe.sources.schemas import RATINGS

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
_RATING_DDL = "userId bigint, movieId bigint, rating float, timestamp bigint"
LATE_ROWS_ACCEPTED = "60 days"
CHART_PLACES = 10
# A run of ratings ends with a longer pause; a burst is a run over this many movies.
BURST_PAUSE = SECONDS_PER_DAY
BURST_MOVIES = 5


def read_ratings_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The raw ratings table of ``source_dir`` as a stream of new files."""
    reader = spark.readStream.schema(RATINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{source_dir.rstrip('/')}/ratings.parquet"
    if Lake(spark, source_dir).is_dir(path):
        return reader.parquet(path)
    # a single file: stream the folder, taking only that file
    return reader.option("pathGlobFilter", "ratings.parquet").parquet(source_dir)


def _drain(
    stream: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run the stream until every available file is processed, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", lake.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_writer(lake: Lake, table: str, partition_by: list[str] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(lake.path(f"{table}/batch_id={batch_id}"))

    return write


def _read_log(lake: Lake, table: str, schema: str) -> DataFrame | None:
    """The update log of ``table`` (rows plus ``batch_id``), or None if empty.

    Read with its declared schema: an empty batch leaves a folder with no
    rows to infer a schema from.
    """
    if not lake.children(table):
        return None
    return lake.read(table, f"{schema}, batch_id long")


def _latest_per_key(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Each key's value from the latest batch that wrote it."""
    best = log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))
    return best


# ------------------------------------------------------------------ ingest
def stream_ratings_ingest(
    spark: SparkSession, source_dir: str, lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Validate streamed rating rows into bronze (valid) and quarantine parts."""
    table = "stream/bronze_ratings"
    stream = checked_ratings(read_ratings_stream(spark, source_dir, files_per_batch)).select(
        *RATING_COLUMNS, "reason", "status"
    )
    _drain(stream, lake, "ratings_ingest", _batch_writer(lake, table, ["status"]))
    log = _read_log(lake, table, f"{_RATING_DDL}, reason string, status string")
    if log is None:
        return spark.createDataFrame([], RATINGS)
    return log.where(F.col("status") == STATUS_VALID).select(*RATING_COLUMNS)


def read_stream_quarantine(lake: Lake) -> DataFrame:
    log = lake.read(
        "stream/bronze_ratings", f"{_RATING_DDL}, reason string, status string, batch_id long"
    )
    return log.where(F.col("status") != STATUS_VALID).select(*RATING_COLUMNS, "reason")


# ------------------------------------------------------- latest per pair
def stream_latest_ratings(
    spark: SparkSession, source_dir: str, lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the latest valid rating per (user, movie) as events stream in.

    Each batch is reduced to its own latest rating per pair and upserted as a
    part of the table; a read keeps the greatest (time, rating) over all parts,
    so a late row never replaces a newer one whatever order the batches arrive
    in. Parts are merged now and then. No pair is held in streaming state, which
    would otherwise grow for as long as the stream runs.
    """
    table = "stream/latest_ratings"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_ratings_batch(lake, table, batch, batch_id + 1)  # parts count from 1

    _drain(read_ratings_stream(spark, source_dir, files_per_batch), lake, "latest_rating_parts", upsert)
    current = read_current(lake, table)
    if current is None:
        return as_timestamps(spark.createDataFrame([], RATINGS))
    return as_timestamps(current.select(*RATING_COLUMNS))


# ---------------------------------------------------------------- day counts
def stream_daily_volume(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    lateness: str = LATE_ROWS_ACCEPTED,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Valid rating events per UTC day; rows up to ``lateness`` late still count.

    The watermark lets Spark drop the state of a day once no row can arrive for
    it any more, so the state stays bounded however long the stream runs.
    """
    table = "stream/daily_volume"
    valid = (
        read_ratings_stream(spark, source_dir, files_per_batch)
        .where(is_valid_rating_row())
        .withColumn("_event_time", F.timestamp_seconds("timestamp"))
        .withWatermark("_event_time", lateness)
    )
    counts = valid.groupBy(F.window("_event_time", "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("rating_count")
    ).select(utc_date(F.unix_seconds(F.col("_day.start"))).alias("date"), "rating_count")
    _drain(counts, lake, "daily_volume", _batch_writer(lake, table), "update")
    log = _read_log(lake, table, "date date, rating_count bigint")
    if log is None:
        return spark.createDataFrame([], "date date, rating_count bigint")
    return _latest_per_key(log, ["date"], "rating_count")


# -------------------------------------------------------------- genre counts
def stream_genre_counts(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    bridge: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running valid-rating counts per (genre token, UTC year).

    The stream is joined to the genre bridge (a fixed table; a rating counts
    once per bridge row of its movie). The state holds one count per (genre,
    year), a bounded key space.
    """
    table = "stream/genre_counts"
    valid = read_ratings_stream(spark, source_dir, files_per_batch).where(is_valid_rating_row())
    # salted by user, so a blockbuster's events spread over many tasks
    counts = (
        salted_join(
            valid.select("userId", "movieId", utc_year("timestamp").alias("year")),
            bridge.select("movieId", "genre"),
            "movieId",
            ["userId"],
        )
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )
    _drain(counts, lake, "genre_counts", _batch_writer(lake, table), "update")
    log = _read_log(lake, table, "genre string, year int, rating_count bigint")
    if log is None:
        return spark.createDataFrame([], "genre string, year int, rating_count bigint")
    return _latest_per_key(log, ["genre", "year"], "rating_count").select(
        "genre", F.col("year").cast("int"), "rating_count"
    )


# ------------------------------------------------------------- weekly charts
def week_of(epoch_seconds: str) -> F.Column:
    """The Monday (UTC) that starts the week of an epoch-seconds column."""
    day = F.unix_date(utc_date(epoch_seconds))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def chart_places(counts: DataFrame, places: int = CHART_PLACES) -> DataFrame:
    """The most-rated movies of every week: (week, rank, movieId, rating_count)."""
    order = Window.partitionBy("week").orderBy(F.desc("rating_count"), F.asc("movieId"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("week", "rank", "movieId", "rating_count")


def with_previous_rank(charts: DataFrame) -> DataFrame:
    """Add each movie's place in the chart of seven days before."""
    before = charts.select(F.date_add("week", 7).alias("week"), "movieId", F.col("rank").alias("previous_rank"))
    return charts.join(before, ["week", "movieId"], "left").select(*charts.columns, "previous_rank")


def stream_weekly_charts(
    spark: SparkSession, source_dir: str, lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Charts of the most-rated movies per week, kept as ratings stream in.

    Each batch adds its own counts per week and movie, then ranks the weeks it
    touched again. Counts of batches simply add up, so no state is kept in
    memory and rows count however late they arrive.
    """
    counts, charts = "stream/weekly_counts", "stream/weekly_charts"
    count_schema = "week date, movieId bigint, rating_count bigint"
    chart_schema = "week date, rank int, movieId bigint, rating_count bigint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("week", "movieId").agg(F.count("*").alias("rating_count"))
        _batch_writer(lake, counts)(added, batch_id)
        log = _read_log(lake, counts, count_schema).where(F.col("batch_id") <= batch_id)
        touched = F.broadcast(log.where(F.col("batch_id") == batch_id).select("week").distinct())  # at most the calendar
        sums = log.join(touched, "week", "left_semi").groupBy("week", "movieId").agg(F.sum("rating_count").alias("rating_count"))
        _batch_writer(lake, charts)(chart_places(sums), batch_id)

    valid = read_ratings_stream(spark, source_dir, files_per_batch).where(is_valid_rating_row())
    _drain(valid.select(week_of("timestamp").alias("week"), "movieId"), lake, "weekly_charts", apply)
    log = _read_log(lake, charts, chart_schema)
    if log is None:
        return spark.createDataFrame([], f"{chart_schema}, previous_rank int")
    latest = log.groupBy("week").agg(F.max("batch_id").alias("batch_id"))
    current = log.join(latest, ["week", "batch_id"]).select("week", "rank", "movieId", "rating_count")
    return lake.write(with_previous_rank(current), "gold/weekly_charts")


# -------------------------------------------------------------------- bursts
def rating_bursts(events: DataFrame, pause: int = BURST_PAUSE, min_movies: int = BURST_MOVIES) -> DataFrame:
    """Runs of one user's ratings without a pause longer than ``pause`` seconds
    that cover at least ``min_movies`` movies.

    ``events`` has rows of a user, movie and second with their number ``n``.
    """
    runs = summarise_sessions(events, "userId", "movieId", "timestamp", pause, F.col("n"))
    return runs.where(F.col("items") >= min_movies).select(
        "userId", F.timestamp_seconds("session_start").alias("burst_start"),
        F.timestamp_seconds("session_end").alias("burst_end"), "events", F.col("items").alias("movies"),
    )


def stream_rating_bursts(
    spark: SparkSession, source_dir: str, lake: Lake, files_per_batch: int | None = None
) -> DataFrame:
    """Accounts that rate in bulk, found as ratings stream in.

    A late row can lengthen a run or join two, at any age. So each batch finds
    the runs of its users again from all their events, and a user's bursts are
    those of the latest batch that saw the user. Runs only ever grow, so a user
    with a burst always has one in later batches.
    """
    events, bursts = "stream/rating_events", "stream/rating_bursts"
    event_schema = "userId bigint, movieId bigint, timestamp bigint, n bigint"
    burst_schema = "userId bigint, burst_start timestamp, burst_end timestamp, events bigint, movies bigint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        # as they come: counting repeats here would hold most of a file in memory
        _batch_writer(lake, events)(batch.withColumn("n", F.lit(1).cast("long")), batch_id)
        log = _read_log(lake, events, event_schema).where(F.col("batch_id") <= batch_id)
        users = log.where(F.col("batch_id") == batch_id).select("userId").distinct()
        _batch_writer(lake, bursts)(rating_bursts(log.join(users, "userId", "left_semi")), batch_id)

    valid = read_ratings_stream(spark, source_dir, files_per_batch).where(is_valid_rating_row())
    _drain(valid.select("userId", "movieId", "timestamp"), lake, "rating_bursts", apply)
    log = _read_log(lake, bursts, burst_schema)
    if log is None:
        return spark.createDataFrame([], burst_schema)
    latest = log.groupBy("userId").agg(F.max("batch_id").alias("batch_id"))
    return lake.write(log.join(latest, ["userId", "batch_id"]).drop("batch_id"), "gold/rating_bursts")


# --------------------------------------------------------------------- jobs
def run_streaming_ratings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into bronze exactly once; return the bronze rows."""
    return stream_ratings_ingest(spark, source_dir, lake_for(spark, source_dir))


def run_streaming_latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into the latest-per-pair silver table; return it."""
    return stream_latest_ratings(spark, source_dir, lake_for(spark, source_dir))


def run_streaming_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into per-day counts, accepting late rows; return them."""
    return stream_daily_volume(spark, source_dir, lake_for(spark, source_dir))


def run_streaming_genre_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into per-genre, per-year counts; return them."""
    layers = Layers.of(spark, source_dir)
    return stream_genre_counts(spark, source_dir, lake_for(spark, source_dir), layers.bridge)


def run_streaming_weekly_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into weekly charts with each movie's place the week before."""
    return stream_weekly_charts(spark, source_dir, lake_for(spark, source_dir))


def run_streaming_rating_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ratings into a table of users' unbroken runs over many movies."""
    return stream_rating_bursts(spark, source_dir, lake_for(spark, source_dir))


# ---------------------------------------------- the same results in plain SQL
# The final contents of the streaming sinks, stated as batch SQL.
_VALID_EVENTS_SQL = """
SELECT * FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL
  AND timestamp IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""

STREAMING_DAILY_VOLUME_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS date,
       count(*) AS rating_count
FROM ({_VALID_EVENTS_SQL}) AS v GROUP BY 1
"""

STREAMING_GENRE_COUNTS_SQL = f"""
WITH bridge AS (
  SELECT movieId, genre FROM (
    SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) AS t
  WHERE genre <> '(no genres listed)')
SELECT b.genre, CAST(year(make_timestamp(v.timestamp * 1000000)) AS INTEGER) AS year,
       count(*) AS rating_count
FROM ({_VALID_EVENTS_SQL}) AS v JOIN bridge b USING (movieId) GROUP BY 1, 2
"""

STREAMING_WEEKLY_CHARTS_SQL = f"""
WITH counts AS (
  SELECT CAST(date_trunc('week', make_timestamp(timestamp * 1000000)) AS DATE) AS week, movieId,
         count(*) AS rating_count FROM ({_VALID_EVENTS_SQL}) AS v GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY rating_count DESC, movieId) AS rank FROM counts),
charts AS (SELECT week, rank, movieId, rating_count FROM ranked WHERE rank <= 10)
SELECT c.*, p.rank AS previous_rank
FROM charts c LEFT JOIN charts p ON p.week = c.week - 7 AND p.movieId = c.movieId
"""

STREAMING_RATING_BURSTS_SQL = f"""
WITH marked AS (
  SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 86400, true) AS starts
  FROM ({_VALID_EVENTS_SQL}) AS v),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY userId ORDER BY timestamp
                                         ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT userId, make_timestamp(min(timestamp) * 1000000) AS burst_start,
       make_timestamp(max(timestamp) * 1000000) AS burst_end, count(*) AS events, count(DISTINCT movieId) AS movies
FROM runs GROUP BY userId, run HAVING count(DISTINCT movieId) >= 5
"""
