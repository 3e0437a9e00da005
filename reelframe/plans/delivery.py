"""Deliveries of the raw tables as CSV files.

Text returns unchanged from these files, whatever it holds: cells with commas,
quotes or line breaks stand in quotes, and an empty text (a pair of quotes)
differs from a missing one (an empty cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.plans.layers import (
    Layers,
    as_timestamps,
    ingest_links,
    ingest_movies,
    ingest_ratings,
    ingest_tags,
    silver_ratings_epoch,
    with_release_year,
)
from reelframe.plans.marts import movie_dimension, movie_metrics
from reelframe.sources.lake import Lake
from reelframe.sources.tables import RawTables

TABLES = ["movies", "links", "ratings", "tags"]
# Cells with line breaks make Spark read a file in one task, so files stay small.
FILE_ROWS = 2_000_000


def write_delivery(raw: RawTables, folder: str, file_rows: int = FILE_ROWS) -> None:
    """Write the four tables as folders of CSV files with a header line each."""
    for name in TABLES:
        raw.read(name).write.mode("overwrite").options(
            header=True, quote='"', escape='"', nullValue="", emptyValue='""', lineSep="\n", encoding="UTF-8",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, maxRecordsPerFile=file_rows,
        ).csv(f"{folder.rstrip('/')}/{name}.csv")


def refresh_from_delivery(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Ingest the CSV files of ``folder`` into bronze tables (invalid rows to their
    quarantine) and build the movie dimension from those tables."""
    layers = Layers(RawTables(spark, folder, "csv", multi_line=True))
    movies, links = ingest_movies(layers, lake), ingest_links(layers, lake)
    ratings, tags = ingest_ratings(layers, lake), ingest_tags(layers, lake)
    return movie_dimension(
        with_release_year(movies), links, movie_metrics(silver_ratings_epoch(ratings)), as_timestamps(tags)
    )
