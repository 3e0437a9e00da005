"""What each quality filter removes, for every order in which filters can run.

Five filters each reject documents on their own grounds; one of them (exact
repeats) depends on the whole table. The documents are read as a stream of
micro-batches. A table keyed by text holds the lowest document id seen so far,
and every batch adds signed changes to the number of documents that fail a given
set of filters. When a lower id of a known text arrives, the document counted as
its first copy until then is taken back and counted again as a repeat. So the
sums are right after every batch, in whatever order files arrive, and later
files are added without reading the earlier texts again.

A set of failed filters is a bit mask, bit i for ``FILTERS[i]``. From the number
of documents per mask follows what any order of the filters keeps and removes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.segments import characters, segments
from reelframe.llm.tables import corpus_table
from reelframe.operators.materialize import new_work_folder
from reelframe.sources.lake import Lake

# A: short, B: repetitive words, C: many capitals, D: symbols, E: text of a lower id.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT = 1 << FILTERS.index("E")

# Most micro-batches in which one run reads the files that have not been read yet.
BATCHES = 4
# A document without an id counts as later than all others.
NO_ID = (1 << 63) - 1

MASK_SCHEMA = "text_key binary, doc_id long, part string, mask int"
CHANGE_SCHEMA = f"{MASK_SCHEMA}, change long"


def own_failures(text: bytes) -> int:
    """Mask of the filters that a text fails by itself (all but repeats)."""
    words, distinct = 0, set()
    for piece in segments(text):
        found = piece.split()
        words += len(found)
        distinct.update(found)
    capitals = len(text) - len(text.translate(None, CAPITALS))
    verdicts = (
        words < MIN_WORDS,
        100 * len(distinct) < MIN_DISTINCT_PERCENT * words,
        100 * capitals > MAX_CAPITALS_PERCENT * characters(text),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(verdicts) if failed)


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text key and mask of every document."""
    for batch in batches:
        texts = [(value.as_py() or "").encode() for value in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([hashlib.md5(text, usedforsecurity=False).digest() for text in texts], pa.binary()),
                batch.column("doc_id").fill_null(NO_ID),
                batch.column("lang").fill_null(""),
                pa.array(map(own_failures, texts), pa.int32()),
            ],
            ["text_key", "doc_id", "part", "mask"],
        )


def changes_by(documents: DataFrame, earlier: DataFrame) -> DataFrame:
    """Signed changes that a batch of documents makes, given all ``earlier`` ones.

    The lowest id per text is a grouped minimum, so a text with any number of
    copies is reduced before the shuffle. Documents meet it again by text and id
    together, which spreads the copies over all tasks.
    """
    firsts = earlier.where(F.col("mask") < REPEAT)
    known = firsts.groupBy("text_key").agg(F.min("doc_id").alias("before"))
    lowest = (
        documents.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).join(known, "text_key", "left")
        .where("before is null or doc_id <= before")
    )
    marked = documents.join(lowest.select("text_key", "doc_id", F.lit(0).alias("repeat")), ["text_key", "doc_id"], "left")
    added = marked.select(
        "text_key", "doc_id", "part", (F.col("mask") + F.coalesce("repeat", F.lit(REPEAT))).alias("mask"),
        F.lit(1).cast("long").alias("change"),
    )
    replaced = lowest.where("doc_id < before").select("text_key", F.col("before").alias("doc_id"))
    moved = firsts.where("change > 0").join(replaced, ["text_key", "doc_id"])
    taken_back = moved.withColumn("change", F.lit(-1).cast("long"))
    again = moved.withColumn("mask", F.col("mask") + REPEAT)
    return added.unionByName(taken_back).unionByName(again)


def _document_stream(spark: SparkSession, source_dir: str, batches: int) -> DataFrame:
    """New files of the table ``documents``, in about ``batches`` micro-batches."""
    path = f"{source_dir.rstrip('/')}/documents.parquet"
    source = Lake(spark, source_dir)
    schema = corpus_table(spark, source_dir, "documents").select("doc_id", "lang", "text").schema
    files = max(-(-len(source.data_files(path)) // batches), 1)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    if source.is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "documents.parquet").parquet(source_dir)


def failure_changes(spark: SparkSession, source_dir: str, folder: str, batches: int = BATCHES) -> DataFrame:
    """Read all files of ``documents`` that the progress in ``folder`` does not
    cover yet, and return every signed change so far: (text_key, doc_id, part,
    mask, change).

    Each batch reads the changes of the batches before it and writes its own; one
    that is repeated after a stop replaces them.
    """
    lake = Lake(spark, folder)
    masks = _document_stream(spark, source_dir, batches).mapInArrow(_masks, MASK_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(lake.path(f"masks/{batch_id}"))
        done = [lake.path(f"changes/{i}") for i in range(batch_id)]
        earlier = spark.read.schema(CHANGE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], CHANGE_SCHEMA)
        lake.write(changes_by(lake.read(f"masks/{batch_id}", MASK_SCHEMA), earlier), f"changes/{batch_id}")

    query = (
        masks.writeStream.foreachBatch(apply).option("checkpointLocation", lake.path("progress"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    done = [lake.path(f"changes/{i}") for i in lake.children("changes")]
    return spark.read.schema(CHANGE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], CHANGE_SCHEMA)


def failure_counts(changes: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask, and how many of them are labelled good or toxic."""
    flags = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    return (
        changes.select("doc_id", "part", "mask", "change").join(flags, "doc_id", "left").groupBy("part", "mask")
        .agg(
            F.sum("change").alias("n"),
            F.sum(F.col("change") * F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.col("change") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )


def _outcomes(spark: SparkSession) -> DataFrame:
    """What each step of each filter order does with a document of each mask."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        earlier = 0
        for step, i in enumerate(order, 1):
            bit = 1 << i
            for mask in range(1 << len(FILTERS)):
                lost = bool(mask & earlier)
                fails = bool(mask & bit)
                rows.append(
                    (mask, name, step, not lost and not fails, fails and not lost, fails and lost, mask == bit)
                )
            earlier |= bit
    return spark.createDataFrame(
        rows, "mask int, filter_order string, step int, stays boolean, goes boolean, late boolean, alone boolean"
    )


def audit(counts: DataFrame) -> DataFrame:
    """One row per part, filter order and step, from the counts per mask."""
    def total(flag: str, value: str = "n"):
        return F.sum(F.when(F.col(flag), F.col(value)).otherwise(0))

    steps = (
        counts.join(F.broadcast(_outcomes(counts.sparkSession)), "mask")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("stays").alias("kept"), total("goes").alias("removed"), total("late").alias("redundant"),
            total("alone").alias("unique_fails"), total("goes", "good").alias("good_lost"),
            total("goes", "toxic").alias("toxic_lost"),
        )
        .withColumn("_filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    )
    shares = steps.groupBy("part", "_filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "_filter"]).drop("_filter")


def run_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order of the five filters and each step: documents kept, removed,
    removed earlier, failing this filter alone, and labelled ones lost, per language.

    ``shapley`` is the number of documents the step's filter removes, summed over
    all orders: its fair share of the removals. A null text is empty; a null
    language is the part with the empty name; rows that repeat both id and text
    are no copies of each other; a null id counts as later than all others. An
    empty table gives no rows. Each run reads all files afresh;
    ``failure_changes`` with a lasting folder continues instead.
    """
    changes = failure_changes(spark, source_dir, new_work_folder(spark, "filter-audit"))
    return audit(failure_counts(changes, corpus_table(spark, source_dir, "labels")))
