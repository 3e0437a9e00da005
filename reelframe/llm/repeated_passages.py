"""Removal of long passages that occur more than once, by bucket refinement.

Every position of every text starts a 400-byte string. As in bucket-pointer
refinement, strings are first put into buckets by a short gram, and buckets are
then refined by the identifiers of grams at later offsets, which each step
reuses at twice the length. Identifiers are hashes of the bytes they stand for,
so a refined identifier needs no global order.

Three measures keep all positions from being shuffled. Strings are first
bucketed by the lowest gram they contain, which neighbouring strings share, so a
bucket entry is a run of positions. Runs whose gram occurs nowhere else end
there. Equal runs are settled by their common identifier. Only one run of each
kind in what remains is refined position by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.tables import broadcast_if_small, corpus_table, row_key
from reelframe.llm.textcodes import Texts, mixed, range_hash, texts_in
from reelframe.operators.materialize import materialize

PASSAGE_BYTES = 400
GRAM_BYTES = 50
# Grams of a passage, any of which can be its lowest.
GRAMS = PASSAGE_BYTES - GRAM_BYTES + 1
# Most different runs of a bucket that one task gathers, and runs refined at once.
BUCKET_RUNS = 2_000
REFINED_RUNS = 4_000


def _gram_ids(texts: Texts, prefix: np.ndarray) -> np.ndarray:
    starts = np.arange(max(len(texts.data) - GRAM_BYTES + 1, 0))
    return range_hash(prefix, starts, starts + GRAM_BYTES)


def _passage_starts(texts: Texts) -> np.ndarray:
    """Marks the positions from which a whole passage fits into the text."""
    inside = np.zeros(max(len(texts.data) - PASSAGE_BYTES + 1, 0), bool)
    for first, end in zip(texts.offsets[:-1], texts.offsets[1:]):
        if end - first >= PASSAGE_BYTES:
            inside[first:end - PASSAGE_BYTES + 1] = True
    return inside


def _lowest_grams(grams: np.ndarray) -> np.ndarray:
    """Lowest of each ``GRAMS`` consecutive values: of two running minima that
    meet at a block's edge."""
    n = len(grams) - GRAMS + 1
    blocks = np.full(-(-len(grams) // GRAMS) * GRAMS, np.uint64(2**64 - 1))
    blocks[:len(grams)] = grams
    blocks = blocks.reshape(-1, GRAMS)
    onwards = np.minimum.accumulate(blocks, axis=1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backwards[:n], onwards[GRAMS - 1:GRAMS - 1 + n])


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of positions whose passages share their lowest gram."""
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for texts in texts_in(batch.column("text")):
            inside = _passage_starts(texts)
            if not inside.any():
                continue
            prefix = texts.prefix()
            grams = _gram_ids(texts, prefix)
            lowest = _lowest_grams(grams)
            new = inside.copy()
            new[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1])
            text_starts = texts.offsets[:-1][texts.offsets[:-1] < len(new)]
            new[text_starts] |= inside[text_starts]
            edge = np.append(np.flatnonzero(new | ~inside), len(inside))
            start = np.flatnonzero(new)
            end = edge[np.searchsorted(edge, start, "right")]
            text = np.searchsorted(texts.offsets, start, "right") - 1
            # a run that outlasts its lowest gram holds the gram again: its own passages may repeat
            again = np.zeros(len(lowest) + 1, np.int64)
            np.cumsum(np.append((grams[:len(lowest)] == lowest)[:-1] & ~new[1:] & inside[1:], False),
                      out=again[1:])
            kind = mixed(range_hash(prefix, start, end + PASSAGE_BYTES - 1) + (end - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [_signed(lowest[start]), _signed(kind), pa.array(rows[texts.first + text]),
                 pa.array((start - texts.offsets[text]).astype(np.int32)), pa.array((end - start).astype(np.int32)),
                 pa.array(again[end] > again[start])],
                ["bucket", "kind", "row", "start", "n", "inner"],
            )


def _refined(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``starts`` whose passage also starts at another of them, by refining
    their buckets from one gram to a whole passage."""
    texts = Texts(data, np.array([0, len(data)]), 0)
    ids, width = _gram_ids(texts, texts.prefix()), GRAM_BYTES
    while True:
        _, bucket, size = np.unique(ids[starts], return_inverse=True, return_counts=True)
        starts = starts[size[bucket] > 1]
        if width == PASSAGE_BYTES or not len(starts):
            return starts
        ids = mixed(ids[:-width] * np.uint64(0xD6E8FEB86659FD93) + ids[width:])
        width *= 2


def _layout(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of n positions whose bytes stand one after another: the first
    byte of each, and all positions from which a passage starts."""
    first = np.concatenate([[0], np.cumsum(n + PASSAGE_BYTES - 1)])[:-1].astype(np.int64)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return first, np.repeat(first, n) + within


def _refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated positions in whole buckets: (row, first, last). Equal passages
    share a bucket, so several buckets are refined at once."""
    for batch in batches:
        column = batch.column("runs")
        size = np.diff(column.offsets.to_numpy())
        at = 0
        while at < len(size):
            upto = at + max(1, int(np.searchsorted(np.cumsum(size[at:]), REFINED_RUNS, "right")))
            runs = column[at:upto].flatten()
            at = upto
            n, start = runs.field("n").to_numpy(), runs.field("start").to_numpy()
            first, positions = _layout(n)
            data = np.frombuffer(b"".join(runs.field("bytes").to_pylist()), np.uint8)
            found = np.sort(_refined(data, positions))
            run = np.searchsorted(first, found, "right") - 1
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1] + 1) | (run[1:] != run[:-1])
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(found)) - 1 if len(begins) else begins
            place = lambda i: pa.array((found[i] - first[run[i]] + start[run[i]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [runs.field("row").take(pa.array(run[begins])), place(begins), place(ends)], ["row", "first", "last"]
            )


def _single_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifier of every passage in the given runs: (id, row, first)."""
    for batch in batches:
        for i in range(0, batch.num_rows, REFINED_RUNS):
            runs = batch.slice(i, REFINED_RUNS)
            n = runs.column("n").to_numpy()
            first, positions = _layout(n)
            data = np.frombuffer(b"".join(runs.column("bytes").to_pylist()), np.uint8)
            prefix = Texts(data, np.array([0, len(data)]), 0).prefix()
            run = np.repeat(np.arange(len(n)), n)
            place = positions - first[run] + runs.column("start").to_numpy()[run]
            yield pa.RecordBatch.from_arrays(
                [_signed(range_hash(prefix, positions, positions + PASSAGE_BYTES)),
                 runs.column("row").take(pa.array(run)), pa.array(place.astype(np.int32))],
                ["id", "row", "first"],
            )


def repeated_positions(documents: DataFrame, bucket_runs: int = BUCKET_RUNS) -> tuple[DataFrame, DataFrame]:
    """Positions whose passage also starts elsewhere, as (row, first, last) runs,
    and the texts (row, text) that may hold any."""
    texts = documents.select(row_key().alias("row"), "text")
    runs = materialize(
        texts.mapInArrow(_runs, "bucket long, kind long, row long, start int, n int, inner boolean"), "runs"
    )
    shared = runs.groupBy("bucket").agg(F.count("*").alias("_n"), F.max("inner").alias("_inner"))
    runs = materialize(runs.join(shared.where("_n > 1 or _inner").select("bucket"), "bucket"), "shared-runs")
    rows = materialize(runs.select("row").distinct(), "shared-rows")
    texts = materialize(texts.join(broadcast_if_small(rows), "row", "left_semi"), "shared-texts")

    run = F.struct("row", "start", "n")
    kinds = runs.groupBy("bucket", "kind").agg(
        F.count("*").alias("times"), F.min(run).alias("run"), F.max("inner").alias("inner")
    )
    kinds = materialize(kinds, "run-kinds")
    settled = kinds.where("times > 1").select("bucket", "kind")
    settled = runs.join(settled, ["bucket", "kind"]).select(
        "row", F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last")
    )

    buckets = kinds.groupBy("bucket").agg(F.count("*").alias("size"), F.max("inner").alias("_inner"))
    unsettled = kinds.select("bucket", "run.*").join(buckets.where("size > 1 or _inner"), "bucket")
    span = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + PASSAGE_BYTES - 1)
    unsettled = materialize(
        unsettled.join(texts.dropDuplicates(["row"]), "row").select("bucket", "size", "row", "start", "n", span.alias("bytes")),
        "unsettled-runs",
    )
    small = (
        unsettled.where(F.col("size") <= bucket_runs).groupBy("bucket")
        .agg(F.collect_list(F.struct("row", "start", "n", "bytes")).alias("runs")).select("runs")
        .mapInArrow(_refine_buckets, "row long, first int, last int")
    )
    single = materialize(
        unsettled.where(F.col("size") > bucket_runs).select("row", "start", "n", "bytes")
        .mapInArrow(_single_passages, "id long, row long, first int"), "single-passages",
    )
    twice = single.groupBy("id").count().where("count > 1").select("id")
    large = single.join(twice, "id").select("row", "first", F.col("first").alias("last"))
    return settled.unionAll(small).unionAll(large), texts


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measure and hash what is left of texts without their repeated passages."""
    for batch in batches:
        made = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, runs.values.field("first").to_numpy(), 1)
            np.add.at(edges, runs.values.field("last").to_numpy() + PASSAGE_BYTES, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            made.append((int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        removed, spans, digest = zip(*made) if made else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digest, pa.string())],
            ["row", "n_removed", "n_spans", "kept_sha256"],
        )


def cut_repeated_passages(documents: DataFrame, bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document.

    Each byte goes that stands in a string of ``PASSAGE_BYTES`` bytes which
    also starts anywhere else in the input, in the same text included. A null
    text is empty, a shorter text stays whole, and repeated rows repeat each
    other. Buckets of more than ``bucket_runs`` different runs are not gathered
    in one task: their passages are matched one by one.
    """
    positions, texts = repeated_positions(documents, bucket_runs)
    runs = positions.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    cut = texts.dropDuplicates(["row"]).join(runs, "row").select("row", "text", "runs")
    cut = materialize(cut.mapInArrow(_cut, "row long, n_removed long, n_spans long, kept_sha256 string"), "cut-texts")
    whole = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    none = F.lit(0).cast("long")
    rows = documents.select(
        "doc_id", row_key().alias("row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        whole.alias("_whole"),
    )
    return rows.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "_whole").alias("kept_sha256"),
    )


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats other text, and what is left of it,
    so that no long passage is trained on twice."""
    return cut_repeated_passages(corpus_table(spark, source_dir, "documents"))
