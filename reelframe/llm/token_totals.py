"""Token totals by source, language and tokenizer, kept up to date by deltas.

For every tokenizer version a ledger holds what was counted: a signed number of
rows per document and text, with the text's tokens. A refresh compares the
documents with the ledger and commits one batch of changes: inserted rows count
up, deleted ones down, a revised document does both. Only texts that the ledger
doesn't know are tokenized. Each batch also adds its sums to the totals, so
reading the totals never touches the documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelframe.llm.tables import broadcast_if_small, corpus_table
from reelframe.operators.materialize import materialize
from reelframe.sources.lake import Lake, lake_for

# How byte-level tokenizers cut a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = "byte_bpe_50k.tiktoken"
# What tells the counted rows apart: a new value in any of them is a change.
ROW = ["doc_id", "source", "lang", "text_hash"]
LEDGER, SUMS = "token-totals/ledger", "token-totals/sums"
SUMS_SCHEMA = "source string, lang string, documents long, tokens long"


def version_of(ranks_path: str) -> str:
    """A tokenizer version is named like the file of its ranks."""
    return os.path.basename(ranks_path).split(".")[0]


def document_rows(documents: DataFrame) -> DataFrame:
    """The columns in ``ROW`` and the text of every document."""
    return documents.select("doc_id", "source", "lang", F.xxhash64("text").alias("text_hash"), "text")


def count_tokens(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``text`` by its number of ``tokens`` under the byte-level tokenizer
    whose ranks ``ranks_path`` holds. A null text has no tokens; marks of special
    tokens count as ordinary text."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in rows.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            tokens = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(tokens, pa.int64())], [*kept, "tokens"])

    return rows.mapInArrow(count, StructType([*(rows.schema[c] for c in kept), StructField("tokens", LongType())]))


def committed_batches(lake: Lake, table: str) -> list[str]:
    """Names of the batches in ``table``; one that was not fully written does not count."""
    return [n for n in lake.children(table) if lake.committed(f"{table}/{n}")]


def commit_batch(lake: Lake, version: str, name: str, changes: DataFrame) -> None:
    """Add signed changes (``ROW``, ``tokens`` of the text, ``n`` rows) to the
    ledger and the totals of a tokenizer version. A name that is committed
    already is left as it is, so a repeated commit adds nothing. Half a batch
    from a lost run is replaced, and missing sums are made up for."""
    if name not in committed_batches(lake, f"{LEDGER}/{version}"):
        lake.write(changes.select(*ROW, "tokens", "n"), f"{LEDGER}/{version}/{name}")
    summed = committed_batches(lake, f"{SUMS}/{version}")
    for batch in committed_batches(lake, f"{LEDGER}/{version}"):
        if batch not in summed:
            written = lake.read(f"{LEDGER}/{version}/{batch}", changes.select(*ROW, "tokens", "n").schema)
            sums = written.groupBy("source", "lang").agg(
                F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("tokens")).alias("tokens")
            )
            lake.write(sums, f"{SUMS}/{version}/{batch}")


def read_totals(lake: Lake) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version after all
    committed batches; nulls are groups of their own."""
    totals = lake.spark.createDataFrame([], f"{SUMS_SCHEMA}, tokenizer string")
    for version in lake.children(SUMS):
        paths = [lake.path(f"{SUMS}/{version}/{n}") for n in committed_batches(lake, f"{SUMS}/{version}")]
        if paths:
            sums = lake.spark.read.schema(SUMS_SCHEMA).parquet(*paths)
            totals = totals.unionAll(sums.withColumn("tokenizer", F.lit(version)))
    keys = ["source", "lang", "tokenizer"]
    sums = totals.groupBy(*keys).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")


def changed_rows(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows whose number differs from the ledger's: ``n`` more or, if negative,
    fewer. ``tokens`` is null for a row that the ledger has never had."""
    held = ledger.select(*ROW, "tokens", (-F.col("n")).alias("n"))
    there = rows.groupBy(*ROW).agg(F.lit(None).cast("long").alias("tokens"), F.count("*").alias("n"))
    both = held.unionByName(there).groupBy(*ROW).agg(F.max("tokens").alias("tokens"), F.sum("n").alias("n"))
    return both.where("n != 0")


def refresh_totals(lake: Lake, documents: DataFrame, ranks_path: str) -> DataFrame:
    """Bring the totals of one tokenizer version to ``documents`` with one more
    batch, and return the totals of all versions.

    ``documents`` has doc_id, source, lang and text, any of them null; repeated
    rows count as often as they occur. Other versions stay as they are.
    """
    version = version_of(ranks_path)
    rows = document_rows(documents)
    batches = committed_batches(lake, f"{LEDGER}/{version}")
    known = None
    if batches:
        schema = StructType([*(rows.schema[c] for c in ROW), StructField("tokens", LongType()), StructField("n", LongType())])
        ledger = lake.spark.read.schema(schema).parquet(*[lake.path(f"{LEDGER}/{version}/{b}") for b in batches])
        changed = materialize(changed_rows(ledger, rows), "token-changes")
        known = changed.where("tokens is not null")
        unseen = changed.where("tokens is null").select(*[F.col(c).alias(f"_{c}") for c in ROW])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ROW]
        rows = rows.join(broadcast_if_small(unseen), same, "left_semi")
    changes = count_tokens(rows, ranks_path).withColumn("n", F.lit(1).cast("long"))
    commit_batch(lake, version, f"batch-{len(batches):08d}", changes if known is None else changes.unionByName(known))
    return read_totals(lake)


def run_token_totals(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens per source and language, to plan a training mix in tokens.

    ``ranks_path`` defaults to a file in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return refresh_totals(lake_for(spark, source_dir), corpus_table(spark, source_dir, "documents"), ranks_path)
