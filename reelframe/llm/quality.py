"""Quality rules: fixed surface rules plus a target-against-raw likelihood ratio.

Each document's words and word pairs are hashed into buckets. Two multinomials
over the buckets are estimated: one from trusted documents, one from the whole
corpus. A document's score is the mean log ratio of the two over its n-grams
(length-normalised), and every document scoring below a fixed threshold is
rejected, as is every document that fails a surface rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelframe.llm.tables import corpus_table
from reelframe.llm.textcodes import Texts, Words, mixed, range_hash, texts_in, words_of

# Hash buckets of the two multinomials.
BUCKETS = 1 << 14
# At most this many trusted documents (those with the lowest id hashes) estimate the target.
TRUSTED_ROWS = 20_000
# N-grams that the corpus adds to the trusted counts, spread as it spreads its own:
# what few trusted documents happen to lack then counts little against a text.
PRIOR_NGRAMS = 200_000
# Mean log ratio per n-gram below which a document is rejected.
MIN_RATIO = -0.055
# Surface rules: fewest words, and largest share of words in repeated triples.
MIN_WORDS = 50
MAX_REPEATED = 0.5
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word and every pair of adjacent words."""
    at, pairs = words.windows(2)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    return (
        np.concatenate([words.text, words.text[at]]),
        (np.concatenate([mixed(words.hash), pairs]) >> shift).astype(np.int64),
    )


def _repeated_lines(texts: Texts, prefix: np.ndarray, words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.minimum(np.append(start[1:], len(texts.data)), len(texts.data))
    closed = (end > start) & (texts.data[end - 1] == 10)
    text = np.searchsorted(texts.offsets, start, "right") - 1
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[worded], (end - closed)[worded], text[worded]
    keys = mixed(range_hash(prefix, start, end) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(texts)) - np.bincount(text[first], minlength=len(texts))


def _repeated_triples(words: Words, n: int) -> np.ndarray:
    """Per text, the words in a three-word window that the text holds twice or more."""
    at, keys = words.windows(3)
    keys = mixed(keys + words.text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), bool)
    for i in range(3):
        covered[at[twice] + i] = True
    return np.bincount(words.text[covered], minlength=n)


def _measures(texts: Texts, prefix: np.ndarray, words: Words) -> list[np.ndarray]:
    n = len(texts)
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[words.start] += 1
    edges[words.end] -= 1
    in_word = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    return [
        np.bincount(words.text, minlength=n),
        texts.per_text(in_word & ((texts.data & 0xC0) != 0x80)),
        texts.per_text(_IS_SYMBOL[texts.data]),
        _repeated_lines(texts, prefix, words),
        _repeated_triples(words, n),
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket that the partition's texts use: n-grams in trusted texts and in all."""
    raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        flags = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for texts in texts_in(batch.column("text")):
            text, bucket = _ngram_buckets(words_of(texts))
            raw += np.bincount(bucket, minlength=BUCKETS)
            trusted += np.bincount(bucket[flags[texts.first + text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(trusted[used]), pa.array(raw[used])], ["bucket", "trusted", "raw"]
    )


def count_corpus(documents: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """N-grams per bucket in trusted documents (row 0) and in all (row 1).

    ``trusted_ids`` (one column ``doc_id``) is cut to ``TRUSTED_ROWS`` ids.
    Only the ``BUCKETS`` sums reach the driver.
    """
    ids = (
        trusted_ids.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
        .withColumn("trusted", F.lit(True))
    )
    flagged = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left")
    sums = (
        flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_ngrams, "bucket long, trusted long, raw long")
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))
        .toPandas()
    )
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy(int)] = sums[["trusted", "raw"]].to_numpy(float).T
    return counts


def _log_ratios(words: Words, n: int, counts: np.ndarray) -> np.ndarray:
    """Mean over each text's n-grams of log P(trusted) - log P(rest of the corpus).

    A text's own n-grams are left out of the corpus counts: in a small corpus
    they would make every text look more like the corpus than like the target.
    Without trusted documents every text scores 0.
    """
    trusted, raw = counts
    text, bucket = _ngram_buckets(words)
    pairs, own = np.unique(text * BUCKETS + bucket, return_counts=True)
    text, bucket = pairs // BUCKETS, pairs % BUCKETS
    rest = (np.maximum(raw[bucket] - own, 0) + 1) / (raw.sum() + BUCKETS)
    target = (trusted[bucket] + PRIOR_NGRAMS * rest) / (trusted.sum() + PRIOR_NGRAMS)
    score = own * np.log(target / rest)
    return np.bincount(text, score, n) / np.maximum(np.bincount(text, own, n), 1)


def score_quality(documents: DataFrame, counts: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the surface measures, ``base_failed``, ``ratio`` and ``kept`` to
    every document; all other columns stay.

    A null or empty text has no words, fails the word minimum and scores 0.
    Rows are independent, so repeated rows get equal results. Input columns
    named like an added one are replaced.
    """
    added = [c.split()[0] for c in MEASURES.split(", ")] + ["base_failed", "ratio", "kept"]
    plain = documents.drop(*added)
    table = documents.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in texts_in(batch.column("text")):
                prefix = texts.prefix()
                words = words_of(texts, prefix)
                parts.append([*_measures(texts, prefix, words), _log_ratios(words, len(texts), table.value)])
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 6
            made = [pa.array(c.astype(np.int64)) for c in columns[:5]] + [pa.array(columns[5].astype(float))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *added[:5], "ratio"])

    fields = StructType(list(plain.schema.fields))
    for name in added[:5]:
        fields = fields.add(name, "long")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        plain.mapInArrow(score, fields.add("ratio", "double"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return labels.where("quality = 1").select("doc_id")


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its surface measures, score and verdict, to see what the rules keep."""
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    counts = count_corpus(documents, trusted_documents(corpus_table(spark, source_dir, "labels")))
    return score_quality(documents, counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio",
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with just their own columns, whatever these are called."""
    counts = count_corpus(documents, trusted_documents(labels))
    own = {c: f"own_{c}" for c in documents.columns if c != "text"}
    kept = score_quality(documents.withColumnsRenamed(own), counts).where("kept")
    return kept.select(*[F.col(own.get(c, c)).alias(c) for c in documents.columns])
