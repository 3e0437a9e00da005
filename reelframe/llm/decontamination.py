"""Benchmark decontamination by winnowing.

Documents and benchmark items are compared by fingerprints: in every window of
thirteen words, the seven-word gram with the lowest hash is kept. Two texts that
share thirteen words in a row keep the same gram there, so joining the kept
grams finds every such passage. Each hit is then extended word by word, and
counts only if it reaches a whole window. An item of fewer words is one window,
searched in the same way with windows of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.tables import broadcast_if_small, corpus_table, row_key
from reelframe.operators.materialize import materialize

# Words of a window that counts as shared, and words of a fingerprinted gram.
WINDOW_WORDS = 13
GRAM_WORDS = 7
# Words handled as one row, so that rows stay small however long a document is.
PIECE_WORDS = 512
# A document is contaminated when at least one word in this many is hit.
CLEAN_WORDS_PER_HIT = 20
# Most benchmark fingerprints that are broadcast (about 250 bytes each).
BROADCAST_PRINTS = 200_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lowered(text: str) -> Column:
    """The text with a-z for A-Z and all other letters as they are; null is empty."""
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.coalesce(lowered, F.lit(""))


def word_hashes(text: str) -> Column:
    """Hashes of a text's words in order. A-Z count as a-z, other letters keep
    their case; null has no words."""
    words = F.array_remove(F.split(_lowered(text), _BETWEEN), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Winnowed grams of every text: the columns of ``texts`` but ``words``
    (hashes), with gram, at and around.

    ``at`` is the gram's first word; ``around`` has the gram and the words that
    a window holding it can reach on either side, null beyond the text's ends.
    Every text also has one row without a gram, so that none is lost.

    A gram's hash has the hash of its first word in the high bits, so windows
    can be compared by single words, and only kept grams are hashed in full.
    """
    gram = min(GRAM_WORDS, window)
    reach = window - gram
    block_windows = reach + 1
    blocks = max(PIECE_WORDS // block_windows, 1)
    piece_windows = blocks * block_windows
    keys = [c for c in texts.columns if c != "words"]
    none = F.lit(None).cast("bigint")
    padded = texts.withColumn(
        "words", F.concat(F.array_repeat(none, reach), "words", F.array_repeat(none, window + reach))
    ).withColumn("_windows", F.size("words") - 4 * reach - 2 * gram + 1)
    pieces = padded.withColumn("_piece", F.explode(F.expr(f"sequence(0, cast(greatest(_windows - 1, 0) div {piece_windows} as int))")))
    pieces = pieces.select(
        *keys, "_piece", "_windows",
        F.slice("words", F.col("_piece") * piece_windows + 1, F.lit(piece_windows + 3 * reach + gram)).alias("_w"),
    )
    last_block = F.least(
        F.floor(F.greatest(F.col("_windows") - 1 - F.col("_piece") * piece_windows, F.lit(0)) / block_windows),
        F.lit(blocks - 1),
    )
    last_from = (last_block * block_windows + reach).cast("int")
    rows = pieces.withColumn("_from", F.explode(F.sequence(F.lit(reach), last_from, F.lit(block_windows))))

    def placed_hash(i: int) -> Column:
        # the low bits of the hash give way to the gram's place: the lowest value then names both
        hashed = F.get("_w", F.col("_from") + i)
        return F.shiftleft(F.shiftright(hashed, 10), 10).bitwiseOR((F.col("_from") + i).cast("bigint"))

    # each window's lowest gram is the lower of two running minima, backwards from
    # the gram that all windows of the block share and onwards from it; one small
    # step each keeps the generated code short enough for the JVM to compile
    rows = rows.select(*keys, "_piece", "_windows", "_from", "_w", *[placed_hash(i).alias(f"_g{i}") for i in range(2 * reach + 1)])
    for i in range(1, reach + 1):
        rows = rows.withColumn(f"_g{reach - i}", F.least(f"_g{reach - i}", f"_g{reach - i + 1}"))
        if i > 1:
            rows = rows.withColumn(f"_g{reach + i}", F.least(f"_g{reach + i}", f"_g{reach + i - 1}"))
    # windows beyond the text's end do not count
    inside = lambda s: F.col("_piece") * piece_windows + F.col("_from") - reach + s < F.col("_windows")
    lowest = [F.when(inside(0), F.col("_g0"))]
    lowest += [F.when(inside(s), F.least(f"_g{s}", f"_g{s + reach}")) for s in range(1, reach + 1)]
    first = (F.col("_piece") == 0) & (F.col("_from") == reach)
    kept = F.array_distinct(F.array(F.when(~first, lowest[0]), *lowest))
    rows = rows.select(*keys, "_piece", "_from", "_w", F.explode(kept).alias("_kept"))
    place = F.col("_kept").bitwiseAND(F.lit(1023)).cast("int")
    return rows.where(F.col("_kept").isNotNull() | first).select(
        *keys, F.when(F.col("_kept").isNotNull(), F.xxhash64(*[F.get("_w", place + i) for i in range(gram)])).alias("gram"),
        (F.col("_piece") * piece_windows + place - reach).alias("at"),
        F.array(*[F.get("_w", place + i) for i in range(-reach, gram + reach)]).alias("around"),
    )


def _reach_of(equal: Column) -> Column:
    """Number of leading true values."""
    first_false = F.array_position(equal, False)
    return F.when(first_false == 0, F.size(equal)).otherwise(first_false - 1).cast("int")


def shared_runs(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Runs of document words that hold whole windows of an item.

    Returns the columns of ``documents`` but ``words``, with item_id, first and
    last; one row of every document has none of these. The items' fingerprints
    are broadcast up to ``BROADCAST_PRINTS`` rows; beyond that both sides are
    shuffled by gram.
    """
    gram = min(GRAM_WORDS, window)
    reach = window - gram
    keys = [c for c in documents.columns if c != "words"]
    prints = fingerprints(items, window).where("gram is not null")
    prints = materialize(
        prints.select(F.col("gram").alias("_gram"), "item_id", F.col("around").alias("_item")).distinct(),
        "benchmark-prints",
    )
    found = fingerprints(documents, window).join(
        broadcast_if_small(prints, BROADCAST_PRINTS), F.col("gram") == F.col("_gram"), "left"
    )
    same = F.zip_with("around", "_item", lambda a, b: F.coalesce(a == b, F.lit(False)))
    runs = (
        found.where("gram is null or _gram is not null")
        .select(*keys, "item_id", "gram", "at", same.alias("_same"))
        .withColumn("_left", _reach_of(F.reverse(F.slice("_same", 1, reach))) if reach else F.lit(0))
        .withColumn("_right", _reach_of(F.slice("_same", reach + gram + 1, reach)) if reach else F.lit(0))
    )
    whole = F.forall(F.slice("_same", reach + 1, gram), lambda x: x) & (F.col("_left") + gram + F.col("_right") >= window)
    return runs.where(F.col("gram").isNull() | whole).select(
        *keys, "item_id", (F.col("at") - F.col("_left")).alias("first"),
        (F.col("at") + gram - 1 + F.col("_right")).alias("last"),
    )


def _covered(runs: Column) -> Column:
    """Number of words in the union of (first, last) runs."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    return F.aggregate(
        F.array_sort(runs), start,
        lambda done, run: F.struct(
            (done["n"] + F.greatest(run["last"] - F.greatest(run["first"] - 1, done["upto"]), F.lit(0)))
            .cast("long").alias("n"),
            F.greatest(done["upto"], run["last"]).alias("upto"),
        ),
        lambda done: done["n"],
    )


def mark_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, row, n_words, n_hit, items, contaminated) of every document.

    ``items`` are the sorted ids, as text, of the items found; ``row`` is
    ``row_key()``. A null or empty text has no words and is clean. Repeated
    rows each get the result. An item without a word matches nothing; an item
    without an id marks words but is not listed; an empty benchmark leaves all
    documents clean.
    """
    texts = documents.select("doc_id", row_key().alias("row"), word_hashes("text").alias("words"))
    texts = texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), "words")
    items = materialize(
        benchmark.select("item_id", word_hashes("text").alias("words")).where(F.size("words") > 0), "benchmark-words"
    )
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    lengths = {r[0] for r in items.select(length).distinct().collect()} | {WINDOW_WORDS}
    runs = shared_runs(texts, items.where(length == WINDOW_WORDS), WINDOW_WORDS).withColumn("_counted", F.lit(True))
    for window in sorted(lengths - {WINDOW_WORDS}):
        short = shared_runs(texts, items.where(length == window), window).where("first is not null")
        runs = runs.unionAll(short.withColumn("_counted", F.lit(False)))
    marked = runs.groupBy("doc_id", "row", "n_words").agg(
        _covered(F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last")))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        F.count(F.when(F.col("_counted") & F.col("first").isNull(), 1)).cast("int").alias("_rows"),
    )
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * CLEAN_WORDS_PER_HIT >= F.col("n_words"))
    return marked.withColumn("contaminated", contaminated).withColumn(
        "_rows", F.explode(F.array_repeat(F.lit(0), F.col("_rows")))
    ).drop("_rows")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    hits = mark_contamination(documents, benchmark).where("contaminated").select(F.col("row").alias("_row")).distinct()
    hits = broadcast_if_small(materialize(hits, "contaminated-rows"))
    return documents.join(hits, F.col("_row") == row_key(), "left_anti")


def run_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, so that a model is
    not trained on the questions that later test it."""
    marked = mark_contamination(
        corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark")
    )
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
