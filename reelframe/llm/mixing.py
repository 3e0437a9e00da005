"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix takes equal blocks of words from its sources. Blocks are awarded one at a
time to the source with the highest quotient target / (2 * blocks held + 1),
so any number of blocks splits as close to the targets as whole blocks allow.
The method never takes an awarded block back, so cutting the sequence of awards
into equal parts gives every output shard whole-number quotas of its own. Which
blocks a source gives follows from a seeded order of its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.tables import broadcast_if_small, corpus_table
from reelframe.operators.materialize import materialize

# Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# Words of the mix as a share of all words, and most times a source is used.
MIX_SHARE = 1.5
MAX_REPEATS = 2
# Words in a block, and output shards that get quotas of their own.
BLOCK_WORDS = 64
MIX_SHARDS = 8
# Parts in which a source's seeded order is counted, so that no task orders a whole source.
SLICES = 4096
SEED = 17


def n_words(text: str = "text") -> Column:
    """Words (runs of characters other than ASCII white space); null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size) plus ``target``.

    Sources share ``MIX_SHARE`` of all words by weight. A source stops at
    ``MAX_REPEATS`` times its size and the excess goes to the others by
    weight. All others stand at one common level of words per weight: with
    sources in order of size per weight, the highest level that any number of
    full ones leaves to the rest.
    """
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    fill = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(whole) * MIX_SHARE - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onward)
    return (
        sizes.withColumn("_weight", F.get(cycle, (F.row_number().over(order) - 1) % len(WEIGHTS)))
        .withColumn("_limit", F.col("source_size") * float(MAX_REPEATS))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(whole))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def apportion(targets: DataFrame, parts: int = MIX_SHARDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks that each source gives to each output shard: (source, part, blocks).

    The first awards are settled at once: with S sources, no source ends
    further than half its share of S, plus one, from its exact share. Only the
    quotients beyond that sure part are ranked, a few per source.
    """
    whole = Window.partitionBy()
    spread = F.ceil(F.col("_share") * F.count("*").over(whole) / 2) + 1
    shares = targets.withColumn("_total", F.sum("target").over(whole)).where("target > 0").withColumn(
        "_share", F.col("target") / F.col("_total")
    ).withColumn("_spread", spread)
    houses = shares.select(
        "source", "target", "_share", "_spread",
        F.explode(F.sequence(F.lit(1), F.lit(parts))).alias("part"), "_total",
    ).withColumn("_house", F.round(F.col("_total") / block_words * F.col("part") / parts).cast("long"))
    sure = houses.withColumn(
        "_sure", F.greatest(F.floor(F.col("_share") * F.col("_house")) - F.col("_spread"), F.lit(0)).cast("long")
    )
    open_seats = F.col("_house") - F.sum("_sure").over(Window.partitionBy("part"))
    ranked = sure.withColumn("_open", open_seats).withColumn(
        "_held", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 2 * F.col("_spread") + 2))
    )
    by_quotient = Window.partitionBy("part").orderBy(
        (F.col("target") / (2 * F.col("_held") + 1)).desc(), F.col("source").asc_nulls_last()
    )
    held = (
        ranked.withColumn("_won", (F.row_number().over(by_quotient) <= F.col("_open")).cast("long"))
        .groupBy("source", "part").agg((F.first("_sure") + F.sum("_won")).alias("_upto"))
    )
    earlier = F.lag("_upto", 1, 0).over(Window.partitionBy("source").orderBy("part"))
    return held.select("source", "part", (F.col("_upto") - earlier).alias("blocks"))


def _line_place(seed: int) -> tuple[Column, Column]:
    """Where a document stands in its source's seeded order: slice, and order within it."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    return F.pmod(F.shiftright(order, 40), F.lit(SLICES)).cast("int"), order


def _taken(documents: DataFrame, seed: int) -> DataFrame:
    """What ``mix_sources`` returns, with the document's place in the line
    (_slice, _order) and the number of whole ``_passes`` over its source."""
    part, order = _line_place(seed)
    sizes = materialize(
        documents.select("doc_id", "source", n_words().alias("size"), part.alias("_slice"), order.alias("_order")),
        "mix-sizes",
    )
    slices = sizes.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    line = Window.partitionBy("source").orderBy("_slice")
    slices = slices.select(
        "source", "_slice",
        (F.sum("_words").over(line) - F.col("_words")).alias("_first"),
        F.sum("_words").over(Window.partitionBy("source")).alias("source_size"),
    )
    slices = materialize(slices, "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.first("source_size").alias("source_size")))
    quotas = apportion(targets).groupBy(F.col("source").alias("_name")).agg(F.sum("blocks").alias("_blocks"))
    plan = targets.join(quotas, F.col("source").eqNullSafe(F.col("_name")), "left").select(
        F.col("source").alias("_source"), "target", "source_size",
        F.least(
            F.coalesce("_blocks", F.lit(0)) * BLOCK_WORDS, F.col("source_size") * MAX_REPEATS
        ).alias("_quota"),
    )
    plan = slices.drop("source_size").join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_source", F.col("_slice").alias("_part"), "_first", "source_size", "target", "_quota"
    )
    place = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
    place = place.rowsBetween(Window.unboundedPreceding, Window.currentRow)  # equal rows follow one another
    placed = sizes.withColumn("_before", F.sum("size").over(place) - F.col("size"))
    start = F.col("_first") + F.col("_before")
    passes = F.floor(F.col("_quota") / F.greatest("source_size", F.lit(1)))
    rest = F.col("_quota") - passes * F.col("source_size")
    again = F.least(F.greatest(rest - start, F.lit(0)), F.col("size"))
    return placed.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part"))
    ).select(
        "doc_id", "source", "size", "source_size", "target",
        (passes * F.col("size") + again).cast("long").alias("taken"),
        "_slice", "_order", passes.cast("int").alias("_passes"), (rest > start).alias("_again"),
    )


def mix_sources(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Words that the mix takes from every document.

    ``documents`` has doc_id, source and text; the result has doc_id, source,
    ``size`` (words), ``source_size``, ``target`` (of the source) and
    ``taken``. A source's documents stand in a seeded order, and its blocks
    are cut from that line of words, round and round, until its quota is
    full; so every word is taken ``passes`` or ``passes + 1`` times. A
    document without words gives none; repeated rows count as documents of
    their own; an empty table gives no rows. The same seed gives the same mix.
    """
    return _taken(documents, seed).drop("_slice", "_order", "_passes", "_again")


def mixed_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: whole documents with all their columns, each as often as
    its words are taken.

    A source's last block may end inside a document, which is then taken
    whole. Only one row per source, saying where its blocks end, is joined to
    the documents, so that texts are not shuffled.
    """
    taken = _taken(documents, seed)
    ends = taken.groupBy(F.col("source").alias("_source")).agg(
        F.first("_passes").alias("_passes"),
        F.max(F.when(F.col("_again"), F.struct("_slice", "_order"))).alias("_end"),
    )
    ends = broadcast_if_small(materialize(ends, "mix-ends"))
    part, order = _line_place(seed)
    again = F.coalesce(F.struct(part.alias("_slice"), order.alias("_order")) <= F.col("_end"), F.lit(False))
    copies = F.col("_passes") + again.cast("int")
    return (
        documents.join(ends, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*[documents[c] for c in documents.columns])
    )


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a training mix takes from every document, so that each
    source has its wanted share of the mix."""
    return mix_sources(corpus_table(spark, source_dir, "documents")).drop("source")
