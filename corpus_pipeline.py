"""From raw documents to training shards, in five stages.

Each stage takes what its predecessor kept and returns a DataFrame, which is
written as Parquet before the next stage reads it: reject poor texts, keep one
of each group of near duplicates, drop texts that repeat benchmarks, mix the
sources to their target weights, and assign shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import decontamination, mixing, near_duplicates, quality, sharding
from reelframe.llm.tables import corpus_table
from reelframe.operators.materialize import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    return quality.good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target weight."""
    return mixing.mixed_documents(docs)


def shard_assignment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document is written to."""
    slot_map = sharding.plan_slots(sharding.slot_sizes(docs), sharding.SHARDS)
    return sharding.assign_shards(docs, sharding.store_map(spark, slot_map, version=1))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", shard_assignment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
