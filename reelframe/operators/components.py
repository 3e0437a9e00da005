"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.operators.materialize import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a
    component is named by its lowest node.

    Each round links every node's higher neighbours to its lowest one, then its
    lower neighbours likewise, and ends when no link changes. The links stay in
    tables throughout; each round's are written to shared storage.
    """
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    links = materialize(links.distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("n")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(lowest, F.col("u") == F.col("n")).where("v > u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).distinct()
        lowest = large.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        small = large.join(lowest, F.col("u") == F.col("n")).where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).unionAll(lowest.select(F.col("n").alias("u"), F.col("m").alias("v"))).distinct()
        links = materialize(small, "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
