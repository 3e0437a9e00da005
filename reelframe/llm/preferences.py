"""Preference formatting: one prompt and two completions per pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns as structs (turn, role,
    text) in order. A null role or text counts as empty; equal turn numbers are
    ordered by role and text; exact repeats stay."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _part(turn: Column, name: str) -> Column:
    return F.coalesce(turn[name], F.lit(""))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit("<|"), _part(turn, "role"), F.lit("|>\n"), _part(turn, "text"), F.lit("<|end|>\n"))), "")


def _completion(turns: Column) -> Column:
    """Text of the turns with its learnt parts: the (start, end) characters of
    what the assistant says, end mark included. All else is masked. The text is
    joined once; only its length is carried from turn to turn."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("learnt"))

    def add(done: Column, turn: Column) -> Column:
        head = done["at"] + F.length(_part(turn, "role")) + 5
        end = head + F.length(_part(turn, "text")) + 7
        span = F.struct(head.alias("start"), end.alias("end"))
        learnt = F.when(turn["role"] == ASSISTANT, F.concat(done["learnt"], F.array(span))).otherwise(done["learnt"])
        return F.struct((end + 1).alias("at"), learnt.alias("learnt"))

    spans = F.aggregate(turns, start, add, lambda done: done["learnt"])
    return F.struct(_rendered(turns).alias("text"), spans.alias("learnt"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Prompt and masked completions of every pair.

    ``pairs`` has ``chosen`` and ``rejected``: arrays of turns with role and
    text. The longest prefix of turns that both share is rendered once as
    ``prompt``; what follows on either side becomes ``chosen`` and
    ``rejected``, each a struct of text and learnt spans. All other columns
    stay. Equal conversations, or a prefix of the other, leave an empty
    completion; a null conversation counts as one without turns, a null role or text
    as empty.
    """
    empty = lambda c: F.coalesce(c, F.array().cast(pairs.schema[c].dataType))
    same = F.zip_with("_a", "_b", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    shared = F.array_position(same, False)
    length = F.when(shared == 0, F.size("_a")).otherwise(shared - 1).cast("int")
    rest = lambda c: F.slice(c, F.col("_shared") + 1, F.greatest(F.size(c) - F.col("_shared"), F.lit(0)))
    return (
        pairs.withColumn("_a", empty("chosen")).withColumn("_b", empty("rejected"))
        .withColumn("_shared", length)
        .withColumn("n_shared", F.col("_shared"))
        .withColumn("prompt", _rendered(F.slice("_a", 1, F.col("_shared"))))
        .withColumn("chosen", _completion(rest("_a")))
        .withColumn("rejected", _completion(rest("_b")))
        .drop("_a", "_b", "_shared")
    )
