"""Joins of a large fact table to a smaller dimension on a skewed key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    spread_by: list[str],
    salts: int = DEFAULT_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact`` to ``dim`` with each key split over ``salts`` tasks.

    A key that holds a large share of the fact rows (a blockbuster movie, a
    bulk account) would otherwise land in one task. Each fact row gets a salt
    from a hash of ``spread_by`` (columns that vary within a key, e.g. the
    user of a rating), and the dimension rows are repeated once per salt, so
    the hot key's rows spread over ``salts`` tasks. The dimension grows by
    the factor ``salts``; the fact side does not grow. ``how`` is ``inner``
    or ``left`` (fact rows are kept).

    The planner's size estimate leaves out the repetition, so it would broadcast
    a dimension many times larger than its limit through the driver. The merge
    hint keeps both sides in a shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    salted_fact = fact.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim.hint("merge"), [*keys, "_salt"], how).drop("_salt")
