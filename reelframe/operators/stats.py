"""Statistics attached to rows: z-scores, min-max scaling, histograms, summaries.

Global statistics are computed as a one-row aggregate and attached with a
broadcast cross join of that single row, so no step runs in one partition and
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))


def with_zscore(
    df: DataFrame,
    value: str,
    out: str = "z_score",
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = (value - mean) / sample stddev.

    The mean and deviation come from ``baseline`` (default: ``df`` itself). The
    score is null when the deviation is 0 or undefined (fewer than two rows).
    """
    base = df if baseline is None else baseline
    stats = base.agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd")
    )
    z = F.when(
        F.col("_sd") > 0, (F.col(value) - F.col("_mean")) / F.col("_sd")
    )
    return attach_row(df, stats).withColumn(out, z).drop("_mean", "_sd")


def minmax_scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo) / (hi - lo), or 0 when the range is empty."""
    return F.when(hi > lo, (value - lo) / (hi - lo)).otherwise(F.lit(0.0))


def equal_width_histogram(
    df: DataFrame, value: str, bins: int, series: str
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its min to its max.

    Bin ``i`` covers [lo + i*w, lo + (i+1)*w) and the last bin also holds the
    maximum. A constant column is widened to [v - 0.5, v + 0.5]. Every bin has
    a row, empty ones with count 0; nulls are ignored and an input without
    values gives no rows. Columns: series, bin, bin_start, bin_end, row_count.
    """
    values = df.select(F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull()
    )
    bounds = values.agg(F.min("_x").alias("_min"), F.max("_x").alias("_max")).where(
        F.col("_min").isNotNull()
    )
    bounds = bounds.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
        .otherwise(F.col("_min"))
        .alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
        .otherwise(F.col("_max"))
        .alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    bin_of = F.least(
        F.floor((F.col("_x") - F.col("_lo")) / F.col("_w")).cast("int"),
        F.lit(bins - 1),
    )
    counts = (
        attach_row(values, bounds)
        .select(bin_of.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    grid = bounds.select(
        "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    # ``grid`` has exactly ``bins`` rows, so the join side is bounded.
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(series).alias("series"),
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, stddev, min and max of each column, as doubles.

    One aggregate pass, then the single result row is unpivoted into five rows
    (``summary`` plus one double column per input column).
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("double").alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for stat in ("count", "mean", "stddev", "min", "max"):
        rows.append(
            F.struct(
                F.lit(stat).alias("summary"),
                *[F.col(f"{stat}__{c}").alias(c) for c in columns],
            )
        )
    return one.select(F.inline(F.array(*rows)))
