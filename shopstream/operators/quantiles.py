"""Exact quantiles of whole numbers per group, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Neighbouring values that share a bin.
BIN_WIDTH = 60_000


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int],
                    bin_width: int = BIN_WIDTH) -> DataFrame:
    """Count, mean and quantiles of ``value`` per group, as ``n``, ``mean`` and one column per entry.

    A quantile is the smallest value that at least that percentage of the group's rows
    don't exceed.  Key columns and values must not be null.

    Equal values are counted before the shuffle.  The counts of bins tell which bin holds a
    quantile; only values of that bin are ranked, at most ``bin_width`` of them.
    """
    counts = rows.groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_bin", F.floor(F.col("_value") / bin_width))
    weighted = F.col("_value").cast("decimal(19,0)") * F.col("_n").cast("decimal(18,0)")
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_in_bin"), F.sum(weighted).alias("_sum"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = bins.select(*keys, "_bin", F.sum("_in_bin").over(group).alias("n"), F.sum("_sum").over(group).alias("_total"),
                       (F.sum("_in_bin").over(upto) - F.col("_in_bin")).alias("_before"), "_in_bin")

    def rank(percent: int):
        return F.ceil(F.col("n") * percent / 100)

    holds = [rank(p).between(F.col("_before") + 1, F.col("_before") + F.col("_in_bin")) for p in percents.values()]
    hit = bins.where(F.greatest(*holds, F.lit(False)))
    inside = Window.partitionBy(*keys, "_bin").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(hit, [*keys, "_bin"]).withColumn("_rank", F.col("_before") + F.sum("_n").over(inside))
    ranks = [F.min(F.when(F.col("_rank") >= rank(p), F.col("_value"))).alias(name) for name, p in percents.items()]
    return ranked.groupBy(*keys).agg(
        F.first("n").alias("n"), (F.first("_total").cast("double") / F.first("n")).alias("mean"), *ranks)
