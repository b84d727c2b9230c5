"""Scores by rank among all rows, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def rank_score(rows: DataFrame, value: str, parts: int = 5) -> Column:
    """Expression that scores ``value`` from 1 to ``parts`` by its rank among ``rows``.

    With ``b`` of the ``n`` rows strictly smaller, the score is ``1 + floor(parts * b / n)``, so equal
    values score alike.  Null is smaller than any value.

    A score rises where enough rows are smaller, so ``parts - 1`` values decide every score.  They are
    found in the counts of distinct values, which are dealt out by ranges; only they reach the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = counts.repartitionByRange(value).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("_part").agg(F.sum("_n").alias("_size"))
    # One row for each range.
    starts = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_start"))
    total = sizes.select(F.sum("_size")).scalar()
    upto = F.col("_start") + F.sum("_n").over(Window.partitionBy("_part").orderBy(value))
    ranked = dealt.join(F.broadcast(starts), "_part").withColumn("_upto", upto)
    cuts = ranked.agg(*[F.min(F.when(F.col("_upto") * parts >= total * k, F.struct(value))).alias(f"cut{k}")
                        for k in range(1, parts)]).first()
    score = F.lit(1)
    for cut in cuts:
        if cut is None:
            continue
        above = F.col(value).isNotNull()
        if cut[0] is not None:
            above = above & (F.col(value) > F.lit(cut[0]).cast(rows.schema[value].dataType))
        score = score + F.when(above, 1).otherwise(0)
    return score.cast("int")
