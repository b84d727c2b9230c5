"""Latest-row and partial-update merges, as map-side-combinable aggregations.

Both avoid windows over a key: ``max_by`` aggregates partially before the
shuffle, so a key holding a large share of the rows costs one small partial row
per task instead of one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    cols = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(F.max_by(row, F.col(order)).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest")[c].alias(c) for c in cols])


def column_sequences(df: DataFrame, seq: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``<col>__seq``: the row order where the column is non-null, else null."""
    return df.select("*", *[F.when(F.col(c).isNotNull(), F.col(seq)).alias(f"{c}__seq")
                            for c in columns])


def partial_update_merge(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge rows carrying ``<col>__seq`` per column into one row per key.

    Each column takes its latest non-null value; the output keeps the winning
    ``__seq`` per column so that merged rows can be merged again with later
    changes (the merge is associative, commutative and idempotent).
    """
    aggs = []
    for c in columns:
        aggs.append(F.max_by(F.col(c), F.col(f"{c}__seq")).alias(c))
        aggs.append(F.max(F.col(f"{c}__seq")).alias(f"{c}__seq"))
    return df.groupBy(*keys).agg(*aggs)
