"""The row before each row of a key, whatever share of the rows the key holds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir

# Rows in a range (about); a task sorts one range, or a few.
RANGE_ROWS = 10_000


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                  where: Column | None = None) -> DataFrame:
    """Add ``previous``: the ``columns`` of the row before in the same key, null if there is none.

    With ``where``, it is the last earlier row for which that condition holds.  Keys may be null;
    ``order`` must leave no ties within a key.

    Rows are dealt out by ranges of key and order, so a busy key is spread over several tasks, and
    each range takes the last row of the ranges before.  More rows make more ranges, not longer ones.
    Rows are stored before they are counted and sampled, and again once they are dealt, as ranges
    must not change afterwards.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    place = [*keys, *order]
    row = F.struct(F.struct(*keys).alias("key"), F.struct(*columns).alias("row"))
    stored = rows.checkpoint()
    ranges = max(1, math.ceil(stored.count() / RANGE_ROWS))
    dealt = stored.repartitionByRange(ranges, *place).withColumn("_part", F.spark_partition_id()).checkpoint()
    dealt = dealt.withColumn("_row", row if where is None else F.when(where, row))
    # One row for each range.
    ends = dealt.groupBy("_part").agg(
        F.max_by("_row", F.when(F.col("_row").isNotNull(), F.struct(*place))).alias("_end"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy("_part").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    found = dealt.repartition(ranges, "_part").join(F.broadcast(ends), "_part").withColumn(
        "_before", F.coalesce(F.last("_row", ignorenulls=True).over(inside), F.col("_carried")))
    same = F.col("_before.key").eqNullSafe(F.struct(*keys))
    return found.select(*rows.columns, F.when(same, F.col("_before.row")).alias("previous"))
