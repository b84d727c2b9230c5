"""As-of lookup: the version of a key that was valid at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def versions_at(moments: DataFrame, versions: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Columns of the latest version at or before each distinct moment, else of the earliest version.

    Both inputs have ``key`` and ``at`` (epoch milliseconds); ``order`` decides between versions.
    Rows come back as ``key``, ``at`` and ``columns``, for keys with at least one version.

    Versions and moments first shrink to one row per key and millisecond.  A window then
    covers one hour of a key, and a second one the hours of a key, so no key gathers all
    its rows in one task.
    """
    versions = versions.select("key", "at", F.col(order).alias("_order"), F.struct(*columns).alias("_row"))
    row_type = versions.schema["_row"].dataType
    order_type = versions.schema["_order"].dataType
    asked = moments.where(F.col("key").isNotNull()).select(
        "key", "at", F.lit(None).cast(order_type).alias("_order"), F.lit(None).cast(row_type).alias("_row"),
        F.lit(True).alias("_asked"))
    timed = versions.where(F.col("at").isNotNull()).withColumn("_asked", F.lit(False))
    events = timed.unionByName(asked).groupBy("key", "at").agg(
        F.max_by("_row", "_order").alias("_row"), F.max("_asked").alias("_asked"))
    events = events.withColumn("_hour", F.floor(F.col("at") / HOUR_MS))

    in_hour = Window.partitionBy("key", "_hour").orderBy("at")
    before = Window.partitionBy("key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("key", "_hour").agg(
        F.max_by("_row", F.when(F.col("_row").isNotNull(), F.col("at"))).alias("_last"))
    hours = hours.select("key", "_hour", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    first = versions.groupBy("key").agg(
        F.min_by("_row", F.struct(F.col("at").isNull(), "at", "_order")).alias("_first"))

    found = events.withColumn("_row", F.last("_row", ignorenulls=True).over(in_hour)).where("_asked")
    # A moment without a time has no hour and takes the earliest version.
    found = found.join(hours, ["key", "_hour"], "left").join(first, "key")
    row = F.coalesce("_row", "_carried", "_first")
    return found.select("key", "at", *[row[name].alias(name) for name in columns])
