"""Consecutive numbers for the rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def number_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``_number``, the position of each row in the order of ``order``, from 0.

    Rows are dealt out by ranges of the order.  Each range is numbered by itself and starts
    after all rows of the ranges before it, so no task sees the whole table.  The dealt rows are
    stored once: ranges come from a sample and must not change between the two steps.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    starts, total = [], 0
    # One row for each partition.
    for row in sorted(dealt.groupBy("_part").agg(F.count("*").alias("n")).collect()):
        starts.append((row._part, total))
        total += row.n
    starts = rows.sparkSession.createDataFrame(starts, "_part int, _start long")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(F.broadcast(starts), "_part").select(
        *rows.columns, (F.col("_start") + F.col("_place")).alias("_number"))
