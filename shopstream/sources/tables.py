"""Stored Parquet tables, one file or folder per table under a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that one task parses and keeps, in bytes; parsed rows take about three times as much.
PART_BYTES = 32_000_000


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; later projections and filters prune the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer splits than cores.

    A table stored as one unsplittable file (one row group) is read by a single
    task, so CPU-heavy parsing would run on one core.  A round-robin exchange in
    front of the parse fixes that, and every branch of a plan that reads the
    same table reuses the exchange.  Large inputs already have enough splits and
    are left alone, so no extra shuffle happens at scale.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan splits on the server.
        return df
    if splits < parallelism:
        return df.repartition(parallelism)
    return df


def spread_text(df: DataFrame, column: str = "value", part_bytes: int | None = None) -> DataFrame:
    """Deal rows out evenly, so that a task gets about ``part_bytes`` (``PART_BYTES``) of text however long the input is.

    For rows that are kept once they are parsed: files are split by their compressed size and the
    number of cores, which leaves the parsed size of a part open.  The text is read once more to measure it.
    """
    size = df.select(F.sum(F.octet_length(column))).first()[0] or 0
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(size / (part_bytes or PART_BYTES)))
    return df.repartition(parts)
