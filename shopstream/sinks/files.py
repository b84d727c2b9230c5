"""File sinks that stand in for message topics and keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir, path_exists

# Rows per output file; bounds file size the way size-based rolling does.
MAX_RECORDS_PER_FILE = 1_000_000


def write_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write each row as one JSON text line, the form a message topic carries."""
    (df.select(F.to_json(F.struct(*df.columns)).alias("value"))
       .write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path))


def write_topic(df: DataFrame, target: str, value_col: str = "value", kafka_options: dict | None = None,
                mode: str = "append") -> None:
    """Publish keyless messages: to Kafka when options are given, else to a folder.

    The folder form keeps the message position next to the text so that readers
    can restore the order.
    """
    if kafka_options:
        (df.select(F.col(value_col).alias("value")).write.format("kafka")
           .options(**kafka_options).option("topic", target).save())
        return
    df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(target)


def route_messages(routed: DataFrame, topic_prefix: str) -> DataFrame:
    """``(topic, value)`` rows that send each route to its own topic ``<topic_prefix><route>``."""
    return routed.select(F.concat(F.lit(topic_prefix), "route").alias("topic"), "value")


def publish_routes(routed: DataFrame, kafka_options: dict, topic_prefix: str = "") -> None:
    """Publish routed rows to Kafka, one topic per route."""
    route_messages(routed, topic_prefix).write.format("kafka").options(**kafka_options).save()


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Re-running the same input rewrites the same partitions, so the write is
    idempotent and a restarted write leaves each row exactly once.
    """
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
       .partitionBy(*partition_by).parquet(path))


def merge_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], keys: Sequence[str]) -> None:
    """Add rows to a stored table; a row with the keys of a stored one replaces it.

    Only the partitions present in ``df`` are read and rewritten.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        ensure_checkpoint_dir(spark)
        stored = spark.read.schema(df.schema).option("basePath", path).parquet(path)

        def matched(rows: DataFrame, names: Sequence[str], how: str) -> DataFrame:
            other = df.select(*[F.col(name).alias(f"_{name}") for name in names]).distinct()
            return rows.join(other, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names], how)

        kept = matched(matched(stored, partition_by, "left_semi"), [*partition_by, *keys], "left_anti")
        df = df.unionByName(kept).checkpoint()
    write_partitioned(df, path, partition_by)


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    The rebalance hint lets adaptive execution split a partition holding many
    rows over several writers and merge small ones, so files stay few and
    evenly sized whatever the skew of the partition values.
    """
    return df.hint("rebalance", *partition_by)
