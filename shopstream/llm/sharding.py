"""Even shards of a corpus by sampled splitters.

Records are ordered by a key that puts equal texts side by side.  A size-weighted
sample of keys gives the splitters of many small ranges, ranges that turn out
overfull are sampled again and subdivided, and each record's shard follows from the
exact number of bytes before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import prepare_workers
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Bytes a record takes besides its text, records in a range (about), and sampled keys per range.
RECORD_BYTES = 16
RANGE_ROWS = 200_000
KEYS_PER_RANGE = 40


def _range_of(splitters: np.ndarray):
    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    return find


def _draw(records: DataFrame, bytes_per_key: float, seed: int) -> np.ndarray:
    """Sorted keys, drawn with a chance proportional to the record's size."""
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007.0
    drawn = records.where(chance < F.col("size") / F.lit(float(bytes_per_key))).select("key").toArrow()
    return np.sort(drawn["key"].to_numpy())


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantiles of a size-weighted sample, with more of them inside overfull ranges."""
    keys = _draw(records, total / (ranges * KEYS_PER_RANGE), 0)
    splitters = np.unique(keys[KEYS_PER_RANGE::KEYS_PER_RANGE])
    sizes = records.groupBy(_range_of(splitters)("key").alias("range")).agg(F.sum("size").alias("size"))
    overfull = [row.range for row in sizes.where(F.col("size") > 2 * total / ranges).collect()]
    if overfull:
        crowded = records.where(_range_of(splitters)("key").isin(overfull))
        more = _draw(crowded, total / (ranges * KEYS_PER_RANGE * 8), 1)
        splitters = np.unique(np.concatenate([splitters, more[4 * KEYS_PER_RANGE::4 * KEYS_PER_RANGE]]))
    # A splitter moves to the start of its group of equal texts unless the group has several.
    group = splitters >> 31
    alone = np.bincount(np.unique(group, return_inverse=True)[1])[np.searchsorted(np.unique(group), group)] == 1
    return np.unique(np.where(alone, group << 31, splitters))


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place in it for every record, with shards of near equal size in bytes.

    Returns ``id_col``, ``size`` (text bytes and a fixed share per record),
    ``text_crc32``, ``shard`` and ``slot`` (from 0 without gaps).  Copies of a text share
    a shard unless they take more than a twentieth of it and more than the largest
    record.  A null text counts as empty; repeated rows are records of their own.
    """
    spark = docs.sparkSession
    prepare_workers(docs)
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"))
    low = F.xxhash64("id").bitwiseAND(F.lit((1 << 31) - 1))
    records = records.withColumn("key", F.shiftleft("text_crc32", 31).bitwiseOR(low)).checkpoint()
    rows, total, largest = records.agg(F.count("*"), F.sum("size"), F.max("size")).first()
    ranges = max(8 * shards, rows // RANGE_ROWS)
    splitters = _splitters(records, total or 1, ranges)
    records = records.withColumn("range", _range_of(splitters)("key"))
    before = records.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).toPandas()
    before = before.sort_values("range")
    for name in ("bytes", "rows"):
        before[name] = before[name].cumsum() - before[name]
    before = spark.createDataFrame(before.astype("int64"), "range long, bytes long, rows long")

    order = Window.partitionBy("range").orderBy("key", "id", "size")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = records.join(F.broadcast(before), "range").select(
        "id", "size", "text_crc32", "range", "key", (F.col("bytes") + F.sum("size").over(so_far) - F.col("size")).alias("start"),
        (F.col("rows") + F.row_number().over(order) - 1).alias("row"))
    copies = Window.partitionBy("range", "text_crc32")
    placed = placed.withColumn("group_start", F.min("start").over(copies)).withColumn(
        "group_size", F.sum("size").over(copies))
    whole = F.col("group_size") <= max(largest or 0, (total or 0) // (20 * shards))
    middle = F.when(whole, F.col("group_start") + F.col("group_size") / 2).otherwise(F.col("start") + F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / (total or 1)), F.lit(shards - 1)).cast("int"))
    placed = placed.select("id", "size", "text_crc32", "shard", "row").checkpoint()
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards of the stored documents, near equal in bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
