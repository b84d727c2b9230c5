"""The review fact as a continuous job over the change feed.

Comments and order versions are two filtered views of one streaming read,
joined with a 3-second event-time watermark on each side; the dictionary is a
broadcast stream-static lookup.  Fact rows are written as JSON text through the
exactly-once file sink, and the checkpoint lets a stopped run resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.keys import row_key
from shopstream.operators.lookup import broadcast_if_small
from shopstream.plans.comments import (FACT_COLUMNS, build_comment_fact, comment_rows, dictionary_names,
                                       order_versions, review_fact)
from shopstream.session import new_run_dir, use_job_settings
from shopstream.sinks.files import write_partitioned
from shopstream.sources.change_feed import parse_changes, quarantined
from shopstream.sources.tables import read_table, table_path
from shopstream.streaming.runner import BACKLOG_FILES, FEED_SCHEMA, StreamRun, await_run, open_feed

# Tolerated disorder of change events.
CHANGE_DELAY = "3 seconds"

FACT_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in {
        "ts_ms", "id", "user_id", "sku_id", "spu_id", "order_id", "create_time", "info_id",
        "info_user_id", "info_province_id", "info_create_time", "info_operate_time", "info_tm_ms"}
        else T.StringType()) for c in FACT_COLUMNS])


def start_comment_fact_stream(spark: SparkSession, source: str | DataFrame, dic_names: DataFrame,
                              out_dir: str, checkpoint_dir: str, delay: str = CHANGE_DELAY,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming fact job; returns the running queries (fact, quarantine)."""
    use_job_settings(spark)
    parsed = parse_changes(open_feed(spark, source, FEED_SCHEMA, max_files_per_trigger))
    fact = build_comment_fact(parsed, dic_names, watermark=delay)
    text = fact.select(F.to_json(F.struct(*FACT_COLUMNS)).alias("value"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q_fact = (text.writeStream.format("text").option("checkpointLocation", f"{checkpoint_dir}/fact")
              .trigger(**trigger).start(f"{out_dir}/fact"))
    q_bad = (quarantined(parsed).writeStream.format("parquet")
             .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
             .trigger(**trigger).start(f"{out_dir}/quarantine"))
    return q_fact, q_bad


def read_fact_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fact rows written by the stream, parsed back to typed columns."""
    txt = spark.read.text(f"{out_dir}/fact")
    return txt.select(F.from_json("value", FACT_SCHEMA).alias("r")).select("r.*")


def run_comment_fact_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            delay: str = CHANGE_DELAY, max_files_per_trigger: int = BACKLOG_FILES
                            ) -> tuple[DataFrame, StreamRun]:
    """Run the streaming fact over a data folder; returns the written rows and progress."""
    out = out_dir or new_run_dir(spark, "comment_fact_stream")
    q_fact, q_bad = start_comment_fact_stream(
        spark, table_path(data_dir, "db_changes"), dictionary_names(spark, data_dir),
        f"{out}/out", f"{out}/checkpoint", delay, max_files_per_trigger)
    run = await_run(q_fact)
    await_run(q_bad)
    return read_fact_output(spark, f"{out}/out"), run


def comment_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming fact over the whole feed and return the rows it wrote."""
    return run_comment_fact_stream(spark, data_dir)[0]


def name_batch(batch: DataFrame, batch_id: int, dictionary_path: str, out_dir: str) -> None:
    """Add rating names from the dictionary as it stands now, then write the batch's
    fact rows as JSON text under ``batch_id=<n>`` (a replay rewrites the same folder)."""
    spark = batch.sparkSession
    dic = broadcast_if_small(spark.read.parquet(dictionary_path).select(
        "rk", F.col("info.dic_name").alias("dic_name")))
    keyed = batch.drop("dic_name").withColumn("_rk", row_key(F.col("appraise")))
    named = keyed.join(dic, keyed["_rk"] == dic["rk"], "left").select(*FACT_COLUMNS)
    text = named.select(F.to_json(F.struct(*FACT_COLUMNS)).alias("value"), F.lit(batch_id).alias("batch_id"))
    write_partitioned(text, f"{out_dir}/fact", ["batch_id"])


def start_comment_fact_stream_fresh_names(spark: SparkSession, source: str | DataFrame, dictionary_path: str,
                                          out_dir: str, checkpoint_dir: str, delay: str = CHANGE_DELAY,
                                          max_files_per_trigger: int | None = None,
                                          available_now: bool = True):
    """The streaming fact for a dictionary that changes while the stream runs.

    The interval join runs in the stream; each micro-batch then re-reads the
    dictionary, so a name added or changed later applies from the next batch on.
    """
    use_job_settings(spark)
    parsed = parse_changes(open_feed(spark, source, FEED_SCHEMA, max_files_per_trigger))
    fact = review_fact(comment_rows(parsed, None), order_versions(parsed), watermark=delay)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (fact.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
            .foreachBatch(lambda df, n: name_batch(df, n, dictionary_path, out_dir)).start())


def read_fact_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fact rows written per micro-batch, parsed back to typed columns."""
    txt = spark.read.schema("value string, batch_id long").parquet(f"{out_dir}/fact")
    return txt.select(F.from_json("value", FACT_SCHEMA).alias("r")).select("r.*")
