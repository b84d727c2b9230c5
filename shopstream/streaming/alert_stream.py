"""Chain-monitoring feeds as streams: watermarked event times and day-bucketed text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.plans.alerts import alert_event_times, day_buckets, pool_event_times
from shopstream.sinks.files import MAX_RECORDS_PER_FILE
from shopstream.streaming.runner import file_stream

ALERT_FEED_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()),
                                  T.StructField("value", T.StringType())])

POOL_FEED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("pool", T.StringType()),
    T.StructField("windows", T.ArrayType(T.StructType([
        T.StructField("window_start_time", T.LongType()), T.StructField("window_end_time", T.LongType()),
        T.StructField("liquidity", T.DoubleType()), T.StructField("swap_count", T.LongType())]))),
])


def watermarked_alerts(spark: SparkSession, path: str, delay: str = "10 seconds") -> DataFrame:
    """Alert lines as a stream with event time (block timestamp, else alert timestamp)
    and a watermark of ``delay``; lines without an event time are kept."""
    return alert_event_times(file_stream(spark, path, ALERT_FEED_SCHEMA)).withWatermark("event_time", delay)


def watermarked_pools(spark: SparkSession, path: str, delay: str = "10 seconds") -> DataFrame:
    """Liquidity batches as a stream with event time from their first window."""
    return pool_event_times(file_stream(spark, path, POOL_FEED_SCHEMA)).withWatermark("event_time", delay)


def start_alert_day_bucket_stream(spark: SparkSession, path: str, out_dir: str, checkpoint_dir: str,
                                  field: str = "block_timestamp", roll_interval: str = "10 minutes",
                                  available_now: bool = False):
    """Write alert lines as text under ``day=<bucket>`` folders; files roll every
    trigger interval and by size."""
    lines = day_buckets(file_stream(spark, path, ALERT_FEED_SCHEMA), field)
    trigger = {"availableNow": True} if available_now else {"processingTime": roll_interval}
    return (lines.select(F.col("bucket").alias("day"), F.col("line").alias("value")).writeStream
            .format("text").partitionBy("day").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start(out_dir))
