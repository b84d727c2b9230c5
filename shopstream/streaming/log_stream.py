"""The log cleaning and routing job as a continuous stream.

Device state (the remembered first-visit day) lives in a table written per
micro-batch under ``state/bucket=<device hash>/batch_id=<n>``.  A batch reads
only the buckets of its own devices, and only what earlier batches wrote; it
adds the devices it sees first, corrects the flags and writes every route
under ``route=<r>/batch_id=<n>``.  Both writes replace the batch's own
partitions, so replaying a batch after a restart emits nothing twice.  There
is no watermark: no log is dropped for arriving late.

``backfill_app_logs`` does the same for logs that were stored before the stream
began, and leaves their device state where the stream finds it.

With ``ttl_ms`` the remembered day expires in event time and each batch stores
the (day, written time) state of the devices it saw.  State grows with the
number of devices, not with rows, and the first row per device comes from a
partially combined ``min_by``, so a busy device does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.latest import latest_by
from shopstream.operators.visitor import final_states, first_visits, repair_new_flags_ttl
from shopstream.plans.logs import route_repaired, split_logs
from shopstream.session import ensure_checkpoint_dir, new_run_dir, use_job_settings
from shopstream.sinks.files import publish_routes, write_partitioned
from shopstream.sources.app_logs import parse_logs, valid_logs
from shopstream.sources.tables import spread_small_input, spread_text, table_path
from shopstream.streaming.runner import LOG_FEED_SCHEMA, StreamRun, await_run, open_feed, path_exists

# Device-hash buckets of the state table; a batch reads only the buckets of its devices.
DEVICE_BUCKETS = 64

STATE_SCHEMA = T.StructType([T.StructField("mid", T.StringType()),
                             T.StructField("first_day", T.DateType()),
                             T.StructField("bucket", T.IntegerType()),
                             T.StructField("batch_id", T.LongType())])


def device_bucket(mid):
    return F.pmod(F.xxhash64(mid), F.lit(DEVICE_BUCKETS)).cast("int")


def _stored_state(spark: SparkSession, state_dir: str, schema: T.StructType, parsed: DataFrame,
                  batch_id: int) -> DataFrame:
    """State written by earlier batches for the device buckets of this batch.

    The bucket numbers (at most ``DEVICE_BUCKETS``) become a partition filter,
    so other buckets are never read; the batch-id filter ignores this batch's
    own partial writes on a replay.
    """
    rows = valid_logs(parsed).select(device_bucket(F.col("mid")).alias("bucket")).distinct().collect()
    buckets = [r.bucket for r in rows]
    stored = spark.read.schema(schema).parquet(state_dir)
    return stored.where((F.col("batch_id") < batch_id) & F.col("bucket").isin(*buckets))

ROUTED_SCHEMA = T.StructType([T.StructField("mid", T.StringType()), T.StructField("ts", T.LongType()),
                              T.StructField("is_new", T.StringType()), T.StructField("value", T.StringType()),
                              T.StructField("route", T.StringType()), T.StructField("batch_id", T.LongType())])


def process_log_batch(batch: DataFrame, batch_id: int, out_dir: str, state_dir: str,
                      ttl_ms: int | None = None) -> None:
    """Repair and route one micro-batch of logs, keeping device state in a table."""
    use_job_settings(batch.sparkSession)
    parsed = parse_logs(spread_text(batch)).persist()
    try:
        _process_parsed(parsed, batch_id, out_dir, state_dir, ttl_ms)
    finally:
        parsed.unpersist()


# Batch number of the logs that were split before the stream began; the stream counts from 0.
BACKFILL_BATCH = -1


def backfill_app_logs(raw: DataFrame, out_dir: str, state_dir: str, ttl_ms: int | None = None) -> None:
    """Split stored ``(value, arrival_ts)`` logs at once and hand their device state to a later stream.

    A stream started on the same folders goes on as if it had read these logs itself, so
    backfill and stream together give what one batch over all logs gives.  The stored logs
    must have arrived before those of the stream, and ``ttl_ms`` must be the same for both.
    A backfill that stopped halfway is run again; it replaces its own rows.
    """
    use_job_settings(raw.sparkSession)
    ensure_checkpoint_dir(raw.sparkSession)
    # Stored logs may exceed the cluster's memory, so they are read again rather than kept.
    _process_parsed(parse_logs(spread_small_input(raw)), BACKFILL_BATCH, out_dir, state_dir, ttl_ms)


def _process_parsed(parsed: DataFrame, batch_id: int, out_dir: str, state_dir: str, ttl_ms: int | None) -> None:
    spark = parsed.sparkSession
    if ttl_ms is not None:
        _process_expiring(spark, parsed, batch_id, out_dir, state_dir, ttl_ms)
        return
    seen = first_visits(valid_logs(parsed)).select("mid", "first_day")
    known = None
    if batch_id > BACKFILL_BATCH and path_exists(spark, state_dir):
        known = _stored_state(spark, state_dir, STATE_SCHEMA, parsed, batch_id).select("mid", "first_day")
    new = (seen if known is None else seen.join(known, "mid", "left_anti")).checkpoint()
    write_partitioned(new.withColumn("bucket", device_bucket(F.col("mid")))
                      .withColumn("batch_id", F.lit(batch_id).cast("long")), state_dir, ["bucket", "batch_id"])
    firsts = new if known is None else known.unionByName(new)
    routed = split_logs(parsed, firsts).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_partitioned(routed, out_dir, ["route", "batch_id"])


EXPIRING_STATE_SCHEMA = T.StructType([T.StructField("mid", T.StringType()),
                                      T.StructField("state_day", T.DateType()),
                                      T.StructField("written_ts", T.LongType()),
                                      T.StructField("bucket", T.IntegerType()),
                                      T.StructField("batch_id", T.LongType())])


def _process_expiring(spark: SparkSession, parsed: DataFrame, batch_id: int, out_dir: str, state_dir: str,
                      ttl_ms: int) -> None:
    """Flag repair with a first-visit memory that expires ``ttl_ms`` after it was written.

    Each batch stores the state of the devices it saw under ``batch_id=<n>``; the
    state a device carries in is its entry from the latest earlier batch.
    """
    known = None
    if batch_id > BACKFILL_BATCH and path_exists(spark, state_dir):
        stored = _stored_state(spark, state_dir, EXPIRING_STATE_SCHEMA, parsed, batch_id)
        known = latest_by(stored, ["mid"], "batch_id", ["state_day", "written_ts"])
    fixed = repair_new_flags_ttl(valid_logs(parsed), ttl_ms, known).checkpoint()
    states = final_states(fixed).withColumn("bucket", device_bucket(F.col("mid"))).withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    write_partitioned(states, state_dir, ["bucket", "batch_id"])
    routed = route_repaired(parsed, fixed).withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_partitioned(routed, out_dir, ["route", "batch_id"])


def start_app_log_split_stream(spark: SparkSession, source: str | DataFrame, out_dir: str, state_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = True, ttl_ms: int | None = None,
                               kafka_options: dict | None = None, topic_prefix: str = ""):
    """Start the log job.  ``ttl_ms`` (event time) makes the first-visit memory expire.

    With ``kafka_options`` each stored batch is also published, every route to topic
    ``<topic_prefix><route>``; a batch replayed after a failure is published again.
    """
    use_job_settings(spark)
    ensure_checkpoint_dir(spark)
    feed = open_feed(spark, source, LOG_FEED_SCHEMA, max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        process_log_batch(batch, batch_id, out_dir, state_dir, ttl_ms)
        if kafka_options:
            stored = batch.sparkSession.read.schema(ROUTED_SCHEMA).parquet(out_dir)
            publish_routes(stored.where(F.col("batch_id") == batch_id), kafka_options, topic_prefix)

    return (feed.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
            .foreachBatch(run_batch).start())


def read_routed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Routed log rows written by the stream."""
    return spark.read.schema(ROUTED_SCHEMA).parquet(out_dir).select("route", "mid", "ts", "is_new", "value")


def run_app_log_split_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                             ) -> tuple[DataFrame, StreamRun]:
    """Run the log stream over a data folder; returns the routed rows and progress."""
    out = out_dir or new_run_dir(spark, "app_log_split_stream")
    q = start_app_log_split_stream(spark, table_path(data_dir, "app_logs"), f"{out}/routes",
                                   f"{out}/state", f"{out}/checkpoint")
    run = await_run(q)
    return read_routed(spark, f"{out}/routes"), run


def app_log_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed log rows after streaming the whole log table."""
    return run_app_log_split_stream(spark, data_dir)[0]
