"""The dimension sync as a continuous job with a live routing configuration.

The data feed and the config feed are read as one stream.  In each micro-batch
(``foreachBatch``) the batch's config changes are recorded first, so routing
sees them before the batch's data; then every JSON-object data message is
relayed unchanged, the implied table actions are recorded, and routed cells are
merged into the dimension store.

A batch adds its own cells to the store and rewrites nothing; reading keeps the latest
value of each, which makes replays harmless.  Drops are recorded, and take effect for
readers that ask for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.config_fold import config_periods
from shopstream.plans.dims import add_dimension_changes, read_dimension_store, routed_changes, table_actions
from shopstream.plans.feed import relayed_messages
from shopstream.session import ensure_checkpoint_dir, new_run_dir, use_job_settings
from shopstream.sinks.files import write_partitioned
from shopstream.sources.change_feed import IMAGE, parse_changes
from shopstream.sources.config import read_config
from shopstream.sources.tables import spread_text, table_path
from shopstream.streaming.runner import FEED_SCHEMA, StreamRun, await_run, open_feed

FEED_DATA = "data"
FEED_CONFIG = "config"

CONFIG_LOG_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("before", IMAGE), T.StructField("after", IMAGE),
    T.StructField("batch_id", T.LongType()),
])


def sync_batch(batch: DataFrame, batch_id: int, bootstrap: DataFrame, out_dir: str) -> None:
    """Apply one micro-batch: config first, then relay, table actions and cell merges."""
    spark = batch.sparkSession
    use_job_settings(spark)
    parsed = parse_changes(spread_text(batch), keep=("feed",))
    parsed = parsed.persist()
    try:
        n = F.lit(batch_id).cast("long")
        cfg = parsed.where((F.col("feed") == FEED_CONFIG)
                           & (F.col("reason").isNull() | (F.col("reason") == "no_table")))
        write_partitioned(cfg.select("msg_id", "op", "ts_ms", "file", "pos", "before", "after",
                                     n.alias("batch_id")), f"{out_dir}/config_log", ["batch_id"])
        actions = table_actions(cfg)
        write_partitioned(actions.withColumn("batch_id", n), f"{out_dir}/table_actions", ["batch_id"])
        data = parsed.where(F.col("feed") == FEED_DATA)
        write_partitioned(relayed_messages(data).withColumn("batch_id", n), f"{out_dir}/relay", ["batch_id"])
        log = (spark.read.schema(CONFIG_LOG_SCHEMA).parquet(f"{out_dir}/config_log")
               .where(F.col("batch_id") <= batch_id))
        add_dimension_changes(spark, f"{out_dir}/dims", routed_changes(data, config_periods(bootstrap, log)), actions)
    finally:
        parsed.unpersist()


def read_dimensions(spark: SparkSession, out_dir: str, apply_drops: bool = False) -> DataFrame:
    """``(sink_table, rk, info)`` as the store has them now."""
    return read_dimension_store(spark, f"{out_dir}/dims", apply_drops)


def start_dim_sync_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          changes: DataFrame | None = None, config_changes: DataFrame | None = None,
                          config: DataFrame | None = None):
    """Start the dimension sync over the data and config feeds of a data folder.

    ``changes`` and ``config_changes`` are streams that replace the stored feeds (see
    ``topic_stream``), ``config`` a starting configuration read elsewhere (``read_config_jdbc``).
    """
    use_job_settings(spark)
    ensure_checkpoint_dir(spark)
    data = open_feed(spark, table_path(data_dir, "db_changes") if changes is None else changes, FEED_SCHEMA, max_files_per_trigger)
    cfg = open_feed(spark, table_path(data_dir, "config_changes") if config_changes is None else config_changes,
                    FEED_SCHEMA, max_files_per_trigger)
    feed = data.withColumn("feed", F.lit(FEED_DATA)).unionByName(cfg.withColumn("feed", F.lit(FEED_CONFIG)))
    bootstrap = read_config(spark, data_dir) if config is None else config
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (feed.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
            .foreachBatch(lambda df, n: sync_batch(df, n, bootstrap, out_dir)).start())


def run_dim_sync_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> tuple[DataFrame, StreamRun]:
    """Run the dimension stream to completion; returns the dimensions and progress."""
    out = out_dir or new_run_dir(spark, "dim_sync_stream")
    q = start_dim_sync_stream(spark, data_dir, f"{out}/store", f"{out}/checkpoint")
    run = await_run(q)
    return read_dimensions(spark, f"{out}/store"), run


def dim_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension tables after streaming both feeds."""
    return run_dim_sync_stream(spark, data_dir)[0]
