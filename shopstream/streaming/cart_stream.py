"""The cart table kept up to date from the change stream, with its changelog.

Each micro-batch (in ``foreachBatch``) adds its own merged changes to the stored state
and never rewrites what is there.  Changes carry an order per column, so reading merges
them to the same rows whatever the batches were.  For the changelog, a batch reads only
the (day, cart-id bucket) partitions it touches and works out what each change did to
its row.  State and changelog appear together as one version: a batch that stopped
halfway is repeated as if it had never run, and one that is in is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.latest import partial_update_merge
from shopstream.plans.carts import (CART_KEY, CART_SCHEMA, CART_STORED_SCHEMA, MERGED_COLUMNS, cart_bucket, cart_changes,
                                    cart_rows, merge_cart_changes, running_cart_changes, touched_rows)
from shopstream.session import ensure_checkpoint_dir, new_run_dir, use_job_settings
from shopstream.sinks.versions import VersionedTables, stream_name
from shopstream.sources.change_feed import parse_changes
from shopstream.sources.tables import spread_text, table_path
from shopstream.streaming.runner import FEED_SCHEMA, StreamRun, await_run, open_feed

STATE, CHANGELOG = "state", "changelog"
STATE_PARTITIONS = ["ds", "bucket"]
CHANGELOG_COLUMNS = ["msg_id", "kind", "id", "ds", "ts_ms", "is_ordered", "sku_num", "create_time", "user_id", "sku_id",
                     "sku_name", "operate_time"]
CHANGELOG_SCHEMA = T.StructType([
    {"msg_id": T.StructField("msg_id", T.LongType()), "kind": T.StructField("kind", T.StringType())}.get(name)
    or CART_SCHEMA[name] for name in CHANGELOG_COLUMNS])


def merged_state(rows: DataFrame) -> DataFrame:
    """Stored state with one row per cart line and day."""
    return partial_update_merge(rows.drop("bucket"), CART_KEY, MERGED_COLUMNS).withColumn("bucket", cart_bucket(F.col("id")))


def upsert_cart_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add one micro-batch of cart changes and what they did to the table."""
    spark = batch.sparkSession
    use_job_settings(spark)
    ensure_checkpoint_dir(spark)
    tables, stream = VersionedTables(spark, table_dir), stream_name(batch)
    if tables.has(stream, batch_id):
        return
    changes = cart_changes(parse_changes(spread_text(batch))).persist()
    try:
        before = touched_rows(tables.read(STATE, CART_STORED_SCHEMA), changes)
        keys = changes.select(*[F.col(name).alias(f"_{name}") for name in CART_KEY]).distinct()
        before = before.join(keys, (F.col("id") == F.col("_id")) & F.col("ds").eqNullSafe(F.col("_ds")), "left_semi")
        log = running_cart_changes(changes, before).select(*CHANGELOG_COLUMNS)
        added = merge_cart_changes(changes).withColumn("bucket", cart_bucket(F.col("id")))
        tables.add({STATE: (added, STATE_PARTITIONS), CHANGELOG: (log, ["ds"])}, stream, batch_id)
    finally:
        changes.unpersist()
    tables.merge(STATE, CART_STORED_SCHEMA, STATE_PARTITIONS, merged_state)


def read_streamed_carts(spark: SparkSession, table_dir: str, days: list[str] | None = None) -> DataFrame:
    """The cart table as its newest version has it; a day list reads only those partitions."""
    state = VersionedTables(spark, table_dir).read(STATE, CART_STORED_SCHEMA)
    if days is not None:
        state = state.where(F.col("ds").isin(*days))
    return cart_rows(merged_state(state))


def read_cart_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """What every cart change did to its row, in the columns of the cart table."""
    return VersionedTables(spark, table_dir).read(CHANGELOG, CHANGELOG_SCHEMA)


def start_cart_table_stream(spark: SparkSession, source: str | DataFrame, table_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the cart table stream from a landed feed folder."""
    use_job_settings(spark)
    feed = open_feed(spark, source, FEED_SCHEMA, max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (feed.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
            .foreachBatch(lambda df, n: upsert_cart_batch(df, n, table_dir)).start())


def run_cart_table_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> tuple[DataFrame, StreamRun]:
    """Run the cart stream over a data folder to completion; returns the table and progress."""
    out = out_dir or new_run_dir(spark, "cart_table_stream")
    q = start_cart_table_stream(spark, table_path(data_dir, "db_changes"), f"{out}/table", f"{out}/checkpoint")
    run = await_run(q)
    return read_streamed_carts(spark, f"{out}/table"), run


def cart_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cart table after streaming the whole feed."""
    return run_cart_table_stream(spark, data_dir)[0]


def cart_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog that the running cart table leaves after streaming the whole feed."""
    out = new_run_dir(spark, "cart_changelog_stream")
    run_cart_table_stream(spark, data_dir, out)
    return read_cart_changelog(spark, f"{out}/table")
