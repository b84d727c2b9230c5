"""The review fact from stored tables that are laid out for its join.

Comments and order versions are stored by local day and bucketed by order id and time
slot, the keys of the interval join.  Reading the fact then joins bucket with bucket:
neither side is shuffled again, however often the fact is read, and a busy order is
still spread over its time slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.times import day_key, event_time
from shopstream.operators.interval_join import SLOT, join_slots, with_interval_slots, with_time_slot
from shopstream.plans.comments import (FACT_COLUMNS, ORDER_WINDOW_MS, comment_rows, dictionary_names, order_versions,
                                       with_rating_names)
from shopstream.session import new_run_dir, path_exists, use_job_settings
from shopstream.sources.change_feed import read_changes, read_stored_changes, store_changes

WINDOW = (-ORDER_WINDOW_MS, ORDER_WINDOW_MS)


def _write_bucketed(rows: DataFrame, table: str, location: str, keys: Sequence[str], buckets: int) -> None:
    """Replace the days present in ``rows`` in a catalog table bucketed by ``keys``, made if it is missing."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        stored = path_exists(spark, location)
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (ds) "
                  f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'")
        if stored:
            spark.catalog.recoverPartitions(table)
    # Rows arrive by bucket, so that each bucket of a day is one file.
    rows.repartition(buckets, *keys).write.mode("overwrite").insertInto(table)


def store_review_tables(changes: DataFrame, name: str, location: str, buckets: int) -> None:
    """Write ``<name>_comments`` and ``<name>_orders`` from changes; days that occur in them are replaced.

    Give whole days, for example from ``read_stored_changes``.  A bucket is read by one task: choose
    ``buckets`` so that the share of a bucket in all days read at once fits one, and keep it for the life
    of the tables.  Comments are stored once for each slot they touch (mostly two).  Rows without an
    order id or event time match nothing and aren't stored.
    """
    comments = comment_rows(changes, None).drop("dic_name", "seq").where("order_id IS NOT NULL")
    comments = with_interval_slots(comments.withColumn("_c_time", event_time(F.col("ts_ms"))), "_c_time", *WINDOW)
    comments = comments.drop("_c_time").withColumn("ds", day_key(F.col("ts_ms")))
    _write_bucketed(comments, f"{name}_comments", f"{location}/comments", ["order_id", SLOT], buckets)
    orders = with_time_slot(order_versions(changes).where("info_id IS NOT NULL"), "_o_time", *WINDOW)
    orders = orders.where(F.col(SLOT).isNotNull()).drop("_o_time").withColumn("ds", day_key(F.col("info_tm_ms")))
    _write_bucketed(orders, f"{name}_orders", f"{location}/orders", ["info_id", SLOT], buckets)


def read_review_fact(spark: SparkSession, name: str, dic_names: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """The review fact of all stored days or of the comments of some (``yyyyMMdd``), joined without a shuffle."""
    comments, orders = spark.table(f"{name}_comments"), spark.table(f"{name}_orders").drop("ds")
    if days is not None:
        # Versions up to a minute away may lie in the day before or after.
        near = {(datetime.strptime(day, "%Y%m%d") + timedelta(step)).strftime("%Y%m%d") for day in days for step in (-1, 0, 1)}
        comments = comments.where(F.col("ds").isin(*days))
        orders = spark.table(f"{name}_orders").where(F.col("ds").isin(*sorted(near))).drop("ds")
    joined = join_slots(comments.withColumn("_c_time", event_time(F.col("ts_ms"))),
                        orders.withColumn("_o_time", event_time(F.col("info_tm_ms"))),
                        "order_id", "info_id", "_c_time", "_o_time", *WINDOW)
    return with_rating_names(joined, dic_names).select(*FACT_COLUMNS)


def comment_fact_stored(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed's row images, lay comments and orders out for the join, and read the review fact."""
    use_job_settings(spark)
    out = out_dir or new_run_dir(spark, "comment_fact_stored")
    store_changes(read_changes(spark, data_dir), f"{out}/changes")
    name = f"review_{md5(out.encode()).hexdigest()[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_review_tables(read_stored_changes(spark, f"{out}/changes"), name, f"{out}/tables", buckets)
    return read_review_fact(spark, name, dictionary_names(spark, data_dir))
