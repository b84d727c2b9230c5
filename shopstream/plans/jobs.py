"""Whole pipelines in batch form, with their outputs written.

Each runner computes a job and writes every output the pipeline produces:
quarantined input, fact or label rows as JSON text, one folder per log route,
the relayed change topic, table actions and the keyed stores.  The continuous
forms are in ``shopstream.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans.carts import cart_changes, insert_cart_state_sql, merged_with_stored
from shopstream.plans.comments import build_comment_fact, dictionary_names
from shopstream.plans.dims import (add_dimension_changes, apply_table_actions, dim_table_actions, initial_actions,
                                   read_dimension_store, routed_feed, write_dimensions)
from shopstream.plans.feed import relayed_messages
from shopstream.plans.logs import split_logs
from shopstream.plans.users import label_rows, measure_rows, user_rows
from shopstream.session import use_job_settings
from shopstream.sinks.files import rebalanced, write_json_lines, write_topic
from shopstream.sources.app_logs import read_logs
from shopstream.sources.change_feed import quarantined, read_changes
from shopstream.sources.config import read_config


def run_comment_fact_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Quarantine invalid messages and write each review fact row as JSON text."""
    use_job_settings(spark)
    parsed = read_changes(spark, data_dir)
    quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    fact = build_comment_fact(parsed, dictionary_names(spark, data_dir))
    write_json_lines(fact, f"{out_dir}/fact", mode="overwrite")
    return fact


def write_routes(routed: DataFrame, path: str) -> None:
    """One folder per route (``route=<name>``), the file form of one topic per route."""
    rebalanced(routed, ["route"]).write.mode("overwrite").partitionBy("route").parquet(path)


def run_log_split_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean, repair and route app logs; dirty rows go to their own route folder."""
    use_job_settings(spark)
    routed = split_logs(read_logs(spark, data_dir))
    write_routes(routed, f"{out_dir}/routes")
    return routed


def run_user_labels_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Quarantine invalid messages and write the labelled rows."""
    use_job_settings(spark)
    parsed = read_changes(spark, data_dir)
    quarantined(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    labels = label_rows(user_rows(parsed), measure_rows(parsed))
    labels.write.mode("overwrite").parquet(f"{out_dir}/labels")
    return labels


def run_dim_sync_job(spark: SparkSession, data_dir: str, out_dir: str, allow_drop: bool = False,
                     namespace: str | None = None, config: DataFrame | None = None) -> DataFrame:
    """Relay the feed, add its changes to the dimension store, and register the sink tables over their rows.

    Earlier loads stay: the store in ``<out_dir>/store`` merges them on reading, and keys deleted from
    it (``delete_stored_keys``) are not restored.  Every run writes the rows to a folder of its own
    and then moves the catalog entries there.  With ``allow_drop``, dropped sink tables lose their
    earlier rows.  ``config`` is the starting configuration when it doesn't come from the data
    folder, for example from ``read_config_jdbc``.
    """
    use_job_settings(spark)
    config = config if config is not None else read_config(spark, data_dir)
    write_topic(relayed_messages(read_changes(spark, data_dir)), f"{out_dir}/relay", mode="overwrite")
    actions = dim_table_actions(spark, data_dir)
    add_dimension_changes(spark, f"{out_dir}/store", routed_feed(spark, data_dir, config=config), actions)
    rows = read_dimension_store(spark, f"{out_dir}/store", apply_drops=allow_drop)
    folder = f"{out_dir}/dims/run={uuid.uuid4().hex[:12]}"
    write_dimensions(rows, folder)
    apply_table_actions(spark, initial_actions(config).unionByName(actions), folder, namespace, allow_drop)
    return rows


def run_cart_table_job(spark: SparkSession, data_dir: str, table: str, location: str) -> DataFrame:
    """Merge cart changes and insert them into the day-partitioned catalog table."""
    use_job_settings(spark)
    state = merged_with_stored(spark, cart_changes(read_changes(spark, data_dir)), location)
    insert_cart_state_sql(spark, state, table, location)
    return spark.table(table)
