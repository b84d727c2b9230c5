"""Pipelines with their outputs written, and the file and catalog connectors."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.plans import carts, dims, jobs, logs
from shopstream.sources.json_lines import read_json_lines


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_log_split_job_writes_one_folder_per_route(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="log-job-")
    jobs.run_log_split_job(spark, d, out)
    folders = sorted(p for p in os.listdir(f"{out}/routes") if p.startswith("route="))
    assert folders == [f"route={r}" for r in sorted(["action", "dirty", "display", "err", "page", "start"])]
    written = spark.read.parquet(f"{out}/routes").groupBy("route").count()
    assert _bag(written) == _bag(logs.app_log_split(spark, d).groupBy("route").count())


def test_deleted_dimension_keys_stay_deleted_after_a_rebuild(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="dim-deletes-")
    config = dims.read_config(spark, d)
    before = jobs.run_dim_sync_job(spark, d, out, namespace="default", config=config)
    whole = before.groupBy("sink_table").count().orderBy("count").first()
    one = before.where(F.col("sink_table") != whole.sink_table).orderBy("sink_table", "rk").first()
    left = before.count() - whole["count"] - 1
    keys = before.where((F.col("sink_table") == whole.sink_table)
                        | ((F.col("sink_table") == one.sink_table) & (F.col("rk") == one.rk)))
    dims.delete_stored_keys(spark, keys.select("sink_table", "rk", F.lit(2**60).alias("deleted_ms")), f"{out}/store")
    assert dims.read_dimension_store(spark, f"{out}/store").count() == left
    assert jobs.run_dim_sync_job(spark, d, out, namespace="default").count() == left
    spark.catalog.refreshTable(f"default.{whole.sink_table}")


def test_table_actions_skip_drops_unless_allowed(spark):
    actions = spark.createDataFrame(
        [(1, 1, "create", "t_keep", 1), (2, 1, "drop", "t_keep", 2)],
        "msg_id long, step int, action string, table_name string, ts_ms long")
    root = tempfile.mkdtemp(prefix="actions-")
    done = dims.apply_table_actions(spark, actions, root)
    assert done[-1].startswith("-- skipped") and "t_keep" in {t.name for t in spark.catalog.listTables()}
    dims.apply_table_actions(spark, actions, root, allow_drop=True)
    assert "t_keep" not in {t.name for t in spark.catalog.listTables()}


def test_cart_table_sql_insert_replaces_only_touched_days(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    loc = tempfile.mkdtemp(prefix="cart-sql-") + "/cart"
    spark.sql("DROP TABLE IF EXISTS cart_lines_daily")
    table = jobs.run_cart_table_job(spark, d, "cart_lines_daily", loc)
    want = carts.build_cart_table(spark, d)
    assert _bag(table.select(*carts.CART_COLUMNS)) == _bag(want.select(*carts.CART_COLUMNS))
    plan = spark.table("cart_lines_daily").where(F.col("ds") == "20251105")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_dictionary_key_lookup_and_delete(spark):
    dim = spark.createDataFrame([("d", "a", {"x": "1"}), ("d", "b", {"x": "2"}), ("e", "a", {})],
                                "sink_table string, rk string, info map<string,string>")
    keys = spark.createDataFrame([("d", "a"), ("d", "a"), ("d", "zz")], "sink_table string, rk string")
    assert _bag(dims.lookup_keys(dim, keys).select("sink_table", "rk")) == [("d", "a")]
    assert _bag(dims.drop_keys(dim, keys).select("sink_table", "rk")) == [("d", "b"), ("e", "a")]


def test_json_lines_keep_bad_lines(spark):
    path = tempfile.mkdtemp(prefix="jsonl-") + "/lines.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"a": 1, "b": "x"}\n{bad\n{"a": "not a number"}\n')
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    rows = read_json_lines(spark, path, schema).collect()
    assert len(rows) == 3 and rows[0].a == 1 and rows[1]._corrupt_record == "{bad"
