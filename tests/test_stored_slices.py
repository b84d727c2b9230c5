"""Stored tables keep earlier slices, and odd values give nulls instead of ending a job."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shopstream.functions.json_text import is_json_object
from shopstream.plans.carts import cart_changes, merged_with_stored, read_cart_table, store_cart_state
from shopstream.sources.change_feed import parse_changes

DAY = 1762300800000
ARRIVAL = dt.datetime(2025, 11, 5, 1)


def carts(spark, ids, ts=DAY):
    """Made-up cart changes, one for each id."""
    rows = [(i, ARRIVAL, json.dumps({
        "before": None, "after": {"id": i, "sku_id": 1}, "op": "c", "ts_ms": ts,
        "source": {"db": "shop", "table": "cart_info", "file": "f", "pos": i}})) for i in ids]
    return parse_changes(spark.createDataFrame(rows, "msg_id long, arrival_ts timestamp, value string"))


def test_cart_slices_add_up_without_a_day_too(spark, tmp_path):
    for number, ts in enumerate((DAY, None)):
        path = str(tmp_path / f"carts{number}")
        for ids in (range(20), range(20, 40), range(20, 40)):
            store_cart_state(merged_with_stored(spark, cart_changes(carts(spark, ids, ts)), path), path)
        assert read_cart_table(spark, path).count() == 40


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}', '{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":"x\ty"}', "[1]", "", None,
             '{"a":1}] junk', '{"a":1}} junk', '{"a":1}]}', '{"a":1},{"b":2}', '{"a":1},"y":2']
    rows = spark.createDataFrame([(text,) for text in texts], "value string").select(is_json_object(F.col("value"))).collect()
    assert [row[0] for row in rows] == [True, True, True] + [False] * 12
