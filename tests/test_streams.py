"""Streaming jobs over several micro-batches, with a stop and restart in between."""

import collections
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from shopstream.streaming.cart_stream import read_cart_changelog, read_streamed_carts
from shopstream.streaming.log_stream import read_routed
from tests.feeds import app_log, change, feed, logs

T0 = 1762358400000
DAY = 86_400_000


def _land(folder, index, table: pa.Table):
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _feed_table(rows):
    return pa.table({"msg_id": pa.array([r[0] for r in rows], pa.int64()),
                     "arrival_ts": pa.array([r[1] * 1000 for r in rows], pa.timestamp("us", tz="UTC")),
                     "value": pa.array([r[2] for r in rows], pa.string())})


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _cart(i, cart_id, ts, **after):
    return change(i, "cart_info", "u", dict(id=cart_id, **after), {"id": cart_id}, ts_ms=ts)


def test_replayed_micro_batches_change_nothing(spark):
    from shopstream.streaming.cart_stream import upsert_cart_batch
    from shopstream.streaming.log_stream import process_log_batch

    base = tempfile.mkdtemp(prefix="replay-")
    changes = feed(spark, [_cart(1, 1, T0 + 10, sku_name="x"), _cart(2, 2, T0 + 20, sku_num=4)])
    for _ in range(2):
        upsert_cart_batch(changes, 0, f"{base}/cart")
    assert read_streamed_carts(spark, f"{base}/cart").count() == 2
    assert read_cart_changelog(spark, f"{base}/cart").count() == 2
    recs = logs(spark, [app_log("m", T0 + 1, "1", page={"page_id": "a"}), "{bad"])
    for _ in range(2):
        process_log_batch(recs, 0, f"{base}/routes", f"{base}/state")
    assert read_routed(spark, f"{base}/routes").count() == 2
    assert spark.read.parquet(f"{base}/state").count() == 1


def _in_order_feed():
    """Comments, orders, users and measures arriving in event-time order (made-up values)."""
    values, t = [], T0
    for i in range(1, 31):
        t += 7_000
        oid = 100 + i // 8
        kind = i % 4
        if kind == 0:
            values.append(change(len(values) + 1, "order_info", "u", {"id": oid, "order_status": "1002"},
                                 {"id": oid}, ts_ms=t))
        elif kind == 1:
            values.append(change(len(values) + 1, "comment_info", "c",
                                 {"id": i, "order_id": oid, "appraise": "1201", "comment_txt": f"t{i}"}, ts_ms=t))
        elif kind == 2:
            values.append(change(len(values) + 1, "user_info", "u",
                                 {"id": 5 + i % 3, "name": "n", "birthday": 9000 + i, "gender": None},
                                 {"id": 5 + i % 3}, ts_ms=t))
        else:
            values.append(change(len(values) + 1, "user_info_sup_msg", "c",
                                 {"uid": 5 + i % 3, "height": "170", "unit_height": "cm"}, ts_ms=t))
    return values
