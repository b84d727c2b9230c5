"""Change-feed jobs on small hand-built feeds."""

from pyspark.sql import functions as F
from shopstream.plans.carts import cart_changes, cart_rows, merge_cart_changes, merge_changelog
from shopstream.plans.comments import build_comment_fact, comment_rows, nearest_order_gap
from shopstream.plans.orders import order_mirror, order_rows, status_transitions
from shopstream.sources.change_feed import parse_changes, quarantined
from tests.feeds import change, feed


def test_quarantine_reasons(spark):
    values = ["{bad", "[1]", "null", "", "﻿" + change(9, "order_info", "c", {"id": 1}),
              '{"databaseName":"shop","ddl":"ALTER TABLE t ADD c INT","source":{"file":"f","pos":1}}',
              change(7, "", "c", {"id": 1}), change(8, "order_info", "x", {"id": 1}),
              change(9, "order_info", "c", {"id": 1})]
    got = {r.msg_id: r.reason for r in quarantined(parse_changes(feed(spark, values))).collect()}
    assert got == {1: "not_object", 2: "not_object", 3: "not_object", 4: "not_object",
                   5: "not_object", 6: "bad_op", 7: "no_table", 8: "bad_op"}


def test_cart_keeps_creates_and_updates_only(spark):
    values = [change(i, "cart_info", op, {"id": 1, "sku_num": 2} if op != "d" else None,
                     {"id": 1} if op in "ud" else None, ts_ms=1000 * i)
              for i, op in enumerate("cudr", start=1)]
    ops = sorted(r.msg_id for r in cart_changes(parse_changes(feed(spark, values))).collect())
    assert ops == [1, 2]


def test_order_image_falls_back_to_before(spark):
    values = [change(1, "order_info", "d", None, {"id": 5, "order_status": "1001"}, ts_ms=1),
              change(2, "order_info", "u", {}, {"id": 6, "order_status": "1002"}, ts_ms=2)]
    got = {r.id: r.order_status for r in order_rows(parse_changes(feed(spark, values))).collect()}
    assert got == {5: "1001", 6: "1002"}


def test_order_mirror_drops_deleted_orders(spark):
    values = [change(1, "order_info", "c", {"id": 5, "order_status": "1001"}, ts_ms=1),
              change(2, "order_info", "d", None, {"id": 5, "order_status": "1001"}, ts_ms=3),
              change(3, "order_info", "u", {"id": 6, "order_status": "1002"}, {"id": 6}, ts_ms=2),
              change(4, "order_info", "c", {"id": 6, "order_status": "1001"}, ts_ms=1)]
    got = [(r.id, r.last_op, r.order_status) for r in order_mirror(order_rows(parse_changes(feed(spark, values)))).collect()]
    assert got == [(6, "u", "1002")]


def _comment(msg_id, order_id, ts_ms, appraise="1201"):
    return change(msg_id, "comment_info", "c", {"id": msg_id, "order_id": order_id, "appraise": appraise,
                                                "comment_txt": " x "}, ts_ms=ts_ms)


def test_interval_join_bounds_are_inclusive(spark):
    t = 10_000_000
    values = [_comment(1, 7, t)] + [change(10 + i, "order_info", "u", {"id": 7}, {"id": 7}, ts_ms=t + d)
                                    for i, d in enumerate([-60001, -60000, 60000, 60001])]
    dic = spark.createDataFrame([("7501e5d4da87ac39d782741cd794002d", "好评")], "rk string, dic_name string")
    fact = build_comment_fact(parse_changes(feed(spark, values)), dic).collect()
    assert sorted(r.info_tm_ms - t for r in fact) == [-60000, 60000]
    assert {r.dic_name for r in fact} == {"好评"} and {r.commentTxt for r in fact} == {" x "}


def test_unknown_rating_code_keeps_the_row(spark):
    dic = spark.createDataFrame([("7501e5d4da87ac39d782741cd794002d", "好评")], "rk string, dic_name string")
    rows = comment_rows(parse_changes(feed(spark, [_comment(1, 7, 5, "1205"), _comment(2, 7, 5, None)])), dic)
    assert [(r.msg_id, r.dic_name) for r in rows.orderBy("msg_id").collect()] == [(1, None), (2, None)]


def test_orphans_report_nearest_gap(spark):
    values = [_comment(1, 7, 1_000_000), _comment(2, 8, 1_000_000), _comment(3, 7, 2_000_000),
              change(10, "order_info", "c", {"id": 7}, ts_ms=1_030_000),
              change(11, "order_info", "u", {"id": 7}, {"id": 7}, ts_ms=1_500_000)]
    parsed = parse_changes(feed(spark, values))
    gaps = {r.msg_id: (r.has_order, r.nearest_gap_ms)
            for r in nearest_order_gap(comment_rows(parsed, None), order_rows(parsed)).collect()}
    assert gaps == {1: (True, 30_000), 2: (False, None), 3: (True, 500_000)}


def _cart(msg_id, ts_ms, **after):
    return change(msg_id, "cart_info", "u", dict(id=1, **after), {"id": 1}, ts_ms=ts_ms)


def test_partial_update_late_value_wins_only_by_order(spark):
    day = 1762358400000
    values = [_cart(1, day + 1, sku_name="x", sku_num=5), _cart(2, day + 3, sku_name=None),
              _cart(3, day + 2, sku_name="y")]
    row = cart_rows(merge_cart_changes(cart_changes(parse_changes(feed(spark, values))))).first()
    assert (row.sku_name, row.ts_ms, row.sku_num) == ("y", day + 3, 0)


def test_partial_update_ignores_input_order_and_redelivery(spark):
    day = 1762358400000
    values = [_cart(1, day + 1, sku_name="x", sku_num=5, user_id="3"), _cart(2, day + 3, sku_num=None),
              _cart(3, day + 2, sku_name="y", is_ordered=1)]
    once = merge_cart_changes(cart_changes(parse_changes(feed(spark, values))))
    twice = merge_cart_changes(cart_changes(parse_changes(feed(spark, values[::-1] + values[:1]))))
    assert cart_rows(once).collect() == cart_rows(twice).collect()
    # Merging the merged state with a later batch equals merging everything at once.
    first = merge_cart_changes(cart_changes(parse_changes(feed(spark, values[:2]))))
    later = cart_changes(parse_changes(feed(spark, values[2:])))
    assert cart_rows(merge_cart_changes(later, first)).collect() == cart_rows(once).collect()


def test_changelog_inserts_and_update_pairs(spark):
    day = 1762358400000
    values = [_cart(1, day + 1, sku_num=1), _cart(2, day + 2, sku_num=2),
              change(3, "cart_info", "c", {"id": 2, "sku_num": 9}, ts_ms=day + 3)]
    arrivals = [1000, 5000, 6000]
    ch = cart_changes(parse_changes(feed(spark, values, arrivals)))
    log = merge_changelog(ch, "1970-01-01T00:00:04Z")
    got = sorted((r.kind, r.id, r.sku_num) for r in log.collect())
    assert got == [("+I", 2, 9), ("+U", 1, 2), ("-U", 1, 1)]


def test_redelivered_status_change_counts_once(spark):
    paid = change(1, "order_info", "u", {"id": 1, "order_status": "paid"}, {"id": 1, "order_status": "new"}, ts_ms=1000)
    other = change(2, "order_info", "u", {"id": 1, "order_status": "paid"}, {"id": 1, "order_status": "new"}, ts_ms=2000)
    rows = status_transitions(parse_changes(feed(spark, [paid, paid, other]))).collect()
    assert [(r.from_status, r.to_status, r.changes, r.orders) for r in rows] == [("new", "paid", 2, 1)]
