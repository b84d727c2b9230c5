"""Sales jobs, lexicon search and their operators against direct Python statements of the rules."""

import math
import random

from shopstream.operators.as_of import versions_at
from shopstream.operators.quantiles import exact_quantiles
from shopstream.plans.moderation import lexicon_hits
from shopstream.plans.sales import fulfilment_latency, province_sales, wide_orders
from shopstream.plans.orders import order_rows
from shopstream.sources.change_feed import parse_changes
from tests.feeds import change, feed


def test_versions_at_takes_latest_before_else_earliest(spark):
    rng = random.Random(3)
    versions = [(rng.choice("ab"), rng.choice([None, rng.randrange(0, 40_000_000, 1_000_000)]), i, f"v{i}") for i in range(60)]
    moments = [(rng.choice(["a", "b", "c", None]), rng.choice([None, rng.randrange(0, 45_000_000, 500_000)])) for _ in range(200)]
    got = versions_at(spark.createDataFrame(moments, "key string, at long"),
                      spark.createDataFrame(versions, "key string, at long, seq long, name string"), "seq", ["name"])

    def expected(key, at):
        timed = sorted((t, seq, name) for k, t, seq, name in versions if k == key and t is not None)
        past = [v for v in timed if at is not None and v[0] <= at]
        return past[-1][2] if past else timed[0][2]

    assert {(r.key, r.at): r.name for r in got.collect()} == {
        (key, at): expected(key, at) for key, at in moments if key in ("a", "b")}


def test_exact_quantiles(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xyz"), rng.choice([7, -3, rng.randrange(-500, 500)])) for _ in range(400)] + [("single", -1)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"half": 50, "most": 90}, bin_width=20)
    got = {r.k: (r.n, round(r.mean, 9), r.half, r.most) for r in found.collect()}
    want = {}
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        at = [values[math.ceil(len(values) * p / 100) - 1] for p in (50, 90)]
        want[key] = (len(values), round(sum(values) / len(values), 9), *at)
    assert got == want


def test_lexicon_hits_overlap_and_cross_pieces(spark):
    # Made-up review texts; the long one has a word across the border of two pieces.
    texts = ["aAaa", "x" * 254 + "Badword" + "É", "é", None, "", "😀b😀b"]
    comments = spark.createDataFrame([(i, i, i, i, t) for i, t in enumerate(texts)],
                                     "msg_id long, id long, user_id long, ts_ms long, commentTxt string")
    words = [" AA　", "aa", "badword", "É", "", " ", "😀b", "b"]
    lexicon = spark.createDataFrame([(w,) for w in words], "word string")
    got = {(r.msg_id, r.word): r.hits for r in lexicon_hits(comments, lexicon).collect()}
    assert got == {(0, "aa"): 3, (1, "badword"): 1, (1, "b"): 1, (1, "É"): 1, (5, "😀b"): 2, (5, "b"): 2}
    assert lexicon_hits(comments, lexicon.where("false")).count() == 0


def test_order_reports_on_odd_rows(spark):
    def order(n, op, ts_ms, **fields):
        return change(n, "order_info", op, {"id": 1, "user_id": 7, "province_id": 3, "create_time": 1000} | fields, ts_ms=ts_ms)

    parsed = parse_changes(feed(spark, [
        order(1, "c", 50, order_status="1001", total_amount="10.50"),
        order(2, "u", 60, order_status="1002", total_amount="10.50", operate_time=4000),
        order(3, "u", 70, order_status="1002", total_amount="10.50", operate_time=9000),
        order(4, "c", 80, id=2, order_status="1005", total_amount="1e3", operate_time=10**18),
        order(5, "c", 90, id=3, user_id=None, province_id=None, order_status="1006", total_amount="-2.5", create_time=None),
        change(6, "user_info", "r", {"id": 7, "user_level": "1"}, ts_ms=55),
        change(7, "user_info", "u", {"id": 7, "user_level": "2"}, ts_ms=75),
        change(8, "base_province", "r", {"id": 3, "name": "North", "region_id": "1"}, ts_ms=10)]))
    wide = {r.id: (r.seen_ms, r.user_level, r.province_name) for r in wide_orders(parsed).collect()}
    assert wide == {1: (50, "1", "North"), 2: (80, "2", "North"), 3: (90, None, None)}
    speed = [(str(r.day), r.order_status, r.orders, r.p50_ms) for r in fulfilment_latency(order_rows(parsed)).collect()]
    assert speed == [("1970-01-01", "1002", 1, 3000)]
    sales = {r.province_id: (r.province_name, r.orders, r.buyers, float(r.amount), float(r.paid_amount), float(r.refund_amount))
             for r in province_sales(parsed).collect()}
    assert sales == {3: ("North", 2, 1, 10.5, 10.5, 0.0), None: (None, 1, 0, -2.5, 0.0, -2.5)}
