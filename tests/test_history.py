"""Earlier rows, rank scores, dimension versions, visits and feed audits against direct statements of the rules."""

import os
import random

from pyspark.sql import functions as F

from shopstream.operators.previous import with_previous
from shopstream.operators.scores import rank_score
from shopstream.plans.audit import chain_breaks
from shopstream.plans.dim_versions import dim_history, dimension_versions
from shopstream.plans.dims import dim_snapshot_as_of
from shopstream.plans.visits import device_visits
from shopstream.sources.app_logs import parse_logs, valid_logs
from shopstream.sources.change_feed import parse_changes
from tests.feeds import app_log, change, feed, logs


def test_previous_row_of_a_busy_key(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "b", "c", None]), i, rng.choice([None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n long, v long").repartition(5)
    plain = {r.n: r.previous and r.previous.v for r in with_previous(df, ["k"], ["n"], ["v"]).collect()}
    known = {r.n: r.previous and r.previous.v for r in with_previous(df, ["k"], ["n"], ["v"], F.col("v").isNotNull()).collect()}
    for key, n, _ in rows:
        before = [v for k, m, v in rows if k == key and m < n]
        assert plain[n] == (before[-1] if before else None)
        assert known[n] == next((v for v in reversed(before) if v is not None), None)


def test_rank_scores(spark):
    rng = random.Random(2)
    for values in ([rng.choice([None, 3, 3, 3, rng.randrange(50)]) for _ in range(137)], [5], [None, None], [1, 2, 3], []):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        got = sorted((r.v is not None, r.v or 0, r.s) for r in df.select("v", rank_score(df, "v").alias("s")).collect())
        low = [(v is not None, v or 0) for v in values]
        assert got == sorted((*v, 1 + 5 * sum(o < v for o in low) // len(low)) for v in low)


def _expected_versions(changes):
    """Replay ``(rk, ts, order, op, after)`` millisecond by millisecond."""
    found = []
    for rk in {c[0] for c in changes}:
        mine = sorted((c for c in changes if c[0] == rk), key=lambda c: c[1:3])
        cells, shown = {}, None
        for ts in sorted({c[1] for c in mine}):
            for _, _, _, op, after in [c for c in mine if c[1] == ts]:
                cells |= after if op != "d" and after else {}
            state = dict(cells) if op != "d" and cells else None
            if state != shown:
                if shown is not None:
                    found[-1][2] = ts
                if state is not None:
                    found.append([rk, ts, None, state])
                shown = state
    return found


def test_dimension_versions_equal_a_replay(spark):
    rng = random.Random(4)
    changes = []
    for n in range(250):
        op = rng.choice("cuuuudr")
        after = None if op == "d" else {c: rng.choice([None, "x", "y"]) for c in rng.sample("abc", rng.randrange(4))}
        changes.append((rng.choice(["hot", "hot", "k"]), rng.randrange(120), n, op, after))
    routed = spark.createDataFrame(
        [(n, "t", rk, op, ts, after, (ts, "f", n, 0)) for rk, ts, n, op, after in changes],
        "msg_id long, sink_table string, rk string, op string, ts_ms long, after map<string,string>, "
        "seq struct<ts_ms:bigint,file:string,pos:bigint,row:int>")
    got = [[r.rk, r.valid_from_ms, r.valid_to_ms, r.info] for r in dimension_versions(routed).collect()]
    want = _expected_versions([(rk, ts, n, op, after) for rk, ts, n, op, after in changes])
    assert sorted(got, key=lambda v: v[:2]) == sorted(want, key=lambda v: v[:2])


def test_dimension_history_holds_the_snapshot(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir, at = os.path.join(data_root, folder), 1762358400000
        history = dim_history(spark, data_dir).where((F.col("valid_from_ms") <= at) & (
            F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") > at)))
        held = {(r.sink_table, r.rk): r.info for r in history.collect()}
        snapshot = {(r.sink_table, r.rk): r.info for r in dim_snapshot_as_of(spark, data_dir, at).collect()}
        assert held and all(snapshot[key] == info for key, info in held.items())


def test_visits_of_odd_logs(spark):
    # Made-up logs: times at both ends of 64 bits, a repeated row, a gap of exactly the limit and one above it.
    page = {"page_id": "home"}
    add = {"action_id": "cart_add"}
    values = [app_log("m", -2**63, page=page), app_log("m", 2**63 - 1, page={"page_id": 7}), app_log("m", 0, start={"entry": "icon"}),
              app_log("m", 1_800_000, page=page, actions=[add, None, add, {"action_id": "x"}], err={"error_code": 1}),
              app_log("m", 3_600_001, page=page), app_log("m", 3_600_001, page=page), app_log("m", -1, page="text")]
    got = [tuple(r) for r in device_visits(valid_logs(parse_logs(logs(spark, values)))).orderBy("start_ms").collect()]
    assert got == [("m", -2**63, -2**63, 1, 1, "home", "home", 0, 0), ("m", -1, 1_800_000, 3, 1, "home", "home", 2, 1),
                   ("m", 3_600_001, 3_600_001, 1, 1, "home", "home", 0, 0), ("m", 2**63 - 1, 2**63 - 1, 1, 1, None, None, 0, 0)]


def test_chain_breaks(spark):
    def row(n, op, before, after):
        return change(n, "t", op, after, before, ts_ms=n)

    a, b = {"id": 1, "v": "a"}, {"id": 1, "v": "b", "w": None}
    parsed = parse_changes(feed(spark, [
        row(1, "c", None, a), row(2, "u", a, b), row(3, "u", {"id": 1, "v": "b"}, a), row(4, "u", b, a), row(5, "c", None, a),
        row(6, "d", a, None), row(7, "u", a, b), row(8, "d", b, None), row(9, "d", b, None), row(10, "r", None, a), row(11, "u", {}, {})]))
    got = {r.msg_id: (r.reason, r.prev_msg_id, r.fields) for r in chain_breaks(parsed).collect()}
    assert got == {4: ("image_differs", 3, ["v"]), 5: ("row_exists", 4, None), 7: ("row_missing", 6, None), 9: ("row_missing", 8, None)}
