"""Dimension-sync jobs against a direct Python statement of their rules."""

import os

import pytest

from shopstream.plans import dims
from tests import brute

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def test_config_history_and_latest(spark, data_dir):
    want = sorted(brute.config_history(data_dir), key=str)
    got = sorted(((r.source_table, r.valid_from_ms, r.valid_to_ms,
                   (r.source_table, r.sink_table, r.sink_family, r.sink_columns, r.sink_row_key))
                  for r in dims.config_routing_history(spark, data_dir).collect()), key=str)
    assert got == want
    latest = sorted(tuple(r) for r in dims.config_latest_state(spark, data_dir).collect())
    assert latest == sorted(f for _, _, hi, f in want if hi is None)


def test_routed_changes(spark, data_dir):
    want = sorted((r["msg_id"], r["sink_table"], r["rk"]) for r in brute.routed(data_dir))
    got = sorted((r.msg_id, r.sink_table, r.rk) for r in dims.dim_routed_changes(spark, data_dir).collect())
    assert got == want


def test_dimension_rows(spark, data_dir):
    want = brute.dimensions(data_dir)
    got = {(r.sink_table, r.rk): r.info for r in dims.dim_sync(spark, data_dir).collect()}
    assert got == want
    counts = {r.sink_table: r.row_count for r in dims.dim_row_counts(spark, data_dir).collect()}
    assert counts == {t: sum(1 for k in want if k[0] == t) for t in {k[0] for k in want}}


def test_dimension_snapshot_as_of(spark, data_dir):
    as_of = dims.DEFAULT_SNAPSHOT_MS
    want = brute.dimensions(data_dir, as_of)
    got = {(r.sink_table, r.rk): r.info for r in dims.dim_snapshot_as_of(spark, data_dir, as_of).collect()}
    assert got == want


def test_deletes_applied(spark, data_dir):
    last = {}
    for r in brute.routed(data_dir):
        key = (r["sink_table"], r["rk"])
        if r["rk"] is not None and (key not in last or brute.seq(r["o"]) > last[key][0]):
            last[key] = (brute.seq(r["o"]), r["op"])
    want = {k: v for k, v in brute.dimensions(data_dir).items() if last.get(k, (None, ""))[1] != "d"}
    got = {(r.sink_table, r.rk): r.info for r in dims.dim_apply_deletes(spark, data_dir).collect()}
    assert got == want


def test_dropped_tables_start_empty(spark, data_dir):
    dropped = {}
    for _, o in brute.valid_changes(data_dir, "config_changes", need_table=False):
        if o["op"] in ("u", "d") and (name := (o.get("before") or {}).get("sink_table")):
            dropped[name] = max(dropped.get(name, 0), o["ts_ms"])
    want = brute.dimensions(data_dir, dropped=dropped)
    assert want != brute.dimensions(data_dir)
    assert {(r.sink_table, r.rk): r.info for r in dims.dim_sync_with_drops(spark, data_dir).collect()} == want


def test_table_actions(spark, data_dir):
    want = []
    for r, o in brute.valid_changes(data_dir, "config_changes", need_table=False):
        a, b = o.get("after") or {}, o.get("before") or {}
        if o["op"] in ("c", "r"):
            want.append((r["msg_id"], 1, "create", a.get("sink_table")))
        elif o["op"] == "d":
            want.append((r["msg_id"], 1, "drop", b.get("sink_table")))
        else:
            want += [(r["msg_id"], 1, "drop", b.get("sink_table")), (r["msg_id"], 2, "create", a.get("sink_table"))]
    got = [(r.msg_id, r.step, r.action, r.table_name) for r in dims.dim_table_actions(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
