"""Log jobs over the stored tables against a direct Python statement of their rules."""

import collections
import json
import os

import pytest

from shopstream.plans import logs
from tests import brute


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    d = os.path.join(data_root, request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no {request.param} tables")
    return d


def _key(route, mid, ts, is_new, value):
    return (route, mid, ts, is_new, json.dumps(value, sort_keys=True) if not isinstance(value, str) else value)


def test_split_routes_and_values(spark, data_dir):
    want = collections.Counter(_key(*r) for r in brute.split(data_dir))
    got = collections.Counter()
    for r in logs.app_log_split(spark, data_dir).collect():
        value = r.value if r.route == "dirty" else json.loads(r.value)
        got[_key(r.route, r.mid, r.ts, r.is_new, value)] += 1
    assert got == want


@pytest.mark.parametrize("ttl", [None, logs.DEFAULT_VISITOR_TTL_MS])
def test_flag_repair_with_and_without_expiry(spark, data_dir, ttl):
    want = collections.Counter((g[2], g[3], g[5], fixed, day) for g, fixed, day in brute.repaired(data_dir, ttl))
    if ttl is None:
        df = logs.visitor_flag_repair(spark, data_dir).withColumnRenamed("first_day", "d")
    else:
        df = logs.visitor_flag_repair_ttl(spark, data_dir, ttl).withColumnRenamed("state_day", "d")
    got = collections.Counter((r.mid, r.ts, r.is_new_in, r.is_new_out, r.d) for r in df.collect())
    if ttl is None:
        firsts = {}
        for g, fixed, day in brute.repaired(data_dir):
            firsts.setdefault(g[2], day)
        want = collections.Counter((g[2], g[3], g[5], fixed, firsts[g[2]]) for g, fixed, _ in brute.repaired(data_dir))
    assert got == want


def test_route_counts(spark, data_dir):
    rows, devices = collections.Counter(), {}
    for route, mid, ts, _, _ in brute.split(data_dir):
        key = (None if ts is None else brute.local_day(ts), route)
        rows[key] += 1
        devices.setdefault(key, set())
        if mid is not None:
            devices[key].add(mid)
    want = {k: (n, len(devices[k])) for k, n in rows.items()}
    got = {(r.day, r.route): (r.rows, r.devices) for r in logs.log_route_counts(spark, data_dir).collect()}
    assert got == want


def test_reports_over_landed_logs_equal_reports_over_raw_logs(spark, data_dir, tmp_path):
    from shopstream.sources.app_logs import land_app_logs, read_landed_logs, read_logs

    path = str(tmp_path / "landed")
    land_app_logs(read_logs(spark, data_dir), path)
    landed = read_landed_logs(spark, path)
    for job in (logs.daily_active_devices, logs.app_log_split, logs.visitor_flag_repair_ttl,
                logs.search_keyword_counts, logs.log_dirty_split):
        a = collections.Counter(map(tuple, job(spark, data_dir).collect()))
        b = collections.Counter(map(tuple, job(spark, data_dir, logs=landed).collect()))
        assert a == b, job.__name__
    days = ["2025-11-05", "2025-11-06"]
    some = logs.daily_active_devices(spark, data_dir, logs=read_landed_logs(spark, path, days))
    everything = logs.daily_active_devices(spark, data_dir)
    assert sorted(map(tuple, some.collect()), key=str) == sorted(
        (tuple(r) for r in everything.collect() if str(r.day) in days), key=str)
    plan = read_landed_logs(spark, path, days)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
