"""Direct Python statements of job rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq

CONFIG_FIELDS = ["source_table", "sink_table", "sink_family", "sink_columns", "sink_row_key"]


def rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def as_object(text):
    try:
        o = json.loads(text)
    except (TypeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def cell_text(v):
    """Image cell as text: strings as they are, numbers as their JSON text."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False)


def valid_changes(data_dir, table="db_changes", need_table=True):
    out = []
    for r in rows(data_dir, table):
        o = as_object(r["value"])
        if o is None or o.get("op") not in ("c", "u", "d", "r"):
            continue
        t = (o.get("source") or {}).get("table")
        if need_table and not (isinstance(t, str) and t):
            continue
        out.append((r, o))
    return out


def seq(o):
    s = o.get("source") or {}
    key = (o.get("ts_ms"), s.get("file"), s.get("pos"), s.get("row"))
    return tuple((x is not None, x) for x in key)


def config_history(data_dir):
    """Periods per source table: (source_table, from, to, five fields)."""
    state = {r["source_table"]: (None, tuple(r[f] for f in CONFIG_FIELDS)) for r in rows(data_dir, "dim_config")}
    periods = {k: [[None, None, v[1]]] for k, v in state.items()}
    changes = sorted((o for _, o in valid_changes(data_dir, "config_changes", need_table=False)), key=seq)
    current = {k: v[1] for k, v in state.items()}

    def set_entry(key, fields, ts):
        if current.get(key) == fields:
            return
        if key in current:
            periods[key][-1][1] = ts
        current[key] = fields
        periods.setdefault(key, []).append([ts, None, fields])

    def remove(key, ts):
        if key in current:
            periods[key][-1][1] = ts
            del current[key]

    for o in changes:
        a, b, ts = o.get("after") or {}, o.get("before") or {}, o.get("ts_ms")
        if o["op"] == "d":
            if b.get("source_table") is not None:
                remove(b["source_table"], ts)
            continue
        if o["op"] == "u" and b.get("source_table") is not None and b.get("source_table") != a.get("source_table"):
            remove(b["source_table"], ts)
        if a.get("source_table") is not None:
            set_entry(a["source_table"], tuple(a.get(f) for f in CONFIG_FIELDS), ts)
    return [(k, p[0], p[1], p[2]) for k, ps in periods.items() for p in ps]


def config_at(history, table, ts):
    for k, lo, hi, fields in history:
        if k == table and (lo is None or (ts is not None and lo <= ts)) and (hi is None or (ts is not None and ts < hi)):
            return fields
    return None


def routed(data_dir, as_of=None):
    hist = config_history_as_of(data_dir, as_of)
    out = []
    for r, o in valid_changes(data_dir):
        if as_of is not None and not (o.get("ts_ms") is not None and o["ts_ms"] <= as_of):
            continue
        cfg = config_at(hist, o["source"]["table"], o.get("ts_ms"))
        if cfg is None:
            continue
        img = o.get("after") if o.get("after") is not None else o.get("before")
        key = cell_text((img or {}).get(cfg[4]))
        rk = hashlib.md5(key.encode()).hexdigest() if key is not None else None
        out.append({"msg_id": r["msg_id"], "op": o["op"], "sink_table": cfg[1], "rk": rk, "o": o})
    return out


def config_history_as_of(data_dir, as_of):
    if as_of is None:
        return config_history(data_dir)
    hist = config_history(data_dir)
    kept = []
    for k, lo, hi, fields in hist:
        if lo is not None and lo > as_of:
            continue
        kept.append((k, lo, hi if hi is None or hi <= as_of else None, fields))
    return kept


def dimensions(data_dir, as_of=None, dropped=None):
    """``dropped`` maps sink tables to the time from which their changes count."""
    cells = {}
    for r in routed(data_dir, as_of):
        o = r["o"]
        if o["op"] == "d" or o.get("after") is None or r["rk"] is None:
            continue
        if r["sink_table"] in (dropped or {}) and (o.get("ts_ms") or 0) < dropped[r["sink_table"]]:
            continue
        for col, v in o["after"].items():
            key = (r["sink_table"], r["rk"], col)
            if key not in cells or seq(o) > cells[key][0]:
                cells[key] = (seq(o), cell_text(v))
    dims = {}
    for (t, rk, col), (_, v) in cells.items():
        dims.setdefault((t, rk), {})[col] = v
    return dims


def local_day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms + 8 * 3600 * 1000)).date()


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def valid_logs(data_dir):
    """(row, record, mid, ts, day, is_new_in) of processable logs, and the dirty rows."""
    good, dirty = [], []
    for r in rows(data_dir, "app_logs"):
        o = as_object(r["value"])
        c = o.get("common") if o else None
        mid = c.get("mid") if isinstance(c, dict) else None
        if o is None or not (isinstance(mid, str) and mid) or not _is_int(o.get("ts")):
            dirty.append(r)
            continue
        good.append((r, o, mid, o["ts"], local_day(o["ts"]), cell_text(c.get("is_new"))))
    return good, dirty


def repaired(data_dir, ttl=None):
    good, _ = valid_logs(data_dir)
    order = sorted(good, key=lambda g: (g[0]["arrival_ts"], g[3], g[0]["value"]))
    state, out = {}, []
    for g in order:
        r, o, mid, ts, day, new = g
        s = state.get(mid)
        empty = s is None or (ttl is not None and ts >= s[1] + ttl)
        if new == "1":
            fixed = "1" if empty or s[0] == day else "0"
            if empty:
                state[mid] = (day, ts)
        else:
            fixed = new
            if empty:
                state[mid] = (day - dt.timedelta(days=1), ts)
        out.append((g, fixed, state[mid][0]))
    return out


def split(data_dir):
    """Expected (route, mid, ts, is_new, parsed value) rows of the log split."""
    _, dirty = valid_logs(data_dir)
    out = [("dirty", None, None, None, r["value"]) for r in dirty]
    for (r, o, mid, ts, day, new), fixed, _ in repaired(data_dir):
        rec = json.loads(r["value"])
        if new == "1" and fixed == "0":
            rec["common"]["is_new"] = "0"
        if rec.get("err") is not None:
            out.append(("err", mid, ts, fixed, rec))
            rec = {k: v for k, v in rec.items() if k != "err"}
        if rec.get("start") is not None:
            out.append(("start", mid, ts, fixed, rec))
            continue
        base = {k: rec[k] for k in ("common", "page") if k in rec}
        for x in rec.get("displays") or []:
            out.append(("display", mid, ts, fixed, {**base, "display": x, "ts": ts}))
        for x in rec.get("actions") or []:
            out.append(("action", mid, ts, fixed, {**base, "action": x, "ts": ts}))
        out.append(("page", mid, ts, fixed, {k: v for k, v in rec.items() if k not in ("displays", "actions")}))
    return out
