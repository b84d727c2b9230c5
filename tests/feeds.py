"""Builders of small change feeds and app logs for tests (all records are made up)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def change(msg_id, table, op, after=None, before=None, ts_ms=0, pos=None, db="shop",
           file="mysql-bin.000001", row=0):
    env = {"before": before, "after": after,
           "source": {"db": db, "table": table, "server_id": 1, "file": file,
                      "pos": msg_id * 10 if pos is None else pos, "row": row, "ts_ms": ts_ms // 1000 * 1000},
           "op": op, "ts_ms": ts_ms}
    return json.dumps(env, ensure_ascii=False)


def feed(spark: SparkSession, values, arrivals=None) -> DataFrame:
    """``(msg_id, arrival_ts, value)`` rows; ``arrivals`` are epoch ms (default: position)."""
    rows = [(i + 1, (arrivals[i] if arrivals else (i + 1) * 1000), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id long, arrival_ms long, value string")
    return df.select("msg_id", F.timestamp_millis("arrival_ms").alias("arrival_ts"), "value")


def app_log(mid, ts, is_new="0", page=None, start=None, displays=None, actions=None, err=None, ch="web", **other):
    rec = {"common": {"mid": mid, "is_new": is_new, "ch": ch}}
    if start is not None:
        rec["start"] = start
    if page is not None:
        rec["page"] = page
    if displays is not None:
        rec["displays"] = displays
    if actions is not None:
        rec["actions"] = actions
    if err is not None:
        rec["err"] = err
    if ts is not None:
        rec["ts"] = ts
    rec |= other
    return json.dumps(rec, ensure_ascii=False)


def logs(spark: SparkSession, values, arrivals=None) -> DataFrame:
    rows = [(v, arrivals[i] if arrivals else (i + 1) * 1000) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value string, arrival_ms long")
    return df.select("value", F.timestamp_millis("arrival_ms").alias("arrival_ts"))
