"""Helpers that compare a Spark result with a DuckDB reference as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame, columns):
    cols = []
    for name in columns:
        f = df.schema[name]
        c = F.col(f"`{name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_millis(c.cast("timestamp"))
        cols.append(c.alias(name))
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def duck_rows(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(sql)
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    proj = []
    for name in columns:
        q = f'"{name}"'
        proj.append(f"epoch_ms({q})" if types[name].startswith("TIMESTAMP") else q)
    rows = con.sql(f"SELECT {', '.join(proj)} FROM ({sql})").fetchall()
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df: DataFrame, sql: str, data_dir: str):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(sql, data_dir, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(got.values())} rows vs {sum(want.values())}; missing {list(missing.items())[:3]}; "
        f"extra {list(extra.items())[:3]}")
