"""Raw app logs: parse once, validate, and expose typed fields.

A log is ``{common, start | page, displays?, actions?, err?, ts}``; any other
top-level field is kept in the map ``rec.other``.  Parts are parsed as variants so that JSON types survive: a numeric string ``ts`` is told
apart from an integer, and records can be re-serialised faithfully.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.json_text import (is_json_object, json_integer, json_is_integer,
                                            json_is_string, json_text, parse_once)
from shopstream.functions.times import SHOP_ZONE, local_date
from shopstream.sinks.files import merge_partitioned
from shopstream.sources.tables import read_table, spread_small_input

V = T.VariantType()

LOG_SCHEMA = T.StructType([
    T.StructField("common", T.MapType(T.StringType(), V)),
    T.StructField("start", V),
    T.StructField("page", V),
    T.StructField("displays", T.ArrayType(V)),
    T.StructField("actions", T.ArrayType(V)),
    T.StructField("err", V),
    T.StructField("ts", V),
])


def other_fields(value):
    """Top-level fields of a log that ``LOG_SCHEMA`` doesn't name, null when there are none.

    Few logs have any, so the text is only parsed again for those that do.
    """
    known = LOG_SCHEMA.fieldNames()
    unknown = F.array_except(F.json_object_keys(value), F.array(*[F.lit(name) for name in known]))
    fields = F.from_json(value, T.MapType(T.StringType(), V))
    return F.when(F.size(unknown) > 0, F.map_filter(fields, lambda name, _: ~name.isin(*known)))


REASON_NOT_OBJECT = "not_object"
REASON_NO_MID = "no_mid"
REASON_NO_TS = "no_ts"


def parse_logs(raw: DataFrame, tz: str = SHOP_ZONE) -> DataFrame:
    """Add ``reason`` (null when valid), ``rec`` (parsed parts), ``mid``, ``ts``,
    ``is_new_in``, ``ch`` and ``day`` to ``(value, arrival_ts)`` rows."""
    obj = is_json_object(F.col("value"))
    rec = F.when(obj, F.from_json(F.col("value"), LOG_SCHEMA).withField("other", other_fields(F.col("value"))))
    df = parse_once(raw.select("value", "arrival_ts"), obj.alias("_obj"), rec.alias("rec"))
    mid_v = F.col("rec")["common"]["mid"]
    ts_v = F.col("rec")["ts"]
    mid_ok = json_is_string(mid_v) & (F.length(json_text(mid_v)) > 0)
    ts_ok = json_is_integer(ts_v)
    reason = (F.when(~F.col("_obj"), REASON_NOT_OBJECT)
              .when(~F.coalesce(mid_ok, F.lit(False)), REASON_NO_MID)
              .when(~ts_ok, REASON_NO_TS))
    ts = json_integer(ts_v)
    return df.select(
        "value", "arrival_ts", reason.alias("reason"), "rec",
        F.when(mid_ok, json_text(mid_v)).alias("mid"),
        ts.alias("ts"),
        json_text(F.col("rec")["common"]["is_new"]).alias("is_new_in"),
        json_text(F.col("rec")["common"]["ch"]).alias("ch"),
        local_date(ts, tz).alias("day"),
    )


def valid_logs(parsed: DataFrame) -> DataFrame:
    """Logs that passed every validity test."""
    return parsed.where(F.col("reason").isNull())


def read_raw_logs(spark: SparkSession, data_dir: str, table: str = "app_logs") -> DataFrame:
    """The stored app logs as ``(value, arrival_ts)``, spread over cores when small."""
    return spread_small_input(read_table(spark, data_dir, table).select("value", "arrival_ts"))


def read_logs(spark: SparkSession, data_dir: str, table: str = "app_logs") -> DataFrame:
    """The stored app logs parsed and validated."""
    return parse_logs(read_raw_logs(spark, data_dir, table))


def log_order():
    """Processing order of a device's logs: arrival, then event time, then text."""
    return F.struct(F.col("arrival_ts").alias("arrival_ts"), F.col("ts").alias("ts"),
                    F.col("value").alias("value"))


LANDED_COLUMNS = ["value", "arrival_ts", "reason", "rec", "mid", "ts", "is_new_in", "ch", "day"]


def land_app_logs(parsed: DataFrame, path: str) -> None:
    """Write parsed logs once, partitioned by local day (rows without a time under
    the null day), so later reports read typed columns of only the days they need
    instead of parsing the raw text again.  Logs landed before stay, and landing
    the same input again adds nothing: of equal logs as many stay as one input had."""
    same = Window.partitionBy("arrival_ts", "value").orderBy("ts")
    rows = parsed.select(*LANDED_COLUMNS).withColumn("copy", F.row_number().over(same))
    merge_partitioned(rows, path, ["day"], ["arrival_ts", "value", "copy"])


def read_landed_logs(spark: SparkSession, path: str, days=None) -> DataFrame:
    """Landed logs in the shape of ``parse_logs``; a day list prunes partitions.

    Jobs whose rules depend on a device's first row (the flag repairs) need all
    days, not a subset.
    """
    logs = spark.read.option("basePath", path).parquet(path)
    if days is not None:
        logs = logs.where(F.col("day").isin(*[str(d) for d in days]))
    return logs.select(*[F.col(c).cast("date").alias(c) if c == "day" else F.col(c) for c in LANDED_COLUMNS])
