"""Chain-monitoring feeds: alert lines and liquidity windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.json_text import is_json_object, json_integer, json_is_string, json_text
from shopstream.functions.times import MAX_MILLIS, day_key, event_time
from shopstream.session import new_run_dir, use_job_settings
from shopstream.sinks.files import MAX_RECORDS_PER_FILE, rebalanced
from shopstream.sources.tables import read_table

ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()), T.StructField("chain", T.StringType()),
    T.StructField("block_number", T.LongType()), T.StructField("level", T.StringType()),
    T.StructField("pool", T.StringType()), T.StructField("msg", T.StringType()),
    T.StructField("block_timestamp", T.LongType()), T.StructField("timestamp", T.LongType()),
])

# Time fields read as text, so that integers and strings of digits both count.
ALERT_TIME_TEXT = T.StructType([T.StructField("block_timestamp", T.StringType()),
                                T.StructField("timestamp", T.StringType())])


def parse_alerts(raw: DataFrame) -> DataFrame:
    """Alert lines with ``corrupt`` and typed fields (null when corrupt)."""
    obj = is_json_object(F.col("value"))
    rec = F.when(obj, F.from_json("value", ALERT_SCHEMA))
    r = raw.select("line_id", (~obj).alias("corrupt"), rec.alias("_r"))
    return r.select("line_id", "corrupt", *[F.col("_r")[f].alias(f) for f in
                    ["alert_id", "chain", "level", "pool", "msg", "block_number", "block_timestamp"]],
                    F.col("_r.timestamp").alias("ts_field"))


def alert_lines_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines with a fixed schema; lines that are not JSON objects are flagged corrupt."""
    return parse_alerts(read_table(spark, data_dir, "alert_lines"))


def _integer_text(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))


ERROR_BUCKET = "error_bucket"
# Epoch values below this are seconds, others milliseconds.
SECONDS_LIMIT = 10_000_000_000


def day_buckets(raw: DataFrame, field: str = "block_timestamp") -> DataFrame:
    """``(line_id, bucket, line)``: the local day folder of each line by ``field``."""
    obj = is_json_object(F.col("value"))
    v = F.from_json("value", T.StructType([T.StructField(field, T.VariantType())]))[field]
    digits = F.when(json_is_string(v) & json_text(v).rlike(r"\A[0-9]+\z"), json_text(v).try_cast("long"))
    x = F.when(v.isNull() | F.is_variant_null(v), F.lit(0)).otherwise(F.coalesce(json_integer(v), digits))
    ms = F.when(x >= SECONDS_LIMIT, x).when(x >= -MAX_MILLIS // 1000, x * 1000)
    bucket = F.coalesce(day_key(ms), F.lit(ERROR_BUCKET))
    return raw.select("line_id", F.when(obj, bucket).otherwise(ERROR_BUCKET).alias("bucket"),
                      F.col("value").alias("line"))


def write_day_buckets(buckets: DataFrame, path: str) -> None:
    """Write lines as UTF-8 text under ``day=<bucket>/load=<name>`` folders, rolling files by size.

    Lines written before stay.  A load is named after its line ids, so writing it again leaves it once.
    """
    ids = buckets.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_id")).alias("ids")).first()
    name = f"{ids.n}-{(ids.ids or 0) & (1 << 64) - 1:016x}"
    rows = buckets.select(F.col("bucket").alias("day"), F.lit(name).alias("load"), "line")
    (rebalanced(rows, ["day"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("day", "load").text(path))


def read_day_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read day-bucketed alert text back as ``(bucket, line)``."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("day", T.StringType())])
    return spark.read.schema(schema).text(path).select(F.col("day").alias("bucket"),
                                                       F.col("value").alias("line"))


def alert_day_buckets(spark: SparkSession, data_dir: str, field: str = "block_timestamp",
                      out_dir: str | None = None) -> DataFrame:
    """Write alert lines into day folders chosen from a seconds-or-milliseconds time field."""
    use_job_settings(spark)
    b = day_buckets(read_table(spark, data_dir, "alert_lines"), field)
    write_day_buckets(b, out_dir or new_run_dir(spark, "alert_day_buckets"))
    return b


def alert_event_times(raw: DataFrame) -> DataFrame:
    """Event time from ``block_timestamp``, else ``timestamp``, as epoch seconds."""
    obj = is_json_object(F.col("value"))
    t = F.from_json("value", ALERT_TIME_TEXT)
    secs = F.coalesce(_integer_text(t["block_timestamp"]), _integer_text(t["timestamp"]))
    return raw.where(obj).select("line_id", F.timestamp_seconds(F.when(secs.between(-MAX_MILLIS // 1000, MAX_MILLIS // 1000), secs)).alias("event_time"))


def alert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each parsable alert line, for watermarking downstream streams."""
    return alert_event_times(read_table(spark, data_dir, "alert_lines"))


def with_event_watermark(df: DataFrame, delay: str, column: str = "event_time") -> DataFrame:
    """Declare event time with a tolerated disorder, for streaming reads."""
    return df.withWatermark(column, delay)


def pool_event_times(pools: DataFrame) -> DataFrame:
    """Event time of each liquidity batch: its first window's start, by list position."""
    w = F.col("windows")
    first_start = F.get(w, 0)["window_start_time"]
    return pools.select("batch_id", "pool", event_time(first_start).alias("event_time"),
                        F.when(w.isNotNull(), F.size(w)).cast("int").alias("n_windows"))


def pool_window_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time and window count of each liquidity batch, for watermarking."""
    return pool_event_times(read_table(spark, data_dir, "pool_windows"))


# Reference SQL (DuckDB): alert lines with typed fields.
ALERT_ROWS_SQL = """
WITH m AS (
  SELECT line_id, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM alert_lines)
SELECT line_id, NOT is_obj AS corrupt,
       CASE WHEN is_obj AND json_type(value, '$.alert_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(value, '$.alert_id') AS BIGINT) END AS alert_id,
       CASE WHEN is_obj THEN json_extract_string(value, '$.chain') END AS chain,
       CASE WHEN is_obj THEN json_extract_string(value, '$.level') END AS level,
       CASE WHEN is_obj THEN json_extract_string(value, '$.pool') END AS pool,
       CASE WHEN is_obj THEN json_extract_string(value, '$.msg') END AS msg,
       CASE WHEN is_obj AND json_type(value, '$.block_number') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(value, '$.block_number') AS BIGINT) END AS block_number,
       CASE WHEN is_obj AND json_type(value, '$.block_timestamp') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(value, '$.block_timestamp') AS BIGINT) END AS block_timestamp,
       CASE WHEN is_obj AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(value, '$.timestamp') AS BIGINT) END AS ts_field
FROM m
"""

# Reference SQL (DuckDB): event time of each liquidity batch from its first window.
POOL_EVENT_TIMES_SQL = """
SELECT batch_id, pool, make_timestamp(windows[1].window_start_time * 1000) AS event_time,
       CAST(len(windows) AS INTEGER) AS n_windows
FROM pool_windows
"""


# Reference SQL (DuckDB): day folder of each alert line by its block timestamp.
DAY_BUCKETS_SQL = """
WITH m AS (
  SELECT line_id, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM alert_lines
), x AS (
  SELECT line_id, value, is_obj,
         CASE WHEN NOT is_obj THEN NULL
              WHEN json_extract_string(value, '$.block_timestamp') IS NULL THEN 0
              WHEN regexp_full_match(json_extract_string(value, '$.block_timestamp'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.block_timestamp') AS BIGINT) END AS x
  FROM m)
SELECT line_id,
       CASE WHEN NOT is_obj OR x IS NULL THEN 'error_bucket'
            ELSE strftime(make_timestamp((CASE WHEN x < 10000000000 THEN x * 1000 ELSE x END + 28800000) * 1000),
                          '%Y%m%d') END AS bucket,
       value AS line
FROM x
"""

# Reference SQL (DuckDB): alert event time in epoch seconds, block timestamp first.
ALERT_EVENT_TIMES_SQL = """
WITH m AS (
  SELECT line_id, value FROM alert_lines
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), t AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.block_timestamp'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.block_timestamp') AS BIGINT) END AS b,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.timestamp'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.timestamp') AS BIGINT) END AS s
  FROM m)
SELECT line_id, make_timestamp(coalesce(b, s) * 1000000) AS event_time FROM t
"""
