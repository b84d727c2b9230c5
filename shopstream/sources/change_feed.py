"""The shared database change feed: parse, validate and quarantine.

Each message is a change envelope ``{op, before, after, source, ts_ms}``.  It is
parsed once; row images become ``map<string,string>`` (strings as they are,
numbers as their JSON text, JSON null as null) so every table of the feed shares
one schema and each job casts the fields it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.json_text import is_json_object, parse_once
from shopstream.functions.times import day_key
from shopstream.sinks.files import merge_partitioned
from shopstream.sources.tables import read_table, spread_small_input

VALID_OPS = ("c", "u", "d", "r")

IMAGE = T.MapType(T.StringType(), T.StringType())

SOURCE_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", IMAGE),
    T.StructField("after", IMAGE),
    T.StructField("source", SOURCE_SCHEMA),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("ddl", T.StringType()),
    T.StructField("databaseName", T.StringType()),
])

RAW_SCHEMA = "msg_id long, arrival_ts timestamp, value string"

# Type of ``seq``, the total order of changes.
SEQ_TYPE = T.StructType([
    T.StructField("ts_ms", T.LongType()), T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("row", T.IntegerType()),
])

REASON_NOT_OBJECT = "not_object"
REASON_BAD_OP = "bad_op"
REASON_NO_TABLE = "no_table"

PARSED_COLUMNS = ["msg_id", "arrival_ts", "value", "reason", "op", "before", "after",
                  "db", "table", "server_id", "file", "pos", "row", "src_ts_ms", "ts_ms",
                  "seq", "ddl", "database_name"]


def change_order(ts_ms: Column, file: Column, pos: Column, row: Column) -> Column:
    """Total order of changes: event time, then binlog file, position and row."""
    return F.struct(ts_ms.alias("ts_ms"), file.alias("file"), pos.alias("pos"), row.alias("row"))


def parse_changes(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``(msg_id, arrival_ts, value)`` messages into envelope columns.

    ``reason`` is null for a valid change, else the first failing test:
    ``not_object``, ``bad_op`` (op missing or not c/u/d/r, as for schema-change
    messages) or ``no_table`` (source.table missing or empty).  Columns named in
    ``keep`` are carried through unchanged.
    """
    obj = is_json_object(F.col("value"))
    env = F.when(obj, F.from_json(F.col("value"), ENVELOPE_SCHEMA))
    df = parse_once(raw.select("msg_id", "arrival_ts", "value", *keep), obj.alias("_obj"), env.alias("_env"))
    e = F.col("_env")
    op_ok = F.coalesce(e["op"].isin(*VALID_OPS), F.lit(False))
    table = e["source"]["table"]
    table_ok = F.coalesce(F.length(table) > 0, F.lit(False))
    reason = (F.when(~F.col("_obj"), REASON_NOT_OBJECT)
              .when(~op_ok, REASON_BAD_OP)
              .when(~table_ok, REASON_NO_TABLE))
    src = e["source"]
    return df.select(
        "msg_id", "arrival_ts", "value", reason.alias("reason"),
        e["op"].alias("op"), e["before"].alias("before"), e["after"].alias("after"),
        src["db"].alias("db"), table.alias("table"), src["server_id"].alias("server_id"),
        src["file"].alias("file"), src["pos"].alias("pos"), src["row"].alias("row"),
        src["ts_ms"].alias("src_ts_ms"), e["ts_ms"].alias("ts_ms"),
        change_order(e["ts_ms"], src["file"], src["pos"], src["row"]).alias("seq"),
        e["ddl"].alias("ddl"), e["databaseName"].alias("database_name"), *keep,
    )


def valid_changes(parsed: DataFrame) -> DataFrame:
    """Changes that passed every validity test."""
    return parsed.where(F.col("reason").isNull())


def table_changes(parsed: DataFrame, table: str) -> DataFrame:
    """Valid changes of one source table (the database name is not checked)."""
    return parsed.where(F.col("reason").isNull() & (F.col("table") == table))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Messages that cannot be processed, with the reason and the text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("msg_id", "reason", "value")


def read_raw_changes(spark: SparkSession, data_dir: str, table: str = "db_changes") -> DataFrame:
    """The stored feed as ``(msg_id, arrival_ts, value)``, spread over cores when small."""
    return spread_small_input(read_table(spark, data_dir, table).select("msg_id", "arrival_ts", "value"))


def read_changes(spark: SparkSession, data_dir: str, table: str = "db_changes") -> DataFrame:
    """The change feed parsed into envelope columns, invalid messages included."""
    return parse_changes(read_raw_changes(spark, data_dir, table))


# What ``store_changes`` keeps of a valid change, apart from its table and day.
STORED_COLUMNS = ["msg_id", "arrival_ts", "op", "before", "after", "db", "server_id", "file", "pos", "row",
                  "src_ts_ms", "ts_ms"]


def store_changes(parsed: DataFrame, path: str) -> None:
    """Add valid changes with their parsed row images to the store at ``path``, by table and local day.

    Jobs that take ``changes`` then read typed images of their own tables instead of parsing
    the whole feed.  Changes stored before stay; storing a message again leaves it once.
    """
    rows = valid_changes(parsed).select(*STORED_COLUMNS, "table", day_key(F.col("ts_ms")).alias("ds"))
    merge_partitioned(rows, path, ["table", "ds"], ["msg_id"])


def read_stored_changes(spark: SparkSession, path: str, days: Sequence[str] | None = None) -> DataFrame:
    """Stored changes in the shape of ``parse_changes``, without message texts.

    A job's own filter on ``table`` prunes folders, and so does a list of days (``yyyyMMdd``).
    """
    schema = parse_changes(spark.createDataFrame([], RAW_SCHEMA)).select(*STORED_COLUMNS, "table").schema
    rows = spark.read.schema(T.StructType([*schema, T.StructField("ds", T.StringType())])).option(
        "basePath", path).parquet(path)
    if days is not None:
        rows = rows.where(F.col("ds").isin(*days))
    return rows.select(*STORED_COLUMNS, "table", F.lit(None).cast("string").alias("reason"),
                       change_order(F.col("ts_ms"), F.col("file"), F.col("pos"), F.col("row")).alias("seq"))


def feed_changes(spark: SparkSession, data_dir: str, changes: DataFrame | None) -> DataFrame:
    """``changes`` when given (for example stored changes), else the raw feed, parsed."""
    return changes if changes is not None else read_changes(spark, data_dir)


def image(after: Column, before: Column) -> Column:
    """``after`` when present and non-empty, else ``before`` (deletes keep their image)."""
    return F.when(after.isNotNull() & (F.size(after) > 0), after).otherwise(before)
