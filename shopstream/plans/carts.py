"""Cart lines: typed changes, the day-partitioned partial-update table, its
changelog, partition-pruned day reads and a daily summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.json_text import text_to_int, text_to_long
from shopstream.functions.times import day_key
from shopstream.operators.latest import column_sequences, partial_update_merge
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, int_field, text_field
from shopstream.session import ensure_checkpoint_dir, new_run_dir, path_exists, use_job_settings
from shopstream.sinks.files import write_partitioned
from shopstream.sources.change_feed import SEQ_TYPE, feed_changes

CART_COLUMNS = ["ts_ms", "is_ordered", "sku_num", "create_time", "user_id", "sku_id", "sku_name",
                "id", "operate_time", "ds"]
CART_KEY = ["id", "ds"]
MERGED_COLUMNS = [c for c in CART_COLUMNS if c not in CART_KEY]

CART_SCHEMA = T.StructType([
    T.StructField("ts_ms", T.LongType()), T.StructField("is_ordered", T.IntegerType()),
    T.StructField("sku_num", T.IntegerType()), T.StructField("create_time", T.LongType()),
    T.StructField("user_id", T.StringType()), T.StructField("sku_id", T.LongType()),
    T.StructField("sku_name", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("operate_time", T.LongType()), T.StructField("ds", T.StringType()),
])

# Stored form: the visible columns plus the winning change order of each merged column.
CART_STATE_SCHEMA = T.StructType(
    CART_SCHEMA.fields + [T.StructField(f"{c}__seq", SEQ_TYPE) for c in MERGED_COLUMNS])


def cart_changes(parsed: DataFrame) -> DataFrame:
    """Creates and updates of cart lines as typed rows; counts and ids default to 0."""
    c = parsed.where(F.col("reason").isNull() & (F.col("table") == "cart_info")
                     & F.col("op").isin("c", "u"))
    a = F.col("after")
    return c.select(
        "msg_id", "arrival_ts", "ts_ms",
        F.coalesce(text_to_int(a["is_ordered"]), F.lit(0)).alias("is_ordered"),
        F.coalesce(text_to_int(a["sku_num"]), F.lit(0)).alias("sku_num"),
        text_to_long(a["create_time"]).alias("create_time"),
        a["user_id"].alias("user_id"),
        F.coalesce(text_to_long(a["sku_id"]), F.lit(0)).cast("long").alias("sku_id"),
        a["sku_name"].alias("sku_name"),
        F.coalesce(text_to_long(a["id"]), F.lit(0)).cast("long").alias("id"),
        text_to_long(a["operate_time"]).alias("operate_time"),
        day_key(F.col("ts_ms")).alias("ds"), "seq")


def cart_change_rows(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Typed creates and updates of cart lines, the input of the cart table."""
    use_job_settings(spark)
    rows = cart_changes(feed_changes(spark, data_dir, changes))
    return rows.select("msg_id", *[c for c in CART_COLUMNS])


def merge_cart_changes(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Merge changes (and optionally a stored state) into one row per (id, ds).

    Each column keeps its latest non-null value by change order; the result
    keeps a per-column order so a later merge with newer changes gives the same
    answer as merging everything at once, whatever the arrival order.
    """
    rows = column_sequences(changes.select(*CART_COLUMNS, "seq"), "seq", MERGED_COLUMNS).drop("seq")
    if state is not None:
        rows = rows.unionByName(state)
    return partial_update_merge(rows, CART_KEY, MERGED_COLUMNS)


def cart_rows(state: DataFrame) -> DataFrame:
    """The visible cart table columns of a merged state."""
    return state.select(*CART_COLUMNS)


def build_cart_table(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """The merged cart table computed from the feed, without storing it."""
    return cart_rows(merge_cart_changes(cart_changes(feed_changes(spark, data_dir, changes))))


# Cart-id hash buckets within each day, so an upsert rewrites only the buckets it
# touches.  Part of the stored layout: fixed for the lifetime of a table.
CART_BUCKETS = 16

CART_STORED_SCHEMA = T.StructType(CART_STATE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


def cart_bucket(cart_id):
    return F.pmod(F.xxhash64(cart_id), F.lit(CART_BUCKETS)).cast("int")


def store_cart_state(state: DataFrame, path: str) -> None:
    """Write merged state under ``ds=<day>/bucket=<b>``; only the (day, bucket)
    partitions present in ``state`` are replaced."""
    write_partitioned(state.withColumn("bucket", cart_bucket(F.col("id"))), path, ["ds", "bucket"])


def touched_state(spark: SparkSession, path: str, changes: DataFrame) -> DataFrame:
    """Stored state of the (day, bucket) partitions that ``changes`` touch."""
    return touched_rows(read_cart_state(spark, path), changes)


def touched_rows(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of a stored state in the (day, bucket) partitions that ``changes`` touch.

    The touched days and buckets (a handful of days times ``CART_BUCKETS``)
    become partition filters, so other partitions are never read; the
    semi-join then keeps exactly the touched pairs.
    """
    keys = changes.select("ds", cart_bucket(F.col("id")).alias("bucket")).distinct()
    touched = keys.collect()
    days = sorted({r.ds for r in touched if r.ds is not None})
    buckets = sorted({r.bucket for r in touched})
    in_days = F.col("ds").isin(*days)
    if any(r.ds is None for r in touched):
        in_days = in_days | F.col("ds").isNull()
    stored = stored.where(in_days & F.col("bucket").isin(*buckets))
    keys = keys.select(F.col("ds").alias("_ds"), F.col("bucket").alias("_bucket"))
    same = F.col("ds").eqNullSafe(F.col("_ds")) & (F.col("bucket") == F.col("_bucket"))
    return stored.join(keys, same, "left_semi").drop("bucket")


def merged_with_stored(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """State of the touched (day, bucket) partitions after ``changes``, ready to replace them."""
    if not path_exists(spark, path):
        return merge_cart_changes(changes)
    ensure_checkpoint_dir(spark)
    return merge_cart_changes(changes, touched_state(spark, path, changes)).checkpoint()


def read_cart_table(spark: SparkSession, path: str, days: Sequence[str] | None = None) -> DataFrame:
    """Read the stored table; a day list becomes a partition filter on ``ds``."""
    state = read_cart_state(spark, path)
    if days is not None:
        state = state.where(F.col("ds").isin(*[str(d) for d in days]))
    return cart_rows(state)


def read_cart_state(spark: SparkSession, path: str) -> DataFrame:
    """The stored state with its per-column orders and bucket; ``ds`` stays text."""
    return spark.read.schema(CART_STORED_SCHEMA).option("basePath", path).parquet(path)


def cart_table(spark: SparkSession, data_dir: str, table_dir: str | None = None,
               changes: DataFrame | None = None) -> DataFrame:
    """Daily state of each cart line, stored partitioned by ds and read back."""
    use_job_settings(spark)
    path = table_dir or new_run_dir(spark, "cart_table")
    store_cart_state(merged_with_stored(spark, cart_changes(feed_changes(spark, data_dir, changes)), path), path)
    return read_cart_table(spark, path)


# Days read by default from the stored cart table.
DEFAULT_CART_DAYS = ("20251105", "20251106")


def cart_table_days(spark: SparkSession, data_dir: str, days: Sequence[str] = DEFAULT_CART_DAYS,
                    table_dir: str | None = None, changes: DataFrame | None = None) -> DataFrame:
    """Chosen days of the stored cart table, touching only their partitions."""
    use_job_settings(spark)
    path = table_dir or new_run_dir(spark, "cart_table")
    store_cart_state(merged_with_stored(spark, cart_changes(feed_changes(spark, data_dir, changes)), path), path)
    return read_cart_table(spark, path, days)


def cart_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, ordered lines, units and distinct users per day of the cart table."""
    use_job_settings(spark)
    t = build_cart_table(spark, data_dir)
    return t.groupBy("ds").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_ordered") == 1, 1)).alias("ordered_lines"),
        F.sum("sku_num").cast("long").alias("units"),
        F.count_distinct("user_id").alias("users"))


def running_cart_changes(changes: DataFrame, state: DataFrame) -> DataFrame:
    """What each change did to its row, taking changes one by one in the order of ``msg_id``.

    A change that starts a row gives ``+I`` with the new row, any other ``-U`` with the row before and
    ``+U`` with the row after, even when they are equal.  ``state`` holds the rows that were there before.
    """
    rows = column_sequences(changes.select("msg_id", *CART_COLUMNS, "seq"), "seq", MERGED_COLUMNS).drop("seq")
    merged = partial_update_merge(state, CART_KEY, MERGED_COLUMNS)
    rows = rows.unionByName(merged.withColumn("msg_id", F.lit(None).cast("long")))
    by_arrival = Window.partitionBy(*CART_KEY).orderBy(F.col("msg_id").asc_nulls_first())
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(f"{c}__seq", c))).over(so_far)[c].alias(c) for c in MERGED_COLUMNS]
    rows = rows.select("msg_id", *CART_KEY, F.struct(*latest).alias("_new"))
    rows = rows.withColumn("_old", F.lag("_new").over(by_arrival)).where(F.col("msg_id").isNotNull())
    rows = rows.select("msg_id", *CART_KEY, F.explode(_change_entries(F.col("_old"), F.col("_new"))).alias("_e"))
    return rows.select("msg_id", "_e.kind", *CART_KEY, *[F.col("_e.r")[c].alias(c) for c in MERGED_COLUMNS])


def _change_entries(old, new):
    """``+I`` for a new row, else the pair ``-U`` and ``+U``."""
    return F.when(old.isNull(), F.array(F.struct(F.lit("+I").alias("kind"), new.alias("r")))).otherwise(
        F.array(F.struct(F.lit("-U").alias("kind"), old.alias("r")), F.struct(F.lit("+U").alias("kind"), new.alias("r"))))


# Messages arriving at or after this instant are the "later" changes of the changelog.
DEFAULT_CHANGELOG_CUTOFF = "2025-11-06T16:00:00Z"

CHANGELOG_COLUMNS = ["kind", "id", "ds", "ts_ms", "is_ordered", "sku_num", "create_time",
                     "user_id", "sku_id", "sku_name", "operate_time"]


def merge_changelog(changes: DataFrame, cutoff) -> DataFrame:
    """Row changes caused by merging the changes that arrived at or after ``cutoff``.

    Only keys touched by those changes are recomputed: +I when the key is new,
    else -U with the old row and +U with the new one.
    """
    cutoff_ts = F.lit(cutoff).cast("timestamp")
    touched = changes.where(F.col("arrival_ts") >= cutoff_ts).select(*CART_KEY).distinct()
    scoped = changes.join(touched, CART_KEY, "left_semi")
    new = cart_rows(merge_cart_changes(scoped))
    old = cart_rows(merge_cart_changes(scoped.where(F.col("arrival_ts") < cutoff_ts)))
    values = [c for c in CHANGELOG_COLUMNS if c not in ("kind",) + tuple(CART_KEY)]
    n = new.select(*CART_KEY, F.struct(*values).alias("_new"))
    o = old.select(*CART_KEY, F.struct(*values).alias("_old"))
    j = n.join(o, CART_KEY, "left")
    entries = _change_entries(F.col("_old"), F.col("_new"))
    e = j.select(*CART_KEY, F.explode(entries).alias("_e"))
    return e.select(F.col("_e.kind").alias("kind"), *CART_KEY,
                    *[F.col("_e.r")[c].alias(c) for c in values]).select(*CHANGELOG_COLUMNS)


def cart_changelog(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CHANGELOG_CUTOFF,
                   changes: DataFrame | None = None) -> DataFrame:
    """Insert and update-pair rows caused by merging the changes that arrived after the cut-off."""
    use_job_settings(spark)
    return merge_changelog(cart_changes(feed_changes(spark, data_dir, changes)), cutoff)


_CART_CHANGES_CTE = CHANGE_ENVELOPE_CTE + f""",
cart_msgs AS (
  SELECT msg_id, arrival_ts, ts_ms, ds, file, pos, rw, json_extract(value, '$.after') AS a
  FROM valid WHERE tbl = 'cart_info' AND op IN ('c', 'u')
), changes AS (
  SELECT msg_id, arrival_ts, ts_ms, coalesce({int_field('a', 'is_ordered')}, 0)::INTEGER AS is_ordered,
         coalesce({int_field('a', 'sku_num')}, 0)::INTEGER AS sku_num,
         {int_field('a', 'create_time')} AS create_time, {text_field('a', 'user_id')} AS user_id,
         coalesce({int_field('a', 'sku_id')}, 0) AS sku_id, {text_field('a', 'sku_name')} AS sku_name,
         coalesce({int_field('a', 'id')}, 0) AS id, {int_field('a', 'operate_time')} AS operate_time, ds,
         row_number() OVER (ORDER BY ts_ms NULLS FIRST, file NULLS FIRST, pos NULLS FIRST, rw NULLS FIRST) AS seq
  FROM cart_msgs
)"""

# Reference SQL (DuckDB): typed cart changes.
CART_CHANGES_SQL = f"""
WITH {_CART_CHANGES_CTE}
SELECT msg_id, {', '.join(CART_COLUMNS)} FROM changes
"""

# Reference SQL (DuckDB): latest non-null value per column for each (id, ds).
CART_TABLE_SQL = f"""
WITH {_CART_CHANGES_CTE}
SELECT {', '.join(f'arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}' for c in MERGED_COLUMNS)}, id, ds
FROM changes GROUP BY id, ds
"""


CART_TABLE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CART_STORED_SCHEMA.fields)


def insert_cart_state_sql(spark: SparkSession, state: DataFrame, table: str, location: str) -> None:
    """Insert merged state through SQL: expose it as a view, create the day-partitioned
    table if absent, and overwrite only the days present in the view."""
    view = f"_{table}_batch"
    state.withColumn("bucket", cart_bucket(F.col("id"))).createOrReplaceTempView(view)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({CART_TABLE_DDL}) USING parquet "
              f"PARTITIONED BY (ds, bucket) LOCATION '{location}'")
    cols = ", ".join([f.name for f in CART_STORED_SCHEMA.fields if f.name not in ("ds", "bucket")]
                     + ["ds", "bucket"])
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (ds, bucket) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


# Reference SQL (DuckDB): daily activity of the merged cart table.
CART_DAILY_SUMMARY_SQL = f"""
WITH t AS ({CART_TABLE_SQL})
SELECT ds, count(*) AS lines, count(*) FILTER (WHERE is_ordered = 1) AS ordered_lines,
       CAST(sum(sku_num) AS BIGINT) AS units, count(DISTINCT user_id) AS users
FROM t GROUP BY ds
"""

_MERGE_SQL = ", ".join(f"arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in MERGED_COLUMNS)

# Reference SQL (DuckDB): changelog of merging the changes that arrived at or after the cut-off.
CART_CHANGELOG_SQL = f"""
WITH {_CART_CHANGES_CTE},
touched AS (SELECT DISTINCT id, ds FROM changes WHERE arrival_ts >= TIMESTAMPTZ '{DEFAULT_CHANGELOG_CUTOFF}'),
scoped AS (SELECT c.* FROM changes c JOIN touched USING (id, ds)),
new_state AS (SELECT id, ds, {_MERGE_SQL} FROM scoped GROUP BY id, ds),
old_state AS (SELECT id, ds, {_MERGE_SQL} FROM scoped
              WHERE arrival_ts < TIMESTAMPTZ '{DEFAULT_CHANGELOG_CUTOFF}' GROUP BY id, ds)
SELECT '+I' AS kind, n.* FROM new_state n ANTI JOIN old_state o USING (id, ds)
UNION ALL SELECT '-U', o.* FROM old_state o
UNION ALL SELECT '+U', n.* FROM new_state n SEMI JOIN old_state o USING (id, ds)
"""

# Reference SQL (DuckDB): the default days of the merged cart table.
CART_TABLE_DAYS_SQL = f"""
WITH t AS ({CART_TABLE_SQL})
SELECT * FROM t WHERE ds IN ({', '.join(repr(d) for d in DEFAULT_CART_DAYS)})
"""

_RUNNING_SQL = ", ".join(f"arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) OVER w AS {c}" for c in MERGED_COLUMNS)

# Reference SQL (DuckDB): what each cart change did to its row, one by one.
RUNNING_CART_CHANGES_SQL = f"""
WITH {_CART_CHANGES_CTE},
states AS (SELECT msg_id, id, ds, {_RUNNING_SQL} FROM changes WINDOW w AS (PARTITION BY id, ds ORDER BY msg_id)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY id, ds ORDER BY msg_id) AS n FROM states)
SELECT msg_id, CASE WHEN n = 1 THEN '+I' ELSE '+U' END AS kind, id, ds, {', '.join(MERGED_COLUMNS)} FROM numbered
UNION ALL
SELECT b.msg_id, '-U', a.id, a.ds, {', '.join('a.' + c for c in MERGED_COLUMNS)}
FROM numbered a JOIN numbered b ON a.id = b.id AND a.ds IS NOT DISTINCT FROM b.ds AND b.n = a.n + 1
"""
