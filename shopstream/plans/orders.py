"""Order changes: flat typed rows and the latest-state mirror."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.json_text import text_to_long
from shopstream.functions.times import day_key
from shopstream.operators.latest import latest_by
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, int_field, text_field
from shopstream.session import use_job_settings
from shopstream.sources.change_feed import feed_changes, image, table_changes

ORDER_INT_FIELDS = ("id", "user_id", "province_id")
ORDER_TEXT_FIELDS = ("order_status", "payment_way", "consignee", "consignee_tel", "out_trade_no",
                     "trade_body", "total_amount", "original_total_amount",
                     "activity_reduce_amount", "coupon_reduce_amount")
ORDER_TIME_FIELDS = ("create_time", "operate_time", "refundable_time")


def order_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per order change.  The image is ``after`` unless it is null or
    empty, so deletes keep their last image; ``tm_ms`` is the event time."""
    img = image(F.col("after"), F.col("before"))
    o = table_changes(parsed, "order_info").withColumn("_img", img)
    cols = [F.col("msg_id"), F.col("op"), F.col("ts_ms").alias("tm_ms")]
    cols += [text_to_long(F.col("_img")[f]).alias(f) for f in ORDER_INT_FIELDS]
    cols += [F.col("_img")[f].alias(f) for f in ORDER_TEXT_FIELDS]
    cols += [text_to_long(F.col("_img")[f]).alias(f) for f in ORDER_TIME_FIELDS]
    cols += [F.col("seq")]
    return o.select(*cols)


def order_flat_changes(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """One typed row per order change, deletes keeping their last image."""
    use_job_settings(spark)
    return order_rows(feed_changes(spark, data_dir, changes)).drop("seq")


LATEST_COLUMNS = ["id", "last_op", "tm_ms", "user_id", "province_id", "order_status",
                  "total_amount", "create_time", "operate_time"]


def order_mirror(orders: DataFrame) -> DataFrame:
    """Latest image per order id; ids whose latest change is a delete disappear."""
    o = orders.where(F.col("id").isNotNull()).withColumnRenamed("op", "last_op")
    latest = latest_by(o, ["id"], "seq", [c for c in LATEST_COLUMNS if c != "id"])
    return latest.where(F.col("last_op") != "d").select(*LATEST_COLUMNS)


def order_latest_state(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Mirror of orders: the latest image of each order, deleted orders removed."""
    use_job_settings(spark)
    return order_mirror(order_rows(feed_changes(spark, data_dir, changes)))


ORDER_IMAGE_CTE = CHANGE_ENVELOPE_CTE + """,
order_msgs AS (
  SELECT msg_id, op, ts_ms, file, pos, rw,
         CASE WHEN json_type(value, '$.after') = 'OBJECT' AND json_extract_string(value, '$.after') <> '{}'
              THEN json_extract(value, '$.after') ELSE json_extract(value, '$.before') END AS im
  FROM valid WHERE tbl = 'order_info'
)"""

# Reference SQL (DuckDB): one typed row per order change.
ORDER_ROWS_SQL = f"""
WITH {ORDER_IMAGE_CTE}
SELECT msg_id, op, ts_ms AS tm_ms,
       {', '.join(int_field('im', f) + ' AS ' + f for f in ORDER_INT_FIELDS)},
       {', '.join(text_field('im', f) + ' AS ' + f for f in ORDER_TEXT_FIELDS)},
       {', '.join(int_field('im', f) + ' AS ' + f for f in ORDER_TIME_FIELDS)}
FROM order_msgs
"""

# Reference SQL (DuckDB): the latest image per order id, deletes removed.
ORDER_MIRROR_SQL = f"""
WITH {ORDER_IMAGE_CTE},
typed AS (
  SELECT {int_field('im', 'id')} AS id, op AS last_op, ts_ms AS tm_ms,
         {int_field('im', 'user_id')} AS user_id, {int_field('im', 'province_id')} AS province_id,
         {text_field('im', 'order_status')} AS order_status, {text_field('im', 'total_amount')} AS total_amount,
         {int_field('im', 'create_time')} AS create_time, {int_field('im', 'operate_time')} AS operate_time,
         row_number() OVER (PARTITION BY {int_field('im', 'id')}
                            ORDER BY ts_ms DESC NULLS LAST, file DESC NULLS LAST, pos DESC NULLS LAST,
                                     rw DESC NULLS LAST) AS rn
  FROM order_msgs)
SELECT id, last_op, tm_ms, user_id, province_id, order_status, total_amount, create_time, operate_time
FROM typed WHERE rn = 1 AND id IS NOT NULL AND last_op <> 'd'
"""


def status_transitions(parsed: DataFrame) -> DataFrame:
    """Order updates that change ``order_status``, per local day and status pair.

    A redelivered message has the change position of the first one and counts once.
    """
    o = table_changes(parsed, "order_info").where(F.col("op") == "u")
    before, after = F.col("before")["order_status"], F.col("after")["order_status"]
    t = o.where(~before.eqNullSafe(after)).select(
        day_key(F.col("ts_ms")).alias("ds"), before.alias("from_status"), after.alias("to_status"),
        text_to_long(F.col("after")["id"]).alias("id"), "seq").distinct()
    return t.groupBy("ds", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("orders"))


def order_status_transitions(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Daily order status transitions (for example paid to shipped), with order counts."""
    use_job_settings(spark)
    return status_transitions(feed_changes(spark, data_dir, changes))


# Reference SQL (DuckDB): order status transitions per day.
STATUS_TRANSITIONS_SQL = f"""
WITH {CHANGE_ENVELOPE_CTE},
t AS (
  SELECT DISTINCT ds, ts_ms, file, pos, rw, json_extract_string(value, '$.before.order_status') AS from_status,
         json_extract_string(value, '$.after.order_status') AS to_status,
         {int_field("json_extract(value, '$.after')", 'id')} AS id
  FROM valid WHERE tbl = 'order_info' AND op = 'u')
SELECT ds, from_status, to_status, count(*) AS changes, count(DISTINCT id) AS orders
FROM t WHERE from_status IS DISTINCT FROM to_status GROUP BY ALL
"""
