"""Sales analysis over the order feed: wide orders, fulfilment speed and province totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.json_text import text_to_long
from shopstream.functions.times import event_time, storable
from shopstream.operators.as_of import versions_at
from shopstream.operators.latest import latest_by
from shopstream.operators.quantiles import exact_quantiles
from shopstream.operators.scores import rank_score
from shopstream.plans.orders import ORDER_IMAGE_CTE, ORDER_MIRROR_SQL, order_mirror, order_rows
from shopstream.plans.sql_fragments import int_field, text_field
from shopstream.plans.users import USER_ROWS_SQL, user_rows
from shopstream.session import ensure_checkpoint_dir, use_job_settings
from shopstream.sources.change_feed import feed_changes, table_changes, valid_changes

# Order status codes.
UNPAID = "1001"
PAID_STATUSES = ("1002", "1004")
REFUND_STATUSES = ("1005", "1006")

AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"

CUSTOMER_COLUMNS = ["user_level", "gender", "birthday", "decade"]
PROVINCE_COLUMNS = ["province_name", "region_id"]
WIDE_COLUMNS = ["id", "seen_ms", "order_status", "total_amount", "create_time", "user_id", *CUSTOMER_COLUMNS,
                "province_id", *PROVINCE_COLUMNS]


def exact_amount(text: Column) -> Column:
    """Exact value of a plain number with at most two decimals; null for any other text."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(38,2)"))


def wall_clock_day(ms):
    """Date of an order's own time columns, which hold local wall-clock time encoded as if UTC."""
    return F.to_date(event_time(ms))


def province_versions(parsed: DataFrame) -> DataFrame:
    """Every stored state of every province: ``province_id``, name, region, time and order."""
    after = F.col("after")
    return table_changes(parsed, "base_province").where(after.isNotNull()).select(
        text_to_long(after["id"]).alias("province_id"), after["name"].alias("province_name"),
        after["region_id"].alias("region_id"), "ts_ms", "seq").where(F.col("province_id").isNotNull())


def wide_orders(parsed: DataFrame) -> DataFrame:
    """Current orders with customer and province as they stood at each order's first change.

    The changes of the three tables are stored once, as every part of the job reads them again.
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    parsed = valid_changes(parsed).where(F.col("table").isin("order_info", "user_info", "base_province")).select(
        "msg_id", "op", "before", "after", "table", "reason", "ts_ms", "seq").checkpoint()
    changes = order_rows(parsed)
    seen = changes.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("tm_ms").alias("seen_ms"))
    orders = order_mirror(changes).join(seen, "id")
    customers = user_rows(parsed).select(F.col("uid").alias("key"), F.col("ts_ms").alias("at"), "seq", *CUSTOMER_COLUMNS)
    provinces = province_versions(parsed).select(
        F.col("province_id").alias("key"), F.col("ts_ms").alias("at"), "seq", *PROVINCE_COLUMNS)
    orders = orders.withColumn("_uid", F.col("user_id").cast("string")).checkpoint()
    for key, versions, columns in (("_uid", customers, CUSTOMER_COLUMNS), ("province_id", provinces, PROVINCE_COLUMNS)):
        found = versions_at(orders.select(F.col(key).alias("key"), F.col("seen_ms").alias("at")), versions, "seq", columns)
        orders = orders.join(found, (orders[key] == found["key"]) & orders["seen_ms"].eqNullSafe(found["at"]), "left")
        orders = orders.drop("key", "at")
    return orders.select(*WIDE_COLUMNS)


def order_wide_fact(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Each current order with its customer's and province's attributes when the order appeared."""
    use_job_settings(spark)
    return wide_orders(feed_changes(spark, data_dir, changes))


def fulfilment_latency(orders: DataFrame) -> DataFrame:
    """Per day and status, how long orders took from creation to that status.

    An order reaches a status at its first ``operate_time`` there.  Times that no timestamp
    can hold count as missing.
    """
    steps = orders.where(F.col("id").isNotNull()).groupBy("id", "order_status").agg(
        F.min(storable(F.col("create_time"))).alias("created"), F.min(storable(F.col("operate_time"))).alias("reached"))
    # An order has few statuses, so its steps fit in one row.
    by_order = steps.groupBy("id").agg(
        F.min("created").alias("created"), F.collect_list(F.struct("order_status", "reached")).alias("steps"))
    reached = by_order.where(F.col("created").isNotNull()).select("created", F.explode("steps").alias("s")).select(
        wall_clock_day(F.col("s.reached")).alias("day"), "s.order_status",
        (F.col("s.reached") - F.col("created")).alias("latency")).where(
        F.col("latency").isNotNull() & (F.col("order_status") != UNPAID))
    found = exact_quantiles(reached, ["day", "order_status"], "latency", {"p50_ms": 50, "p90_ms": 90})
    return found.select("day", "order_status", F.col("n").alias("orders"), F.col("mean").alias("avg_ms"),
                        "p50_ms", "p90_ms")


def order_fulfilment_latency(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Mean, median and 90th percentile of the time orders take to reach each status, per day."""
    use_job_settings(spark)
    return fulfilment_latency(order_rows(feed_changes(spark, data_dir, changes)))


def province_sales(parsed: DataFrame) -> DataFrame:
    """Orders, buyers and exact order value per day and province.

    An amount that isn't a plain number with at most two decimals adds nothing.
    """
    orders = order_mirror(order_rows(parsed)).select(
        wall_clock_day(F.col("create_time")).alias("day"), "province_id", "user_id", "order_status",
        exact_amount(F.col("total_amount")).alias("value"))

    def total(*statuses: str):
        value = F.when(F.col("order_status").isin(*statuses), F.col("value")) if statuses else F.col("value")
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")

    sums = orders.groupBy("day", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"), total().alias("amount"),
        total(*PAID_STATUSES).alias("paid_amount"), total(*REFUND_STATUSES).alias("refund_amount"))
    names = latest_by(province_versions(parsed), ["province_id"], "seq", ["province_name"])
    return sums.join(names, "province_id", "left").select(
        "day", "province_id", "province_name", "orders", "buyers", "amount", "paid_amount", "refund_amount")


def province_sales_daily(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Daily orders, buyers, order value, paid value and refunded value per province."""
    use_job_settings(spark)
    return province_sales(feed_changes(spark, data_dir, changes))


# What each score of a buyer rates.
VALUE_SCORES = {"recency_score": "last_order_ms", "frequency_score": "orders", "monetary_score": "amount"}


def buyer_scores(orders: DataFrame) -> DataFrame:
    """Latest order, number of orders and amount per buyer of current paid orders, each scored from 1 to 5."""
    paid = orders.where(F.col("order_status").isin(*PAID_STATUSES) & F.col("user_id").isNotNull())
    ensure_checkpoint_dir(orders.sparkSession)
    buyers = paid.groupBy("user_id").agg(
        F.max("create_time").alias("last_order_ms"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(exact_amount(F.col("total_amount"))), F.lit(0)).cast("decimal(38,2)").alias("amount")).checkpoint()
    return buyers.select("*", *[rank_score(buyers, value).alias(name) for name, value in VALUE_SCORES.items()])


def user_value_scores(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they ordered."""
    use_job_settings(spark)
    return buyer_scores(order_mirror(order_rows(feed_changes(spark, data_dir, changes))))


_PROVINCES_CTE = f"""
provinces AS (
  SELECT {int_field("json_extract(value, '$.after')", 'id')} AS pid, json_extract_string(value, '$.after.name') AS name,
         json_extract_string(value, '$.after.region_id') AS region_id, ts_ms, file, pos, rw
  FROM valid WHERE tbl = 'base_province' AND json_type(value, '$.after') = 'OBJECT')"""

_CHANGE_DESC = "ts_ms DESC NULLS LAST, file DESC NULLS LAST, pos DESC NULLS LAST, rw DESC NULLS LAST"

# Reference SQL (DuckDB): time from creation to each later status.
FULFILMENT_LATENCY_SQL = f"""
WITH {ORDER_IMAGE_CTE},
o AS (SELECT {int_field('im', 'id')} AS id, {text_field('im', 'order_status')} AS order_status,
             {int_field('im', 'create_time')} AS create_time, {int_field('im', 'operate_time')} AS operate_time
      FROM order_msgs),
created AS (SELECT id, min(create_time) AS created FROM o WHERE id IS NOT NULL GROUP BY id),
reached AS (SELECT id, order_status, min(operate_time) AS reached FROM o WHERE order_status <> '1001' GROUP BY ALL),
t AS (SELECT CAST(make_timestamp(reached * 1000) AS DATE) AS day, order_status, reached - created AS latency
      FROM created JOIN reached USING (id) WHERE reached - created IS NOT NULL)
SELECT day, order_status, count(*) AS orders, avg(latency) AS avg_ms,
       quantile_disc(latency, 0.5) AS p50_ms, quantile_disc(latency, 0.9) AS p90_ms
FROM t GROUP BY ALL
"""

# Reference SQL (DuckDB): daily order value per province.
PROVINCE_SALES_SQL = f"""
WITH mirror AS ({ORDER_MIRROR_SQL}),
{ORDER_IMAGE_CTE}, {_PROVINCES_CTE},
names AS (SELECT pid, name FROM provinces
          QUALIFY row_number() OVER (PARTITION BY pid ORDER BY {_CHANGE_DESC}) = 1),
o AS (SELECT *, CAST(make_timestamp(create_time * 1000) AS DATE) AS day,
             CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                  THEN CAST(total_amount AS DECIMAL(38,2)) ELSE 0 END AS v FROM mirror)
SELECT day, province_id, any_value(name) AS province_name, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       sum(v) AS amount, coalesce(sum(v) FILTER (order_status IN ('1002', '1004')), 0) AS paid_amount,
       coalesce(sum(v) FILTER (order_status IN ('1005', '1006')), 0) AS refund_amount
FROM o LEFT JOIN names ON pid = province_id GROUP BY day, province_id
"""

# Reference SQL (DuckDB): current orders with the customer and province of their first moment.
WIDE_ORDERS_SQL = f"""
WITH mirror AS ({ORDER_MIRROR_SQL}),
labelled AS ({USER_ROWS_SQL}),
{ORDER_IMAGE_CTE},
order_seen AS (SELECT {int_field('im', 'id')} AS id, min(ts_ms) AS seen_ms FROM order_msgs GROUP BY 1),
{_PROVINCES_CTE},
o AS (SELECT m.*, seen_ms FROM mirror m JOIN order_seen USING (id)),
customer AS (
  SELECT o.id, u.user_level, u.gender, u.birthday, u.decade
  FROM o JOIN labelled u ON u.uid = CAST(o.user_id AS VARCHAR) JOIN valid v USING (msg_id)
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY coalesce(v.ts_ms <= seen_ms, false) DESC,
    CASE WHEN v.ts_ms <= seen_ms THEN -v.ts_ms ELSE v.ts_ms END,
    CASE WHEN v.ts_ms <= seen_ms THEN v.file END DESC, v.file,
    CASE WHEN v.ts_ms <= seen_ms THEN -v.pos ELSE v.pos END, CASE WHEN v.ts_ms <= seen_ms THEN -v.rw ELSE v.rw END) = 1),
province AS (
  SELECT o.id, p.name, p.region_id FROM o JOIN provinces p ON p.pid = o.province_id
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY coalesce(p.ts_ms <= seen_ms, false) DESC,
    CASE WHEN p.ts_ms <= seen_ms THEN -p.ts_ms ELSE p.ts_ms END,
    CASE WHEN p.ts_ms <= seen_ms THEN p.file END DESC, p.file,
    CASE WHEN p.ts_ms <= seen_ms THEN -p.pos ELSE p.pos END, CASE WHEN p.ts_ms <= seen_ms THEN -p.rw ELSE p.rw END) = 1)
SELECT o.id, seen_ms, order_status, total_amount, create_time, user_id, user_level, gender, birthday, decade,
       province_id, name AS province_name, region_id
FROM o LEFT JOIN customer c ON c.id = o.id LEFT JOIN province p ON p.id = o.id
"""

# Reference SQL (DuckDB): buyers scored by rank.
USER_VALUE_SQL = f"""
WITH mirror AS ({ORDER_MIRROR_SQL}),
buyers AS (
  SELECT user_id, max(create_time) AS last_order_ms, count(*) AS orders,
         sum(CASE WHEN regexp_full_match(total_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                  THEN CAST(total_amount AS DECIMAL(38,2)) ELSE 0 END) AS amount
  FROM mirror WHERE order_status IN ('1002', '1004') AND user_id IS NOT NULL GROUP BY user_id)
SELECT *, {', '.join(f"1 + 5 * (rank() OVER (ORDER BY {value} NULLS FIRST) - 1) // count(*) OVER () AS {name}"
                     for name, value in VALUE_SCORES.items())}
FROM buyers
"""
