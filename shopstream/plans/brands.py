"""Value of carted products per brand, at the prices of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.json_text import text_to_long
from shopstream.operators.as_of import versions_at
from shopstream.operators.latest import latest_by
from shopstream.plans.carts import CART_TABLE_SQL, cart_changes, cart_rows, merge_cart_changes
from shopstream.plans.sales import exact_amount
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, int_field
from shopstream.session import use_job_settings
from shopstream.sources.change_feed import feed_changes, table_changes


def product_versions(parsed: DataFrame) -> DataFrame:
    """Every stored state of every product: ``key``, ``at``, ``seq``, its price and brand id."""
    after = F.col("after")
    return table_changes(parsed, "sku_info").where(after.isNotNull()).select(
        text_to_long(after["id"]).alias("key"), F.col("ts_ms").alias("at"), "seq",
        exact_amount(after["price"]).alias("price"), text_to_long(after["tm_id"]).alias("tm_id")).where(F.col("key").isNotNull())


def brand_names(parsed: DataFrame) -> DataFrame:
    """Latest name of every brand."""
    after = F.col("after")
    names = table_changes(parsed, "base_trademark").where(after.isNotNull()).select(
        text_to_long(after["id"]).alias("brand_id"), after["tm_name"].alias("brand"), "seq")
    return latest_by(names.where(F.col("brand_id").isNotNull()), ["brand_id"], "seq", ["brand"])


def brand_cart_value(parsed: DataFrame) -> DataFrame:
    """Lines, units, value and ordered value of the cart table per day and brand.

    A cart row has the price and brand that its product had at the row's time, or first had if it
    appeared later.  Rows without a product or a plain price add no value.
    """
    carts = cart_rows(merge_cart_changes(cart_changes(parsed))).select("ds", "ts_ms", "sku_id", "sku_num", "is_ordered")
    moments = carts.select(F.col("sku_id").alias("key"), F.col("ts_ms").alias("at"))
    products = versions_at(moments, product_versions(parsed), "seq", ["price", "tm_id"])
    lines = carts.join(products, (F.col("sku_id") == F.col("key")) & F.col("ts_ms").eqNullSafe(F.col("at")), "left")
    value = F.try_multiply(F.col("price"), F.col("sku_num").cast("decimal(10,0)"))

    def total(part):
        return F.coalesce(F.sum(part), F.lit(0)).cast("decimal(38,2)")

    sums = lines.groupBy("ds", "tm_id").agg(
        F.count(F.lit(1)).alias("cart_lines"), F.sum("sku_num").cast("long").alias("units"),
        total(value).alias("cart_value"), total(F.when(F.col("is_ordered") == 1, value)).alias("ordered_value"))
    return sums.join(brand_names(parsed), F.col("tm_id") == F.col("brand_id"), "left").select(
        "ds", "tm_id", "brand", "cart_lines", "units", "cart_value", "ordered_value")


def brand_cart_value_daily(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Daily value of carted and ordered products per brand."""
    use_job_settings(spark)
    return brand_cart_value(feed_changes(spark, data_dir, changes))


# Reference SQL (DuckDB): daily cart value per brand.
BRAND_CART_VALUE_SQL = f"""
WITH carts AS ({CART_TABLE_SQL}),
{CHANGE_ENVELOPE_CTE},
images AS (SELECT tbl, json_extract(value, '$.after') AS a, ts_ms, file, pos, rw FROM valid
           WHERE json_type(value, '$.after') = 'OBJECT'),
products AS (
  SELECT {int_field('a', 'id')} AS pid, {int_field('a', 'tm_id')} AS tm_id, json_extract_string(a, '$.price') AS price, ts_ms AS since,
         row_number() OVER (ORDER BY ts_ms, file, pos, rw) AS n
  FROM images WHERE tbl = 'sku_info'),
brands AS (SELECT {int_field('a', 'id')} AS bid, json_extract_string(a, '$.tm_name') AS brand FROM images WHERE tbl = 'base_trademark'
           QUALIFY row_number() OVER (PARTITION BY bid ORDER BY ts_ms DESC, file DESC, pos DESC, rw DESC) = 1),
lines AS (
  SELECT c.*, p.tm_id, CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN CAST(price AS DECIMAL(18,2)) * sku_num ELSE 0 END AS v
  FROM carts c LEFT JOIN products p ON pid = sku_id
  QUALIFY row_number() OVER (PARTITION BY c.id, c.ds ORDER BY coalesce(since <= ts_ms, false) DESC, CASE WHEN since <= ts_ms THEN -n ELSE n END) = 1)
SELECT ds, tm_id, any_value(brand) AS brand, count(*) AS cart_lines, sum(sku_num) AS units, sum(v) AS cart_value,
       coalesce(sum(v) FILTER (is_ordered = 1), 0) AS ordered_value
FROM lines LEFT JOIN brands ON bid = tm_id GROUP BY ds, tm_id
"""
