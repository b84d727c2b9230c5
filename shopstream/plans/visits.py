"""How people use the app: visits of a device, and the way from display to order per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.json_text import json_integer, json_is_object, json_is_string, json_text, text_to_long
from shopstream.functions.times import local_date
from shopstream.plans.carts import CART_TABLE_SQL, build_cart_table
from shopstream.plans.sql_fragments import APP_LOG_CTE
from shopstream.session import use_job_settings
from shopstream.sources.app_logs import read_logs, valid_logs

# A device that is silent for longer than this starts a new visit.
VISIT_GAP_MS = 1_800_000

CART_ADD = "cart_add"
DETAIL_PAGE = "good_detail"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _text_is(v: Column, name: str, text: str) -> Column:
    """True when a field of a parsed JSON value is exactly this string."""
    return F.coalesce(json_is_string(_field(v, name)) & (json_text(_field(v, name)) == text), F.lit(False))


def device_visits(valid: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit: a device's logs without a silence of more than ``gap_ms``.

    Rows of a device within one slot of ``gap_ms`` always belong together.  So they are combined
    first, before the shuffle, and only slots are put in order: a busy device costs no more than
    the time it covers.  Logs with the same text count once.
    """
    page, page_id = F.col("rec.page"), _field(F.col("rec.page"), "page_id")
    adds = F.size(F.filter("rec.actions", lambda a: _text_is(a, "action_id", CART_ADD)))
    rows = valid.select(
        "value", "mid", "ts", json_is_object(page).alias("is_page"),
        F.when(json_is_object(page) & json_is_string(page_id), json_text(page_id)).alias("page_id"),
        F.when(F.col("rec.actions").isNotNull(), adds).otherwise(0).alias("adds"),
        json_is_object(F.col("rec.err")).alias("is_error")).distinct()
    # Times too small for a slot's start all fall into one slot, the null one.
    slot = F.try_subtract(F.col("ts"), F.pmod(F.col("ts"), F.lit(gap_ms)))
    at_page = F.when(F.col("is_page"), F.struct("ts", "value"))
    slots = rows.groupBy("mid", slot.alias("slot")).agg(
        F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"), F.count(F.lit(1)).alias("logs"),
        F.count_if("is_page").alias("pages"), F.min_by("page_id", at_page).alias("entry_page"),
        F.max_by("page_id", at_page).alias("exit_page"), F.sum("adds").alias("cart_adds"),
        F.count_if("is_error").alias("errors"))
    by_time = Window.partitionBy("mid").orderBy("start_ms")
    silence = F.try_subtract(F.col("start_ms"), F.lag("end_ms").over(by_time))
    # No silence can be told for the first slot, or when it exceeds 64 bits.
    slots = slots.withColumn("_starts", F.when(silence <= gap_ms, 0).otherwise(1))
    slots = slots.withColumn("_visit", F.sum("_starts").over(by_time))
    at_page = F.when(F.col("pages") > 0, F.col("start_ms"))
    return slots.groupBy("mid", "_visit").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("logs").alias("logs"),
        F.sum("pages").alias("pages"), F.min_by("entry_page", at_page).alias("entry_page"),
        F.max_by("exit_page", at_page).alias("exit_page"), F.sum("cart_adds").alias("cart_adds"),
        F.sum("errors").alias("errors")).drop("_visit")


def app_visits(spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS, logs: DataFrame | None = None) -> DataFrame:
    """Visits of every device with length, pages, entry, exit, cart additions and errors.

    ``logs`` replaces the stored raw logs, for example by landed ones.
    """
    use_job_settings(spark)
    return device_visits(valid_logs(logs if logs is not None else read_logs(spark, data_dir)), gap_ms)


FUNNEL_STEPS = ["displays", "detail_views", "cart_adds", "cart_lines", "ordered_lines"]


def product_log_steps(valid: DataFrame) -> DataFrame:
    """``(day, sku_id)`` with one count per funnel step seen in the app, one row per log entry about a product."""
    def entry(v: Column, step: str) -> Column:
        item = _field(v, "item")
        digits = F.when(json_is_string(item) & json_text(item).rlike(r"\A[0-9]+\z"), json_text(item))
        return F.struct(F.lit(step).alias("step"), F.coalesce(json_integer(item), text_to_long(digits)).alias("sku_id"))

    def about_product(v: Column) -> Column:
        return _text_is(v, "item_type", "sku_id")

    page = F.col("rec.page")
    none = F.array().cast("array<struct<step:string,sku_id:bigint>>")
    displays = F.transform(F.filter("rec.displays", about_product), lambda d: entry(d, "displays"))
    actions = F.transform(F.filter("rec.actions", lambda a: about_product(a) & _text_is(a, "action_id", CART_ADD)),
                          lambda a: entry(a, "cart_adds"))
    view = F.when(about_product(page) & _text_is(page, "page_id", DETAIL_PAGE), F.array(entry(page, "detail_views")))
    # Starts of the app have no display, action or page rows.
    started = F.col("rec.start").isNotNull() & ~F.coalesce(F.is_variant_null("rec.start"), F.lit(False))
    steps = F.concat(*[F.coalesce(part, none) for part in (displays, actions, view)])
    found = valid.where(~started).select("day", F.inline(steps))
    return found.select("day", "sku_id", *[F.when(F.col("step") == s, 1).otherwise(0).alias(s) for s in FUNNEL_STEPS])


def product_cart_steps(carts: DataFrame) -> DataFrame:
    """The same columns for every row of the cart table."""
    ordered = F.when(F.col("is_ordered") == 1, 1).otherwise(0)
    counts = {"cart_lines": F.lit(1), "ordered_lines": ordered}
    # All changes of a cart row are of its day, so its time tells the day too.
    return carts.select(local_date(F.col("ts_ms")).alias("day"), "sku_id",
                        *[counts.get(s, F.lit(0)).alias(s) for s in FUNNEL_STEPS])


def sku_funnel_daily(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Displays, detail views, cart additions, cart lines and ordered lines per day and product."""
    use_job_settings(spark)
    valid = valid_logs(logs if logs is not None else read_logs(spark, data_dir))
    steps = product_log_steps(valid).unionByName(product_cart_steps(build_cart_table(spark, data_dir)))
    # Product 0 stands for a missing one.
    known = steps.where(F.col("day").isNotNull() & (F.col("sku_id") != 0))
    return known.groupBy("day", "sku_id").agg(*[F.sum(s).cast("long").alias(s) for s in FUNNEL_STEPS])


# Reference SQL (DuckDB): visits of every device.
VISITS_SQL = f"""
WITH {APP_LOG_CTE},
r AS (SELECT DISTINCT value, mid, ts FROM valid_logs),
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, value) AS gap FROM r),
v AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > {VISIT_GAP_MS}) OVER (
        PARTITION BY mid ORDER BY ts, value ROWS UNBOUNDED PRECEDING) AS visit,
      json_type(value, '$.page') = 'OBJECT' AS is_page,
      CASE WHEN json_type(value, '$.page.page_id') = 'VARCHAR' THEN json_extract_string(value, '$.page.page_id') END AS page_id
      FROM gaps)
SELECT mid, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS logs, count(*) FILTER (is_page) AS pages,
       first(page_id ORDER BY ts, value) FILTER (is_page) AS entry_page,
       last(page_id ORDER BY ts, value) FILTER (is_page) AS exit_page,
       CAST(sum(len(list_filter(json_extract_string(value, '$.actions[*].action_id'), lambda x: x = 'cart_add'))) AS BIGINT) AS cart_adds,
       count(*) FILTER (json_type(value, '$.err') = 'OBJECT') AS errors
FROM v GROUP BY mid, visit
"""

# Reference SQL (DuckDB): the daily way from display to order per product.
SKU_FUNNEL_SQL = f"""
WITH {APP_LOG_CTE},
carts AS ({CART_TABLE_SQL}),
paged AS (SELECT value, day FROM valid_logs WHERE coalesce(json_type(value, '$.start'), 'NULL') = 'NULL'),
entries AS (
  SELECT day, 'display' AS kind, unnest(json_extract(value, '$.displays[*]')) AS e FROM paged
  UNION ALL SELECT day, 'cart_add', unnest(json_extract(value, '$.actions[*]')) FROM paged
  UNION ALL SELECT day, 'good_detail', json_extract(value, '$.page') FROM paged),
steps AS (
  SELECT day, kind, CASE WHEN regexp_full_match(json_extract_string(e, '$.item'), '-?[0-9]+')
                         THEN TRY_CAST(json_extract_string(e, '$.item') AS BIGINT) END AS sku_id, 0 AS ordered
  FROM entries WHERE json_extract_string(e, '$.item_type') = 'sku_id'
    AND (kind = 'display' OR kind = coalesce(json_extract_string(e, '$.action_id'), json_extract_string(e, '$.page_id')))
  UNION ALL SELECT CAST(strptime(ds, '%Y%m%d') AS DATE), 'line', sku_id, is_ordered FROM carts)
SELECT day, sku_id, count(*) FILTER (kind = 'display') AS displays, count(*) FILTER (kind = 'good_detail') AS detail_views,
       count(*) FILTER (kind = 'cart_add') AS cart_adds, count(*) FILTER (kind = 'line') AS cart_lines,
       count(*) FILTER (kind = 'line' AND ordered = 1) AS ordered_lines
FROM steps WHERE day IS NOT NULL AND sku_id <> 0 GROUP BY day, sku_id
"""
