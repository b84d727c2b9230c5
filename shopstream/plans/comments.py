"""Review comments: flat rows with rating names, the wide review fact, its audit
and text-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.json_text import text_to_long
from shopstream.functions.keys import row_key
from shopstream.functions.text import text_verdict
from shopstream.functions.times import day_key, event_time
from shopstream.operators.interval_join import interval_join
from shopstream.operators.lookup import broadcast_if_small
from shopstream.operators.numbering import number_rows
from shopstream.plans.feed import dedup_messages
from shopstream.plans.orders import order_rows
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, int_field, text_field
from shopstream.session import use_job_settings
from shopstream.sources.change_feed import feed_changes, parse_changes, read_raw_changes, table_changes
from shopstream.sources.tables import read_table

# Comments match order versions within this many milliseconds either side.
ORDER_WINDOW_MS = 60_000

COMMENT_INT_FIELDS = ("id", "user_id", "sku_id", "spu_id", "order_id", "create_time")

FLAT_COMMENT_COLUMNS = ["ts_ms", "db", "table", "server_id", "op", "id", "user_id", "sku_id",
                        "spu_id", "order_id", "create_time", "appraise", "commentTxt",
                        "nick_name", "dic_name"]

ORDER_INFO_COLUMNS = ["info_id", "info_user_id", "info_province_id", "info_order_status",
                      "info_total_amount", "info_create_time", "info_operate_time", "info_op",
                      "info_tm_ms"]

FACT_COLUMNS = FLAT_COMMENT_COLUMNS + ORDER_INFO_COLUMNS + ["ds"]


def dictionary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dictionary dimension as ``(rk, dic_name)``, broadcast when small."""
    dic = read_table(spark, data_dir, "dim_base_dic").select("rk", F.col("info.dic_name").alias("dic_name"))
    return broadcast_if_small(dic)


def comment_rows(parsed: DataFrame, dic_names: DataFrame | None) -> DataFrame:
    """One flat row per comment change with an ``after`` image (deletes are skipped),
    with the rating name looked up by the MD5 row key of ``appraise``."""
    c = table_changes(parsed, "comment_info").where(F.col("after").isNotNull())
    a = F.col("after")
    cols = [F.col("msg_id"), F.col("ts_ms"), F.col("db"), F.col("table"), F.col("server_id"),
            F.col("op")]
    cols += [text_to_long(a[f]).alias(f) for f in COMMENT_INT_FIELDS]
    cols += [a["appraise"].alias("appraise"), a["comment_txt"].alias("commentTxt"),
             a["nick_name"].alias("nick_name"), F.col("seq")]
    rows = c.select(*cols)
    if dic_names is None:
        return rows.withColumn("dic_name", F.lit(None).cast("string"))
    return with_rating_names(rows, dic_names)


def with_rating_names(rows: DataFrame, dic_names: DataFrame) -> DataFrame:
    """Add ``dic_name``, looked up by the MD5 row key of ``appraise``."""
    keyed = rows.withColumn("_rk", row_key(F.col("appraise")))
    return keyed.join(dic_names, keyed["_rk"] == dic_names["rk"], "left").drop("_rk", "rk")


def comment_flat_changes(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Flat comment rows with rating names, the left side of the review fact."""
    use_job_settings(spark)
    rows = comment_rows(feed_changes(spark, data_dir, changes), dictionary_names(spark, data_dir))
    return rows.select("msg_id", *FLAT_COMMENT_COLUMNS)


def order_versions(parsed: DataFrame) -> DataFrame:
    """Order changes renamed with the ``info_`` prefix, as the fact carries them."""
    o = order_rows(parsed)
    return o.select(
        F.col("id").alias("info_id"), F.col("user_id").alias("info_user_id"),
        F.col("province_id").alias("info_province_id"),
        F.col("order_status").alias("info_order_status"),
        F.col("total_amount").alias("info_total_amount"),
        F.col("create_time").alias("info_create_time"),
        F.col("operate_time").alias("info_operate_time"),
        F.col("op").alias("info_op"), F.col("tm_ms").alias("info_tm_ms"),
        event_time(F.col("tm_ms")).alias("_o_time"))


def review_fact(comments: DataFrame, orders: DataFrame, window_ms: int = ORDER_WINDOW_MS,
                watermark: str | None = None) -> DataFrame:
    """Each comment joined to every version of its order within ``window_ms``.

    With ``watermark`` (a delay such as ``"3 seconds"``) both sides declare event
    time, so a streaming join drops rows behind the watermark and evicts state
    that can no longer match.
    """
    c = comments.withColumn("_c_time", event_time(F.col("ts_ms")))
    if watermark:
        c = c.withWatermark("_c_time", watermark)
        orders = orders.withWatermark("_o_time", watermark)
    joined = interval_join(c, orders, "order_id", "info_id", "_c_time", "_o_time",
                           -window_ms, window_ms)
    return joined.withColumn("ds", day_key(F.col("ts_ms"))).select(*FACT_COLUMNS)


def build_comment_fact(parsed: DataFrame, dic_names: DataFrame | None,
                       watermark: str | None = None) -> DataFrame:
    """Review fact from a parsed feed and a dictionary lookup table."""
    return review_fact(comment_rows(parsed, dic_names), order_versions(parsed), watermark=watermark)


def comment_fact(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Wide review fact: comments x order versions within one minute, rating names added."""
    use_job_settings(spark)
    return build_comment_fact(feed_changes(spark, data_dir, changes), dictionary_names(spark, data_dir))


def comment_fact_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review fact over de-duplicated messages: redeliveries count once."""
    use_job_settings(spark)
    deduped = dedup_messages(read_raw_changes(spark, data_dir))
    return build_comment_fact(parse_changes(deduped), dictionary_names(spark, data_dir))


# Width of the time buckets used to spread one order's versions over tasks.
GAP_BUCKET_MS = 3_600_000


def nearest_order_gap(comments: DataFrame, orders: DataFrame, bucket_ms: int = GAP_BUCKET_MS) -> DataFrame:
    """Smallest |comment time - order version time| per comment, without pairing rows.

    A two-level as-of lookup in both directions.  Within each (order id, time
    bucket) the nearest version before and after a comment come from running
    last/first values, so one busy order is split over its time buckets.  A
    small table of per-bucket first and last version times, windowed per order
    id, supplies the nearest versions in earlier and later buckets.
    """
    c = comments.select(F.col("msg_id"), F.col("id"), F.col("order_id").alias("_k"),
                        F.col("ts_ms"), F.lit(None).cast("long").alias("_o_ts"))
    o = orders.where(F.col("id").isNotNull()).select(
        F.lit(None).cast("long").alias("msg_id"), F.lit(None).cast("long").alias("id"),
        F.col("id").alias("_k"), F.col("tm_ms").alias("ts_ms"), F.col("tm_ms").alias("_o_ts"))
    timeline = c.unionByName(o).where(F.col("_k").isNotNull()).withColumn(
        "_b", F.floor(F.col("ts_ms") / bucket_ms))
    # Order versions sort before comments at the same instant, so "before" includes ties.
    order_key = [F.col("ts_ms").asc_nulls_first(), F.col("msg_id").asc_nulls_first()]
    w = Window.partitionBy("_k", "_b").orderBy(*order_key)
    prev_in = F.last("_o_ts", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    next_in = F.first("_o_ts", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    local = timeline.where(F.col("msg_id").isNotNull() | F.col("_o_ts").isNotNull()).select(
        "*", prev_in.alias("_prev_in"), next_in.alias("_next_in")).where(F.col("msg_id").isNotNull())
    # Per (order id, bucket): first and last version time; comment buckets join with nulls.
    spans = o.select("_k", F.floor(F.col("ts_ms") / bucket_ms).alias("_b"), "ts_ms").groupBy("_k", "_b").agg(
        F.min("ts_ms").alias("_lo"), F.max("ts_ms").alias("_hi"), F.lit(True).alias("_has"))
    asked = c.select("_k", F.floor(F.col("ts_ms") / bucket_ms).alias("_b")).distinct()
    grid = asked.join(spans, ["_k", "_b"], "full")
    wb = Window.partitionBy("_k").orderBy(F.col("_b").asc_nulls_first())
    grid = grid.select(
        "_k", "_b",
        F.last("_hi", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_out"),
        F.first("_lo", ignorenulls=True).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("_next_out"))
    known = o.select("_k").distinct().withColumn("has_order", F.lit(True))
    t = local.join(grid, ["_k", "_b"], "left").join(known, "_k", "left")
    prev = F.coalesce("_prev_in", "_prev_out")
    nxt = F.coalesce("_next_in", "_next_out")
    gap = F.least(F.abs(F.col("ts_ms") - prev), F.abs(nxt - F.col("ts_ms")))
    return t.select("msg_id", "id", F.col("_k").alias("order_id"), "ts_ms",
                    F.coalesce("has_order", F.lit(False)).alias("has_order"), gap.alias("nearest_gap_ms"))


def comment_orphans(spark: SparkSession, data_dir: str, window_ms: int = ORDER_WINDOW_MS,
                    changes: DataFrame | None = None) -> DataFrame:
    """Comments that matched no order version within the window, and why."""
    use_job_settings(spark)
    parsed = feed_changes(spark, data_dir, changes)
    comments = comment_rows(parsed, None)
    gaps = nearest_order_gap(comments, order_rows(parsed))
    no_key = comments.where(F.col("order_id").isNull()).select(
        "msg_id", "id", "order_id", "ts_ms", F.lit("no_order").alias("reason"),
        F.lit(None).cast("long").alias("nearest_gap_ms"))
    # A comment with a null event time can match nothing; its gap stays null.
    orphan = gaps.where(~F.col("has_order") | F.col("nearest_gap_ms").isNull()
                        | (F.col("nearest_gap_ms") > window_ms))
    keyed = orphan.select(
        "msg_id", "id", "order_id", "ts_ms",
        F.when(F.col("has_order"), "out_of_range").otherwise("no_order").alias("reason"),
        F.when(F.col("has_order"), F.col("nearest_gap_ms")).alias("nearest_gap_ms"))
    return keyed.unionByName(no_key)


def comment_daily_ratings(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Review messages and distinct comments per local day and rating code."""
    use_job_settings(spark)
    rows = comment_rows(feed_changes(spark, data_dir, changes), dictionary_names(spark, data_dir))
    r = rows.select(day_key(F.col("ts_ms")).alias("ds"), "appraise", "dic_name", "id")
    return r.groupBy("ds", "appraise").agg(
        F.first("dic_name", ignorenulls=True).alias("dic_name"),
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("comments"))


def comment_text_verdicts(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Verdict (empty, blank, not_allowed, valid) of every review text."""
    use_job_settings(spark)
    rows = comment_rows(feed_changes(spark, data_dir, changes), None)
    return rows.select("msg_id", text_verdict(F.col("commentTxt")).alias("verdict"))


def comment_text_screen(spark: SparkSession, data_dir: str, changes: DataFrame | None = None) -> DataFrame:
    """Counts of review texts per verdict, with distinct comment ids."""
    use_job_settings(spark)
    rows = comment_rows(feed_changes(spark, data_dir, changes), None)
    v = rows.select("id", text_verdict(F.col("commentTxt")).alias("verdict"))
    return v.groupBy("verdict").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct("id").alias("comments"))


# Share of review texts that receive a planted word, in millionths.
PLANT_SHARE_PPM = 200_000
DEFAULT_PLANT_SEED = 7


def plant_words(rows: DataFrame, lexicon: DataFrame, seed: int = DEFAULT_PLANT_SEED,
                share_ppm: int = PLANT_SHARE_PPM) -> DataFrame:
    """Append ``"," + word`` to a seeded pseudo-random share of non-null texts.

    Row choice and word index both come from ``xxhash64`` of the seed and the
    message position, so the result is repeatable and independent of
    partitioning.  Every lexicon row (as stored) is equally likely; an empty
    lexicon plants nothing.  The lexicon is numbered by ranges and broadcast when small.
    """
    lex = number_rows(lexicon.select("word"), "word").withColumnRenamed("_number", "_idx")
    n = lexicon.select(F.count(F.lit(1))).scalar()
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("msg_id"), F.lit("row")), F.lit(1_000_000)) < share_ppm
    idx = F.when((n > 0) & F.col("commentTxt").isNotNull() & pick,
                 F.pmod(F.xxhash64(F.lit(seed), F.col("msg_id"), F.lit("word")), n))
    r = rows.select("msg_id", "commentTxt", idx.alias("_want"))
    j = r.join(broadcast_if_small(lex), r["_want"] == lex["_idx"], "left")
    out = F.when(F.col("word").isNotNull(), F.concat(F.col("commentTxt"), F.lit(","), F.col("word"))
                 ).otherwise(F.col("commentTxt"))
    return j.select("msg_id", "commentTxt", F.col("word").alias("planted"), out.alias("commentTxt_out"))


def comment_word_plant(spark: SparkSession, data_dir: str, seed: int = DEFAULT_PLANT_SEED,
                       changes: DataFrame | None = None) -> DataFrame:
    """Seeded augmentation: about a fifth of review texts get a lexicon word appended."""
    use_job_settings(spark)
    rows = comment_rows(feed_changes(spark, data_dir, changes), None)
    return plant_words(rows, read_table(spark, data_dir, "lexicon_words"), seed)


_COMMENT_CTE = CHANGE_ENVELOPE_CTE + f""",
comments AS (
  SELECT msg_id, ts_ms, db, tbl, server_id, op, ds, json_extract(value, '$.after') AS a
  FROM valid WHERE tbl = 'comment_info' AND json_type(value, '$.after') = 'OBJECT'
), flat AS (
  SELECT c.msg_id, c.ts_ms, c.db, c.tbl AS "table", c.server_id, c.op,
         {', '.join(int_field('c.a', f) + ' AS ' + f for f in COMMENT_INT_FIELDS)},
         {text_field('c.a', 'appraise')} AS appraise, {text_field('c.a', 'comment_txt')} AS "commentTxt",
         {text_field('c.a', 'nick_name')} AS nick_name, d.info.dic_name AS dic_name, c.ds
  FROM comments c LEFT JOIN dim_base_dic d ON d.rk = md5({text_field('c.a', 'appraise')})
)"""

# Reference SQL (DuckDB): flat comment rows with rating names.
COMMENT_ROWS_SQL = f"""
WITH {_COMMENT_CTE}
SELECT msg_id, {', '.join('"commentTxt"' if c == 'commentTxt' else ('"table"' if c == 'table' else c) for c in FLAT_COMMENT_COLUMNS)}
FROM flat
"""

# Reference SQL (DuckDB): comments x order versions within one minute.
REVIEW_FACT_SQL = f"""
WITH {_COMMENT_CTE},
orders AS (
  SELECT op, ts_ms,
         CASE WHEN json_type(value, '$.after') = 'OBJECT' AND json_extract_string(value, '$.after') <> '{{}}'
              THEN json_extract(value, '$.after') ELSE json_extract(value, '$.before') END AS im
  FROM valid WHERE tbl = 'order_info'
), o AS (
  SELECT {int_field('im', 'id')} AS info_id, {int_field('im', 'user_id')} AS info_user_id,
         {int_field('im', 'province_id')} AS info_province_id,
         {text_field('im', 'order_status')} AS info_order_status,
         {text_field('im', 'total_amount')} AS info_total_amount,
         {int_field('im', 'create_time')} AS info_create_time,
         {int_field('im', 'operate_time')} AS info_operate_time, op AS info_op, ts_ms AS info_tm_ms
  FROM orders)
SELECT f.ts_ms, f.db, f."table", f.server_id, f.op, f.id, f.user_id, f.sku_id, f.spu_id, f.order_id,
       f.create_time, f.appraise, f."commentTxt", f.nick_name, f.dic_name, o.info_id, o.info_user_id,
       o.info_province_id, o.info_order_status, o.info_total_amount, o.info_create_time,
       o.info_operate_time, o.info_op, o.info_tm_ms, f.ds
FROM flat f JOIN o ON o.info_id = f.order_id
 AND o.info_tm_ms BETWEEN f.ts_ms - 60000 AND f.ts_ms + 60000
"""

_VERDICT_SQL = (
    """CASE WHEN "commentTxt" IS NULL OR "commentTxt" = '' THEN 'empty'
            WHEN regexp_full_match("commentTxt", '[\\x00-\\x20]+') THEN 'blank'
            WHEN regexp_full_match("commentTxt", '[\\x{4E00}-\\x{9FA5}A-Za-z0-9\\[\\]\\-_+{}:：“<>`?!—·~@#$%\\^&*()、，。；‘【】！￥…（）"]+') THEN 'valid'
            ELSE 'not_allowed' END""")

# Reference SQL (DuckDB): review text verdicts.
TEXT_VERDICTS_SQL = f"""
WITH {_COMMENT_CTE}
SELECT msg_id, {_VERDICT_SQL} AS verdict
FROM flat
"""


# Reference SQL (DuckDB): comments with no order version within one minute.
ORPHAN_COMMENTS_SQL = f"""
WITH {_COMMENT_CTE},
o AS (
  SELECT {int_field("CASE WHEN json_type(value, '$.after') = 'OBJECT' AND json_extract_string(value, '$.after') <> '{{}}' THEN json_extract(value, '$.after') ELSE json_extract(value, '$.before') END", 'id')} AS oid,
         ts_ms AS tm
  FROM valid WHERE tbl = 'order_info'),
pairs AS (
  SELECT f.msg_id, f.id, f.order_id, f.ts_ms, o.oid, o.tm
  FROM flat f LEFT JOIN o ON o.oid = f.order_id)
SELECT msg_id, id, order_id, ts_ms,
       CASE WHEN count(oid) = 0 THEN 'no_order' ELSE 'out_of_range' END AS reason,
       CASE WHEN count(oid) > 0 THEN min(abs(ts_ms - tm)) END AS nearest_gap_ms
FROM pairs GROUP BY msg_id, id, order_id, ts_ms
HAVING NOT coalesce(bool_or(tm BETWEEN ts_ms - 60000 AND ts_ms + 60000), false)
"""


# Reference SQL (DuckDB): review messages and comments per day and rating code.
DAILY_RATINGS_SQL = f"""
WITH {_COMMENT_CTE}
SELECT ds, appraise, any_value(dic_name) AS dic_name, count(*) AS messages, count(DISTINCT id) AS comments
FROM flat GROUP BY ds, appraise
"""

# Reference SQL (DuckDB): review texts per verdict.
TEXT_SCREEN_SQL = f"""
WITH {_COMMENT_CTE}, v AS (SELECT id, {_VERDICT_SQL} AS verdict FROM flat)
SELECT verdict, count(*) AS rows, count(DISTINCT id) AS comments FROM v GROUP BY verdict
"""


# Reference SQL (DuckDB): the review fact over the first delivery of each message text.
REVIEW_FACT_ONCE_SQL = REVIEW_FACT_SQL.replace(
    "  FROM db_changes\n",
    "  FROM (SELECT * FROM db_changes QUALIFY row_number() OVER (PARTITION BY value ORDER BY msg_id) = 1)\n", 1)
