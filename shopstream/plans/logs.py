"""App-log jobs: dirty split, new-visitor repair, routing and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.json_text import json_integer, json_is_object, json_is_string, json_text
from shopstream.functions.text import strip_unicode_space
from shopstream.functions.times import epoch_millis, storable
from shopstream.operators.log_routes import ROUTE_DIRTY, corrected_common, route_records, route_sizes
from shopstream.operators.visitor import first_visits, repair_new_flags, repair_new_flags_ttl
from shopstream.plans.sql_fragments import APP_LOG_CTE
from shopstream.session import ensure_checkpoint_dir, new_run_dir, use_job_settings
from shopstream.sources.app_logs import land_app_logs, read_landed_logs, read_logs, valid_logs


def _logs(spark: SparkSession, data_dir: str, logs: DataFrame | None) -> DataFrame:
    """Parsed logs: ``logs`` when given (for example landed logs), else the stored raw table."""
    return logs if logs is not None else read_logs(spark, data_dir)


def app_log_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw logs once, land them by local day and read the typed columns back."""
    use_job_settings(spark)
    path = out_dir or new_run_dir(spark, "app_log_landing")
    land_app_logs(read_logs(spark, data_dir), path)
    return read_landed_logs(spark, path).drop("rec")


def log_dirty_split(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Every log row with ``reason``: null when processable, else the first failing test."""
    use_job_settings(spark)
    return _logs(spark, data_dir, logs).select("value", "arrival_ts", "reason")


def visitor_flag_repair(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Every valid log with its new-visitor flag corrected and the remembered first day."""
    use_job_settings(spark)
    fixed = repair_new_flags(valid_logs(_logs(spark, data_dir, logs)))
    return fixed.select("mid", "ts", "arrival_ts", "is_new_in", "is_new_out", "first_day")


# Lifetime of a remembered first-visit day, in event-time milliseconds.
DEFAULT_VISITOR_TTL_MS = 86_400_000


def visitor_flag_repair_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = DEFAULT_VISITOR_TTL_MS,
                            logs: DataFrame | None = None) -> DataFrame:
    """Flag correction with a first-visit memory that expires ``ttl_ms`` after it was written."""
    use_job_settings(spark)
    ensure_checkpoint_dir(spark)
    # Stored once without the parsed records, as the repair reads its rows several times.
    rows = valid_logs(_logs(spark, data_dir, logs)).select("mid", "ts", "arrival_ts", "value", "is_new_in", "day").checkpoint()
    fixed = repair_new_flags_ttl(rows, ttl_ms)
    return fixed.select("mid", "ts", "arrival_ts", "is_new_in", "is_new_out", "state_day")


def device_first_seen(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Remembered first-visit day, first row and row count of every device."""
    use_job_settings(spark)
    return first_visits(valid_logs(_logs(spark, data_dir, logs)))


def split_logs(parsed: DataFrame, first_days: DataFrame | None = None) -> DataFrame:
    """Dirty rows plus the routed rows of corrected records:
    ``(route, mid, ts, is_new, value)``.

    All rows pass through one left join with the first-visit days.  Dirty rows
    carry a key spread by a hash of their text and a condition that never
    matches, so they neither gather in one task nor need a separate pass.
    """
    firsts = first_days if first_days is not None else first_visits(valid_logs(parsed)).select("mid", "first_day")
    f = firsts.select(F.col("mid").alias("_f_mid"), "first_day")
    valid = F.col("reason").isNull()
    spread = F.concat(F.lit("dirty:"), F.xxhash64("value", "arrival_ts").cast("string"))
    rows = parsed.withColumn("_key", F.when(valid, F.col("mid")).otherwise(spread))
    j = rows.join(f, (rows["_key"] == f["_f_mid"]) & rows["reason"].isNull(), "left")
    fixed = F.when(F.col("is_new_in") == "1",
                   F.when(F.col("day") == F.col("first_day"), "1").otherwise("0")).otherwise(F.col("is_new_in"))
    reset = (F.col("is_new_in") == "1") & (fixed == "0")
    recs = j.select(F.col("reason").isNotNull().alias("_dirty"), F.col("value").alias("_raw"),
                    F.when(valid, F.col("mid")).alias("mid"), F.when(valid, F.col("ts")).alias("ts"),
                    F.when(valid, fixed).alias("is_new"), "rec",
                    corrected_common(F.col("rec.common"), reset).alias("common_out"))
    routed = route_records(recs, dirty=F.col("_dirty"), raw="_raw")
    return routed.select("route", "mid", "ts", "is_new", "value")


def route_repaired(parsed: DataFrame, fixed: DataFrame) -> DataFrame:
    """Route valid rows whose flags are already repaired (``is_new_out``), plus dirty rows."""
    reset = (F.col("is_new_in") == "1") & (F.col("is_new_out") == "0")
    recs = fixed.select("mid", "ts", F.col("is_new_out").alias("is_new"), "rec",
                        corrected_common(F.col("rec.common"), reset).alias("common_out"))
    routed = route_records(recs).select("route", "mid", "ts", "is_new", "value")
    dirty = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(ROUTE_DIRTY).alias("route"), F.lit(None).cast("string").alias("mid"),
        F.lit(None).cast("long").alias("ts"), F.lit(None).cast("string").alias("is_new"), "value")
    return dirty.unionByName(routed)


def app_log_split(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Dirty, error, start, display, action and page rows of the cleaned, corrected logs."""
    use_job_settings(spark)
    return split_logs(_logs(spark, data_dir, logs))


def daily_new_visitors(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Distinct new devices per day before and after the flag repair, and active devices.

    The repaired flag depends only on device and day, so rows are reduced to one per
    device and day before they meet the first-visit days: a busy device costs no more
    than any other.
    """
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    seen = v.groupBy("day", "mid").agg(F.max(F.col("is_new_in") == "1").alias("_new"))
    kept = F.col("_new") & (F.col("day") == F.col("first_day"))
    return seen.join(first_visits(v).select("mid", "first_day"), "mid").groupBy("day").agg(
        F.count_if("_new").alias("new_raw"), F.count_if(kept).alias("new_repaired"),
        F.count(F.lit(1)).alias("active"))


def daily_active_devices(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Exact distinct devices and rows per day and channel (two-level aggregation)."""
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    per_device = v.groupBy("day", "ch", "mid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_device.groupBy("day", "ch").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_rows").cast("long").alias("rows"))


# Sketch size for approximate distinct counts: 2^14 registers, about 0.8% error.
HLL_LG_K = 14


def daily_active_devices_approx(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Estimated distinct devices per day and channel from mergeable HLL sketches.

    Sketches of micro-batches or days can be stored and combined with
    ``hll_union_agg`` instead of recounting.
    """
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    sk = v.groupBy("day", "ch").agg(F.hll_sketch_agg("mid", HLL_LG_K).alias("_sketch"))
    return sk.select("day", "ch", F.hll_sketch_estimate("_sketch").cast("double").alias("devices_est"))


def log_route_counts(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Rows and distinct devices per day and output route of the log split."""
    use_job_settings(spark)
    valid = F.col("reason").isNull()
    r = _logs(spark, data_dir, logs).select(
        F.when(valid, F.col("day")).alias("day"), F.when(valid, F.col("mid")).alias("mid"),
        F.inline(route_sizes(F.col("rec"), ~valid))).where(F.col("rows") > 0)
    return r.groupBy("day", "route").agg(F.sum("rows").alias("rows"), F.count_distinct("mid").alias("devices"))


# Logs reaching the broker this much later than their event time count as late.
LATE_LOG_MS = 60_000


def log_late_arrivals(spark: SparkSession, data_dir: str, late_ms: int = LATE_LOG_MS,
                      logs: DataFrame | None = None) -> DataFrame:
    """Per day: valid logs, those reaching the broker late or early, and the worst lag."""
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    lag = (epoch_millis(F.col("arrival_ts")) - storable(F.col("ts"))).alias("lag")
    r = v.select("day", lag)
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_ms, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("ahead_rows"),
        F.max("lag").alias("max_lag_ms"))


def search_keyword_counts(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """Searches and distinct devices per keyword, ignoring case and edge white space."""
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    page = F.col("rec.page")
    item = F.try_variant_get(page, "$.item", "variant")
    is_kw = (F.try_variant_get(page, "$.item_type", "string") == "keyword") & json_is_string(item)
    # Letters are mapped one by one: the two whose lower case depends on context or takes two letters go first.
    kw = F.lower(F.translate(strip_unicode_space(json_text(item)), "\u03a3\u0130", "\u03c3i"))
    r = v.where(F.coalesce(is_kw, F.lit(False))).select(kw.alias("keyword"), "mid").where(
        F.length("keyword") > 0)
    return r.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"),
                                    F.count_distinct("mid").alias("devices"))


def error_code_daily_counts(spark: SparkSession, data_dir: str, logs: DataFrame | None = None) -> DataFrame:
    """App errors per day and error code, with devices and the longest message."""
    use_job_settings(spark)
    v = valid_logs(_logs(spark, data_dir, logs))
    err = F.col("rec.err")
    e = v.where(json_is_object(err)).select(
        "day", json_integer(F.try_variant_get(err, "$.error_code", "variant")).alias("error_code"),
        "mid", F.length(json_text(F.try_variant_get(err, "$.msg", "variant"))).alias("_chars"))
    return e.groupBy("day", "error_code").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("mid").alias("devices"),
        F.max("_chars").cast("int").alias("max_msg_chars"))


def top_devices_by_rows(spark: SparkSession, data_dir: str, n: int = 10, logs: DataFrame | None = None) -> DataFrame:
    """The ``n`` devices with most valid rows, with their share of all valid rows."""
    use_job_settings(spark)
    counts = valid_logs(_logs(spark, data_dir, logs)).groupBy("mid").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col("mid").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("mid").asc()))
    return top.select(rank.cast("int").alias("rank"), "mid", "rows",
                      (F.col("rows") / total).cast("double").alias("share"))


# Reference SQL (DuckDB): every log row with its validity reason.
DIRTY_SPLIT_SQL = f"""
WITH {APP_LOG_CTE}
SELECT value, arrival_ts, reason FROM checked
"""

_FIRSTS_CTE = APP_LOG_CTE + """,
firsts AS (
  SELECT mid,
         first(CASE WHEN is_new_in = '1' THEN day ELSE day - 1 END ORDER BY arrival_ts, ts, value) AS first_day,
         first(ts ORDER BY arrival_ts, ts, value) AS first_ts,
         first(arrival_ts ORDER BY arrival_ts, ts, value) AS first_arrival_ts,
         count(*) AS rows
  FROM valid_logs GROUP BY mid
)"""

# Reference SQL (DuckDB): first-visit day and counts per device.
FIRST_VISITS_SQL = f"""
WITH {_FIRSTS_CTE}
SELECT mid, first_day, first_ts, first_arrival_ts, rows FROM firsts
"""

# Reference SQL (DuckDB): repaired new-visitor flags.
REPAIRED_FLAGS_SQL = f"""
WITH {_FIRSTS_CTE}
SELECT v.mid, v.ts, v.arrival_ts, v.is_new_in,
       CASE WHEN v.is_new_in = '1' THEN CASE WHEN v.day = f.first_day THEN '1' ELSE '0' END
            ELSE v.is_new_in END AS is_new_out,
       f.first_day
FROM valid_logs v JOIN firsts f USING (mid)
"""

# Reference SQL (DuckDB): exact active devices per day and channel.
ACTIVE_DEVICES_SQL = f"""
WITH {APP_LOG_CTE}
SELECT day, ch, count(DISTINCT mid) AS devices, count(*) AS rows FROM valid_logs GROUP BY day, ch
"""

# Reference SQL (DuckDB): broker lateness per day.
LATE_ARRIVALS_SQL = f"""
WITH {APP_LOG_CTE},
lagged AS (SELECT day, epoch_ms(arrival_ts) - ts AS lag FROM valid_logs)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE lag > 60000) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS ahead_rows, max(lag) AS max_lag_ms
FROM lagged GROUP BY day
"""

# Reference SQL (DuckDB): the ten busiest devices.
TOP_DEVICES_SQL = f"""
WITH {APP_LOG_CTE},
counts AS (SELECT mid, count(*) AS rows FROM valid_logs GROUP BY mid)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, mid) AS INTEGER) AS rank, mid, rows,
       rows / (SELECT sum(rows) FROM counts) AS share
FROM counts ORDER BY rows DESC, mid LIMIT 10
"""


# Reference SQL (DuckDB): daily new devices before and after the repair.
DAILY_NEW_VISITORS_SQL = f"""
WITH r AS ({REPAIRED_FLAGS_SQL.replace("SELECT v.mid, v.ts,", "SELECT v.mid, v.day, v.ts,", 1)})
SELECT day, count(DISTINCT mid) FILTER (WHERE is_new_in = '1') AS new_raw,
       count(DISTINCT mid) FILTER (WHERE is_new_out = '1') AS new_repaired,
       count(DISTINCT mid) AS active
FROM r GROUP BY day
"""

# Reference SQL (DuckDB): app errors per day and error code.
ERROR_CODES_SQL = f"""
WITH {APP_LOG_CTE}
SELECT day,
       CASE WHEN json_type(value, '$.err.error_code') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(value, '$.err.error_code') AS BIGINT) END AS error_code,
       count(*) AS errors, count(DISTINCT mid) AS devices,
       CAST(max(length(json_extract_string(value, '$.err.msg'))) AS INTEGER) AS max_msg_chars
FROM valid_logs WHERE json_type(value, '$.err') = 'OBJECT'
GROUP BY ALL
"""

# Reference SQL (DuckDB): searches and devices per normalised keyword.
KEYWORDS_SQL = f"""
WITH {APP_LOG_CTE},
k AS (
  SELECT mid, lower(regexp_replace(json_extract_string(value, '$.page.item'),
                    '^[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')) AS keyword
  FROM valid_logs
  WHERE json_extract_string(value, '$.page.item_type') = 'keyword' AND json_type(value, '$.page.item') = 'VARCHAR')
SELECT keyword, count(*) AS searches, count(DISTINCT mid) AS devices FROM k WHERE keyword <> '' GROUP BY keyword
"""
