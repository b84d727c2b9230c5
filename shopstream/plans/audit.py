"""Audit of the change feed: does each change start from the row that the change before it left?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.previous import with_previous
from shopstream.plans.feed import DISTINCT_MESSAGES_SQL, dedup_messages
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE
from shopstream.session import use_job_settings
from shopstream.sources.change_feed import parse_changes, read_raw_changes, valid_changes

ROW_EXISTS, ROW_MISSING, IMAGE_DIFFERS = "row_exists", "row_missing", "image_differs"


def chain_breaks(parsed: DataFrame) -> DataFrame:
    """Changes that contradict the change before them of the same table row, with the reason.

    A create needs no row, an update or delete needs one whose image equals its ``before``; a
    snapshot read fits anything.  A missing field equals a null one.  Changes without an id are left out.
    """
    row_id = F.when(F.col("after").isNotNull(), F.col("after")["id"]).otherwise(F.col("before")["id"])
    changes = valid_changes(parsed).select("msg_id", "table", row_id.alias("row_id"), "op", "before", "after", "seq")
    changes = with_previous(changes.where(F.col("row_id").isNotNull()), ["table", "row_id"], ["seq", "msg_id"],
                            ["msg_id", "op", "after"])
    none = F.create_map().cast("map<string,string>")
    left, start = F.coalesce(F.col("previous.after"), none), F.coalesce(F.col("before"), none)
    names = F.array_union(F.map_keys(left), F.map_keys(start))
    fields = F.array_sort(F.filter(names, lambda name: ~left[name].eqNullSafe(start[name])))
    gone = F.col("previous.op") == "d"
    reason = (F.when(F.col("op") == "r", None)
              .when(F.col("op") == "c", F.when(~gone, ROW_EXISTS))
              .when(gone, ROW_MISSING)
              .when(F.size("fields") > 0, IMAGE_DIFFERS))
    found = changes.where(F.col("previous").isNotNull()).withColumn("fields", fields).withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select(
        "msg_id", "table", "row_id", "op", "reason", F.col("previous.msg_id").alias("prev_msg_id"),
        F.when(F.col("reason") == IMAGE_DIFFERS, F.col("fields")).alias("fields"))


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost or contradictory changes of the feed; redelivered messages count once."""
    use_job_settings(spark)
    return chain_breaks(parse_changes(dedup_messages(read_raw_changes(spark, data_dir))))


# Reference SQL (DuckDB): changes that don't start from the row left by the change before.
CHAIN_BREAKS_SQL = f"""
WITH {CHANGE_ENVELOPE_CTE},
once AS ({DISTINCT_MESSAGES_SQL}),
images AS (
  SELECT msg_id, tbl, op, ts_ms, file, pos, rw,
         CASE WHEN json_type(value, '$.before') = 'OBJECT' THEN json_extract(value, '$.before') END AS b,
         CASE WHEN json_type(value, '$.after') = 'OBJECT' THEN json_extract(value, '$.after') END AS a
  FROM valid SEMI JOIN once USING (msg_id)),
ids AS (SELECT *, json_extract_string(CASE WHEN a IS NULL THEN b ELSE a END, '$.id') AS row_id FROM images),
chained AS (
  SELECT *, lag(msg_id) OVER w AS prev_msg_id, lag(op) OVER w AS prev_op, lag(a) OVER w AS prev_a
  FROM ids WHERE row_id IS NOT NULL
  WINDOW w AS (PARTITION BY tbl, row_id ORDER BY ts_ms NULLS FIRST, file NULLS FIRST, pos NULLS FIRST, rw NULLS FIRST, msg_id)),
compared AS (
  SELECT *, list_sort(list_filter(list_distinct(list_concat(coalesce(json_keys(prev_a), []), coalesce(json_keys(b), []))),
              lambda k: json_extract_string(prev_a, '$."' || k || '"') IS DISTINCT FROM json_extract_string(b, '$."' || k || '"'))) AS differing
  FROM chained WHERE prev_msg_id IS NOT NULL),
judged AS (
  SELECT *, CASE WHEN op = 'r' THEN NULL WHEN op = 'c' THEN CASE WHEN prev_op <> 'd' THEN 'row_exists' END
                 WHEN prev_op = 'd' THEN 'row_missing' WHEN len(differing) > 0 THEN 'image_differs' END AS reason
  FROM compared)
SELECT msg_id, tbl AS "table", row_id, op, reason, prev_msg_id,
       CASE WHEN reason = 'image_differs' THEN differing END AS fields
FROM judged WHERE reason IS NOT NULL
"""
