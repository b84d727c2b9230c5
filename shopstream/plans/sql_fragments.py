"""DuckDB SQL building blocks for the reference queries kept beside each job.

The reference queries read the stored tables registered as views under their
own names and restate each job's result independently of Spark.  Local days use
the shop zone's fixed UTC+8 offset.
"""

VALID_OPS_SQL = "('c','u','d','r')"

# Every change message with its envelope fields and validity.
CHANGE_ENVELOPE_CTE = """
feed AS (
  SELECT msg_id, arrival_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM db_changes
), env AS (
  SELECT msg_id, arrival_ts, value, is_obj,
         CASE WHEN is_obj THEN json_extract_string(value, '$.op') END AS op,
         CASE WHEN is_obj THEN json_extract_string(value, '$.source.table') END AS tbl,
         CASE WHEN is_obj THEN json_extract_string(value, '$.source.db') END AS db,
         CASE WHEN is_obj THEN json_extract_string(value, '$.source.server_id') END AS server_id,
         CASE WHEN is_obj THEN json_extract_string(value, '$.source.file') END AS file,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(value, '$.source.pos') AS BIGINT) END AS pos,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(value, '$.source.row') AS INTEGER) END AS rw,
         CASE WHEN is_obj THEN TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM feed
), valid AS (
  SELECT *, strftime(make_timestamp((ts_ms + 28800000) * 1000), '%Y%m%d') AS ds
  FROM env WHERE is_obj AND op IN """ + VALID_OPS_SQL + """ AND coalesce(length(tbl), 0) > 0
)"""

# Every app log with validity reason, device, event time and local day.
APP_LOG_CTE = """
logs AS (
  SELECT value, arrival_ts,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM app_logs
), typed AS (
  SELECT value, arrival_ts, is_obj,
         CASE WHEN is_obj THEN json_type(value, '$.common.mid') END AS mid_t,
         CASE WHEN is_obj THEN json_extract_string(value, '$.common.mid') END AS mid_text,
         CASE WHEN is_obj THEN json_type(value, '$.ts') END AS ts_t,
         CASE WHEN is_obj THEN json_extract_string(value, '$.ts') END AS ts_text
  FROM logs
), checked AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'not_object'
                 WHEN mid_t IS DISTINCT FROM 'VARCHAR' OR mid_text = '' THEN 'no_mid'
                 WHEN ts_t IS NULL OR ts_t NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts' END AS reason
  FROM typed
), valid_logs AS (
  SELECT value, arrival_ts, mid_text AS mid, CAST(ts_text AS BIGINT) AS ts,
         json_extract_string(value, '$.common.is_new') AS is_new_in,
         json_extract_string(value, '$.common.ch') AS ch,
         CAST(make_timestamp((CAST(ts_text AS BIGINT) + 28800000) * 1000) AS DATE) AS day
  FROM checked WHERE reason IS NULL
)"""


def int_field(obj: str, field: str) -> str:
    """Integer held in a JSON field's text, else null."""
    t = f"json_extract_string({obj}, '$.{field}')"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def text_field(obj: str, field: str) -> str:
    """Text of a JSON field, strings unquoted."""
    return f"json_extract_string({obj}, '$.{field}')"
