"""Dimension sync: live routing configuration, routed changes, keyed cells, the
dimension tables themselves, deletes, history and the stored dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.keys import row_key
from shopstream.operators.config_fold import config_periods, in_force, latest_config
from shopstream.operators.latest import latest_by
from shopstream.operators.lookup import broadcast_if_small
from shopstream.plans.sql_fragments import CHANGE_ENVELOPE_CTE, VALID_OPS_SQL
from shopstream.session import new_run_dir, use_job_settings
from shopstream.sinks.files import rebalanced
from shopstream.sinks.versions import VersionedTables
from shopstream.sources.catalog import catalog_tables, drop_catalog_entry, register_parquet_table
from shopstream.sources.change_feed import SEQ_TYPE, read_changes, valid_changes
from shopstream.sources.config import (CONFIG_FIELDS, clean_config_changes, config_as_typed_rows,
                                       read_config, read_config_changes)
from shopstream.sources.tables import read_table, table_path


def config_bootstrap_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing configuration as typed rows with camel-case names."""
    return config_as_typed_rows(read_config(spark, data_dir))


def config_change_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each config change reduced to its op and the image that matters."""
    use_job_settings(spark)
    return clean_config_changes(read_config_changes(spark, data_dir))


def routing_periods(spark: SparkSession, data_dir: str, as_of_ms: int | None = None,
                    config: DataFrame | None = None) -> DataFrame:
    """Validity periods of the routing configuration, optionally only from changes up to a moment.

    ``config`` replaces the stored starting configuration, for example by one read from a database.
    """
    changes = read_config_changes(spark, data_dir)
    if as_of_ms is not None:
        changes = changes.where(F.col("ts_ms") <= as_of_ms)
    return config_periods(config if config is not None else read_config(spark, data_dir), changes)


def config_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing configuration in force after all changes."""
    use_job_settings(spark)
    return latest_config(routing_periods(spark, data_dir))


def config_routing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of every routing entry, to explain which changes each dimension got."""
    use_job_settings(spark)
    return routing_periods(spark, data_dir)


def table_actions(changes: DataFrame) -> DataFrame:
    """Store actions implied by parsed config changes: create ``after.sink_table``
    for c/r, drop ``before.sink_table`` for d, and drop then create for u."""
    old, new = F.col("before")["sink_table"], F.col("after")["sink_table"]
    first = F.struct(F.lit(1).alias("step"),
                     F.when(F.col("op").isin("d", "u"), "drop").otherwise("create").alias("action"),
                     F.when(F.col("op").isin("d", "u"), old).otherwise(new).alias("table_name"))
    second = F.struct(F.lit(2).alias("step"), F.lit("create").alias("action"), new.alias("table_name"))
    steps = F.when(F.col("op") == "u", F.array(first, second)).otherwise(F.array(first))
    e = changes.select("msg_id", "ts_ms", F.explode(steps).alias("_s"))
    return e.select("msg_id", F.col("_s.step").cast("int").alias("step"), F.col("_s.action").alias("action"),
                    F.col("_s.table_name").alias("table_name"), "ts_ms")


def dim_table_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and drop actions that config changes imply for the dimension store."""
    use_job_settings(spark)
    return table_actions(read_config_changes(spark, data_dir))


def initial_actions(config: DataFrame) -> DataFrame:
    """Create actions for the sink tables of the starting configuration, before any change."""
    return config.select(F.lit(0).cast("long").alias("msg_id"), F.lit(0).alias("step"),
                         F.lit("create").alias("action"), F.col("sink_table").alias("table_name"),
                         F.lit(None).cast("long").alias("ts_ms")).distinct()


def routed_changes(changes: DataFrame, periods: DataFrame) -> DataFrame:
    """Valid data changes whose table is configured at their event time, tagged with
    the sink table and the MD5 row key of the configured key field."""
    p = broadcast_if_small(periods.select(
        F.col("source_table"), "valid_from_ms", "valid_to_ms", "sink_table", "sink_row_key"))
    v = valid_changes(changes)
    j = v.join(p, (v["table"] == p["source_table"]) & in_force(p))
    key_text = F.when(F.col("after").isNotNull(), F.element_at("after", F.col("sink_row_key"))
                      ).otherwise(F.element_at("before", F.col("sink_row_key")))
    return j.select("msg_id", "source_table", "op", "ts_ms", "sink_table", "sink_row_key",
                    row_key(key_text).alias("rk"), "after", "seq")


ROUTED_COLUMNS = ["msg_id", "source_table", "op", "ts_ms", "sink_table", "sink_row_key", "rk"]


def routed_feed(spark: SparkSession, data_dir: str, as_of_ms: int | None = None,
                config: DataFrame | None = None) -> DataFrame:
    """Routed valid data changes, optionally only those up to ``as_of_ms``."""
    changes = read_changes(spark, data_dir)
    if as_of_ms is not None:
        changes = changes.where(F.col("ts_ms") <= as_of_ms)
    return routed_changes(changes, routing_periods(spark, data_dir, as_of_ms, config))


def dim_routed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data changes routed by the configuration in force at their event time."""
    use_job_settings(spark)
    return routed_feed(spark, data_dir).select(*ROUTED_COLUMNS)


def dimension_cells(routed: DataFrame) -> DataFrame:
    """One cell per field of each routed non-delete image (null fields included)."""
    r = routed.where((F.col("op") != "d") & F.col("after").isNotNull())
    return r.select("msg_id", "sink_table", "rk", "ts_ms", "seq",
                    F.explode("after").alias("column", "value"))


def dim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-key cells of routed non-delete changes, as the dimension store receives them."""
    use_job_settings(spark)
    cells = dimension_cells(routed_feed(spark, data_dir))
    return cells.select("msg_id", "column", "sink_table", "rk", "value", "ts_ms")


def dimension_rows(cells: DataFrame) -> DataFrame:
    """``(sink_table, rk, info)``: each cell keeps its value from the latest change.

    The per-cell ``max_by`` combines map-side, so a row changed very often never
    gathers in one task; a row then has one entry per column it ever had.
    """
    keyed = cells.where(F.col("rk").isNotNull())
    latest = keyed.groupBy("sink_table", "rk", "column").agg(
        F.max_by("value", "seq").alias("value"))
    return latest.groupBy("sink_table", "rk").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("info"))


def dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed dimension tables maintained from the change feed under live routing."""
    use_job_settings(spark)
    return dimension_rows(dimension_cells(routed_feed(spark, data_dir)))


def deleted_keys(routed: DataFrame) -> DataFrame:
    """``(sink_table, rk, deleted_ms)`` of keys whose latest routed change is a delete."""
    last = latest_by(routed.where(F.col("rk").isNotNull()), ["sink_table", "rk"], "seq", ["op", "ts_ms"])
    return last.where(F.col("op") == "d").select("sink_table", "rk", F.col("ts_ms").alias("deleted_ms"))


# Tables of a dimension store: one row per cell of a load, deleted keys, and dropped sink tables.
CELLS, DELETES, DROPS = "cells", "deletes", "drops"
CELLS_SCHEMA = T.StructType([
    T.StructField("rk", T.StringType()), T.StructField("column", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("seq", SEQ_TYPE), T.StructField("sink_table", T.StringType())])
DELETES_SCHEMA = T.StructType([
    T.StructField("sink_table", T.StringType()), T.StructField("rk", T.StringType()), T.StructField("deleted_ms", T.LongType())])
DROPS_SCHEMA = T.StructType([T.StructField("sink_table", T.StringType()), T.StructField("dropped_ms", T.LongType())])


def latest_cells(cells: DataFrame) -> DataFrame:
    """The latest value of every cell with its change order.  Drops and deletes that
    spare any change of a cell spare its latest, so older ones are never needed again."""
    return cells.where(F.col("rk").isNotNull()).groupBy("sink_table", "rk", "column").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")).select(*CELLS_SCHEMA.fieldNames())


def add_dimension_changes(spark: SparkSession, store: str, routed: DataFrame, actions: DataFrame) -> None:
    """Add one load of routed changes and table actions to the store, beside what earlier loads left.

    Only the load's own cells are written.  Loading a change again, or in another order, changes nothing.
    """
    drops = actions.where((F.col("action") == "drop") & F.col("table_name").isNotNull() & F.col("ts_ms").isNotNull())
    drops = drops.select(F.col("table_name").alias("sink_table"), F.col("ts_ms").alias("dropped_ms"))
    tables = VersionedTables(spark, store)
    tables.add({CELLS: (latest_cells(dimension_cells(routed)), ["sink_table"]), DROPS: (drops, [])})
    tables.merge(CELLS, CELLS_SCHEMA, ["sink_table"], latest_cells)


def delete_stored_keys(spark: SparkSession, keys: DataFrame, store: str) -> None:
    """Delete ``(sink_table, rk, deleted_ms)`` keys: their cells up to that moment no longer count,
    also when they are loaded again.  A key created later starts afresh."""
    VersionedTables(spark, store).add({DELETES: (keys.select(*DELETES_SCHEMA.fieldNames()), [])})


def read_dimension_store(spark: SparkSession, store: str, apply_drops: bool = False) -> DataFrame:
    """``(sink_table, rk, info)`` of every dimension in the store.

    With ``apply_drops`` a sink table holds only changes from its latest drop on, so one
    that was dropped and created again starts empty.
    """
    tables = VersionedTables(spark, store)
    cells, gone = tables.read(CELLS, CELLS_SCHEMA).alias("c"), tables.read(DELETES, DELETES_SCHEMA).alias("g")
    cells = cells.join(gone, (F.col("c.sink_table") == F.col("g.sink_table")) & (F.col("c.rk") == F.col("g.rk"))
                       & (F.col("c.seq.ts_ms") <= F.col("g.deleted_ms")), "left_anti")
    if apply_drops:
        # As many rows as there are sink tables that were ever dropped.
        last = tables.read(DROPS, DROPS_SCHEMA).groupBy("sink_table").agg(F.max("dropped_ms").alias("dropped_ms"))
        cells = cells.join(broadcast_if_small(last), "sink_table", "left")
        cells = cells.where(F.col("dropped_ms").isNull() | (F.col("seq.ts_ms") >= F.col("dropped_ms")))
    return dimension_rows(cells)


def write_dimensions(rows: DataFrame, folder: str) -> None:
    """Write each dimension to ``table=<sink table>`` in a new folder, for readers that want plain files."""
    rebalanced(rows.withColumn("table", F.col("sink_table")), ["table"]).write.partitionBy("table").parquet(folder)


def dim_apply_deletes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the dimensions, delete keys whose latest routed change is a delete, and read them back."""
    use_job_settings(spark)
    store = out_dir or new_run_dir(spark, "dim_apply_deletes")
    routed = routed_feed(spark, data_dir)
    add_dimension_changes(spark, store, routed, dim_table_actions(spark, data_dir))
    delete_stored_keys(spark, deleted_keys(routed), store)
    return read_dimension_store(spark, store)


def dim_sync_with_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored dimensions where config changes really drop sink tables; ``out_dir`` may hold earlier loads."""
    use_job_settings(spark)
    store = out_dir or new_run_dir(spark, "dim_sync_with_drops")
    add_dimension_changes(spark, store, routed_feed(spark, data_dir), dim_table_actions(spark, data_dir))
    return read_dimension_store(spark, store, apply_drops=True)


def dim_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per maintained dimension table."""
    use_job_settings(spark)
    return dim_sync(spark, data_dir).groupBy("sink_table").agg(
        F.count_distinct("rk").alias("row_count"))


# Default moment for historical dimension snapshots: 2025-11-06 00:00 in the shop's zone.
DEFAULT_SNAPSHOT_MS = 1762358400000


def dim_snapshot_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_SNAPSHOT_MS) -> DataFrame:
    """Dimension tables rebuilt only from config and data changes up to ``as_of_ms``."""
    use_job_settings(spark)
    return dimension_rows(dimension_cells(routed_feed(spark, data_dir, as_of_ms)))


DICTIONARY_TABLE = "dim_base_dic"


def flatten_dictionary(dic: DataFrame) -> DataFrame:
    """The dictionary with its ``info`` family flattened into columns."""
    return dic.select("rk", F.col("info.dic_name").alias("dic_name"),
                      F.col("info.parent_code").alias("parent_code"))


def dic_flatten(spark: SparkSession, data_dir: str, name: str = DICTIONARY_TABLE) -> DataFrame:
    """Register the stored dictionary in the catalog and read it flattened."""
    table = register_parquet_table(spark, name, table_path(data_dir, DICTIONARY_TABLE))
    if name not in catalog_tables(spark):
        raise RuntimeError(f"catalog table {name} was not registered")
    return flatten_dictionary(table)


def dic_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows for every rating code used by comments."""
    use_job_settings(spark)
    ch = valid_changes(read_changes(spark, data_dir))
    codes = ch.where(F.col("table") == "comment_info").select(
        row_key(F.col("after")["appraise"]).alias("rk")).where(F.col("rk").isNotNull()).distinct()
    dic = read_table(spark, data_dir, DICTIONARY_TABLE)
    return flatten_dictionary(dic.join(codes, "rk", "left_semi"))


def dic_first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` dictionary rows with the smallest row keys, one column per cell."""
    dic = flatten_dictionary(read_table(spark, data_dir, DICTIONARY_TABLE))
    return dic.orderBy("rk").limit(n).select(F.col("rk").alias("row_key"), "dic_name", "parent_code")




# Reference SQL (DuckDB): configuration rows with camel-case names.
CONFIG_ROWS_SQL = """
SELECT source_table AS "sourceTable", sink_table AS "sinkTable", sink_family AS "sinkFamily",
       sink_columns AS "sinkColumns", sink_row_key AS "sinkRowKey"
FROM dim_config
"""

# Reference SQL (DuckDB): config changes reduced to op and one image.
CLEAN_CONFIG_CHANGES_SQL = f"""
WITH m AS (
  SELECT msg_id, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM config_changes
), e AS (
  SELECT msg_id, json_extract_string(value, '$.op') AS op,
         TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         CASE WHEN json_extract_string(value, '$.op') = 'd' THEN json_extract(value, '$.before')
              ELSE json_extract(value, '$.after') END AS im
  FROM m WHERE is_obj)
SELECT msg_id, op, ts_ms, {', '.join(f"json_extract_string(im, '$.{f}') AS {f}" for f in CONFIG_FIELDS)}
FROM e WHERE op IN {VALID_OPS_SQL}
"""

# Reference SQL (DuckDB): the dictionary flattened.
FLAT_DICTIONARY_SQL = """
SELECT rk, info.dic_name AS dic_name, info.parent_code AS parent_code FROM dim_base_dic
"""

# Reference SQL (DuckDB): the first five dictionary rows by row key.
FIRST_DICTIONARY_ROWS_SQL = """
SELECT rk AS row_key, info.dic_name AS dic_name, info.parent_code AS parent_code
FROM dim_base_dic ORDER BY rk LIMIT 5
"""


def drop_keys(dims: DataFrame, keys: DataFrame) -> DataFrame:
    """Dimension rows without the ``(sink_table, rk)`` keys listed in ``keys``."""
    return dims.join(keys.select("sink_table", "rk").distinct(), ["sink_table", "rk"], "left_anti")


def lookup_keys(dims: DataFrame, keys: DataFrame) -> DataFrame:
    """Dimension rows for a table of ``(sink_table, rk)`` keys; unknown keys give nothing."""
    return dims.join(keys.select("sink_table", "rk").distinct(), ["sink_table", "rk"], "left_semi")


def apply_table_actions(spark: SparkSession, actions: DataFrame, location_root: str,
                        namespace: str | None = None, allow_drop: bool = False) -> list[str]:
    """Run the catalog statements implied by table actions, in change order.

    Creates register ``<sink_table>`` over its folder ``<location_root>/table=<sink_table>``
    and move an entry that is there already to that folder.  Drops remove only the catalog
    entry, never stored files, and only with ``allow_drop``; otherwise they are returned as
    skipped.  The action list is as long as the configuration's change history, so it is read
    on the driver.
    """
    done = []
    prefix = f"{namespace}." if namespace else ""
    for a in actions.where(F.col("table_name").isNotNull()).orderBy("ts_ms", "msg_id", "step").collect():
        name, location = f"{prefix}{a.table_name}", f"{location_root}/table={a.table_name}"
        if a.action == "create":
            stmt = f"CREATE TABLE IF NOT EXISTS {name} (rk STRING, info MAP<STRING, STRING>) USING parquet LOCATION '{location}'"
        elif allow_drop:
            drop_catalog_entry(spark, name)
            done.append(f"DROP TABLE {name}")
            continue
        else:
            done.append(f"-- skipped: DROP TABLE {name}")
            continue
        spark.sql(stmt)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        done.append(stmt)
    return done


# Reference SQL (DuckDB): dictionary rows of every rating code used by comments.
USED_DICTIONARY_ROWS_SQL = f"""
WITH {CHANGE_ENVELOPE_CTE},
codes AS (SELECT DISTINCT md5(json_extract_string(value, '$.after.appraise')) AS rk FROM valid
          WHERE tbl = 'comment_info' AND json_extract_string(value, '$.after.appraise') IS NOT NULL)
SELECT d.rk, d.info.dic_name AS dic_name, d.info.parent_code AS parent_code
FROM dim_base_dic d SEMI JOIN codes USING (rk)
"""


# Reference SQL (DuckDB): store actions implied by config changes.
TABLE_ACTIONS_SQL = f"""
WITH m AS (
  SELECT msg_id, value FROM config_changes
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), c AS (
  SELECT msg_id, json_extract_string(value, '$.op') AS op, TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS ts_ms,
         json_extract_string(value, '$.before.sink_table') AS old_t, json_extract_string(value, '$.after.sink_table') AS new_t
  FROM m)
SELECT msg_id, 1 AS step, CASE WHEN op IN ('d', 'u') THEN 'drop' ELSE 'create' END AS action,
       CASE WHEN op IN ('d', 'u') THEN old_t ELSE new_t END AS table_name, ts_ms
FROM c WHERE op IN {VALID_OPS_SQL}
UNION ALL
SELECT msg_id, 2, 'create', new_t, ts_ms FROM c WHERE op = 'u'
"""
