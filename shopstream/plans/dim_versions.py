"""Every version of every dimension row with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.previous import with_previous
from shopstream.plans.dims import dimension_cells, routed_feed
from shopstream.session import ensure_checkpoint_dir, use_job_settings

ROW = ["sink_table", "rk"]
CELL = [*ROW, "column"]


def dimension_versions(routed: DataFrame) -> DataFrame:
    """``(sink_table, rk, valid_from_ms, valid_to_ms, info)`` for every period in which a row stayed the same.

    A period begins with the change that altered a cell or created the row, and ends with the next
    such change or the row's deletion (exclusive); it is open while in force.  Changes of the same
    millisecond count together, and changes without a time are left out.  Cells outlive a deletion, as in
    the dimension tables themselves, so a row created again keeps those it doesn't set.
    """
    ensure_checkpoint_dir(routed.sparkSession)
    routed = routed.where(F.col("rk").isNotNull() & F.col("ts_ms").isNotNull())
    routed = routed.select("msg_id", *ROW, "op", "ts_ms", "after", "seq").checkpoint()
    alive = routed.groupBy(*ROW, "ts_ms").agg((F.max_by("op", "seq") != "d").alias("alive"))
    cells = dimension_cells(routed).groupBy(*CELL, "ts_ms").agg(F.max_by("value", "seq").alias("value"))

    # Moments at which a cell changed or the row came or went.
    altered = with_previous(cells, CELL, ["ts_ms"], ["value"]).where(
        F.col("previous").isNull() | ~F.col("previous.value").eqNullSafe(F.col("value"))).drop("previous").checkpoint()
    turned = with_previous(alive, ROW, ["ts_ms"], ["alive"]).where(
        F.col("previous").isNull() | (F.col("previous.alive") != F.col("alive")))
    moments = altered.select(*ROW, "ts_ms").union(turned.select(*ROW, "ts_ms")).distinct()
    # In descending order the row before is the next moment; the complement reverses the order of any long.
    moments = with_previous(moments.withColumn("_back", F.bitwise_not("ts_ms")), ROW, ["_back"], ["ts_ms"])
    moments = moments.select(*ROW, "ts_ms", F.col("previous.ts_ms").alias("valid_to_ms")).join(alive.where("alive"), [*ROW, "ts_ms"])

    # Each version has one cell for every column that the row ever had before: its own, or the latest one.
    versions = moments.select(*ROW, "ts_ms").join(altered.select(*CELL).distinct(), ROW).withColumn("_version", F.lit(True))
    filled = versions.join(altered.withColumn("_set", F.lit(True)), [*CELL, "ts_ms"], "full")
    filled = with_previous(filled, CELL, ["ts_ms"], ["value"], where=F.col("_set")).where("_version")
    filled = filled.where(F.col("_set") | F.col("previous").isNotNull())
    value = F.when(F.col("_set"), F.col("value")).otherwise(F.col("previous.value"))
    info = filled.groupBy(*ROW, "ts_ms").agg(
        F.map_from_entries(F.collect_list(F.struct("column", value.alias("value")))).alias("info"))
    return moments.join(info, [*ROW, "ts_ms"]).select(*ROW, F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms", "info")


def dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every dimension row under the live routing, to join facts to the attributes of their time."""
    use_job_settings(spark)
    return dimension_versions(routed_feed(spark, data_dir))
