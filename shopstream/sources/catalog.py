"""Stored dimensions registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_parquet_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Drop ``name`` if it exists and register it again over Parquet data at ``location``.

    Only the catalog entry is dropped; the stored files are never touched.
    """
    drop_catalog_entry(spark, name)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def drop_catalog_entry(spark: SparkSession, name: str) -> None:
    """Drop a table registered over external files; the files stay where they are.

    A managed table would take its files with it, so it is refused.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise RuntimeError(f"{name} is a managed table; refusing to drop it and its data")
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def catalog_tables(spark: SparkSession) -> list[str]:
    """Names of the tables in the current catalog database."""
    return [t.name for t in spark.catalog.listTables()]
