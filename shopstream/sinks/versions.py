"""Stored tables that change together, one numbered version at a time.

A load writes its rows to folders of their own and never touches older ones.  A small
file then names the folders that make up the next version, so all tables of a load
appear at once.  A load that stops halfway leaves folders that no version names, and
repeating it loses and repeats nothing.  Loads of one store must not run at the same time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopstream.sinks.files import MAX_RECORDS_PER_FILE, rebalanced

# Folders of a table that are read together before they are merged into one.
MERGE_AFTER = 20


@dataclass(frozen=True)
class Version:
    """The folders of each table, and the last micro-batch of each stream that went in."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


def stream_name(batch: DataFrame) -> str:
    """Identity of the stream that handed over this micro-batch (empty outside a stream).

    It outlives restarts, but not a new checkpoint folder.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


class VersionedTables:
    """A folder with tables in ``data`` and one file for each version in ``versions``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        folder = self._hadoop.Path(f"{self.path}/versions")
        if not self._files.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(folder)]
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def current(self) -> Version:
        """The newest whole version; a file that was cut short while it was written doesn't count."""
        for number in self._numbers():
            stream = self._files.open(self._hadoop.Path(f"{self.path}/versions/{number}"))
            try:
                text = bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()
            try:
                return Version(number, **json.loads(text))
            except ValueError:
                continue
        return Version()

    def has(self, stream: str, batch_id: int) -> bool:
        """Whether this micro-batch is already part of the tables."""
        return self.current().batches.get(stream, -1) >= batch_id

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of the current version; a table without any is empty."""
        folders = self.current().folders.get(table, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.path}/data/{table}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{name}" for name in folders])
        return rows.select(*schema.fieldNames())

    def _write(self, table: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        name = f"load={uuid.uuid4().hex}"
        writer = (rebalanced(rows, partition_by) if partition_by else rows).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.path}/data/{table}/{name}")
        return name

    def _publish(self, folders: dict[str, list[str]], batches: dict[str, int]) -> None:
        number = max(self._numbers(), default=0) + 1
        # Fails if another load has just published this number.
        stream = self._files.create(self._hadoop.Path(f"{self.path}/versions/{number}"), False)
        try:
            stream.write(bytearray(json.dumps({"folders": folders, "batches": batches}).encode()))
        finally:
            stream.close()

    def add(self, tables: dict[str, tuple[DataFrame, Sequence[str]]], stream: str | None = None, batch_id: int = 0) -> None:
        """Add rows to several tables in one step; each entry holds rows and partition columns.

        ``stream`` and ``batch_id`` record which micro-batch they come from (see ``has``).
        """
        written = {table: self._write(table, rows, keys) for table, (rows, keys) in tables.items()}
        now = self.current()
        folders = now.folders | {table: [*now.folders.get(table, []), name] for table, name in written.items()}
        self._publish(folders, now.batches | ({} if stream is None else {stream: batch_id}))

    def merge(self, table: str, schema: T.StructType, partition_by: Sequence[str],
              function: Callable[[DataFrame], DataFrame], after: int | None = None) -> bool:
        """Put one folder with ``function`` of all rows in place of a table's folders, if there are more than ``after`` (``MERGE_AFTER``).

        Files of older versions stay, so queries that read them go on; remove them by age if space is short.
        """
        now = self.current()
        if len(now.folders.get(table, [])) <= (MERGE_AFTER if after is None else after):
            return False
        name = self._write(table, function(self.read(table, schema)), partition_by)
        self._publish(now.folders | {table: [name]}, now.batches)
        return True
