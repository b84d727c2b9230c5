"""Shared helpers: run Python over batches of whole texts and name output columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts reach Python in batches of at most this many rows and bytes, so a run of very
# long documents does not fill a worker's memory.
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20

PACKAGE_HOME = str(Path(__file__).resolve().parents[2])


def prepare_workers(df: DataFrame) -> None:
    """Bound the Arrow batches that carry texts, and let workers import this package.

    Where executors do not see this installation, submit the package with ``--py-files``.
    """
    df.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_HOME)
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def python_values(column: pa.Array) -> list:
    """Python values of a column; lists of numbers are converted in bulk, a null list to an empty one."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type) or column.values.null_count:
        return column.to_pylist()
    numbers, bounds = column.values.to_numpy(), column.offsets.to_pylist()
    return [numbers[first:end].tolist() for first, end in pairwise(bounds)]


def output_schema(df: DataFrame, outputs: str, drop: tuple[str, ...] = ()) -> T.StructType:
    """Columns of ``df`` followed by ``outputs`` (a DDL list).

    An input column named like an output column gives way to it.
    """
    added = T._parse_datatype_string(outputs)
    names = {field.name.lower() for field in added} | {name.lower() for name in drop}
    return T.StructType([field for field in df.schema if field.name.lower() not in names] + list(added))


def set_aside(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Only id and text as columns of their own, and all columns but the text in ``_aside``.

    Operators can then add columns without replacing any of the caller's.
    """
    return docs.select(id_col, text_col, F.struct(*[c for c in docs.columns if c != text_col]).alias("_aside"))


def brought_back(docs: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The columns that ``set_aside`` put away, in their order, with the text as it is now."""
    return docs.select(*[F.col(text_col) if c == text_col else F.col("_aside")[c].alias(c) for c in columns])


def map_texts(df: DataFrame, text_col: str, outputs: str,
              function: Callable[[list], list], drop_text: bool = False) -> DataFrame:
    """Add columns that ``function`` computes from batches of texts.

    ``function`` takes the list of texts (``None`` for null) and returns one
    sequence per output column.
    """
    prepare_workers(df)
    schema = output_schema(df, outputs, (text_col,) if drop_text else ())
    n_out = len(T._parse_datatype_string(outputs))
    kept = [field.name for field in schema][: len(schema) - n_out]
    added = [field.name for field in schema][len(schema) - n_out:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = python_values(batch.column(batch.schema.names.index(text_col)))
            values = [v if isinstance(v, pa.Array) else pa.array(v) for v in function(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.names.index(name)) for name in kept] + values, kept + added)

    return df.mapInArrow(run, schema)


def label_sample(labels: DataFrame, id_col: str, label_col: str, keep, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids for training, picked by a hash of the id.

    The bound makes the result safe to broadcast to the texts.
    """
    rows = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & keep)
    rows = rows.select(F.col(id_col).alias("_label_id"), F.col(label_col).cast("double").alias("_label"))
    return F.broadcast(rows.orderBy(F.xxhash64("_label_id"), "_label_id", "_label").limit(limit))


def held_out(id_col: str, folds: int, fold: int):
    """Whether a document is kept from training: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
