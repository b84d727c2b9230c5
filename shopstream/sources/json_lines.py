"""JSON-lines files read with a fixed schema, keeping lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per line; a line that is not a JSON object of the schema keeps its text
    in ``_corrupt_record`` and nulls elsewhere."""
    full = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (spark.read.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))


def stream_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The same read as a stream over files landing in ``path``."""
    full = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (spark.readStream.schema(full).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))
