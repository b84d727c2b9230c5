"""Tests and typed access for JSON text and parsed variant values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (white space may follow it).

    The strict variant parser reads only up to the end of the first value, so the text
    goes into an array before its own hash.  Only if it is exactly one value does the hash
    come second; text that closes the array early or holds more values has something else there.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    test = text.rlike(r"\A[ \t\n\r]*\{") & (F.try_variant_get(pair, "$[1]", "bigint") == mark)
    return F.coalesce(test, F.lit(False))


def variant_type(v: Column) -> Column:
    """Type name of a parsed JSON value: BIGINT, STRING, OBJECT<...>, VOID, ..."""
    return F.schema_of_variant(v)


def json_is_string(v: Column) -> Column:
    """True when a parsed JSON value is a string."""
    return F.coalesce(variant_type(v) == F.lit("STRING"), F.lit(False))


def json_is_integer(v: Column) -> Column:
    """True when a parsed JSON value is an integer."""
    return F.coalesce(variant_type(v) == F.lit("BIGINT"), F.lit(False))


def json_is_object(v: Column) -> Column:
    """True when a parsed JSON value is an object."""
    return F.coalesce(variant_type(v).startswith("OBJECT<"), F.lit(False))


def json_integer(v: Column) -> Column:
    """The value when it is a JSON integer, else null (numeric strings give null)."""
    return F.when(json_is_integer(v), F.variant_get(v, "$", "bigint"))


def json_text(v: Column) -> Column:
    """Strings as they are, numbers and booleans as their text, null as null."""
    return F.when(~F.is_variant_null(v), F.try_variant_get(v, "$", "string"))


def text_to_long(text: Column) -> Column:
    """Integer held in an image cell's text, null when absent or not integral."""
    return _try_cast(text, "bigint")


def text_to_int(text: Column) -> Column:
    """Integer held in an image cell's text as ``int``, null when absent or not integral."""
    return _try_cast(text, "int")


def _try_cast(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(type_name))


def parse_once(df, *parsed):
    """Add the ``parsed`` columns through a one-row generator.

    Later filters on these columns (for example a validity test) cannot be
    pushed below a generator, so the optimizer does not copy the JSON parse
    into each filter: every row is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(*parsed))))
