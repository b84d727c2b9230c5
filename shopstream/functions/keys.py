"""Row keys of the dimension store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; null stays null."""
    return F.md5(text.cast("binary"))
