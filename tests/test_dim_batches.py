"""Sizes of the parts in which the dimension stream parses a batch."""

import pytest

from shopstream.sources import tables
from shopstream.streaming import dim_stream


def test_a_long_batch_of_changes_is_parsed_in_small_parts(spark, monkeypatch):
    def parse(rows, keep):
        assert rows.rdd.getNumPartitions() == 20
        raise InterruptedError

    monkeypatch.setattr(tables, "PART_BYTES", 5_000)
    monkeypatch.setattr(dim_stream, "parse_changes", parse)
    with pytest.raises(InterruptedError):
        dim_stream.sync_batch(spark.range(1_000).selectExpr("repeat('x', 100) as value").coalesce(1), 0, None, "unused")
