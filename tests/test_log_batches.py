"""Sizes of the parts in which the log stream parses a batch."""

import pytest

from shopstream.sources import tables
from shopstream.streaming import log_stream


def test_a_long_batch_of_logs_is_parsed_in_small_parts(spark, monkeypatch):
    def parse(rows):
        assert rows.rdd.getNumPartitions() == 20
        raise InterruptedError

    monkeypatch.setattr(tables, "PART_BYTES", 5_000)
    monkeypatch.setattr(log_stream, "parse_logs", parse)
    batch = spark.range(1_000).selectExpr("repeat('x', 100) as value", "current_timestamp() as arrival_ts").coalesce(1)
    with pytest.raises(InterruptedError):
        log_stream.process_log_batch(batch, 0, "unused", "unused")
