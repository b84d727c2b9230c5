"""Ranges in which rows look for the row before them."""

from shopstream.operators import previous


def test_more_rows_make_more_ranges(spark, monkeypatch):
    monkeypatch.setattr(previous, "RANGE_ROWS", 10)
    rows = spark.range(300).selectExpr("id % 2 as k", "id as n")
    found = previous.with_previous(rows, ["k"], ["n"], ["n"])
    assert found.rdd.getNumPartitions() == 30
    assert {r.n: r.previous and r.previous.n for r in found.collect()} == {n: n - 2 if n > 1 else None for n in range(300)}
