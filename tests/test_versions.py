"""Stores that are only added to: slices, interrupted loads and merged folders."""

import collections

import pytest
from pyspark.sql import functions as F

from shopstream.plans.carts import CART_COLUMNS, cart_changes, cart_rows, merge_cart_changes
from shopstream.plans.dims import add_dimension_changes, dimension_cells, dimension_rows, read_dimension_store, table_actions
from shopstream.sinks import versions
from shopstream.sinks.versions import VersionedTables
from shopstream.sources.change_feed import parse_changes
from shopstream.streaming.cart_stream import STATE, read_cart_changelog, read_streamed_carts, upsert_cart_batch
from tests.feeds import change, feed


def bag(df, *columns):
    return collections.Counter(tuple(row) for row in df.select(*columns).collect())


def dims_of(df):
    rows = df.collect()
    assert len({(row.sink_table, row.rk) for row in rows}) == len(rows)
    return {(row.sink_table, row.rk): row.info for row in rows}


@pytest.fixture
def carts(spark):
    """Made-up cart changes: four batches with late, repeated and partial ones."""
    def cart(i, cart_id, ts, **after):
        return change(i, "cart_info", "u", dict(id=cart_id, **after), ts_ms=ts)

    values = [cart(1, 1, 10, sku_name="a", sku_num=1), cart(2, 2, 20, sku_name="b"), cart(3, 1, 5, sku_name="late", create_time=7),
              cart(2, 2, 20, sku_name="b"), cart(5, 1, 40, sku_num=3), cart(6, 3, 86_400_000, sku_id=4),
              cart(7, 3, 86_400_001, is_ordered=1), cart(8, 1, 50, sku_name="c")]
    rows = feed(spark, values)
    return rows, [rows.where(F.col("msg_id").between(2 * i + 1, 2 * i + 2)) for i in range(4)]


def test_interrupted_batch_is_repeated_without_loss(spark, tmp_path, carts, monkeypatch):
    whole, batches = carts
    store = str(tmp_path / "carts")
    monkeypatch.setattr(versions, "MERGE_AFTER", 2)
    publish = VersionedTables._publish

    def stop(*_):
        raise OSError("the machine went away")

    for number, batch in enumerate(batches):
        monkeypatch.setattr(VersionedTables, "_publish", stop)
        with pytest.raises(OSError):
            upsert_cart_batch(batch, number, store)
        monkeypatch.setattr(VersionedTables, "_publish", publish)
        for _ in range(2):
            upsert_cart_batch(batch, number, store)
    want = cart_rows(merge_cart_changes(cart_changes(parse_changes(whole))))
    assert bag(read_streamed_carts(spark, store), *CART_COLUMNS) == bag(want, *CART_COLUMNS)
    log = read_cart_changelog(spark, store)
    once = str(tmp_path / "once")
    upsert_cart_batch(whole, 0, once)
    assert bag(log, *log.columns) == bag(read_cart_changelog(spark, once), *log.columns)
    # The last entry of every line is its row in the table.
    last = log.groupBy("id", "ds").agg(F.max_by(F.struct(*CART_COLUMNS), F.struct("msg_id", F.col("kind") == "+U")).alias("r"))
    assert bag(last.select("r.*"), *CART_COLUMNS) == bag(want, *CART_COLUMNS)


def test_merging_folders_changes_nothing_and_spares_readers(spark, tmp_path, carts):
    store = str(tmp_path / "carts")
    for number, batch in enumerate(carts[1]):
        upsert_cart_batch(batch, number, store)
    tables = VersionedTables(spark, store)
    before = read_streamed_carts(spark, store)
    from shopstream.plans.carts import CART_STORED_SCHEMA
    from shopstream.streaming.cart_stream import STATE_PARTITIONS, merged_state
    assert len(tables.current().folders[STATE]) == 4
    assert tables.merge(STATE, CART_STORED_SCHEMA, STATE_PARTITIONS, merged_state, after=3)
    assert len(tables.current().folders[STATE]) == 1
    assert bag(read_streamed_carts(spark, store), *CART_COLUMNS) == bag(before, *CART_COLUMNS)


def test_version_file_cut_short_does_not_count(spark, tmp_path):
    store = str(tmp_path / "store")
    tables = VersionedTables(spark, store)
    schema = spark.range(1).schema
    assert tables.read("numbers", schema).count() == 0
    tables.add({"numbers": (spark.range(3), [])}, "own", 4)
    (tmp_path / "store" / "versions" / "2").write_text('{"folders": {"numb')
    assert tables.read("numbers", schema).count() == 3 and tables.has("own", 4) and not tables.has("own", 5)
    tables.add({"numbers": (spark.range(2), [])})
    assert tables.current().number == 3 and tables.read("numbers", schema).count() == 5 and tables.has("own", 4)


def test_dimension_slices_add_up_and_dropped_tables_start_empty(spark, tmp_path):
    def routed(rows):
        """Made-up routed changes: (sink table, key, time, values)."""
        schema = "sink_table string, rk string, ts_ms long, after map<string,string>"
        seq = F.struct("ts_ms", F.lit("f").alias("file"), F.col("ts_ms").alias("pos"), F.lit(0).alias("row"))
        return spark.createDataFrame(rows, schema).select("*", seq.alias("seq"), F.lit("u").alias("op"), F.lit(1).alias("msg_id"))

    rows = [("d", "1", 10, {"a": "old", "b": "kept"}), ("d", "1", 30, {"a": "new"}), ("d", "2", 15, {"a": "x"}),
            ("e", "1", 12, {"a": None}), ("d", "3", 20, {"a": "at the drop"}), ("d", None, 40, {"a": "no key"})]
    config = [change(1, "c", "u", {"sink_table": "d"}, {"sink_table": "d"}, ts_ms=20),
              change(2, "c", "d", None, {"sink_table": "never seen"}, ts_ms=5), change(3, "c", "c", {"sink_table": "e"}, ts_ms=50)]
    actions = table_actions(parse_changes(feed(spark, config)))
    none = actions.where("false")
    whole, sliced = str(tmp_path / "whole"), str(tmp_path / "sliced")
    add_dimension_changes(spark, whole, routed(rows), actions)
    for part in (rows[3:], rows[:2], rows[2:4]):
        add_dimension_changes(spark, sliced, routed(part), none)
    add_dimension_changes(spark, sliced, routed(rows[:1]), actions)
    assert dims_of(read_dimension_store(spark, sliced)) == dims_of(dimension_rows(dimension_cells(routed(rows))))
    kept = {("d", "1"): {"a": "new"}, ("d", "3"): {"a": "at the drop"}, ("e", "1"): {"a": None}}
    for store in (whole, sliced):
        assert dims_of(read_dimension_store(spark, store, apply_drops=True)) == kept


def test_numbers_follow_the_order_without_gaps(spark):
    from shopstream.operators.numbering import number_rows
    rows = spark.createDataFrame([(word,) for word in ["b", "a", None, "c", "b", ""] * 50], "word string").repartition(7)
    found = number_rows(rows, "word").orderBy("_number").collect()
    assert [row._number for row in found] == list(range(300))
    assert [row.word for row in found] == [None] * 50 + [""] * 50 + ["a"] * 50 + ["b"] * 100 + ["c"] * 50
    assert number_rows(rows.limit(0), "word").count() == 0
