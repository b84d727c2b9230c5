"""Jobs over stored row images, and the review fact over bucketed tables."""

import os

import pytest

from shopstream.plans import comments, orders, review_tables
from shopstream.sources.change_feed import parse_changes, read_changes, read_raw_changes, read_stored_changes, store_changes
from tests.compare import assert_same, spark_rows
from tests.test_plans import _plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root, tmp_path_factory):
    """Data folder and a store that took the feed in two overlapping slices."""
    data_dir, path = os.path.join(data_root, request.param), str(tmp_path_factory.mktemp("changes") / "store")
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {request.param} tables")
    raw = read_raw_changes(spark, data_dir)
    store_changes(parse_changes(raw.where("msg_id < 900")), path)
    store_changes(parse_changes(raw.where("msg_id >= 700")), path)
    return data_dir, path


def test_a_job_reads_only_its_table_and_days(spark, stored):
    changes = read_stored_changes(spark, stored[1], ["20251105"])
    plan = _plan(orders.order_flat_changes(spark, "", changes=changes))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "order_info" in filters and "20251105" in filters


def test_bucketed_tables_join_without_a_shuffle(spark, stored, tmp_path):
    data_dir, path = stored
    name = f"reviews_{os.path.basename(data_dir).replace('.', '_')}"
    names, where = comments.dictionary_names(spark, data_dir), str(tmp_path / "tables")
    for _ in range(2):
        # Writing the same days again replaces them.
        review_tables.store_review_tables(read_stored_changes(spark, path), name, where, 4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = review_tables.read_review_fact(spark, name, names)
        plan = _plan(fact)
        assert "SortMergeJoin" in plan
        assert not [line for line in plan.splitlines() if line.strip(" +-:*|").startswith("Exchange")]
        assert_same(fact, comments.REVIEW_FACT_SQL, data_dir)
        day = review_tables.read_review_fact(spark, name, names, ["20251105"])
        assert spark_rows(day, day.columns) == spark_rows(fact.where("ds = '20251105'"), day.columns)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Another session finds the tables' earlier days at their location.
    for part in ("comments", "orders"):
        spark.sql(f"DROP TABLE {name}_{part}")
    review_tables.store_review_tables(read_changes(spark, data_dir).where("ts_ms IS NULL"), name, where, 4)
    assert_same(review_tables.read_review_fact(spark, name, names), comments.REVIEW_FACT_SQL, data_dir)


def test_review_fact_over_stored_tables_matches_its_reference(spark, sf001):
    assert_same(review_tables.comment_fact_stored(spark, sf001), comments.REVIEW_FACT_SQL, sf001)
