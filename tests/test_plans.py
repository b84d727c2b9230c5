"""Physical-plan properties that matter at scale."""

import pytest

from shopstream.plans import carts, comments, dims, orders

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapGroupsInPandasWithState")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_dictionary_lookup_is_broadcast(spark, sf001):
    plan = _plan(comments.comment_flat_changes(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_routing_config_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _plan(dims.dim_routed_changes(spark, sf001))


def test_day_reads_prune_partitions(spark, sf001):
    plan = _plan(carts.cart_table_days(spark, sf001))
    assert "PartitionFilters: [ds" in plan and "20251105" in plan


def test_parse_runs_once_per_branch(spark, sf001):
    plan = comments.comment_fact(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Validity filters sit above the parsing generator, never inside a pushed-down filter.
    for line in plan.splitlines():
        if "Filter" in line:
            assert "from_json" not in line


def test_stream_merge_reads_only_touched_partitions(spark, sf001, tmp_path):
    from shopstream.plans.carts import cart_changes, merge_cart_changes, store_cart_state, touched_state
    from shopstream.sources.change_feed import read_changes

    path = str(tmp_path / "cart")
    store_cart_state(merge_cart_changes(cart_changes(read_changes(spark, sf001))), path)
    batch = cart_changes(read_changes(spark, sf001)).where("msg_id < 300")
    plan = _plan(merge_cart_changes(batch, touched_state(spark, path, batch)))
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line and "bucket" in line]
    assert scan and "ds#" in scan[0] and " IN (" in scan[0]
