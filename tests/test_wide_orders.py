"""How often wide orders parse the change feed."""

from shopstream.plans.sales import wide_orders
from shopstream.sources.change_feed import RAW_SCHEMA, parse_changes


def test_wide_orders_parse_the_feed_once(spark):
    found = wide_orders(parse_changes(spark.createDataFrame([], RAW_SCHEMA)))
    assert "from_json" not in found._jdf.queryExecution().toString()
    assert found.count() == 0
