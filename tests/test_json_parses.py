"""How often the test for a JSON object parses a text."""

from pyspark.sql import functions as F

from shopstream.functions.json_text import is_json_object


def test_json_object_test_parses_a_text_once(spark):
    plan = spark.range(1).select(is_json_object(F.col("id").cast("string")).alias("ok"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_parse_json") == 1 and "json_array_length" not in plan and "json_object_keys" not in plan
