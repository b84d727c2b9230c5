import datetime as dt

from pyspark.sql import functions as F

from shopstream.functions.json_text import is_json_object
from shopstream.functions.keys import row_key
from shopstream.functions.text import strip_unicode_space, text_verdict
from shopstream.functions.times import day_key


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_json_object_test_rejects_dirty_text(spark):
    values = ['{"a":1}', '{}', '{"a":1}  ', '{bad', '[1]', 'null', '', '   ', '﻿{"a":1}',
              '{"a":1}xyz', None]
    got = one_col(spark, values, "string", is_json_object)
    assert got == [True, True, True, False, False, False, False, False, False, False, False]


def test_local_day_boundary_in_shop_zone(spark):
    got = one_col(spark, [1704124799999, 1704124800000], "long", day_key)
    assert got == ["20240101", "20240102"]


def test_row_key_is_lower_hex_md5(spark):
    assert one_col(spark, ["1201", None], "string", row_key) == ["7501e5d4da87ac39d782741cd794002d", None]


def test_text_verdicts(spark):
    values = [None, "", "\t", " \n ", "好评abc1", "a b", "a.b", "好评👍", "（好）【评】！", "a　b"]
    got = one_col(spark, values, "string", text_verdict)
    assert got == ["empty", "empty", "blank", "blank", "valid", "not_allowed", "not_allowed",
                   "not_allowed", "valid", "not_allowed"]


def test_strip_unicode_space_keeps_inner_spaces(spark):
    got = one_col(spark, ["　 Ab  c\t\n", "x"], "string", strip_unicode_space)
    assert got == ["Ab  c", "x"]
