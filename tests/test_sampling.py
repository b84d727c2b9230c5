"""Jobs whose results are estimates or seeded draws, checked against their error bounds."""

import collections
import os

from pyspark.sql import functions as F

from shopstream.plans import comments, logs


def test_approximate_devices_within_bounds(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        d = os.path.join(data_root, folder)
        exact = {(r.day, r.ch): r.devices for r in logs.daily_active_devices(spark, d).collect()}
        est = {(r.day, r.ch): r.devices_est for r in logs.daily_active_devices_approx(spark, d).collect()}
        assert set(est) == set(exact)
        for key, n in exact.items():
            bound = 0.05 * n if n >= 1000 else 50
            assert abs(est[key] - n) <= bound, (key, n, est[key])


def _texts(spark, n):
    # Made-up review texts, with some nulls that must never be chosen.
    rows = [(i, None if i % 17 == 0 else f"text {i}") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "msg_id long, commentTxt string")


def test_word_planting_share_spread_and_repeatability(spark):
    rows = _texts(spark, 30000)
    words = ["a", "b", "b", " c ", "", "d"]
    lexicon = spark.createDataFrame([(w,) for w in words], "word string")
    out = comments.plant_words(rows, lexicon, seed=11)
    got = out.collect()
    eligible = [r for r in got if r.commentTxt is not None]
    planted = [r for r in eligible if r.planted is not None]
    assert abs(len(planted) / len(eligible) - 0.2) <= 0.015
    assert all(r.planted is None for r in got if r.commentTxt is None)
    assert all(r.commentTxt_out == r.commentTxt + "," + r.planted for r in planted)
    assert all(r.commentTxt_out == r.commentTxt for r in got if r.planted is None)
    share = collections.Counter(r.planted for r in planted)
    for w, k in collections.Counter(words).items():
        expected = k / len(words)
        assert share[w] / len(planted) <= 3 * expected
    again = comments.plant_words(rows, lexicon, seed=11).orderBy("msg_id").collect()
    assert again == sorted(got, key=lambda r: r.msg_id)
    other = comments.plant_words(rows, lexicon, seed=12).where(F.col("planted").isNotNull())
    assert {r.msg_id for r in other.collect()} != {r.msg_id for r in planted}


def test_empty_lexicon_changes_nothing(spark):
    rows = _texts(spark, 200)
    empty = spark.createDataFrame([], "word string")
    out = comments.plant_words(rows, empty, seed=3).collect()
    assert all(r.planted is None and r.commentTxt_out == r.commentTxt for r in out)
