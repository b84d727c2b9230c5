"""Hard negatives against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute(rows, every, least=80, k=5):
    """Negatives by scoring every pair; ``rows`` maps ids to (whole numbers, label)."""
    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][0], rows[b][0]))

    found = set()
    for a in (i for i in rows if i % every == 0):
        others = [i for i in rows if i != a and len(rows[i][0]) == len(rows[a][0])]
        own = sorted((-score(a, i), i) for i in others if rows[i][1] == rows[a][1])[:k]
        rest = sorted((-score(a, i), i) for i in others if rows[i][1] != rows[a][1])
        for p, positive in own:
            hits = [(n, i) for n, i in rest if least * -p <= 100 * -n <= 100 * -p][:k]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hits, 1)}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 8)
    monkeypatch.setattr(negatives, "SHARD_ROWS", 60)
    draw = np.random.default_rng(4)
    # Made-up clusters: with a small spread most scores are settled by bounds alone.
    vectors = (draw.normal(size=(6, 9))[draw.integers(0, 6, 400)] + spread * draw.normal(size=(400, 9))).astype(np.float32)
    vectors[::3] = vectors[0]
    labels = draw.integers(0, 3, 400)
    table = [(i, row.tolist(), int(label), None) for i, (row, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 1, None), (1010, [1.0, None] + [0.0] * 7, 1, None), (1020, [float("nan")] * 9, 1, None),
           (1030, [1.0] * 9, None, None), (1040, [0.0] * 9, 2, None), (None, [1.0] * 9, 1, None),
           (1050, [1.0, 2.0], 1, None), (1051, [2.0, 2.0], 1, None), (1052, [2.0, 1.0], 0, None), (1060, [], 1, None)]
    rows = {i: ([math.floor(256 * x) for x in vector], label) for i, vector, label, _ in table + odd[4:5] + odd[6:]}
    found = negatives.hard_negatives(spark.createDataFrame(table + odd + table[:20], SCHEMA), F.col("id") % 10 == 0)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows, 10)


def test_bounds_settle_equal_anchors_and_spare_far_rows():
    draw = np.random.default_rng(8)
    rows = {"vectors": draw.integers(-9, 9, (50, 4)), "ids": np.arange(50), "labels": np.arange(50) % 2}
    points = np.repeat(draw.integers(-9, 9, (3, 4)), 2, axis=0)
    order = negatives.spanning_tree(points)
    assert sorted(node for node, _, _ in order) == list(range(6)) and sum(edge == 0 for _, _, edge in order[1:]) == 3
    scores = points @ rows["vectors"].T
    asked = {"vectors": points, "ids": np.arange(100, 106), "labels": np.zeros(6), "order": np.array(order), "mining": True,
             "windows": np.repeat([[[0.0, 40.0]]], 6, axis=0)}
    for node, _, best, found in negatives.search_shard(asked, rows, 3):
        wanted = sorted((-scores[node, i], i) for i in range(1, 50, 2) if 0 <= scores[node, i] <= 40)[:3]
        assert [(-score, i) for score, i in zip(found, best)] == wanted


def test_empty_tables_give_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_anchor_copies_are_not_broadcast(spark):
    rows = spark.range(40).selectExpr("id", "id % 2 as label", "array(cast(id as double), 1D) as vector")
    found = negatives.best_in_windows(rows.where("id % 10 == 0"), rows, 3)
    plan = found._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert found.count() == 12
