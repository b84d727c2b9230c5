"""Sharding, nearest neighbours and the whole pipeline."""

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import neighbours, sharding


def test_shards_are_even_and_gapless(spark):
    # A third of the rows are copies of one text.
    rows = [(i, "same text" if i % 3 == 0 else "x" * (i * 7 % 300)) for i in range(3000)] + [(None, None), (5, ""), (5, "")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sizes) == 8 and sizes.max() - sizes.min() <= 4 * placed["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_reach_the_exact_ones(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(1500, 16)).astype(np.float32).round(3)
    vectors[::3] = vectors[0]
    odd = [(5001, None), (5002, []), (5003, [0.0] * 16), (5004, [None] * 16), (5005, [float("nan")] * 16), (5006, [1.0])]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("id") % 50 == 0, k=10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found.query_id.nunique() == 30 and found.vec_id.max() < 1500
    hits, scores = 0, vectors.astype(float) @ vectors.astype(float).T
    for query, rows in found.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(1500), -scores[query].round(9))) if i != query][:10]
        hits += len(set(order) & set(rows.vec_id))
        assert np.allclose(rows.sort_values("rank").score, scores[query][rows.sort_values("rank").vec_id])
    assert hits >= 0.9 * 300
    # More shards than one: rounds with bounds find as much.
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 150)
    split = neighbours.nearest_vectors(table, F.col("id") % 50 == 0, k=10).toPandas()
    both = found.merge(split, on=["query_id", "vec_id"])
    assert split.groupby("query_id").size().eq(10).all() and len(both) >= 0.9 * 300
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_document_columns(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns and 0 < kept.count() <= 150
