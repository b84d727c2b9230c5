"""Nearest vectors by inner product with small-world graphs, one per shard.

Equal vectors are indexed once.  Every shard holds a hierarchy of graphs as flat
neighbour arrays: each layer keeps about one in ``LINKS`` vectors of the layer
below, and a search walks down from the top.  Because shards are small, links are
picked from exact neighbours.  Query blocks meet every shard, in rounds that double
the shards searched.  A query takes the score of its k-th best row so far into the next
round, where only rows that reach it are returned and merged: about k a round, however
many shards there are.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import prepare_workers
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Distinct vectors in a shard (about), queries in a block, links of a vector and
# candidates that a search keeps.
SHARD_VECTORS = 3_000
QUERY_BLOCK = 1_000
LINKS = 16
BEAM = 96


def _linked(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each vector (-1 fills up), spread out so that no link makes another needless."""
    n = len(vectors)
    near = vectors @ vectors.T
    np.fill_diagonal(near, -np.inf)
    width = min(4 * links, n - 1)
    found = np.argpartition(-near, width - 1, axis=1)[:, :width] if width else np.empty((n, 0), np.int64)
    found = np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1), 1)
    rows, kept, count = np.arange(n), np.full((n, links), -1), np.zeros(n, np.int64)
    for at in range(width):
        new = found[:, at]
        # Skip a candidate that lies closer to a kept neighbour than to the vector itself.
        closer = (near[new[:, None], kept] > near[rows, new][:, None]) & (kept >= 0)
        take = ~closer.any(axis=1) & (count < links)
        kept[rows[take], count[take]] = new[take]
        count[take] += 1
    # Links run both ways; a vector takes back the links of others while it has room.
    both = np.concatenate([kept, np.full((n, links), -1)], axis=1)
    source, slot = np.nonzero(kept >= 0)
    target = kept[source, slot]
    order = np.lexsort((-near[source, target], target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < links
    both[target[fits], links + place[fits]] = source[fits]
    return both.astype(np.int32)


def build_graph(vectors: np.ndarray, links: int = LINKS, seed: int = 5) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top down, each as the positions of its vectors and their neighbour arrays.

    One more coordinate gives all vectors the same length, which turns the largest
    inner product into the smallest distance.
    """
    norms = (vectors.astype(np.float64) ** 2).sum(1)
    level = np.random.default_rng(seed).geometric(1 - 1 / links, len(vectors)) - 1
    even = np.hstack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]]).astype(np.float32)
    layers = []
    for height in range(int(level.max()), -1, -1):
        members = np.flatnonzero(level >= height)
        neighbours = _linked(even[members], links)
        layers.append((members.astype(np.int32), np.where(neighbours >= 0, members[neighbours], -1).astype(np.int32)))
    return layers


def search_graph(vectors: np.ndarray, layers: list, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Positions of the best vectors found for each query, best first (-1 fills up)."""
    rows, n = np.arange(len(queries)), len(vectors)

    def nearness(found: np.ndarray) -> np.ndarray:
        return np.where(found >= 0, np.einsum("qmd,qd->qm", vectors[found], queries), -np.inf)

    at = np.full(len(queries), layers[0][0][0])
    for members, neighbours in layers[:-1]:
        best = nearness(at[:, None])[:, 0]
        while True:
            near = neighbours[np.searchsorted(members, at)]
            scores = nearness(near)
            top = scores.argmax(1)
            better = scores[rows, top] > best
            if not better.any():
                break
            at, best = np.where(better, near[rows, top], at), np.where(better, scores[rows, top], best)
    neighbours = layers[-1][1]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, -1] = True
    found, scores = np.full((len(queries), beam), -1), np.full((len(queries), beam), -np.inf)
    found[:, 0], scores[:, 0], seen[rows, at] = at, nearness(at[:, None])[:, 0], True
    opened = np.zeros(found.shape, bool)
    while True:
        waiting = np.where(opened, -np.inf, scores)
        top = waiting.argmax(1)
        live = np.flatnonzero(waiting[rows, top] > -np.inf)
        if not len(live):
            return found
        opened[live, top[live]] = True
        near = neighbours[found[live, top[live]]]
        near = np.where(seen[live[:, None], near], -1, near)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        seen[live[:, None], near] = True
        new = np.where(near >= 0, np.einsum("qmd,qd->qm", vectors[near], queries[live]), -np.inf)
        all_found = np.hstack([found[live], near])
        all_scores, all_opened = np.hstack([scores[live], new]), np.hstack([opened[live], np.zeros(near.shape, bool)])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        found[live], scores[live], opened[live] = (
            np.take_along_axis(part, order, 1) for part in (all_found, all_scores, all_opened))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id``, ``vector`` that take part in a search.

    Left out: null ids and vectors, zero vectors, those with a null or non-finite
    component, and those whose length isn't the most frequent one.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull())
    rows = rows.where(F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
                      & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size.n if size else 0))


def nearest_vectors(vectors: DataFrame, queries, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for every row that satisfies ``queries``.

    ``queries`` is a condition on column ``id``.  Returns ``query_id``, ``rank``,
    ``id_col`` and ``score`` (in double precision); ties go to the smaller id and a
    query never finds its own row.
    """
    spark = vectors.sparkSession
    prepare_workers(vectors)
    ensure_checkpoint_dir(spark)
    rows = usable_vectors(vectors, id_col, vector_col)
    # Of equal vectors only the k + 1 smallest ids can ever be among the k nearest.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    classes = classes.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, math.ceil(classes.count() / SHARD_VECTORS))
    classes = classes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))

    def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.array(column.to_pylist(), np.float64)

    def build(table: pa.Table) -> pa.Table:
        store = io.BytesIO()
        matrix = as_matrix(table["vector"])
        layers = build_graph(matrix.astype(np.float32))
        np.savez(store, vectors=matrix, ids=np.concatenate([row.values.to_numpy() for row in table["ids"]]),
                 sizes=np.array([len(row) for row in table["ids"]]), **{
                     f"{part}{i}": layer[j] for i, layer in enumerate(layers) for j, part in enumerate(("members", "near"))})
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                         "graph": pa.array([store.getvalue()], pa.binary())})

    graphs = classes.groupBy("shard").applyInArrow(build, "shard int, graph binary").checkpoint()
    asked = rows.where(queries).checkpoint()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, graph in zip(batch.column(0), batch.column(1)):
                stored = np.load(io.BytesIO(graph.as_py()))
                matrix, ids, ends = stored["vectors"], stored["ids"], np.cumsum(stored["sizes"])
                layers = [(stored[f"members{i}"], stored[f"near{i}"]) for i in range((len(stored.files) - 3) // 2)]
                query_ids = wanted.values.field("id").to_numpy()
                asked_for = as_matrix(wanted.values.field("vector"))
                found = search_graph(matrix.astype(np.float32), layers, asked_for.astype(np.float32))[:, :2 * k + 2]
                row, slot = np.nonzero(found >= 0)
                hit = found[row, slot]
                scores = np.einsum("ij,ij->i", matrix[hit], asked_for[row])
                sizes = stored["sizes"][hit]
                inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                vec = ids[np.repeat(ends[hit] - sizes, sizes) + inner]
                query = np.repeat(query_ids[row], sizes)
                row, scores = np.repeat(row, sizes), np.repeat(scores, sizes)
                able = np.flatnonzero((vec != query) & (scores >= wanted.values.field("bound").to_numpy()[row]))
                able = able[np.lexsort((vec[able], -scores[able], row[able]))]
                # Of one shard, too, only the k best can count.
                able = able[np.arange(len(able)) - np.searchsorted(row[able], row[able]) < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[able]), pa.array(vec[able]), pa.array(scores[able])],
                    ["query_id", "found_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    best = spark.createDataFrame([], "query_id long, found_id long, score double, rank int")
    first = 0
    while first < shards:
        last = min(shards, max(1, 2 * first)) - 1
        bounds = best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
        bounded = asked.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
        grouped = bounded.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
            F.collect_list(F.struct("id", "vector", "bound")).alias("queries"))
        pairs = grouped.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last)))).join(graphs, "shard")
        hits = pairs.select("queries", "graph").mapInArrow(search, "query_id long, found_id long, score double")
        best = best.drop("rank").unionByName(hits).withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= k).checkpoint()
        first = last + 1
    return best.select("query_id", "rank", F.col("found_id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
