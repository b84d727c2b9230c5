"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors come in blocks, and each block forms a minimum spanning tree.  A row's score at an
anchor differs from its score at the parent anchor by at most the edge's length times the
row's norm.  Walking down the tree, these bounds tell which rows can fall into an anchor's
window of wanted scores, and only those are scored again.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.texts import prepare_workers
from shopstream.session import ensure_checkpoint_dir

# Anchors in a block, and candidate rows in a shard (about).
ANCHOR_BLOCK = 1_000
SHARD_ROWS = 8_000

HITS_SCHEMA = "anchor_id long, part int, found_id long, score long"


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """Anchors in walking order, each with its depth and the distance to its parent."""
    points = vectors.astype(np.float64)
    n = len(points)
    norms = (points ** 2).sum(1)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    children: list[list[int]] = [[] for _ in range(n)]
    waiting, at = np.ones(n, bool), 0
    for _ in range(n - 1):
        waiting[at] = False
        squares = np.maximum(norms + norms[at] - 2 * (points @ points[at]), 0)
        closer = waiting & (squares < near)
        near[closer], parent[closer] = squares[closer], at
        at = int(np.where(waiting, near, np.inf).argmin())
        children[parent[at]].append(at)
    order, stack = [], [(0, 0)]
    while stack:
        node, depth = stack.pop()
        # Taken from the difference itself, so that equal anchors are exactly 0 apart.
        edge = float(np.linalg.norm(points[node] - points[parent[node]])) if depth else 0.0
        order.append((node, depth, edge))
        stack.extend((child, depth + 1) for child in children[node])
    return order


def exact_type(anchors: np.ndarray, rows: np.ndarray) -> type:
    """The fastest type in which no inner product of these whole numbers is rounded (up to 53 bits)."""
    largest = (np.linalg.norm(anchors.astype(float), axis=1).max(initial=0)
               * np.linalg.norm(rows.astype(float), axis=1).max(initial=0))
    return np.float32 if largest < 2 ** 24 else np.float64


def floor_of_best(low: np.ndarray, k: int) -> float:
    """A score that at least ``k`` rows reach, given lower bounds (minus infinity if there are fewer)."""
    return float(np.partition(low, len(low) - k)[len(low) - k]) if len(low) >= k else -np.inf


def search_shard(anchors: dict, rows: dict, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of a shard in each window of each anchor: (anchor, window, rows, scores).

    An anchor without windows looks for rows of its own label, one with windows for rows of other labels.
    ``rows`` are sorted by id, so that ties go to the smaller one.
    """
    kind = exact_type(anchors["vectors"], rows["vectors"])
    matrix, points = rows["vectors"].astype(kind), anchors["vectors"].astype(kind)
    norms = np.linalg.norm(rows["vectors"].astype(np.float64), axis=1)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for node, depth, edge in anchors["order"]:
        node, depth = int(node), int(depth)
        if depth:
            # The margin covers rounding of the distance and the norms.
            reach = edge * norms * (1 + 1e-9)
            low, high = bounds[depth - 1][0] - reach, bounds[depth - 1][1] + reach
        else:
            low, high = np.full(len(norms), -np.inf), np.full(len(norms), np.inf)
        own = rows["labels"] == anchors["labels"][node]
        able = np.flatnonzero(~own if anchors["mining"] else own & (rows["ids"] != anchors["ids"][node]))
        windows = [(number, first, last) for number, (first, last) in enumerate(anchors["windows"][node]) if first <= last]
        wanted = np.zeros(len(able), bool)
        for _, first, last in windows:
            inside = (low[able] >= first) & (high[able] <= last)
            least = max(first, floor_of_best(low[able[inside]], k))
            wanted |= (high[able] >= least) & (low[able] <= last)
        again = able[wanted] if depth else np.arange(len(norms))
        again = again[low[again] < high[again]]
        low[again] = high[again] = (matrix if len(again) == len(matrix) else matrix[again]) @ points[node]
        bounds[depth] = low, high
        found = able[wanted]
        for number, first, last in windows:
            hits = found[(low[found] >= first) & (low[found] <= last)]
            best = hits[np.argsort(-low[hits], kind="stable")[:k]]
            yield node, number, best, low[best]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` with each component times ``scale`` rounded down.

    Rows with a null id or label, or a null vector or component, or one that isn't finite, are left
    out.  Of rows that share an id, the one with the smallest label and vector counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = rows.select("id", F.struct("label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")).alias("r"))
    return rows.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(len(column), -1)


def _narrow(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    kind = next((kind for kind in (np.int16, np.int32) if np.abs(vectors).max(initial=0) <= np.iinfo(kind).max), np.int64)
    return vectors.astype(kind)


def _stored(**parts: np.ndarray) -> bytes:
    store = io.BytesIO()
    np.savez(store, **parts)
    return store.getvalue()


def _loaded(data: bytes) -> dict:
    return dict(np.load(io.BytesIO(data)))


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """For each anchor and window the ``k`` best rows of each shard, as ``anchor_id``, ``part``, ``found_id``, ``score``.

    ``anchors`` may carry ``windows``, a list of score ranges.  Anchor blocks and shards have bounded sizes
    and every block meets every shard.  Vectors only meet vectors of the same length.
    """
    mining = "windows" in anchors.columns
    spark = rows.sparkSession
    blocks = max(1, math.ceil(anchors.count() / ANCHOR_BLOCK))
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        data = _stored(ids=table["id"].to_numpy(), labels=table["label"].to_numpy(), vectors=_narrow(_matrix(table["vector"])))
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "rows": pa.array([data], pa.binary())})

    def plant(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["vector"])
        windows = table["windows"].to_pylist() if mining else [[(-np.inf, np.inf)]] * len(vectors)
        width = max(map(len, windows))
        # A range that ends before it starts fills up the shorter lists.
        windows = [[*map(tuple, row), *[(1.0, 0.0)] * (width - len(row))] for row in windows]
        data = _stored(ids=table["id"].to_numpy(), labels=table["label"].to_numpy(), vectors=_narrow(vectors), mining=np.array(mining),
                       order=np.array(spanning_tree(vectors)), windows=np.array(windows, float).reshape(len(vectors), width, 2))
        return pa.table({"size": table["size"][:1], "anchors": pa.array([data], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch.column("anchors"), batch.column("rows")):
                asked, stored = _loaded(one.as_py()), _loaded(other.as_py())
                found = [(np.full(len(best), asked["ids"][node]), np.full(len(best), part), stored["ids"][best], scores)
                         for node, part, best, scores in search_shard(asked, stored, k)]
                columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0)] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column.astype(np.int64), pa.int32() if i == 1 else pa.int64()) for i, column in enumerate(columns)],
                    ["anchor_id", "part", "found_id", "score"])

    prepare_workers(rows)
    placed = rows.withColumn("size", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    stored = placed.groupBy("size", "shard").applyInArrow(pack, "size int, shard int, rows binary")
    asked = anchors.withColumn("size", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    planted = asked.groupBy("size", "block").applyInArrow(plant, "size int, anchors binary")
    placed_anchors = planted.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    # Every block comes once for each shard, which size estimates don't see: without the hint, all these
    # copies could be broadcast through the driver.  Searching takes long for its bytes, so tasks follow shards.
    place = (shards, "size", "shard")
    pairs = placed_anchors.repartition(*place).join(stored.repartition(*place).hint("merge"), ["size", "shard"])
    return pairs.select("anchors", "rows").mapInArrow(search, HITS_SCHEMA)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, n_positives: int = 5, n_negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """Mine negatives for the rows that satisfy ``anchors``, a condition on column ``id``.

    Scores are inner products of the vectors in whole numbers (``scale`` times each component, rounded
    down).  An anchor's positives are its ``n_positives`` best other rows of the same label.  Each gets
    the ``n_negatives`` best rows of other labels whose score is ``least`` to ``most`` percent of its own.
    Ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    An anchor without positives, or with none of the wanted negatives, returns nothing.  See
    ``whole_vectors`` for rows that take no part.  Scores must fit 53 bits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, id_col, vector_col, label_col, scale)
    asked = rows.where(anchors).checkpoint()
    # Of equal vectors with one label only the smallest ids can ever be among the best.
    place = F.row_number().over(Window.partitionBy("vector", "label").orderBy("id"))
    rows = rows.withColumn("place", place).where(F.col("place") <= max(n_positives + 1, n_negatives)).drop("place").checkpoint()

    def best(hits: DataFrame, n: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "found_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    positives = best(best_in_windows(asked, rows, n_positives), n_positives, "anchor_id").select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # Positives with equal scores share a window.
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))
    ranges = F.transform("scores", lambda s: F.array(F.ceil(s * least / 100).cast("double"), F.floor(s * most / 100).cast("double")))
    mined = best_in_windows(asked.join(scores, "id").withColumn("windows", ranges).drop("scores"), rows, n_negatives)
    parts = scores.select(F.col("id").alias("anchor_id"), F.posexplode("scores").alias("part", "positive_score"))
    found = best(mined, n_negatives, "anchor_id", "part").join(parts, ["anchor_id", "part"])
    return found.join(positives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
