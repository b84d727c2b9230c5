"""Near-duplicate texts by SimHash and exact comparison of fingerprints in tiles.

Fingerprints are compared with exclusive-or and bit counts, tile against tile.
Tiles hold fingerprints of similar population count, and two tiles whose counts
differ by more than the radius are skipped, since every differing bit changes
the count by at most one.  So that the work does not grow with the square of
the corpus, only fingerprints that agree in some bit ranges meet; those within the
radius always do (see ``agreeing_bits``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.texts import map_texts, prepare_workers
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Fingerprints compared at once, and the most that share a bit range in one task.
TILE = 256
CHUNK = 20_000

# Fingerprints that may share the bits of a mask on average before masks get longer.
SHARED = 2_000

UPPER = bytes(range(65, 91))
FOLD = bytes.maketrans(UPPER, UPPER.lower())


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; a bit is set if over half the hashes have it.

    Words are runs of non-white-space with A-Z lower-cased.  A text shorter than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        rows = np.unpackbits(hashes[part:part + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += rows.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Replace the text by its ``simhash``, a signed long with the fingerprint's bits."""
    def compute(texts: list) -> list:
        return [np.array([fingerprint(text, shingle) for text in texts], np.uint64).view(np.int64)]

    return map_texts(docs, text_col, "simhash long", compute, drop_text=True)


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        nodes = up


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets that hold ``left[i]`` and ``right[i]``, in place."""
    while len(left):
        left, right = _find(parent, left), _find(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def tile_sets(keys: np.ndarray, prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the first position of its set among those linked here.

    Rows are sorted by (key, population count).  Only tiles that share a key are
    compared, and of these only tiles whose population counts come within ``radius``.
    """
    n, parent = len(prints), np.arange(len(prints))
    counts = np.bitwise_count(prints).astype(np.int64)
    for a in range(0, n, tile):
        a_end = min(a + tile, n)
        one_key = keys[a] == keys[a_end - 1]
        for b in range(a, n, tile):
            b_end = min(b + tile, n)
            if b > a and keys[b] != keys[a_end - 1]:
                break
            if one_key and keys[b_end - 1] == keys[b] and counts[b] - counts[a_end - 1] > radius:
                break
            near = np.bitwise_count(prints[a:a_end, None] ^ prints[None, b:b_end]) <= radius
            left, right = np.nonzero(near)
            apart = left + a < right + b
            unite(parent, left[apart] + a, right[apart] + b)
    return _find(parent, np.arange(n))


def agreeing_bits(count: int, radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` bits agree under at least one.

    Of ``radius + k`` bit ranges, at least ``k`` hold no differing bit, so each choice of ``k``
    ranges gives a mask.  ``k`` grows with the number of fingerprints, so that about as many
    share the bits of a mask in a large corpus as in a small one.
    """
    for k in (1, 2, 3):
        edges = [64 * i // (radius + k) for i in range(radius + k + 1)]
        parts = [(1 << end) - (1 << start) for start, end in pairwise(edges)]
        masks = [sum(chosen) for chosen in combinations(parts, k)]
        if count >> min(mask.bit_count() for mask in masks) < SHARED:
            break
    return masks


def fingerprint_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct ``simhash`` values with a representative ``node``.
    Within a task linked fingerprints come back as a star, never as all pairs.
    Bits shared by more than ``CHUNK`` fingerprints are split into chunks,
    and every pair of chunks is compared in a task of its own.
    """
    masks = np.array(agreeing_bits(prints.count(), radius), np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(masks)])
    rows = prints.select("simhash", "node", F.explode(keys).alias("r")).select("simhash", "node", "r.*")
    crowded = rows.groupBy("band", "bits").count().where(F.col("count") > CHUNK).select(
        "band", "bits", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    rows = rows.join(crowded, ["band", "bits"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("simhash"), F.col("chunks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.select("simhash", "node", F.xxhash64(
        "band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    rows = rows.repartition("key").sortWithinPartitions("key", F.bit_count("simhash"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            node = table["node"].to_numpy()
            roots = tile_sets(table["key"].to_numpy(), table["simhash"].to_numpy().view(np.uint64), radius)
            moved = roots != np.arange(len(roots))
            return pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[roots[moved]])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(batch.schema.names.index("key")).to_numpy()
            # All rows up to the last key's first row are complete and can be compared.
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            if held and (cut or held[-1].column(held[-1].schema.names.index("key"))[-1].as_py() != keys[0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif cut:
                yield links(pa.Table.from_batches([batch.slice(0, cut)]))
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    prepare_workers(rows)
    return rows.mapInArrow(compare, "a long, b long")


def marked_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int, radius: int) -> DataFrame:
    """``doc``, ``digest`` (a hash of the text), ``simhash`` and ``group`` of every document.

    The group is one fingerprint out of all that are linked; ids play no part in it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    marked = with_fingerprints(rows, "text", shingle).checkpoint()
    prints = marked.select("simhash").distinct().withColumn("node", F.col("simhash"))
    moved = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "simhash")
    return marked.join(moved, "simhash", "left").select(
        "doc", "digest", "simhash", F.coalesce("root", "simhash").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the
    component id is the smallest id reachable over links.  Texts without words
    share fingerprint 0.  A row without an id takes part with its fingerprint (its
    component is null if all rows in it lack an id); rows that repeat an id count each.
    """
    marked = marked_groups(docs, id_col, text_col, shingle, radius)
    lowest = marked.groupBy("group").agg(F.min("doc").alias("component_id"))
    return marked.join(lowest, "group").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id (rows without one come last).

    Rows are told apart by id and text, so an id may occur on several rows; of equal rows one stays.
    """
    key = ["_id", "_unnamed", "_digest"]

    def keyed(id_col: str) -> list:
        return [F.coalesce(id_col, F.lit(0)).alias("_id"), F.col(id_col).isNull().alias("_unnamed")]

    marked = marked_groups(docs, "doc_id", "text", 4, 4)
    first = marked.groupBy("group").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "digest")).alias("first"))
    kept = first.select("first.*").select(*keyed("doc"), F.col("digest").alias("_digest"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), *keyed("doc_id"), F.xxhash64("text").alias("_digest"))
    rows = rows.join(kept, key, "left_semi")
    # The join has placed and sorted the rows by key, so numbering equal ones moves nothing.
    number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return rows.withColumn("_number", number).where("_number = 1").select("_row.*")
