"""Draw documents that resemble a target corpus, by hashed word features.

Every run of words is a feature and falls into a bucket by the CRC-32 of its bytes.
How much more often a bucket occurs in the target than in the documents is its gain,
and a document's weight is the mean gain of its features.  Noise derived from the id
turns the best scores into a sample that follows the weights.

The vocabulary has a head and a tail.  Features that make up a noticeable share of
some batch are counted by name; those frequent in all documents form the head, and
every task gets the CRC state of its words and the bucket of its pairs.  All others,
the tail, are hashed where they occur.  Head and tail counts add up to exact totals.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.decontaminate import normalised
from shopstream.llm.texts import map_texts, prepare_workers
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# The head holds features that are more than one in this many, so there are fewer of them; one
# that is rarer in every batch can't be among them.
HEAD_FEATURES = 50_000
COUNTS_SCHEMA = "feature binary, bucket int, n long"


def feature_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Occurrences of all features: frequent ones by ``feature``, the rest by ``bucket``.

    A feature may be frequent in one batch and not in another; its counts then come in both forms.
    """
    prepare_workers(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros(buckets, np.int64)
        for batch in batches:
            words, pairs = Counter(), Counter()
            for text in batch.column(0).to_pylist():
                found = normalised(text).split()
                words.update(found)
                if longest == 2:
                    pairs.update(pairwise(found))
            least = (words.total() + pairs.total()) / HEAD_FEATURES
            head = {word: n for word, n in words.items() if n > least}
            head |= {b" ".join(pair): n for pair, n in pairs.items() if n > least}
            states = {word: crc32(word) for word in words}
            rare = [(states[word], n) for word, n in words.items() if n <= least]
            rare += [(crc32(b" " + b, states[a]), n) for (a, b), n in pairs.items() if n <= least]
            if rare:
                hashes, counts = np.array(rare, np.int64).T
                np.add.at(tail, hashes % buckets, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(head), pa.binary()), pa.nulls(len(head), pa.int32()), pa.array(list(head.values()), pa.int64())],
                ["feature", "bucket", "n"])
        used = np.flatnonzero(tail)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), pa.binary()), pa.array(used, pa.int32()), pa.array(tail[used])], ["feature", "bucket", "n"])

    return docs.select(text_col).mapInArrow(run, COUNTS_SCHEMA)


def bucket_totals(counts: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket, from both forms of counts."""
    bucket = F.coalesce("bucket", (F.crc32("feature") % buckets).cast("int"))
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


class Gains(dict):
    """Gain of each word or pair of the head; that of any other is worked out when asked for."""

    def __init__(self, gains: np.ndarray, head: list[bytes], paired: bool) -> None:
        self.gains, self.buckets, self.paired = gains.tolist(), len(gains), paired
        self.states = {feature: crc32(feature) for feature in head if b" " not in feature} if paired else {}
        for feature in head:
            if (b" " in feature) == paired:
                self[tuple(feature.split(b" ")) if paired else feature] = self.gains[crc32(feature) % self.buckets]

    def __missing__(self, feature) -> int:
        if not self.paired:
            return self.gains[crc32(feature) % self.buckets]
        first, second = feature
        state = self.states.get(first)
        return self.gains[crc32(b" " + second, crc32(first) if state is None else state) % self.buckets]


def with_weights(docs: DataFrame, gains: np.ndarray, head: list[bytes], text_col: str = "text", longest: int = 1,
                 keep_text: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the floored mean gain (0 without features)."""
    shared = docs.sparkSession.sparkContext.broadcast((gains, head))
    tables: list[Gains] = []

    def run(texts: list) -> list:
        if not tables:
            tables.extend(Gains(*shared.value, paired) for paired in (False, True)[:longest])
        sizes, features, weights = [], [], []
        for text in texts:
            words = normalised(text).split()
            total, n = sum(map(tables[0].__getitem__, words)), len(words)
            if longest == 2 and n > 1:
                total, n = total + sum(map(tables[1].__getitem__, pairwise(words))), 2 * n - 1
            sizes.append(len(words))
            features.append(n)
            weights.append(total // n if n else 0)
        return [sizes, features, weights]

    return map_texts(docs, text_col, "n_words long, n_features long, weight long", run, drop_text=not keep_text)


def importance_sample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      target_col: str = "text", longest: int = 1, buckets: int = 10_000, percent: int = 10,
                      least_words: int = 20, seed: int = 2024, keep_text: bool = False) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the drawn ones.

    Features are words (``longest`` 1) or words and pairs (2).  Of the documents with at
    least ``least_words`` words, ``percent`` are drawn: those with the highest scores, ties to
    the smaller id.  Adds ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless
    drawn); the text stays only with ``keep_text``, and input columns with these names give way.

    Null and empty texts have no features and weight 0.  A null id draws its noise like an
    empty one and ranks first among ties.  Rows that repeat an id share its noise, and each
    is ranked.  An empty table gives an empty result, an empty target equal target counts.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    ensure_checkpoint_dir(docs.sparkSession)
    counts = feature_counts(docs, text_col, longest, buckets).checkpoint()
    top = counts.where("feature is not null").groupBy("feature").agg(F.sum("n").alias("n"))
    ours = bucket_totals(counts, buckets).astype(float)
    head = [bytes(row.feature) for row in top.where(F.col("n") > float(ours.sum()) / HEAD_FEATURES).collect()]
    wanted = bucket_totals(feature_counts(target, target_col, longest, buckets), buckets).astype(float)
    gains = np.array([math.floor(1000 * math.log((t + 1) * (ours.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets))))
                      for s, t in zip(ours, wanted)])
    scored = with_weights(docs, gains, head, text_col, longest, keep_text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = scored.drop("score", "rank").withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))).cast("long")).checkpoint()
    # Gains and noise lie within some ten thousands, and so does the number of different scores.
    able = F.col("n_words") >= least_words
    steps = sorted(((row.score, row.n) for row in scored.where(able).groupBy("score").agg(
        F.count("*").alias("n")).collect()), reverse=True)
    places = sum(n for _, n in steps) * percent // 100
    before, offsets = 0, []
    for score, n in steps:
        if before >= places:
            break
        offsets.append((score, before))
        before += n
    lowest = offsets[-1][0] if offsets else math.inf
    drawn = able & (F.col("score") >= lowest)
    starts = docs.sparkSession.createDataFrame(offsets, "score long, _before long")
    # The noise spreads equal weights over many scores, so that no score holds many documents.
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy(id_col, "n_features"))
    ranked = scored.where(drawn).join(F.broadcast(starts), "score").withColumn("rank", place).drop("_before")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")).cast("long"))
    return scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).unionByName(ranked)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every stored document, drawn to resemble the benchmark texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    drawn = importance_sample(docs, read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
