"""Toxic passages as maximal-scoring segments of word log-odds.

A word scores the log-odds of toxic against clean text, smoothed by a Dirichlet
prior that holds the whole corpus' word shares.  One pass over a text finds all
maximal-scoring segments.  Segment scores of clean text follow an extreme-value
law; its fit tells how surprising the passages of a text are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.texts import held_out, label_sample, map_texts
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

TRAINING_ROWS = 20_000
# Weight of the prior against the data, and the least standard score of a word that counts as toxic.
PRIOR_WEIGHT = 0.1
LEAST_SIGNIFICANCE = 3.0
# Most words the table of toxic words holds, and what any other word costs a segment.
TABLE_WORDS = 200_000
NEUTRAL = 0.1

# ASCII characters other than letters and digits separate words.
BREAKS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def segments(events: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first word, end, score), in time linear in ``events``.

    ``events`` are the positions and scores of scoring words; every word between two
    of them costs ``neutral``.
    """
    total, last, found = 0.0, 0, []
    for at, score in events:
        total -= neutral * (at - last)
        left, total, last = total, total + score, at + 1
        start, right = at, total
        while found:
            # Segments that end lower than this one starts above stay apart from it.
            near = len(found) - 1
            while near >= 0 and found[near][2] >= left:
                near = found[near][4]
            if near < 0 or found[near][3] >= right:
                break
            start, left = found[near][0], found[near][2]
            del found[near:]
        link = len(found) - 1
        while link >= 0 and found[link][2] >= left:
            link = found[link][4]
        found.append((start, at + 1, left, right, link))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass(frozen=True)
class ToxicWords:
    """Scores of toxic words, decay and density of the law of chance passages, and where to draw the line.

    ``even`` is the log expectation at which a text is as likely toxic as clean.
    """

    scores: dict[bytes, float]
    decay: float = 1.0
    density: float = 1.0
    even: float = -4.0

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words and the scoring segments of a text."""
        words = (text or "").lower().encode("utf-8", "replace").translate(BREAKS).split()
        if self.scores.keys().isdisjoint(words):
            return len(words), []
        known = self.scores.get
        return len(words), segments([(i, known(word)) for i, word in enumerate(words) if word in self.scores])

    def log_expectation(self, n_words: int, found: list[tuple[int, int, float]]) -> float:
        """Log of how many sets of passages as good as these a clean text of this length has by chance."""
        chance = math.log(max(self.density * n_words, 1e-9))
        return -sum(max(0.0, self.decay * score - chance) for _, _, score in found)

    def score(self, log_expectation: float) -> float:
        """Probability that a text is toxic."""
        return 1 / (1 + math.exp(min(log_expectation - self.even, 50.0)))


def dividing_line(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value below which texts are mostly toxic, with the fewest errors on the given ones."""
    order = np.argsort(values, kind="stable")
    values, toxic = values[order], toxic[order]
    errors = np.concatenate(([0], np.cumsum(1 - 2 * toxic)))
    # A cut lies between two different values.
    cuts = np.flatnonzero(np.diff(values) > 0) + 1
    best = cuts[np.argmin(errors[cuts])] if len(cuts) else 0
    return float((values[best - 1] + values[best]) / 2) if best else float(values.min(initial=-4.0)) - 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, keep: Column, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", limit: int = TRAINING_ROWS) -> ToxicWords:
    """Learn from at most ``limit`` labelled documents whose label rows satisfy ``keep``.

    The prior's word shares come from all of ``docs``, labelled or not.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    picked = label_sample(labels, id_col, label_col, keep, limit)
    sample = docs.select(F.col(id_col).alias("_label_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = sample.join(picked, "_label_id").select("text", "_label").checkpoint()
    # A word counts once per text, so that one text's pet word doesn't pass for a toxic one.
    word = F.explode(F.array_distinct(F.split(F.lower("text"), WORD_BREAK))).alias("word")
    words = sample.dropDuplicates(["text"]).select("_label", word).where("word <> ''")
    counts = words.groupBy("word").agg(F.sum("_label").alias("toxic"), F.sum(1 - F.col("_label")).alias("clean"))
    sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = float(sums[0] or 0), float(sums[1] or 0)
    if not toxic or not clean:
        return ToxicWords({})
    corpus = docs.select(F.col(text_col).alias("text")).select(word).where("word <> ''")
    corpus = corpus.groupBy("word").agg(F.count("*").alias("everywhere")).checkpoint()
    everywhere = corpus.agg(F.sum("everywhere")).first()[0]
    counts = counts.join(corpus, "word")
    prior = PRIOR_WEIGHT * (toxic + clean) * F.col("everywhere") / float(everywhere)

    def odds(n: str, total: float) -> Column:
        return F.log((F.col(n) + prior) / (total + PRIOR_WEIGHT * (toxic + clean) - F.col(n) - prior))

    counts = counts.withColumn("score", odds("toxic", toxic) - odds("clean", clean)).withColumn(
        "error", F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)))
    best = counts.where((F.col("score") / F.col("error") >= LEAST_SIGNIFICANCE) & (F.col("score") >= 1.0))
    rows = best.orderBy(F.desc("score"), "word").limit(TABLE_WORDS).collect()
    table = ToxicWords({row.word.encode(): float(row.score) for row in rows})
    share = np.array([(row.clean + 0.5) / clean for row in rows])
    values = np.array([row.score for row in rows])
    # The decay solves E[exp(decay * score)] = 1 over words of clean text.
    low, high = 0.0, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (share * np.exp(middle * values)).sum() + (1 - share.sum()) * math.exp(-middle * NEUTRAL)
        low, high = (middle, high) if mean < 1 else (low, middle)
    # Maximum likelihood of the density, given the best segment of each clean text.
    table = ToxicWords(table.scores, max(low, 0.1))
    found = find_toxic_passages(sample, table).checkpoint()
    top = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    fit = found.where("_label = 0").agg(F.count("*"), F.sum(F.col("n_words") * F.exp(-table.decay * top))).first()
    table = replace(table, density=fit[0] / fit[1] if fit[0] and fit[1] else 1.0)
    rows = found.select("_label", "n_words", "passages").collect()
    values = np.array([table.log_expectation(row.n_words, row.passages) for row in rows])
    return replace(table, even=dividing_line(values, np.array([row._label for row in rows])))


def find_toxic_passages(docs: DataFrame, model: ToxicWords, text_col: str = "text") -> DataFrame:
    """Replace each whole text by ``score``, ``n_words`` and ``passages``.

    A passage is a range of word numbers with its score.  Null and empty texts have
    no words and no passages, and score low.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(texts: list) -> list:
        rows = [shared.value.passages(text) for text in texts]
        found = [[{"first": a, "end": b, "score": s} for a, b, s in parts] for _, parts in rows]
        return [[shared.value.score(shared.value.log_expectation(*row)) for row in rows], [n for n, _ in rows], pa.array(found, pa.list_(passage))]

    outputs = "score double, n_words long, passages array<struct<first: int, end: int, score: double>>"
    return map_texts(docs, text_col, outputs, run, drop_text=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every stored document; one fold of ids is never trained on."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels, ~held_out("doc_id", 5, 0))
    scored = find_toxic_passages(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
