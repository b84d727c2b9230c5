"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte costs
its code length under the longest context that has seen it, after an escape from
every longer one; the language that codes a text in the fewest bits wins.  The
statistics are frozen after training, so all code lengths sit in one table and a
batch of texts is scored with a few array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.texts import held_out, map_texts, prepare_workers
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Different training texts of each language (about), and four-byte sequences kept of all languages, at most.
TRAINING_DOCS = 20_000
SEQUENCES = 1_500_000
# Positions scored at once.
SLICE = 1 << 19

# Letters keep their (lower-case) bytes; every other ASCII character counts as a space.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Every byte that UTF-8 letters and spaces can hold has a symbol of its own.
USED_BYTES = [32, *range(97, 123), *range(0x80, 0xC0), *range(0xC2, 0xF5)]
SYMBOLS = len(USED_BYTES)
SYMBOL_OF = np.zeros(256, np.uint8)
SYMBOL_OF[USED_BYTES] = np.arange(SYMBOLS)


def letter_bytes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts, each after three spaces, and where each text starts."""
    parts = [("   " + (text or "").lower()).encode("utf-8", "replace").translate(LETTERS) for text in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), np.uint8), starts


def sequences(symbols: np.ndarray) -> np.ndarray:
    """Each symbol together with the three before it, as one number (from the fourth symbol on)."""
    s = symbols.astype(np.int32)
    return ((s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]) * SYMBOLS + s[3:]


@dataclass
class ContextTrees:
    """Frozen statistics of all languages, one column each.

    Sequences of three symbols that occur have rows from 1 on.  ``four``, ``three`` and
    ``two`` are the code lengths of the last symbol of a sequence; ``leave_three`` and
    ``leave_two`` are those of the escape from a context.
    """

    languages: list[str]
    row_of: np.ndarray
    entry: np.ndarray
    four: np.ndarray
    three: np.ndarray
    two: np.ndarray
    leave_three: np.ndarray
    leave_two: np.ndarray

    def costs(self, numbers: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last symbol of each sequence."""
        rows = self.row_of[numbers // SYMBOLS]
        entries = self.entry[rows * SYMBOLS + numbers % SYMBOLS]
        costs = self.four[entries]
        new = np.flatnonzero(entries < 0)
        if len(new):
            # No language has seen these sequences, so all escape to shorter contexts.
            ends = numbers[new] % SYMBOLS ** 3
            shorter = self.row_of[ends]
            costs[new] = self.leave_three[rows[new]] + np.where(
                shorter[:, None] > 0, self.three[shorter],
                self.leave_two[ends // SYMBOLS] + self.two[ends % SYMBOLS ** 2])
        return costs

    def code_lengths(self, texts: list) -> np.ndarray:
        """Bits that each language needs for each text."""
        data, starts = letter_bytes(texts)
        symbols, total = SYMBOL_OF[data], np.zeros((len(texts), len(self.languages)))
        for begin in range(3, len(symbols), SLICE):
            end = min(begin + SLICE, len(symbols))
            costs = self.costs(sequences(symbols[begin - 3:end]))
            cuts = np.unique(np.concatenate(([begin], starts[(starts > begin) & (starts < end)])))
            np.add.at(total, np.searchsorted(starts, cuts, "right") - 1,
                      np.add.reduceat(costs, cuts - begin, axis=0, dtype=np.float64))
        return total

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the probability; ``und`` and 0 without letters."""
        if not self.languages or not texts:
            return ["und"] * len(texts), np.zeros(len(texts))
        lengths = self.code_lengths(texts)
        best = lengths.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, text or "")) for text in texts])
        return ([self.languages[i] if ok else "und" for i, ok in zip(best, lettered)], np.where(lettered, share, 0.0))


def _level(counts: np.ndarray, context: np.ndarray, size: int, shorter) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths of symbols with these counts in their contexts, and of the escape from each context.

    A context seen ``n`` times with ``d`` different successors escapes with probability
    ``d / (n + d)`` to the code lengths ``shorter``; one never seen costs nothing to leave.
    """
    total, kinds = np.bincount(context, counts, size), np.bincount(context, counts > 0, size)
    with np.errstate(divide="ignore", invalid="ignore"):
        leave = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
        own = -np.log2(counts / (total + kinds)[context])
    return np.where(counts > 0, own, leave[context] + shorter), leave


def build_trees(languages: list[str], language: np.ndarray, sequence: np.ndarray, count: np.ndarray) -> ContextTrees:
    """Turn counts of four-symbol sequences per language into tables of code lengths."""
    known, place = np.unique(sequence, return_inverse=True)
    # Row 0 stands for all sequences of three symbols that never occur.
    triples = np.concatenate(([0], np.unique(np.concatenate([known // SYMBOLS, known % SYMBOLS ** 3])))).astype(np.int64)
    row_of = np.zeros(SYMBOLS ** 3, np.int32)
    row_of[triples[1:]] = np.arange(1, len(triples))
    context, end = row_of[known // SYMBOLS], row_of[known % SYMBOLS ** 3]
    entry = np.full(len(triples) * SYMBOLS, -1, np.int32)
    entry[context * SYMBOLS + known % SYMBOLS] = np.arange(len(known))
    pairs = np.arange(SYMBOLS ** 2)
    sizes = (len(known), len(triples), len(pairs), len(triples), len(pairs))
    tables = [np.empty((size, len(languages)), np.float32) for size in sizes]
    for number in range(len(languages)):
        ours = language == number
        n = np.bincount(place[ours], count[ours], len(known))
        one, _ = _level(np.bincount(known % SYMBOLS, n, SYMBOLS), np.zeros(SYMBOLS, np.int64), 1, np.log2(SYMBOLS))
        two, _ = _level(np.bincount(known % SYMBOLS ** 2, n, len(pairs)), pairs // SYMBOLS, SYMBOLS, one[pairs % SYMBOLS])
        three, leave_two = _level(np.bincount(end, n, len(triples)), triples // SYMBOLS, len(pairs),
                                  two[triples % SYMBOLS ** 2])
        four, leave_three = _level(n, context, len(triples), three[end])
        for table, values in zip(tables, (four, three, two, leave_three, leave_two)):
            table[:, number] = values
    return ContextTrees(languages, row_of, entry, *tables)


def most_frequent(counted: DataFrame, languages: int, limit: int) -> DataFrame:
    """About ``limit`` sequences, the most frequent of each language.

    Languages with few sequences keep them all; the others share the rest evenly.
    """
    sizes = counted.groupBy("language", "n").count().orderBy("language", F.desc("n")).toArrow()
    language, n, kinds = (sizes[name].to_numpy() for name in ("language", "n", "count"))
    totals = np.bincount(language, kinds, languages)
    if totals.sum() <= limit:
        return counted
    least, part = np.zeros(languages, np.int64), np.ones(languages)
    for place, number in enumerate(np.argsort(totals, kind="stable")):
        share = min(totals[number], limit / (languages - place))
        limit -= share
        own, sums = n[language == number], np.cumsum(kinds[language == number])
        if len(own):
            # Of the sequences as frequent as the last ones that fit, a part is picked by hash.
            last = min(int(np.searchsorted(sums, share)), len(own) - 1)
            size = kinds[language == number][last]
            least[number], part[number] = own[last], (share - sums[last] + size) / size
    bounds = [F.array(*map(F.lit, values.tolist()))[F.col("language")] for values in (least, part)]
    picked = F.pmod(F.xxhash64("sequence"), F.lit(1 << 20)) < bounds[1] * (1 << 20)
    return counted.where((F.col("n") > bounds[0]) | (F.col("n") == bounds[0]) & picked)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  limit: int = TRAINING_DOCS) -> ContextTrees:
    """Learn from about ``limit`` different texts of each language, picked by a hash of the text.

    Every language has its own sample, so one that is rare in a large table is learned
    as well.  Sequences are counted where the texts are; only the counts come to the driver.
    """
    prepare_workers(docs)
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("text").alias("size")).checkpoint()
    languages = [row.lang for row in sizes.orderBy("lang").collect()]
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.lit(float(limit << 40)) / F.col("size")
    sample = known.join(F.broadcast(sizes), "lang").where(picked).select("text", "lang").distinct()

    def count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for number, lang in enumerate(languages):
                data, _ = letter_bytes(texts[langs == lang].tolist())
                if len(data) > 3:
                    found, counts = np.unique(sequences(SYMBOL_OF[data]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), number), pa.int32()), pa.array(found), pa.array(counts)],
                        ["language", "sequence", "n"])

    counted = sample.mapInArrow(count_sequences, "language int, sequence int, n long")
    counted = counted.groupBy("language", "sequence").agg(F.sum("n").alias("n")).checkpoint()
    table = most_frequent(counted, len(languages), SEQUENCES).toArrow()
    return build_trees(languages, *(table[name].to_numpy() for name in ("language", "sequence", "n")))


def identify_languages(docs: DataFrame, model: ContextTrees, text_col: str = "text") -> DataFrame:
    """Replace each whole text by ``lang_pred`` and ``score``.

    A null text or one without any letter gets ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list) -> list:
        parts = [shared.value.predict(texts[i:i + 200]) for i in range(0, len(texts), 200)]
        return [[lang for langs, _ in parts for lang in langs], np.concatenate([scores for _, scores in parts])]

    return map_texts(docs, text_col, "lang_pred string, score double", run, drop_text=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document; one fold of ids is never trained on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out("doc_id", 5, 0)))
    return identify_languages(docs.select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out")), model)
