"""Benchmark questions and answers found inside training texts.

All word windows of the benchmark form one Aho-Corasick automaton over numbered words,
and each text is scanned once, whatever the number of items.  Matches are mapped back to the
words of the text, and from there to its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.texts import brought_back, output_schema, prepare_workers, set_aside
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Words hold digits, letters and all bytes of non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

# Benchmark text that one automaton holds, in characters.  A larger benchmark is split
# over several automata, which scan the texts one after another.
AUTOMATON_TEXT = 1 << 20

# Stands for every word that the benchmark lacks.
UNKNOWN = "\0\0"


def normalised(text: str | None) -> bytes:
    """The text with every byte outside words replaced by a space; offsets are unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)


def item_windows(text: str | None, size: int = 10) -> list[list[bytes]]:
    """Windows of ``size`` words of a benchmark text; a shorter text is one window."""
    words = normalised(text).split()
    if not words:
        return []
    return [words[i:i + size] for i in range(max(1, len(words) - size + 1))]


def word_codes(words: set[bytes]) -> dict[bytes, str]:
    """Two characters for each word: one out of a first alphabet and one out of a second.

    A match can therefore only start where a word starts, and few branches leave any node.
    """
    base = isqrt(len(words)) + 1
    return {word: chr(1 + number // base) + chr(1 + base + number % base) for number, word in enumerate(sorted(words))}


@lru_cache(maxsize=1)
def build_automaton(items: tuple[str | None, ...], size: int) -> tuple[ahocorasick.Automaton, dict[bytes, str]]:
    """Automaton over the codes of all windows, and the codes.

    Each window leads to its word count and the numbers of the items that hold it.
    """
    codes = word_codes({word for text in items for word in normalised(text).split()})
    found: dict[str, set[int]] = {}
    for number, text in enumerate(items):
        for window in item_windows(text, size):
            found.setdefault("".join([codes[word] for word in window]), set()).add(number)
    automaton = ahocorasick.Automaton()
    while found:
        window, numbers = found.popitem()
        automaton.add_word(window, (len(window) // 2, tuple(numbers)))
    if len(automaton):
        automaton.make_automaton()
    return automaton, codes


def scan(text: str | None, automaton: ahocorasick.Automaton,
         codes: dict[bytes, str]) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Word count, matched ranges of word numbers, and numbers of the items found."""
    words = normalised(text).split()
    if not words or not codes:
        return len(words), [], set()
    coded = "".join([codes.get(word, UNKNOWN) for word in words])
    spans, found = [], set()
    for at, (count, numbers) in automaton.iter(coded):
        end = at // 2 + 1
        spans.append((end - count, end))
        found.update(numbers)
    return len(words), spans, found


def byte_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merged byte ranges of the original text for ranges of word numbers."""
    data = np.frombuffer(normalised(text), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], data == 32, [True]))))
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        begin, end = int(edges[2 * first]), int(edges[2 * last - 1])
        if merged and first <= merged[-1][2]:
            merged[-1][1:] = [max(merged[-1][1], end), max(merged[-1][2], last)]
        else:
            merged.append([begin, end, last])
    return [(begin, end) for begin, end, _ in merged]


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, tuple]]:
    """Benchmark items in parts of bounded size."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).orderBy(item_col, text_col)
    for item, text in rows.toLocalIterator():
        if texts and size + len(text or "") > AUTOMATON_TEXT:
            yield ids, tuple(texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text or "")
    yield ids, tuple(texts)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Add what each text shares with the benchmark.

    New columns: ``n_words``; ``word_spans``, the ranges of word numbers (from 0, end
    excluded) covered by occurrences of benchmark windows; ``items``, the ids of the
    items found, as sorted strings.  A null text has no words; an item without an id
    marks words but isn't listed; an item id that occurs twice is listed once.
    """
    prepare_workers(docs)
    outputs = "n_words long, word_spans array<array<int>>, items array<string>"
    result = docs
    for number, (ids, texts) in enumerate(_parts(benchmark, item_col, item_text_col)):
        if number:
            # Cut here, so that no task holds more than one automaton.
            ensure_checkpoint_dir(docs.sparkSession)
            result = result.checkpoint()
        schema = output_schema(result, outputs)
        kept = [field.name for field in schema][:-3]

        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, kept=kept,
                merge=number > 0) -> Iterator[pa.RecordBatch]:
            automaton, codes = build_automaton(texts, window)
            for batch in batches:
                names = batch.schema.names
                found = [scan(text, automaton, codes) for text in batch.column(names.index(text_col)).to_pylist()]
                spans = [[list(span) for span in row[1]] for row in found]
                items = [{ids[i] for i in row[2]} - {None} for row in found]
                if merge:
                    spans = [a + b for a, b in zip(batch.column(names.index("word_spans")).to_pylist(), spans)]
                    items = [b.union(a) for a, b in zip(batch.column(names.index("items")).to_pylist(), items)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(names.index(name)) for name in kept]
                    + [pa.array([row[0] for row in found], pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                       pa.array([sorted(row) for row in items], pa.list_(pa.string()))],
                    [*kept, "n_words", "word_spans", "items"])

        result = result.mapInArrow(run, schema)
    return result


def hit_words(spans):
    """Number of words in the union of ``word_spans``."""
    covered = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span[1] - F.greatest(span[0], seen["end"]))).alias("n"),
            F.greatest(seen["end"], span[1]).alias("end")))
    return covered["n"].cast("long")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every stored document."""
    found = find_benchmark(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words(F.col("word_spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("word_spans") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in which no benchmark window occurs, unchanged."""
    found = find_benchmark(set_aside(docs), read_table(spark, data_dir, "benchmark"))
    return brought_back(found.where(F.size("word_spans") == 0), docs.columns)
