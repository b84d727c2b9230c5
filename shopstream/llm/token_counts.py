"""Count the tokens of texts, merging only words that aren't one token.

Which vocabulary strings come out of merging as a single token is proved once, before
any text is read.  A word found among them counts as one; only the others are merged.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.pretokens import WORD_END, WordSplitter, read_tokenizer
from shopstream.llm.texts import map_texts
from shopstream.sources.tables import read_table

# Pieces (twice) and words whose count a worker remembers, and the longest one worth it.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 32
# Longer words are merged with a heap.
SHORT_WORD = 64


class Merges:
    """The merges of a tokenizer file, each as one number that holds its rank and its token."""

    def __init__(self, model: dict) -> None:
        self.vocabulary = model["vocab"]
        self.span = max(self.vocabulary.values(), default=0) + 1
        self.none = len(model["merges"]) * self.span
        self.found: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.vocabulary[a] * self.span + self.vocabulary[b]
            self.found[pair] = rank * self.span + self.vocabulary[a + b]

    def count(self, word: str) -> int:
        """Tokens left after merging a word's symbols: always the first of the pairs with the lowest rank."""
        tokens = [*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + WORD_END]]
        if len(tokens) > SHORT_WORD:
            return self._count_long(tokens)
        found, span, none = self.found.get, self.span, self.none
        merges = [found(a * span + b, none) for a, b in pairwise(tokens)]
        while merges and (best := min(merges)) < none:
            at = merges.index(best)
            tokens[at] = best % span
            del tokens[at + 1], merges[at]
            if at < len(merges):
                merges[at] = found(tokens[at] * span + tokens[at + 1], none)
            if at:
                merges[at - 1] = found(tokens[at - 1] * span + tokens[at], none)
        return len(tokens)

    def _count_long(self, tokens: list[int]) -> int:
        """The same in time that grows little faster than the length."""
        found, span, size = self.found.get, self.span, len(tokens)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(merge, at) for at in range(size - 1) if (merge := found(tokens[at] * span + tokens[at + 1])) is not None]
        heapq.heapify(waiting)
        left = size
        while waiting:
            merge, at = heapq.heappop(waiting)
            after = following[at]
            # The pair that was to merge here may have gone meanwhile.
            if tokens[at] < 0 or after >= size or found(tokens[at] * span + tokens[after]) != merge:
                continue
            whole = tokens[at] = merge % span
            tokens[after] = -1
            after = following[at] = following[after]
            left -= 1
            if after < size:
                before[after] = at
                if (merge := found(whole * span + tokens[after])) is not None:
                    heapq.heappush(waiting, (merge, at))
            if before[at] >= 0 and (merge := found(tokens[before[at]] * span + whole)) is not None:
                heapq.heappush(waiting, (merge, before[at]))
        return left


def whole_tokens(tokenizer: str) -> list[str]:
    """The words that encode alone as one token, as symbols of their bytes.

    Every vocabulary string that ends a word is merged from its symbols: being in the
    vocabulary isn't enough, since earlier merges may use up the parts of a later one.
    """
    merges = Merges(json.loads(tokenizer)["model"])
    words = [token[:-len(WORD_END)] for token in merges.vocabulary if token.endswith(WORD_END) and token != WORD_END]
    return [word for word in words if merges.count(word) == 1]


class PieceCounts(dict):
    """Tokens of each piece of text; unknown pieces are split, counted and remembered."""

    def __init__(self, tokenizer: str, whole: list[str]) -> None:
        loaded = json.loads(tokenizer)
        self.splitter, self.merges, self.whole = WordSplitter(loaded), Merges(loaded["model"]), frozenset(whole)
        self.older: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        n = self.older.get(piece)
        if n is None:
            n = sum(1 if word in self.whole else self._merged(word) for word in self.splitter.words(piece))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                # Pieces that are met again move back into the fresh memory.
                self.older = dict(self)
                self.clear()
            self[piece] = n
        return n

    def _merged(self, word: str) -> int:
        """Tokens of a word that isn't one; the same word comes with other marks and in capitals."""
        n = self.words.get(word)
        if n is None:
            n = self.merges.count(word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = n
        return n

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; a special token inside it counts as one."""
        splitter, known = self.splitter, self.__getitem__
        return sum(1 if part in splitter.special else sum(map(known, splitter.pieces(part))) for part in splitter.parts(text))


@lru_cache(maxsize=1)
def _piece_counts(tokenizer: str, whole: tuple[str, ...]) -> PieceCounts:
    return PieceCounts(tokenizer, whole)


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_tokens``, the tokens of each whole text without added ones (0 for null and empty texts).

    ``tokenizer`` is the text of a tokenizer file (see ``read_tokenizer``).  The text column stays only
    with ``keep_text``; an input column named ``n_tokens`` gives way.  Repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, tuple(whole_tokens(tokenizer))))

    def run(texts: list) -> list:
        counts = _piece_counts(*shared.value)
        return [[counts.of_text(text) for text in texts]]

    return map_texts(docs, text_col, "n_tokens long", run, drop_text=not keep_text)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every stored document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return count_tokens(docs, read_tokenizer()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
