"""Byte-pair encoding with a tokenization automaton.

The automaton reads tokens and accepts exactly the sequences that merging would
produce.  It is built by adding one gadget per merge, in merge order.  Merging
``a b`` into ``c`` takes the arc ``b`` away from the state after ``a``, gives every
state that could read ``a b`` an arc ``c``, and lets the state after ``c`` start as a
copy of the state after ``b``.  Each gadget is stored as what it changes, and the
transition table is filled from the gadgets as arcs are first used.

A word is encoded by walking from state to state along arcs whose labels spell it;
decoding emits the labels.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.pretokens import WORD_END, WordSplitter, read_tokenizer
from shopstream.llm.texts import map_texts
from shopstream.sources.tables import read_table

# A symbol that ends a word is the same symbol moved up by this much.
ENDING = 0x1000
# Arcs remembered per worker, and about how many bytes of pieces with their tokens (twice); both are emptied when full.
REMEMBERED_ARCS = 300_000
REMEMBERED_BYTES = 40 << 20


class MergeAutomaton:
    """Deterministic automaton over tokens, compiled from a vocabulary and its merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.labels = {number: token for token, number in vocabulary.items()}
        self.numbers = {self._marked(token): number for token, number in vocabulary.items()}
        self.spelled = {number: token for token, number in self.numbers.items()}
        # Gadgets: when the arc from the state after a to b goes, and what each merged token is made of.
        self.cut: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for step, (a, b) in enumerate(merges):
            left, right, whole = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.cut.setdefault((left, right), step)
            self.made.setdefault(whole, (step, left, right))
        self.sizes = {number: len(token) for token, number in self.numbers.items()}
        # The next shorter token that begins a token's spelling (none for single symbols).
        self.shorter = {number: self._prefix(token) for token, number in self.numbers.items()}
        # Length of the longest token that begins with the same five symbols.
        self.reach: dict[str, int] = {}
        for token in self.numbers:
            self.reach[token[:5]] = max(self.reach.get(token[:5], 0), len(token))
        self.span = max(self.labels, default=0) + 1
        self.table: dict[int, bool] = {}

    @staticmethod
    def _marked(token: str) -> str:
        if not token.endswith(WORD_END) or token == WORD_END:
            return token
        body = token[: -len(WORD_END)]
        return body[:-1] + chr(ord(body[-1]) + ENDING)

    def _prefix(self, token: str) -> int | None:
        return next((self.numbers[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.numbers), None)

    def arc(self, state: int, token: int) -> bool:
        """Whether the state after token ``state`` has an arc for ``token``."""
        key = state * self.span + token
        known = self.table.get(key)
        if known is None:
            if len(self.table) > REMEMBERED_ARCS:
                self.table.clear()
            known = self.table[key] = self._resolve(state, token)
        return known

    def _resolve(self, state: int, token: int) -> bool:
        """Follow the gadgets back from the last one to the arcs of the first automaton."""
        limit = len(self.cut) + 1
        while True:
            gone = self.cut.get((state, token))
            if gone is not None and gone < limit:
                return False
            state_step, _, state_right = self.made.get(state, (-1, 0, 0))
            token_step, token_left, _ = self.made.get(token, (-1, 0, 0))
            if state_step < 0 and token_step < 0:
                return True
            if state_step > token_step:
                # This state began as a copy of the state after the merge's right part.
                state, limit = state_right, state_step
            else:
                # This arc was added where the arc of the merge's left part was.  The merge
                # itself still counts: of overlapping pairs, the left one merges first.
                token, limit = token_left, token_step + 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Tokens on the accepting path that spells ``word`` (symbols, the last one marked).

        The walk takes the longest token that fits, then shorter ones, and steps back
        from offsets that no path leads on from.
        """
        whole = self.numbers.get(word)
        if whole is not None and self._merges_whole(whole):
            return (whole,)
        numbers, table, span, sizes, shorter = self.numbers.get, self.table.get, self.span, self.sizes, self.shorter
        length, reach, path, at, dead = len(word), self.reach.get, [], 0, set()
        token = None
        while True:
            if token is None:
                for end in range(min(length, at + reach(word[at:at + 5], 4)), at, -1):
                    token = numbers(word[at:end])
                    if token is not None:
                        break
                else:
                    raise ValueError(f"no token for symbol {word[at]!r}")
            end = at + sizes[token]
            fits = end not in dead
            if fits and path:
                fits = table(path[-1] * span + token)
                if fits is None:
                    fits = self.arc(path[-1], token)
            if fits:
                path.append(token)
                if end == length:
                    return tuple(path)
                at, token = end, None
                continue
            token = shorter[token]
            while token is None:
                dead.add(at)
                token = path.pop()
                at -= sizes[token]
                token = shorter[token]

    def _merges_whole(self, token: int) -> bool:
        """Whether merging can produce ``token``: its two parts must be neighbours that merge."""
        made = self.made.get(token)
        return made is None or self.cut[made[1:]] == made[0]


class Encoder:
    """Splits text as the tokenizer file says and encodes its words with the automaton."""

    def __init__(self, spec: str) -> None:
        loaded = json.loads(spec)
        model = loaded["model"]
        self.splitter = WordSplitter(loaded)
        merges = [tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.labels = self.automaton.labels | {number: token for token, number in self.splitter.special.items()}
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.room = REMEMBERED_BYTES

    def _piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of text without white space; frequent pieces stay remembered."""
        found = self.older.get(piece)
        if found is None:
            encode = self.automaton.encode_word
            found = tuple(chain.from_iterable(
                encode(word[:-1] + chr(ord(word[-1]) + ENDING)) for word in self.splitter.words(piece)))
        # What an entry of a dictionary, a string and a tuple take.
        self.room -= 200 + 4 * len(piece) + 8 * len(found)
        if self.room < 0:
            self.older, self.recent, self.room = self.recent, {}, REMEMBERED_BYTES
        self.recent[piece] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null and empty texts have none."""
        ids: list = []
        for part in self.splitter.parts(text):
            if part in self.splitter.special:
                ids.append((self.splitter.special[part],))
                continue
            for piece in self.splitter.pieces(part):
                ids.append(self.recent.get(piece) or self._piece(piece))
        return np.fromiter(chain.from_iterable(ids), np.int32)

    def decode(self, ids: list[int] | None) -> str:
        """Labels of the tokens joined by spaces, as the tokenizer file has no decoder of its own."""
        return " ".join(map(self.labels.__getitem__, ids or ()))


@lru_cache(maxsize=1)
def load_encoder(spec: str) -> Encoder:
    """The encoder for the text of a tokenizer file, built once per worker."""
    return Encoder(spec)


def _id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays)))


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Replace each text by ``token_ids``; a null or empty text gives an empty list."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(texts: list) -> list:
        encoder = load_encoder(shared.value)
        return [_id_lists([encoder.encode(text) for text in texts])]

    return map_texts(docs, text_col, "token_ids array<int>", run, drop_text=True)


def decode_tokens(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids stand for; a null list gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(rows: list) -> list:
        encoder = load_encoder(shared.value)
        return [[encoder.decode(ids) for ids in rows]]

    return map_texts(docs, ids_col, "decoded string", run)


def encode_and_decode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Replace each text by its ``token_ids`` and the text ``decoded`` from them, in one step.

    A null or empty text gives an empty list and an empty text.  Input columns with these names
    give way; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(texts: list) -> list:
        encoder = load_encoder(shared.value)
        arrays = [encoder.encode(text) for text in texts]
        return [_id_lists(arrays), [encoder.decode(ids.tolist()) for ids in arrays]]

    return map_texts(docs, text_col, "token_ids array<int>, decoded string", run, drop_text=True)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every stored document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, read_tokenizer()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with ``token_ids`` in place of the text, the text ``decoded`` from them, and their number."""
    return encode_and_decode(docs, read_tokenizer()).withColumn("n_tokens", F.size("token_ids"))
