"""Token counts against the tokenizers library, and importance sampling against brute force."""

import hashlib
import math
import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import importance, token_counts
from shopstream.llm.pretokens import read_tokenizer

SCHEMA = "doc_id long, text string, rank string, n_tokens string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd characters, long runs without spaces, special tokens and frequent words."""
    draw = np.random.default_rng(9)
    letters = [chr(c) for c in draw.integers(33, 0x1F000, 2000) if not 0xD800 <= c < 0xE000]
    words = ["The", "cat's", "naïve", "ΣΑΣ", "don't", "12,500", "éclair", "东京", "\x1cend", "հա֌յ՘", "x" * 3000, "qz" * 700]
    found = [" ".join(draw.choice(words + letters[i::40], 60)) for i in range(40)]
    found += ["the cat sat on the mat and then it sat there again with the other cat while a dog ran past the old red barn door"] * 9
    return [None, "", "  \n", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "x", *found]


def test_token_counts_equal_the_library(spark, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder with tokenizer files")
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(read_tokenizer())
    docs = spark.createDataFrame([(i, text, None, "own") for i, text in enumerate(texts)], SCHEMA)
    rows = token_counts.count_tokens(docs, read_tokenizer()).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), read_tokenizer()).count() == 0


def test_only_words_that_merge_fully_count_as_whole():
    # Made-up merges: "abc" is in the vocabulary, but b and c merge first, and then a has no partner.
    merges = [("b", "c</w>"), ("a", "b"), ("ab", "c</w>"), ("d", "c</w>")]
    vocabulary = ["a", "b", "d", "a</w>", "b</w>", "c</w>", "d</w>", "bc</w>", "ab", "abc</w>", "dc</w>"]
    model = {"vocab": {token: i for i, token in enumerate(vocabulary)}, "merges": merges}
    counts = token_counts.Merges(model)
    assert [counts.count(word) for word in ("bc", "abc", "dc", "a", "aabdc")] == [1, 2, 1, 1, 3]


def words_of(text):
    """Words by their definition: letters A-Z lower-cased, and ASCII other than letters and digits between them."""
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(c if ord(c) > 127 or c.isalnum() else " " for c in found).split(" ")


@pytest.mark.parametrize("longest", [1, 2])
def test_drawn_documents_equal_brute_force(spark, texts, longest, monkeypatch):
    monkeypatch.setattr(importance, "HEAD_FEATURES", 40)
    target = [None, "the dog and the cat", "a red barn 12 500"]

    def features(text):
        words = [word.encode() for word in words_of(text) if word]
        return len(words), words + ([b" ".join(pair) for pair in zip(words, words[1:])] if longest == 2 else [])

    docs, buckets = dict(enumerate(texts)), 500
    ours, wanted = np.zeros(buckets), np.zeros(buckets)
    for sums, rows in ((ours, docs.values()), (wanted, target)):
        for text in rows:
            for feature in features(text)[1]:
                sums[crc32(feature) % buckets] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (ours.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets))))
            for s, t in zip(ours, wanted)]
    scores = {}
    for i, text in docs.items():
        n, found = features(text)
        weight = sum(gain[crc32(feature) % buckets] for feature in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = (n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((-score, i) for i, (n, _, _, score) in scores.items() if n >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(able[:len(able) * 30 // 100], 1)}
    table = spark.createDataFrame([(i, text, "own", None) for i, text in docs.items()], SCHEMA)
    rows = importance.importance_sample(table, spark.createDataFrame([(t,) for t in target], "text string"),
                                        longest=longest, buckets=buckets, percent=30, keep_text=longest == 2).collect()
    assert {row.doc_id: (row.n_words, row.n_features, row.weight, row.score) for row in rows} == scores
    assert {row.doc_id: row["rank"] for row in rows if row["rank"]} == ranks and len(ranks) > 5


def test_drawing_survives_odd_tables(spark):
    rows = [(1, "a " * 30, None, None)] * 3 + [(None, "b " * 30, None, None), (None, None, None, None)]
    docs, none = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    drawn = importance.importance_sample(docs, none, percent=100).select(F.col("rank")).toPandas()
    assert sorted(drawn["rank"].dropna()) == [1, 2, 3, 4] and len(drawn) == 5
    assert importance.importance_sample(none, docs).count() == 0
