"""Encoding, decontamination, scores and languages on small made-up texts."""

import math
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstream.llm import bpe, decontaminate, language, quality, toxicity
from shopstream.llm.texts import python_values

SCHEMA = "doc_id long, text string, score string"
# Made-up sentences in four languages.
SENTENCES = {
    "en": "the weather in the north was cold and the river had frozen over before winter came",
    "de": "das wetter im norden war kalt und der fluss war schon vor dem winter zugefroren",
    "fr": "le temps dans le nord était froid et la rivière avait gelé avant que l'hiver arrive",
    "es": "el tiempo en el norte era frío y el río se había helado antes de que llegara el invierno",
}


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    texts = ["Hello, World's 42nd!", None, "", " \n", "aaaaaaaaaab" * 9, "<|endoftext|>x", "ΟΔΟΣ İstanbul é ẞ", "日本語 🎉🎉",
             "a\x1cb", *SENTENCES.values(), "longword" * 400]
    spec = bpe.read_tokenizer()
    known = tokenizers.Tokenizer.from_str(spec)
    known.no_truncation()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.decode_tokens(bpe.encode_texts(docs, spec), spec).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == known.decode(ids, skip_special_tokens=False)


def test_tokenized_documents_keep_the_decoded_text(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    docs = spark.createDataFrame([(1, "The river was cold", "x"), (2, None, "x")], SCHEMA)
    rows = {row.doc_id: row for row in bpe.tokenize_documents(spark, docs, "").collect()}
    encoder = bpe.load_encoder(bpe.read_tokenizer())
    assert rows[1].decoded == encoder.decode(rows[1].token_ids) != "" and rows[1].n_tokens == len(rows[1].token_ids)
    assert (rows[2].decoded, rows[2].n_tokens) == ("", 0)


def test_benchmark_windows_are_found_and_mapped_back(spark):
    question = "What is the Capital of France, and which river runs through it? Answer: Paris; the Seine."
    items = spark.createDataFrame([(1, question), (12, "short one"), (3, None), (4, "?!"), (1, question)],
                                  "item_id long, text string")
    text = "Intro. " + question.upper().replace(" ", " - ") + " A SHORT, one. Outro"
    docs = spark.createDataFrame([(1, text, "x"), (2, "nothing to see", "x"), (3, None, "x"), (4, "", "x")], SCHEMA)
    found = decontaminate.find_benchmark(docs, items)
    rows = {row.doc_id: row for row in found.withColumn("hit", decontaminate.hit_words(F.col("word_spans"))).collect()}
    assert rows[1]["items"] == ["1", "12"] and rows[1].hit == 18 and rows[1].score == "x"
    assert [rows[i].hit for i in (2, 3, 4)] == [0, 0, 0] and rows[3].n_words == 0
    spans = decontaminate.byte_spans(text, [tuple(span) for span in rows[1].word_spans])
    assert [text.encode()[a:b].decode() for a, b in spans][1] == "SHORT, one"
    assert decontaminate.find_benchmark(docs, items.limit(0)).where("size(items) > 0").count() == 0


def test_benchmark_words_match_a_plain_search(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("a b c dd É".split(), k=draw.randrange(30))) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts[:40])], SCHEMA)
    items = spark.createDataFrame([(i, text) for i, text in enumerate(texts[30:])], "item_id long, text string")
    rows = decontaminate.find_benchmark(docs, items, window=4).collect()
    assert len(rows) == 40
    for row in rows:
        words, hit, found = texts[row.doc_id].split(), set(), set()
        for item, text in enumerate(texts[30:]):
            asked = text.split()
            for size, at in ((min(4, len(asked)), at) for at in range(max(1, len(asked) - 3)) if asked):
                for start in range(len(words) - size + 1):
                    if words[start:start + size] == asked[at:at + size]:
                        hit.update(range(start, start + size))
                        found.add(str(item))
        assert {word for first, end in row.word_spans for word in range(first, end)} == hit
        assert row["items"] == sorted(found)


def test_letters_with_space_like_bytes_stay_in_their_words(spark):
    # The UTF-8 forms of Å, à, Р and 酅 hold byte 0x85 or 0xA0.
    question = "Åland à Рим 酅 один два три четыре пять шесть"
    items = spark.createDataFrame([(1, question), (2, "à")], "item_id long, text string")
    texts = ["Vi såg " + question + ", Рим", question.rsplit(" ", 1)[0], "Å"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: row for row in decontaminate.find_benchmark(docs, items).collect()}
    assert [rows[i].n_words for i in range(3)] == [13, 9, 1]
    assert [rows[i]["items"] for i in range(3)] == [["1", "2"], ["2"], []]
    spans = decontaminate.byte_spans(texts[0], [tuple(span) for span in rows[0].word_spans])
    assert [texts[0].encode()[a:b].decode() for a, b in spans] == [question]


def test_benchmark_split_over_automata_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(i, text) for i, text in enumerate(SENTENCES.values())], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(SENTENCES.values()), "x")], SCHEMA)
    whole = decontaminate.find_benchmark(docs, items).first()
    monkeypatch.setattr(decontaminate, "AUTOMATON_TEXT", 50)
    parts = decontaminate.find_benchmark(docs, items).first()
    assert sorted(whole.word_spans) == sorted(parts.word_spans) and whole["items"] == parts["items"] == list("0123")


def test_languages_of_unseen_sentences(spark):
    train = spark.createDataFrame([(text, lang) for lang, text in SENTENCES.items()] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    model = language.fit_languages(train)
    asked = ["the river was cold", "der winter war kalt", "la rivière était froide", "el invierno era frío", None, "12 !", ""]
    found, scores = model.predict(asked)
    assert found == ["en", "de", "fr", "es", "und", "und", "und"] and all(0 <= score <= 1 for score in scores)
    empty = language.fit_languages(train.limit(0))
    assert empty.predict(["the river"])[0] == ["und"]


def test_rare_languages_are_learned_beside_a_dominant_one(spark, monkeypatch):
    # Made-up rows: thousands of different English texts and one each in Greek and Georgian.
    rare = {"el": "ο καιρός στον βορρά ήταν κρύος και το ποτάμι είχε παγώσει",
            "ka": "ჩრდილოეთში ცივი ამინდი იყო და მდინარე გაიყინა"}
    rows = [(f"{SENTENCES['en']} {i}", "en") for i in range(3000)] + [(text, lang) for lang, text in rare.items()]
    docs = spark.createDataFrame(rows, "text string, lang string")
    asked = ["το ποτάμι ήταν κρύο", "მდინარე ცივი იყო", "the river was cold"]
    assert language.fit_languages(docs, limit=20).predict(asked)[0] == ["el", "ka", "en"]
    monkeypatch.setattr(language, "SEQUENCES", 150)
    assert language.fit_languages(docs, limit=20).predict(asked)[0] == ["el", "ka", "en"]


def test_segments_equal_their_definition():
    def slow(scores, begin, end):
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(begin, end) for b in range(a + 1, end + 1)),
                   default=(0,))
        if best[0] <= 1e-9:
            return []
        a, b = best[3:]
        return slow(scores, begin, a) + [(a, b)] + slow(scores, b, end)

    import random
    draw = random.Random(4)
    for _ in range(150):
        events = [(i, draw.choice([1.03, 2.11, 3.37])) for i in range(25) if draw.random() < 0.3]
        scores = [dict(events).get(i, -0.7) for i in range(25)]
        assert [(a, b) for a, b, _ in toxicity.segments(events, 0.7)] == slow(scores, 0, 25)


def labelled(spark, bad, good):
    rows = [(i, (bad if i % 4 == 0 else good)(i), "x") for i in range(240)] + [(900, None, "x"), (901, "", "x")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1)], "doc_id long, bad int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_toxic_texts_score_high(spark):
    # Made-up insults stand for toxic words.
    docs, labels = labelled(spark, lambda i: f"you {i} are a nasty{'er' * (i % 8 == 0)} grumblefoot", lambda i: f"you {i} are kind")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True), label_col="bad")
    rows = {row.doc_id: row for row in toxicity.find_toxic_passages(docs, model).collect()}
    assert all((rows[i].score >= 0.5) == (i % 4 == 0) for i in range(240))
    assert rows[900].score < 0.5 and rows[900].passages == [] and rows[0].passages[0].end == 6
    assert toxicity.fit_toxicity(docs, labels.limit(0), F.lit(True), label_col="bad").scores == {}


def test_words_of_unlabelled_texts_count_in_the_prior(spark):
    # Made-up insults stand for toxic words.
    docs, labels = labelled(spark, lambda i: f"you {i} are a grumblefoot", lambda i: f"you {i} are kind")
    others = spark.createDataFrame([(1000 + i, f"grumblefoot {i}", "x") for i in range(2000)], SCHEMA)
    alone, among = (toxicity.fit_toxicity(texts, labels, F.lit(True), label_col="bad").scores[b"grumblefoot"]
                    for texts in (docs, docs.union(others)))
    # A word that is common in the whole corpus is weaker evidence.
    assert among < alone - 0.5


def test_rules_learn_quality_and_survive_odd_texts(spark):
    docs, labels = labelled(spark, lambda i: "BUY!! NOW!! " * (3 + i % 7), lambda i: f"a calm text number {i} on quiet rivers.")
    model = quality.fit_quality(docs, labels.withColumn("good", 1 - F.col("bad")), F.lit(True), label_col="good")
    rows = {row.doc_id: row.score for row in quality.score_quality(docs, model).collect()}
    assert all((rows[i] < 0.7) == (i % 4 == 0) for i in range(240)) and len(rows) == 242
    assert all(0 <= score <= 1 and not math.isnan(score) for score in rows.values())
    assert quality.fit_quality(docs, labels.limit(0), F.lit(True), label_col="bad").rules == ()


def test_number_lists_convert_in_bulk_like_one_by_one():
    rows = pa.array([[9], [1, 2], None, [], [3]], pa.list_(pa.int32()))
    assert python_values(rows) == [[9], [1, 2], [], [], [3]]
    assert python_values(rows[1:4]) == [[1, 2], [], []]
    assert python_values(pa.array([[1, None]])) == [[1, None]]
    assert python_values(pa.array(["a", None])) == ["a", None]
