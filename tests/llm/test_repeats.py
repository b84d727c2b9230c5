"""Repeated strings, passages and near copies against brute force on small made-up texts."""

import math

import numpy as np
import pytest

from shopstream.llm import simhash, substring, suffixes
from shopstream.llm.blocks import BLOCK_BYTES, BLOCKS_PER_BUCKET, bucket_count

SCHEMA = "doc_id long, text string, n_words string, lang string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, edits, shared and periodic passages, null and empty texts."""
    draw = np.random.default_rng(3)

    def words(n):
        return " ".join("".join(draw.choice(list("abcdeé"), 4)) for _ in range(n))

    long, passage = words(300), words(40)
    found = [long, long, long.replace("a", "b", 3), passage, words(30) + "\n" + passage + "\t" + words(20),
             words(10) + " " + passage + passage, None, "", "  \n ", "x", "ab" * 700, "z" * 900, "same words " * 90,
             "same words " * 40, words(60)[:399], passage.upper(), words(2000) + " " + long, None]
    return {i * 3 % 53: text for i, text in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "own", None) for i, text in texts.items()], SCHEMA)


def test_strings_that_occur_twice_are_cut(docs, texts):
    length, seen = 60, {}
    data = {i: (text or "").encode() for i, text in texts.items()}
    for value in data.values():
        for at in range(len(value) - length + 1):
            seen[value[at:at + length]] = seen.get(value[at:at + length], 0) + 1
    rows = {row.doc_id: row for row in suffixes.remove_repeated_strings(docs, length=length).collect()}
    assert rows.keys() == data.keys()
    for i, value in data.items():
        gone = np.zeros(len(value), bool)
        for at in range(len(value) - length + 1):
            if seen[value[at:at + length]] > 1:
                gone[at:at + length] = True
        assert bytes(rows[i].kept) == np.frombuffer(value, np.uint8)[~gone].tobytes()
        assert rows[i].n_removed == gone.sum() and rows[i].n_bytes == len(value) and rows[i].n_words == "own"


def test_blocks_without_a_long_text_are_kept_whole(spark):
    short = [(1, "too short"), (2, ""), (3, None), (4, "too short")]
    rows = suffixes.remove_repeated_strings(spark.createDataFrame(short, "doc_id long, text string").coalesce(1)).collect()
    assert {row.doc_id: bytes(row.kept) for row in rows} == {i: (text or "").encode() for i, text in short}
    # Made-up letters: a text longer than a block, which ends as it begins.
    long = np.random.default_rng(5).integers(97, 123, BLOCK_BYTES + 1).astype(np.uint8).tobytes().decode()
    docs = spark.createDataFrame([(1, "too short"), (2, long + long[:500])], "doc_id long, text string").coalesce(1)
    rows = {row.doc_id: row for row in suffixes.remove_repeated_strings(docs).collect()}
    assert bytes(rows[1].kept) == b"too short" and rows[1].n_removed == 0
    assert bytes(rows[2].kept).decode() == long[500:] and (rows[2].n_removed, rows[2].n_spans) == (1000, 2)


def test_passages_of_earlier_documents_are_cut(docs, texts):
    words = {i: (text or "").split() for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    rows = {row.doc_id: row for row in substring.remove_repeated_passages(docs).collect()}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - 12):
            if first[tuple(own[at:at + 13])] < i:
                gone[at:at + 13] = [True] * 13
        assert (rows[i].text or "").split() == [word for word, out in zip(own, gone) if not out]
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), sum(gone))
        assert (rows[i].text is None) == (texts[i] is None)


def test_difference_covers_align_any_two_positions():
    for period, cover in substring.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_copies_share_a_group(docs, texts):
    rows = simhash.near_duplicates(docs).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {row.doc_id: row.component_id for row in rows} == group
    assert all(prints[i] == 0 for i, text in texts.items() if not (text or "").split())


@pytest.mark.parametrize("radius", [3, 4])
def test_near_fingerprints_agree_under_a_mask(radius):
    draw = np.random.default_rng(3)
    for count, k in ((0, 1), (10**9, 2), (10**11, 3)):
        masks = simhash.agreeing_bits(count, radius)
        assert len(masks) == math.comb(radius + k, k)
        for _ in range(300):
            apart = sum(1 << int(bit) for bit in draw.choice(64, radius, replace=False))
            assert any(not apart & mask for mask in masks)


def test_longer_masks_find_the_same_groups(docs, monkeypatch):
    want = sorted(simhash.near_duplicates(docs).collect())
    monkeypatch.setattr(simhash, "SHARED", 0)
    assert sorted(simhash.near_duplicates(docs).collect()) == want


def test_tiles_find_the_same_sets_as_all_pairs():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(centres[draw.integers(0, 40, 900)] ^ (np.uint64(1) << draw.integers(0, 64, 900).astype(np.uint64)))
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    sets = simhash.tile_sets(np.zeros(len(prints), np.int64), prints, 4, tile=16)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    labels = np.arange(len(prints))
    for _ in range(50):
        labels = np.where(near, labels, len(prints)).min(axis=1)
    assert np.array_equal(sets, labels)


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(2)
    for size, letters in ((0, 1), (1, 1), (40, 1), (700, 2), (700, 5)):
        data = draw.integers(97, 97 + letters, size).astype(np.uint8)
        text = data.tobytes()
        order = suffixes.suffix_array(data, size + 8)
        assert [text[i:] for i in order] == sorted(text[i:] for i in range(size))
        for at, length in list(enumerate(suffixes.common_prefixes(data, order)))[1:]:
            a, b = text[order[at - 1]:], text[order[at]:]
            assert a[:length] == b[:length] and a[length:length + 1] != b[length:length + 1] or length == len(a)


@pytest.mark.parametrize("job", [suffixes.remove_repeated_strings, substring.remove_repeated_passages,
                                 simhash.near_duplicates])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_groups_grow_with_the_blocks(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert bucket_count(spark.range(0)) == bucket_count(spark.range(5)) == least
    assert bucket_count(spark.range(BLOCKS_PER_BUCKET * least * 3 + 1)) == least * 3 + 1
