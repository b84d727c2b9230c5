"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is keyed by its smallest short digest, so equal
windows always have equal keys, and neighbouring windows with one key form a piece.
Pieces that occur whole elsewhere are settled by one digest.  Only where a key
occurs with different surroundings do single windows count: each shard (a block
of documents) sorts those into a suffix array, finds repeats by common prefixes,
and the shards' sorted lists of distinct windows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.blocks import (DIGEST_SCHEMA, bucket_count, digest_table, flag_digests, joined_texts, map_blocks,
                                   map_blocks_with, read_flags, write_blocks)
from shopstream.llm.hashing import covered, powers, prefix_sums, span_digests
from shopstream.llm.texts import output_schema
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Bytes of the short strings whose smallest digest keys a window.
GRAM = 32


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number (zeros past the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    value = np.zeros(len(data), np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | padded[i:i + len(data)]
    return value


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` sorted by their first ``depth`` bytes (or more).

    Larsson-Sadakane refinement: a suffix's rank is the first slot of its group, each
    round sorts the suffixes of unsorted groups by the rank of the suffix as far on as
    is sorted already, and that distance doubles.
    """
    n = len(data)
    keys = leading_bytes(data)
    order = np.argsort(keys)
    ranks = np.zeros(n + 1, np.int64)
    slots, fresh = np.arange(n), np.concatenate(([True], np.diff(keys[order]) != 0)) if n else np.zeros(0, bool)
    done = 8
    while True:
        # Suffixes in ``slots`` were just sorted; ``fresh`` marks where a new group begins.
        heads = np.flatnonzero(fresh)
        ranks[order[slots]] = np.repeat(slots[heads], np.diff(np.append(heads, len(slots)))) + 1
        alone = fresh & np.append(fresh[1:], True)
        slots = slots[~alone]
        if done >= depth or not len(slots):
            return order
        suffixes = order[slots]
        keys = ranks[suffixes] * (n + 1) + ranks[np.minimum(suffixes + done, n)]
        by_key = np.argsort(keys)
        order[slots] = suffixes[by_key]
        fresh = np.concatenate(([True], np.diff(keys[by_key]) != 0))
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in ``order``.

    Kasai's observation: when a suffix and its predecessor both move on by one byte,
    their common prefix only loses that byte.  So text positions whose predecessors
    also follow one another share one end of match, found once per run.
    """
    n = len(order)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    runs = np.concatenate(([True], np.diff(before) != 1)) | (before < 0)
    at = np.flatnonzero(runs & (before >= 0))
    other, matched, words = before[at], np.zeros(len(at), np.int64), leading_bytes(data)
    active = np.arange(len(at))
    for _ in range(4):
        left, right = at[active] + matched[active], other[active] + matched[active]
        unlike = words[np.minimum(left, n - 1)] ^ words[np.minimum(right, n - 1)]
        same = sum((unlike < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8)) + (unlike == 0)
        same = np.minimum(same, n - np.maximum(left, right))
        matched[active] += same
        active = active[same == 8]
    # Long matches: halve the step, and move on wherever the next stretch has equal digests.
    sums, step = prefix_sums(data), 1 << n.bit_length()
    while step and len(active):
        left, right = at[active] + matched[active], other[active] + matched[active]
        fits = np.flatnonzero(np.maximum(left, right) + step <= n)
        left, right = left[fits], right[fits]
        fits = fits[span_digests(sums, left, left + step) == span_digests(sums, right, right + step)]
        matched[active[fits]] += step
        step //= 2
    ends = np.zeros(n, np.int64)
    ends[at] = at + matched
    heads = np.maximum.accumulate(np.where(runs, np.arange(n), 0))
    return np.where(before >= 0, ends[heads] - np.arange(n), 0)[order]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


class Windows:
    """All windows of a block's texts, in pieces of one key."""

    def __init__(self, docs: pa.Table, text_col: str, length: int) -> None:
        self.length = length
        self.data, self.text_starts = joined_texts(docs, text_col)
        self.sums = prefix_sums(self.data)
        n, gram = len(self.data), min(GRAM, length)
        self.first = self.last = np.zeros(0, np.int64)
        self.keys = self.contents = np.zeros(0, np.uint64)
        self.looped = np.zeros(0, bool)
        if n < length:
            return
        _, down = powers(n)
        grams = (self.sums[gram:] - self.sums[:-gram]) * down[:n - gram + 1]
        grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        lowest = sliding_minimum(grams, length - gram + 1)
        # Windows that cross into the next text don't count.
        sizes = np.diff(self.text_starts) - 1
        steps = np.zeros(n + 1, np.int64)
        long = sizes >= length
        np.add.at(steps, self.text_starts[:-1][long], 1)
        np.add.at(steps, self.text_starts[:-1][long] + sizes[long] - length + 1, -1)
        within = np.cumsum(steps)[:len(lowest)] > 0
        edge = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | ~within[:-1]))
        self.first = np.flatnonzero(edge & within)
        self.last = np.flatnonzero(within & np.append(edge[1:] | ~within[1:], True))
        self.keys = lowest[self.first]
        self.contents = span_digests(self.sums, self.first, self.last + length)
        # A window of a piece can repeat inside it only if its key's string drops out and the key stays.
        leaves = (grams[:len(lowest)] == lowest) & ~np.append(edge[1:], True) & within
        self.looped = np.add.reduceat(leaves, self.first)[:len(self.first)] > 0 if len(self.first) else self.looped

    def starts(self, pieces: np.ndarray) -> np.ndarray:
        """Start of every window in the chosen pieces."""
        sizes = (self.last - self.first + 1)[pieces]
        return np.repeat(self.first[pieces] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def key_owners(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, what surrounds them here (one number), and each piece's place among them."""
        distinct, inverse = np.unique(self.keys, return_inverse=True)
        order = np.lexsort((self.contents, inverse))
        # Empty when no text of the block reaches the length.
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(inverse[order]) != 0) | (np.diff(self.contents[order]) != 0)
        owners = np.zeros(len(distinct), np.uint64)
        np.add.at(owners, inverse[order][fresh], self.contents[order][fresh])
        self.mixed_here = np.bincount(inverse[order][fresh], minlength=len(distinct)) > 1
        return distinct, owners, inverse

    def classify(self, differs: pa.Table, shared: pa.Table, earlier: pa.Table,
                 buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that repeat whole, and those whose windows this shard lists one by one.

        Of equal pieces only the first shard's are listed, for others to compare with.
        """
        distinct, _, inverse = self.key_owners()
        mixed = (self.mixed_here | read_flags(distinct, differs, buckets))[inverse] | self.looped
        contents, place, counts = np.unique(self.contents, return_inverse=True, return_counts=True)
        whole = ((counts > 1) | read_flags(contents, shared, buckets))[place]
        elsewhere = read_flags(contents, earlier, buckets)[place]
        return whole, mixed & ~(whole & elsewhere)

    def distinct_windows(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct windows of the pieces (as digests), how often each occurs, and each window's place."""
        starts = self.starts(pieces)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        used = covered(starts, self.length, len(self.data))
        # Stretches of text without such windows are left out of the suffix array.
        position = np.cumsum(used) - 1
        text = self.data[used]
        order = suffix_array(text, self.length)
        same = common_prefixes(text, order) >= self.length
        group_of = np.empty(len(text), np.int64)
        group_of[order] = np.cumsum(~same)
        groups, first, inverse, counts = np.unique(
            group_of[position[starts]], return_index=True, return_inverse=True, return_counts=True)
        digests = span_digests(self.sums, starts[first], starts[first] + self.length)
        by_digest = np.argsort(digests)
        place = np.empty(len(groups), np.int64)
        place[by_digest] = np.arange(len(groups))
        return digests[by_digest], counts[by_digest], place[inverse]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are judged as UTF-8 bytes and matches stay within documents.  Replaces the
    text by ``kept`` (the remaining bytes, which may end inside a character) and adds
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).  A null text is
    empty; repeated rows are repeated texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = write_blocks(docs, id_col, text_col)
    buckets = bucket_count(blocks)

    def send_pieces(block: int, table: pa.Table) -> pa.Table:
        windows = Windows(table, text_col, length)
        keys, owners, _ = windows.key_owners()
        contents = np.unique(windows.contents).astype(np.uint64)
        listed = digest_table(block, contents, np.full(len(contents), block), buckets)
        moved = pa.array(listed["bucket"].to_numpy() + buckets, pa.int32())
        return pa.concat_tables([digest_table(block, keys.astype(np.uint64), owners, buckets),
                                 listed.set_column(0, "bucket", moved)])

    pieces = map_blocks(blocks, send_pieces, DIGEST_SCHEMA).checkpoint()
    keys = pieces.where(F.col("bucket") < buckets)
    contents = pieces.where(F.col("bucket") >= buckets).withColumn("bucket", F.col("bucket") - buckets)
    flags = flag_digests(keys, "differs").withColumn("test", F.lit("differs"))
    for test in ("shared", "earlier"):
        flags = flags.unionByName(flag_digests(contents, test).withColumn("test", F.lit(test)))
    flags = flags.checkpoint()

    def tests(side: pa.Table) -> dict[str, pa.Table]:
        names = np.array(side["test"].to_pylist(), object)
        return {name: side.filter(pa.array(names == name, pa.bool_()))
                for name in ("differs", "shared", "earlier", "window")}

    def send_windows(block: int, table: pa.Table, side: pa.Table) -> pa.Table:
        windows, known = Windows(table, text_col, length), tests(side)
        _, listed = windows.classify(known["differs"], known["shared"], known["earlier"], buckets)
        return digest_table(block, windows.distinct_windows(listed)[0], None, buckets)

    schema = output_schema(docs, "kept binary, n_bytes long, n_removed long, n_spans long", (text_col,))

    def cut(_: int, table: pa.Table, side: pa.Table) -> pa.Table:
        windows, known = Windows(table, text_col, length), tests(side)
        whole, listed = windows.classify(known["differs"], known["shared"], known["earlier"], buckets)
        digests, counts, place = windows.distinct_windows(listed)
        repeated = ((counts > 1) | read_flags(digests, known["window"], buckets))[place]
        starts = np.concatenate([windows.starts(whole), windows.starts(listed)[repeated]])
        gone = covered(starts, length, len(windows.data))
        kept, removed, spans = [], [], []
        for begin, end in zip(windows.text_starts[:-1], windows.text_starts[1:] - 1):
            out = gone[begin:end]
            removed.append(int(out.sum()))
            kept.append(windows.data[begin:end][~out].tobytes())
            spans.append(int((np.diff(out.astype(np.int8), prepend=0) == 1).sum()))
        columns = {field.name: table[field.name] for field in schema[:-4]}
        sizes = np.diff(windows.text_starts) - 1
        return pa.table(columns | {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    shared = flag_digests(map_blocks_with(blocks, flags, send_windows, DIGEST_SCHEMA), "shared")
    return map_blocks_with(blocks, flags.unionByName(shared.withColumn("test", F.lit("window"))), cut, schema)


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every stored document once repeated strings of 400 bytes are cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
