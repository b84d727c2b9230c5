"""Removal of word passages that an earlier document already holds.

Only windows at the positions of a difference cover are hashed and compared at
first.  For any two positions some shift below the period brings both onto the
cover, so two equal passages always share an aligned anchor.  Around shared
anchors the search extends to whole windows, which are compared in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.blocks import (DIGEST_SCHEMA, LAST, bucket_count, digest_table, flag_digests, joined_texts,
                                   map_blocks, map_blocks_with, read_flags, write_blocks)
from shopstream.llm.hashing import covered, prefix_sums, span_digests, window_digests, words_of
from shopstream.llm.texts import brought_back, output_schema, set_aside
from shopstream.session import ensure_checkpoint_dir
from shopstream.sources.tables import read_table

# Difference covers by period: every remainder is a difference of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


class Passages:
    """Words of a block's documents, their anchors and their windows."""

    def __init__(self, docs: pa.Table, id_col: str, text_col: str, window: int) -> None:
        self.period = max(p for p in COVERS if 2 * p <= window + 1)
        self.anchor, self.window = window - self.period + 1, window
        self.data, self.text_starts = joined_texts(docs, text_col)
        self.starts, self.ends = words_of(self.data)
        self.words = span_digests(prefix_sums(self.data), self.starts, self.ends)
        self.doc = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.ids = docs[id_col].fill_null(LAST).to_numpy()
        self.first_word = np.searchsorted(self.starts, self.text_starts)

    def _inside(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each position lie in one document."""
        n = max(len(self.words) - size + 1, 0)
        return self.doc[:n] == self.doc[size - 1:size - 1 + n]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and digests (top 48 bits) of the anchors on the difference cover."""
        inside = self._inside(self.anchor)
        place = (np.arange(len(inside)) - self.first_word[self.doc[:len(inside)]]) % self.period
        at = np.flatnonzero(inside & np.isin(np.arange(self.period), COVERS[self.period])[place])
        return at, window_digests(self.words, self.anchor)[at] & np.uint64(0xFFFFFFFFFFFF0000)

    def windows(self, flags: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and digests of the windows that hold an anchor found more than once."""
        at, digests = self.anchors()
        distinct, inverse, counts = np.unique(digests, return_inverse=True, return_counts=True)
        shared = (counts > 1) | read_flags(distinct, flags, buckets)
        near = covered(np.maximum(at[shared[inverse]] - self.period + 1, 0), self.period, len(self.words))
        inside = self._inside(self.window)
        at = np.flatnonzero(inside & near[:len(inside)])
        return at, window_digests(self.words, self.window)[at]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13) -> DataFrame:
    """Cut from each text the words covered by a window that also starts in a document with a smaller id.

    A window is ``window`` consecutive words (runs of non-white-space bytes) of one
    document, judged on the input.  Kept words stay as they are, with the white
    space that follows them.  Returns all columns with the new text, ``n_words``
    (before) and ``n_removed``.  A null text has no words and stays null; a null id
    counts as larger than any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    blocks = write_blocks(docs, id_col, text_col)
    buckets = bucket_count(blocks)

    def send_anchors(block: int, table: pa.Table) -> pa.Table:
        _, digests = Passages(table, id_col, text_col, window).anchors()
        return digest_table(block, np.unique(digests), None, buckets)

    def send_windows(block: int, table: pa.Table, flags: pa.Table) -> pa.Table:
        passages = Passages(table, id_col, text_col, window)
        at, digests = passages.windows(flags, buckets)
        distinct, first = np.unique(digests, return_index=True)
        return digest_table(block, distinct, passages.ids[passages.doc[at[first]]], buckets)

    schema = output_schema(docs, "n_words long, n_removed long")

    def cut(_: int, table: pa.Table, flags: pa.Table) -> pa.Table:
        passages = Passages(table, id_col, text_col, window)
        ours = flags["owned"].to_numpy(zero_copy_only=False)
        at, digests = passages.windows(flags.filter(pa.array(~ours)), buckets)
        distinct, first, inverse = np.unique(digests, return_index=True, return_inverse=True)
        owner = passages.ids[passages.doc[at]]
        earlier = read_flags(distinct, flags.filter(pa.array(ours)), buckets)[inverse] | (owner[first][inverse] < owner)
        gone = covered(at[earlier], window, len(passages.words))
        texts, doc_of_gone = table[text_col].to_pylist(), passages.doc[gone]
        # A removed word goes with the white space up to the next word of its document.
        after = np.minimum(np.append(passages.starts, len(passages.data))[1:], passages.text_starts[passages.doc + 1] - 1)
        steps = np.zeros(len(passages.data) + 1, np.int64)
        np.add.at(steps, passages.starts[gone], 1)
        np.add.at(steps, after[gone], -1)
        keep = np.cumsum(steps[:-1]) == 0
        for doc in np.unique(doc_of_gone).tolist():
            span = slice(passages.text_starts[doc], passages.text_starts[doc + 1] - 1)
            texts[doc] = passages.data[span][keep[span]].tobytes().decode("utf-8", "surrogatepass")
        columns = {field.name: table[field.name] for field in schema[:-2]}
        columns[text_col] = pa.array(texts, table.schema.field(text_col).type)
        columns["n_words"] = pa.array(np.bincount(passages.doc, minlength=table.num_rows), pa.int64())
        columns["n_removed"] = pa.array(np.bincount(doc_of_gone, minlength=table.num_rows), pa.int64())
        return pa.table(columns)

    shared = flag_digests(map_blocks(blocks, send_anchors, DIGEST_SCHEMA), "shared").checkpoint()
    earlier = flag_digests(map_blocks_with(blocks, shared, send_windows, DIGEST_SCHEMA), "earlier")
    flags = shared.withColumn("owned", F.lit(False)).unionByName(earlier.withColumn("owned", F.lit(True)))
    return map_blocks_with(blocks, flags, cut, schema)


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every stored document once passages of earlier documents are cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages that an earlier one holds; ``n_chars``, if there, follows the new text."""
    cleaned = brought_back(remove_repeated_passages(set_aside(docs)), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
