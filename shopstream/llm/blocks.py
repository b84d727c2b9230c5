"""Documents packed into stored blocks, and digests compared across blocks.

A block is one row that holds some megabytes of whole documents, compressed.
Operators that look for repeated passages read each block with numpy, send only
sorted digests to the shuffle (each at most once per block, so a passage that a
third of the corpus shares costs no more than any other), and get back one bit
per digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopstream.llm.texts import prepare_workers
from shopstream.session import new_run_dir

# Text bytes in a block; one longer document is a block of its own.
BLOCK_BYTES = 4 << 20

BLOCK_SCHEMA = "block long, docs binary"
DIGEST_SCHEMA = "bucket int, block long, digests binary, owners binary, size int"
FLAG_SCHEMA = "block long, bucket int, flags binary"
LAST = np.iinfo(np.int64).max

# Blocks for each group of digests; a worker loads one group at a time.
BLOCKS_PER_BUCKET = 16


def pack(values: np.ndarray, ordered: bool = False) -> bytes:
    """Compress 64-bit integers by byte planes; ``ordered`` ones by their differences."""
    values = values.astype(np.uint64)
    if ordered and len(values):
        values = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, ordered: bool = False) -> np.ndarray:
    """The integers that ``pack`` stored."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if ordered else values


def write_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Store whole rows of ``docs`` in blocks sorted by id and read them back.

    Storing them fixes which documents form a block, so later passes agree on it
    whatever executors are lost.
    """
    prepare_workers(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, count, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            table = table.take(pc.sort_indices(table, [(id_col, "ascending")]))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            packed = zstandard.ZstdCompressor(level=3).compress(sink.getvalue())
            return pa.RecordBatch.from_arrays([pa.array([first + count]), pa.array([packed], pa.binary())],
                                              ["block", "docs"])

        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.names.index(text_col))), 0)
            ends, begin = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)), 0
            while begin < batch.num_rows:
                done = int(ends[begin - 1]) if begin else 0
                stop = max(begin + 1, int(np.searchsorted(ends, done + block_bytes - size, "right")))
                held.append(batch.slice(begin, stop - begin))
                size += int(ends[stop - 1]) - done
                begin = stop
                if size >= block_bytes or begin < batch.num_rows:
                    yield block()
                    count, held, size = count + 1, [], 0
        if held:
            yield block()

    path = new_run_dir(docs.sparkSession, "text-blocks")
    docs.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "uncompressed").parquet(path)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)


def read_block(docs: bytes) -> pa.Table:
    """The documents of one block, sorted by id with null ids last."""
    return pa.ipc.open_stream(zstandard.ZstdDecompressor().decompress(docs)).read_all()


def joined_texts(table: pa.Table, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a line feed after each, and where each starts."""
    texts = [value or b"" for value in table[text_col].cast(pa.large_binary()).to_pylist()]
    starts = np.concatenate(([0], np.cumsum([len(text) + 1 for text in texts]))).astype(np.int64)
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), starts


def bucket_count(blocks: DataFrame) -> int:
    """Number of digest groups, growing with the stored blocks so that no group outgrows a worker's memory."""
    least = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-blocks.count() // BLOCKS_PER_BUCKET))


def bucket_of(digests: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each digest: equal ranges of the digest space, so sorted digests stay together."""
    return ((digests >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def flag_digests(rows: DataFrame, test: str) -> DataFrame:
    """One bit per digest of each block, in digest order.

    ``shared``: another block has the digest.  ``earlier``: some block has it with a
    smaller owner.  ``differs``: blocks have it with different owners.  A bucket holds
    a range of digests, each once per block, so no key can crowd a task.
    """
    def resolve(table: pa.Table) -> pa.Table:
        digests = np.concatenate([unpack(value, True) for value in table["digests"].to_pylist()])
        order = np.argsort(digests)
        merged = digests[order]
        starts = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
        sizes = np.diff(np.append(starts, len(order)))
        if test == "shared":
            found = np.repeat(sizes > 1, sizes)
        else:
            owners = np.concatenate([unpack(value) for value in table["owners"].to_pylist()]).view(np.int64)[order]
            lowest = np.repeat(np.minimum.reduceat(owners, starts), sizes)
            found = lowest < (owners if test == "earlier" else np.repeat(np.maximum.reduceat(owners, starts), sizes))
        flags = np.empty(len(order), bool)
        flags[order] = found
        cuts = np.cumsum(table["size"].to_numpy())[:-1]
        bits = [np.packbits(part).tobytes() for part in np.split(flags, cuts)]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "flags": pa.array(bits, pa.binary())})

    return rows.groupBy("bucket").applyInArrow(resolve, FLAG_SCHEMA)


def read_flags(digests: np.ndarray, flags: pa.Table, buckets: int) -> np.ndarray:
    """The bits that ``flag_digests`` returned for a block's sorted distinct digests."""
    out = np.zeros(len(digests), bool)
    cuts = np.searchsorted(bucket_of(digests, buckets), np.arange(buckets + 1))
    for bucket, bits in zip(flags["bucket"].to_pylist(), flags["flags"].to_pylist()):
        size = int(cuts[bucket + 1] - cuts[bucket])
        out[cuts[bucket]:cuts[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
    return out


def digest_table(block: int, digests: np.ndarray, owners: np.ndarray | None, buckets: int) -> pa.Table:
    """Rows of ``DIGEST_SCHEMA`` for the sorted distinct digests of one block."""
    cuts = np.searchsorted(bucket_of(digests, buckets), np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[bucket], cuts[bucket + 1]) for bucket in used]
    return pa.table({
        "bucket": pa.array(used, pa.int32()),
        "block": pa.array(np.full(len(used), block), pa.int64()),
        "digests": pa.array([pack(digests[part], True) for part in parts], pa.binary()),
        "owners": pa.array([None if owners is None else pack(owners[part]) for part in parts], pa.binary()),
        "size": pa.array(np.diff(cuts)[used], pa.int32())})


def map_blocks(blocks: DataFrame, function: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Rows that ``function(block, documents)`` returns for every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch.column(0), batch.column(1)):
                yield from function(block.as_py(), read_block(docs.as_py())).to_batches()

    return blocks.select("block", "docs").mapInArrow(run, schema)


def map_blocks_with(blocks: DataFrame, side: DataFrame, function: Callable[[int, pa.Table, pa.Table], pa.Table],
                    schema) -> DataFrame:
    """Like ``map_blocks``, with the rows of ``side`` that name the block."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [function(block.as_py(), read_block(docs.as_py()), right)
                 for block, docs in zip(left["block"], left["docs"])]
        return pa.concat_tables(parts) if parts else empty

    empty = to_arrow_schema(T._parse_datatype_string(schema) if isinstance(schema, str) else schema).empty_table()
    return blocks.groupBy("block").cogroup(side.groupBy("block")).applyInArrow(run, schema)
