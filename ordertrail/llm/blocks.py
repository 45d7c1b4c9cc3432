"""Blocks of documents that put questions to tables spread over the cluster.

Looking up every word or window of a corpus in a large table by a plain join moves one row per
word. Here documents are dealt into blocks of a bounded size by a hash of their id. A block sends
each distinct key once, packed into arrays by key range, and gets back arrays in the same order.
A key that stands in a third of all documents is asked for once per block, not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.session import run_folder

BLOCK_BYTES = 8 << 20
SMALL_BLOCK_BYTES = 256 << 10
NULL_ID = np.iinfo(np.int64).min


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts together."""
    return docs.select(F.octet_length("text").cast("long").alias("n")).agg(F.sum("n")).head()[0] or 0


def block_count(docs: DataFrame, total_bytes: int) -> int:
    """Blocks of at most about BLOCK_BYTES, and enough of them to occupy every shuffle partition."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = min(partitions, math.ceil(total_bytes / SMALL_BLOCK_BYTES))
    return max(1, busy, math.ceil(total_bytes / BLOCK_BYTES))


def range_count(n_blocks: int) -> int:
    """Ranges of keys for so many blocks. Each block may ask each range, so there are fewer ranges
    than blocks where there are many: the rows exchanged stay far below the square of the blocks."""
    return min(n_blocks, math.ceil(8 * math.sqrt(n_blocks)))


def in_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """``block``, ``doc_id`` and ``text`` of each document; a document always gets the same block."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def consecutive(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """All rows of ``batches`` in tables with about ``size`` bytes of ``text``, in their order."""
    held, room = [], size
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64))
        at = 0
        while at < len(batch):
            before = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + room, side="right")))
            held.append(batch.slice(at, stop - at))
            room -= int(ends[stop - 1]) - before
            at = stop
            if room <= 0 or at < len(batch):
                yield pa.Table.from_batches(held)
                held, room = [], size
    if held:
        yield pa.Table.from_batches(held)


def stored(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    The table outlives lost executors and is computed once, however often it is read.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Document ids as 64-bit integers; null becomes the smallest one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(pc.fill_null(column, int(NULL_ID)), dtype=np.int64)


def range_edges(keys: np.ndarray, n_ranges: int, bits: int = 64) -> np.ndarray:
    """Where each of ``n_ranges`` equal ranges begins in sorted ``keys`` of ``bits`` bits, and the end."""
    limits = np.array([(r << bits) // n_ranges for r in range(1, n_ranges)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]]).astype(np.int64)


def to_planes(values: np.ndarray) -> bytes:
    """The bytes of ``values`` with all first bytes before all second bytes, and so on.

    Sorted hashes and small ids repeat in their upper bytes; side by side these compress well.
    """
    width = values.dtype.itemsize
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    """The values that ``to_planes`` packed."""
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()
