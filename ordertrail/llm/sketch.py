"""Count-min sketch of which keys occur more than once, built from sorted partition sketches.

Every key has one cell in each of ``DEPTH`` rows. A partition counts its keys per cell and sends
the cells as gaps between sorted positions, about a byte per key. Adding up the partitions gives
counts that are never too small, so a key of which any cell was hit once is certainly unique. The
merged sketch keeps one bit per cell, "hit at least twice", and its size has a fixed upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordertrail.llm.words import mixed

DEPTH = 2
MIN_BITS, MAX_BITS = 20, 29
CHUNK_BITS = 18
#: Keys are turned into cells so many at a time.
PART_KEYS = 1 << 17
SCHEMA = "row int, chunk int, gaps binary"


def bits_for(keys: int) -> int:
    """Address bits of a row that has room for ``keys`` keys, within fixed bounds."""
    return min(MAX_BITS, max(MIN_BITS, int(keys).bit_length()))


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each 64-bit key in one row."""
    spread = keys if row == 0 else mixed(keys ^ np.uint64(0xA0761D6478BD642F * row & (1 << 64) - 1))
    return (spread >> np.uint64(64 - bits)).astype(np.uint32)


def _gaps(positions: np.ndarray) -> bytes:
    """Sorted positions as distances from one to the next; 255 adds 255 and ends nothing."""
    steps = np.diff(positions, prepend=0)
    ends = np.cumsum(steps // 255 + 1) - 1
    out = np.full(ends[-1] + 1, 255, dtype=np.uint8)
    out[ends] = steps % 255
    return out.tobytes()


def _positions(gaps: bytes) -> np.ndarray:
    steps = np.frombuffer(gaps, dtype=np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def partial_sketches(keys: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``SCHEMA`` that count ``keys``."""
    size = min(bits, CHUNK_BITS + 4)
    for row in range(DEPTH):
        hit = np.empty(len(keys), dtype=np.uint32)
        for at in range(0, len(keys), PART_KEYS):
            hit[at : at + PART_KEYS] = cells(keys[at : at + PART_KEYS], row, bits)
        hit.sort()
        edges = np.append(np.searchsorted(hit, np.arange(0, 1 << bits, 1 << size).astype(np.uint32)), len(hit))
        used = np.flatnonzero(np.diff(edges))
        packed = [_gaps(hit[edges[c] : edges[c + 1]].astype(np.int64) - (int(c) << size)) for c in used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(used), row, np.int32)), pa.array(used.astype(np.int32)), pa.array(packed, pa.binary())],
            names=["row", "chunk", "gaps"],
        )


def merged_sketch(partials: DataFrame, bits: int) -> list[np.ndarray]:
    """One bit array per row: the cells that all partitions together hit at least twice."""
    size = min(bits, CHUNK_BITS + 4)

    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << size, dtype=np.uint8)
        for part in parts:
            for gaps in part.column("gaps"):
                at, hits = np.unique(_positions(gaps.as_py()), return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(hits, 2).astype(np.uint8), 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()], pa.binary())],
            names=["row", "chunk", "gaps"],
        )

    rows = [np.zeros(max(1, (1 << bits) >> 3), dtype=np.uint8) for _ in range(DEPTH)]
    width = (1 << size) >> 3
    for part in partials.groupBy("row", "chunk").applyInArrow(merge, SCHEMA).toLocalIterator():
        rows[part.row][part.chunk * width : (part.chunk + 1) * width] = np.frombuffer(part.gaps, np.uint8)
    return rows


def maybe_repeated(keys: np.ndarray, rows: list[np.ndarray], bits: int) -> np.ndarray:
    """False for keys that certainly occur once."""
    out = np.ones(len(keys), dtype=bool)
    for row, table in enumerate(rows):
        at = cells(keys, row, bits)
        out &= (table[at >> np.uint32(3)] >> (at & np.uint32(7)).astype(np.uint8)) & np.uint8(1) > 0
    return out


def present_keys(df: DataFrame, column: str, count: int) -> tuple[list[np.ndarray], int]:
    """Bits for ``maybe_repeated`` that tell the integers of ``column``, ``count`` in all, from
    nearly all others: each is counted twice."""
    bits = bits_for(8 * count)

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column(0), dtype=np.int64).astype(np.uint64)
            if len(keys):
                yield from partial_sketches(np.repeat(mixed(keys), 2), bits)

    return merged_sketch(df.select(column).mapInArrow(twice, SCHEMA), bits), bits
