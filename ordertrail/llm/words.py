"""Words of many texts at once, as positions and hashes in flat arrays.

An Arrow string column keeps its texts back to back in one byte buffer. The helpers here find
the words of a whole buffer with a table lookup per byte and hash them with prefix sums, so that
no Python object is made per word. Hashes depend only on the bytes hashed: they agree between
tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Working arrays take many times this; it only decides how much is held at once.
CHUNK_BYTES = 1 << 19
WHITESPACE = b" \t\n\v\f\r"

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_class(excluded: bytes) -> np.ndarray:
    """A table over the 256 byte values that is false for ``excluded``."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


NOT_SPACE = byte_class(WHITESPACE)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts:
    """Consecutive texts of one Arrow column in one buffer, with a space after each of them.

    Text ``i`` begins at ``offsets[i]``; its space stands just before ``offsets[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int) -> None:
        self.data = data
        self.offsets = offsets
        self.first = first

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of a string column in pieces of about ``size`` bytes; a null counts as empty.

    A text is never cut: one that is longer than ``size`` makes a piece of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column, "").cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    source = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1] - offsets[first] + np.arange(last - first + 1)
        data = np.full(own[-1], 32, dtype=np.uint8)
        for at, a, b in zip(own.tolist(), offsets[first:last].tolist(), offsets[first + 1 : last + 1].tolist(), strict=False):
            data[at : at + b - a] = source[a:b]
        yield Texts(data, own, first)
        first = last


def word_spans(texts: Texts, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of ``word_bytes``, and where each text's words begin.

    The third array has one entry more than there are texts: the words of text ``i`` are those
    from entry ``i`` up to entry ``i + 1``. A space must not be one of the ``word_bytes``.
    """
    edges = np.flatnonzero(np.diff(word_bytes[texts.data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, texts.offsets)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for ``i`` below ``n``."""
    size = CHUNK_BYTES * 2
    while size < n:
        size *= 2
    return _powers(base, size)[:n]


@lru_cache(maxsize=4)
def _letters(seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, from prefix sums of a polynomial in its bytes."""
    base = (_MULTIPLIER + 2 * seed * 0x632BE59BD9B4E019) & _MASK | 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_letters(seed)[data] * powers(base, len(data)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mixed((sums[ends] - sums[starts]) * powers(inverse, len(data) + 1)[starts])


def sequence_hashes(words: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes, ``len(words) - length + 1`` in all."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    base = (0xD6E8FEB86659FD93 + 2 * seed * _MULTIPLIER) & _MASK | 1
    total: np.ndarray | None = None
    done, size, run = 0, 1, words
    while size <= length:
        if length & size:
            part = run[done : done + n] * np.uint64(pow(base, done, 1 << 64))
            total = part if total is None else total + part
            done += size
        if size * 2 <= length:
            run = run[:-size] + run[size:] * np.uint64(pow(base, size, 1 << 64))
        size *= 2
    return mixed(total)


def inside_texts(first_word: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` runs of ``length`` words lie within one text."""
    fits = np.ones(max(n, 0), dtype=bool)
    for back in range(1, length):
        at = first_word[1:-1] - back
        fits[at[(at >= 0) & (at < n)]] = False
    return fits
