"""Pre-tokens of many texts at once, and the vocabulary that splits them further.

A byte-level tokenizer first cuts a text into pre-tokens: words, numbers and punctuation with the
space before them, English contractions, and white space. The cuts follow from the classes of
neighbouring characters, so whole buffers are cut with array operations, and each distinct
pre-token is tokenized once.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from ordertrail.llm.words import mixed, powers

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What an apostrophe takes along.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
CACHED = 400_000

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    initials = {"L": LETTER, "N": NUMBER}
    out = np.array([initials.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    out[WHITE_SPACE] = SPACE
    return out


def pretoken_starts(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in ``codes``, the code points of texts that start at ``begins``."""
    n = len(codes)
    kind = character_classes()[codes]
    first = np.zeros(n + 1, dtype=bool)
    first[begins] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last white space before something else stands apart; a plain space joins what follows.
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    for at in np.flatnonzero((codes == 0x27) & start).tolist():
        after = "".join(map(chr, codes[at + 1 : at + 3].tolist()))
        for ending in CONTRACTIONS:
            end = at + 1 + len(ending)
            if after.startswith(ending) and not first[at + 1 : end].any():
                start[at + 1] = False
                if end < n:
                    start[end] = True
                break
    return np.flatnonzero(start)


@lru_cache(maxsize=1)
def _code_values() -> np.ndarray:
    return mixed(np.arange(1, 0x110001, dtype=np.uint64))


class PretokenCoder:
    """Applies a function of a distinct pre-token's bytes to all pre-tokens of many texts.

    The results of the last CACHED distinct pre-tokens are kept. ``code`` gets the new ones of a
    batch in sorted order and returns one bytes object for each.
    """

    def __init__(self, code: Callable[[list[bytes]], list[bytes]]) -> None:
        self.code = code
        self.known: dict[int, bytes] = {}

    def __call__(self, texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The results of the distinct pre-tokens, which of them stands at each place, and where
        each text's places begin (with the end)."""
        joined = "".join(texts)
        begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        if not joined:
            return [], np.zeros(0, np.int64), np.zeros(len(begins), np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = pretoken_starts(codes, begins[:-1][np.diff(begins) > 0])
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_code_values()[codes] * powers(_BASE, len(codes)), out=sums[1:])
        hashes = np.diff(sums[np.append(starts, len(codes))]) * powers(pow(_BASE, -1, 1 << 64), len(codes))[starts]
        distinct, where, place = np.unique(hashes, return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(codes))
        keys = distinct.tolist()
        missing = [i for i, k in enumerate(keys) if k not in self.known]
        if len(self.known) + len(missing) > CACHED:
            self.known.clear()
            missing = list(range(len(keys)))
        a, b = starts[where].tolist(), ends[where].tolist()
        new = sorted((joined[a[i] : b[i]].encode("utf-8", "replace"), keys[i]) for i in missing)
        self.known.update(zip((k for _, k in new), self.code([t for t, _ in new]), strict=True))
        return [self.known[k] for k in keys], place, np.searchsorted(starts, begins)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes with their ids, which are their merge order.

    Such files write each byte as a printable character: itself where it is one, else the next
    unused one from U+0100.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in content.get("added_tokens", ())}
    return {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
