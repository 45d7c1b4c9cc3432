"""Which word comes next, given the word before it.

The most frequent words, the end of a text, and "a word that must be spelled" are symbols with codes
of 16 bits, most frequent first. Each bit of a code is predicted from how often it followed the same
first bits anywhere, and after the same previous word; a mixer joins these. A previous word that is
not frequent itself counts by its last two bytes, which tell much about its language and role.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ordertrail.llm.mixing import Mixer

BITS = 16
SYMBOLS = 1 << BITS
SPELLED, END = 0, 1
#: Symbols, then the endings of words that have no symbol.
CONTEXTS = 2 * SYMBOLS
SPREAD = 81001
#: Bits of a pair as a number.
KEY_BITS = 2 * BITS + 1
GATES = 20
#: How many occurrences the general chance is worth beside those after the previous word.
PRIORS = (0.5, 6.0)
BATCH = 1 << 18


class Vocabulary:
    """The symbols of frequent words, and how often each bit of a code was one overall."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, spelled: int, texts: int) -> None:
        order = np.lexsort((hashes, -counts))
        by_hash = np.argsort(hashes[order])
        self.hashes, self.codes = hashes[order][by_hash], (by_hash + 2).astype(np.int64)
        share = np.zeros(SYMBOLS)
        share[SPELLED], share[END], share[2 : 2 + len(order)] = spelled, texts, counts[order]
        self.sums = [share.reshape(-1, 1 << shift).sum(axis=1) for shift in range(BITS)]

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Of words by their hashes."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], SPELLED)


def pairs(symbols: np.ndarray, endings: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Previous word and symbol, in one number, of all words and the end of each text.

    ``first`` says where the words of each text begin, and the end. The end of text ``i`` stands
    after its words, so word ``j`` of text ``i`` has place ``i + j``. A text begins after an end.
    """
    texts = len(first) - 1
    own = np.full(len(symbols) + texts, END, dtype=np.int64)
    before = np.full(len(own) + 1, END, dtype=np.int64)
    place = np.arange(len(symbols)) + np.repeat(np.arange(texts), np.diff(first))
    own[place] = symbols
    before[place + 1] = np.where(symbols == SPELLED, SYMBOLS + endings.astype(np.int64), symbols)
    # Contexts are numbered so that frequent words spread over the whole range.
    return (before[:-1] * SPREAD % CONTEXTS << BITS | own).astype(np.uint64)


def mixer() -> Mixer:
    """Starts with the evidence after the previous word, on top of the general chance."""
    return Mixer(np.tile([0.0, 0.3, 0.7], (2 * GATES, 1)), BITS)


def _steps(keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary, left_out: int) -> Iterator[tuple]:
    """Each bit of sorted distinct pairs that hold whole contexts, once for all pairs that share it.

    Gives, per group of pairs with equal first bits, its group of the step before, how often it
    occurs, gate, log-odds, bit and position. The groups of the last step are the pairs.
    """
    sums = np.concatenate([[0], np.cumsum(counts)])
    symbols = (keys & np.uint64(SYMBOLS - 1)).astype(np.int64)
    changes = keys[1:] ^ keys[:-1]
    before = above = general = None
    for shift in range(BITS, -1, -1):
        begins = np.append(0, np.flatnonzero(changes >> np.uint64(shift)) + 1)
        same = np.diff(sums[np.append(begins, len(keys))]).astype(np.float64)
        if before is None:
            overall = np.full(len(begins), vocabulary.sums[0].sum())
        else:
            parent = np.repeat(np.arange(len(before)), np.diff(np.append(np.searchsorted(begins, before), len(begins))))
            symbol = symbols[begins] >> shift
            bit = symbol & 1
            overall = vocabulary.sums[shift][symbol]
            other = above[parent] - same
            seen = np.maximum(same - left_out, 0)
            chance = (np.maximum(overall - left_out, 0) + 0.05) / (np.maximum(general[parent] - left_out, 0) + 0.1)
            odds = np.stack([np.log(chance / (1 - chance)), *(np.log((seen + p * chance) / (other + p * (1 - chance))) for p in PRIORS)])
            gate = np.minimum(np.log2(seen + other + 1).astype(np.int64), GATES - 1) * 2 + ((seen > 0) & (other > 0))
            yield parent, same, gate, np.where(bit == 1, odds, -odds), bit, BITS - 1 - shift
        before, above, general = begins, same, overall


def _batches(keys: np.ndarray) -> Iterator[slice]:
    """Consecutive pairs with whole contexts, about BATCH at a time."""
    begins = np.append(np.flatnonzero(np.diff(keys >> np.uint64(BITS), prepend=~np.uint64(0))), len(keys))
    at = 0
    while at < len(keys):
        end = int(begins[np.searchsorted(begins, min(at + BATCH, len(keys)))])
        yield slice(at, end)
        at = end


def learn(own: Mixer, keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> None:
    """Learn from sorted distinct pairs that occur ``counts`` times."""
    for part in _batches(keys):
        for _, times, gate, odds, bit, position in _steps(keys[part], counts[part], vocabulary, 1):
            own.learn(gate, odds, bit, times, position)


def log10_following(own: Mixer, keys: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How likely the symbol of each sorted distinct pair is after its previous word."""
    out = np.zeros(len(keys))
    for part in _batches(keys):
        total = np.zeros(part.stop - part.start)
        for parent, _, gate, odds, bit, position in _steps(keys[part], counts[part], vocabulary, 0):
            total = total[parent] + own.log10_chance(gate, odds, bit, position)
        out[part] = total
    return out
