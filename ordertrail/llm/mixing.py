"""A language model that predicts one bit at a time by mixing the log-odds of several predictors.

Every predictor counts zeros and ones under a context of its own. A gate picks the weights that mix
their log-odds, by how much a longer context has seen; a last table corrects the mixed chance by
what really followed. Weights and corrections are learned online, from counts without the
occurrence that is being predicted.

Here words are spelled, as their bytes and a space, from hashed contexts: the last two to four
bytes, or all of the word so far. ``ordertrail.llm.successors`` predicts frequent words as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Address bits of each predictor's cells; the tables have a fixed size whatever they count.
CELL_BITS = (18, 20, 20, 21)
OFFSETS = np.concatenate([[0], np.cumsum([1 << b for b in CELL_BITS])]).astype(np.int64)
CELLS = int(OFFSETS[-1])
BUCKETS, POSITIONS = 32, 4
#: Gates by how often all of the word so far was seen, and its last four bytes.
PREFIX_GATES, BYTES_GATES = 8, 6
#: Longer words are spelled in parts of this many bytes.
PART_BYTES = 64
BATCH = 1 << 15
RATE = 0.1
#: How many occurrences the chance under the next shorter context is worth.
PRIOR = 1.0

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Step:
    """One bit of many words: which words, their cells in each predictor, and the bit."""

    def __init__(self, words: np.ndarray, cells: np.ndarray, bit: np.ndarray, position: int) -> None:
        self.words, self.cells, self.bit, self.position = words, cells, bit, min(position, POSITIONS - 1)


def steps(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[Step]:
    """All bits of the words of ``data``; a space must follow each word."""
    parts = (ends - starts) // PART_BYTES + 1
    owner = np.repeat(np.arange(len(starts)), parts)
    begin = starts[owner] + PART_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    length = np.minimum(ends[owner] - begin + 1, PART_BYTES)
    for first in range(0, len(owner), BATCH):
        at = np.argsort(-length[first : first + BATCH], kind="stable") + first
        left = length[at]
        last = np.zeros(len(at), dtype=np.uint64)
        prefix = np.full(len(at), 1, dtype=np.uint64)
        for k in range(int(left[0])):
            n = int(np.searchsorted(-left, -k, side="left"))
            symbol = data[begin[at[:n]] + k].astype(np.uint64)
            last, prefix = last[:n], prefix[:n]
            contexts = [*((last & np.uint64((1 << 8 * i) - 1)) | np.uint64(i << 56) for i in range(2, len(CELL_BITS) + 1)), prefix]
            hashed = [(c * _SPREAD) ^ (c * _STEP >> np.uint64(29)) for c in contexts]
            node = np.ones(n, dtype=np.uint64)
            for shift in range(7, -1, -1):
                bit = symbol >> np.uint64(shift) & np.uint64(1)
                mark = node * _STEP
                cells = np.empty((len(CELL_BITS), n), dtype=np.int64)
                for i, bits in enumerate(CELL_BITS):
                    cells[i] = ((hashed[i] + mark) * _SPREAD >> np.uint64(64 - bits)).astype(np.int64) + OFFSETS[i]
                yield Step(owner[at[:n]], cells, bit.astype(np.int64), k)
                node = node << np.uint64(1) | bit
            last = last << np.uint64(8) | symbol
            prefix = (prefix + symbol + np.uint64(1)) * _STEP ^ prefix >> np.uint64(31)


def count_bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Zeros and ones per cell when word ``i`` occurs ``counts[i]`` times."""
    out = np.zeros(2 * CELLS, dtype=np.float64)
    for step in steps(data, starts, ends):
        for cells in step.cells:
            np.add.at(out, 2 * cells + step.bit, counts[step.words])
    return out.reshape(CELLS, 2)


class Mixer:
    """Weights per gate and corrections per bucket of the mixed log-odds."""

    def __init__(self, weights: np.ndarray, positions: int) -> None:
        self.weights = weights.copy()
        self.seen = np.zeros(len(weights))
        self.followed = np.zeros((positions, BUCKETS, 2))

    def mix(self, gate: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """The mixed log-odds; ``odds`` has a row per predictor."""
        return np.clip((odds * self.weights.astype(odds.dtype)[gate].T).sum(axis=0), -16, 16)

    def learn(self, gate: np.ndarray, odds: np.ndarray, bit: np.ndarray, weight: np.ndarray, position: int) -> None:
        """One online step: predict, then move towards what followed."""
        mixed = self.mix(gate, odds)
        chance = 1 / (1 + np.exp(-mixed))
        error = (bit - chance) * weight
        total = np.bincount(gate, weight, len(self.seen))
        for i, own_odds in enumerate(odds):
            scale = np.bincount(gate, np.abs(error) * own_odds**2, len(total)) + 10
            self.weights[:, i] += RATE * np.bincount(gate, error * own_odds, len(total)) / scale
        self.seen += total
        cell = np.clip(mixed + 16, 0, 31.99).astype(np.int64) * 2 + bit
        self.followed[position] += np.bincount(cell, weight, 2 * BUCKETS).reshape(BUCKETS, 2)

    def log10_chance(self, gate: np.ndarray, odds: np.ndarray, bit: np.ndarray, position: int) -> np.ndarray:
        """Of each bit, after correction; between two buckets the correction changes gradually."""
        mixed = self.mix(gate, odds)
        middle = 1 / (1 + np.exp(15.5 - np.arange(BUCKETS)))
        followed = self.followed[position]
        table = (followed[:, 1] + 50 * middle) / (followed.sum(axis=-1) + 50)
        refined = np.interp(mixed + 15.5, np.arange(BUCKETS), table)
        chance = np.clip((3 / (1 + np.exp(-mixed)) + refined) / 4, 1e-7, 1 - 1e-7)
        return np.log10(np.where(bit == 1, chance, 1 - chance))

    def state(self) -> np.ndarray:
        """What can be added to the state of other mixers."""
        return np.concatenate([(self.weights * self.seen[:, None]).ravel(), self.seen, self.followed.ravel()])

    def joined(self, state: np.ndarray) -> Mixer:
        """The weighted mean of mixers like this one whose states were added up."""
        out = Mixer(self.weights, len(self.followed))
        weights, out.seen, followed = np.split(state, [out.weights.size, out.weights.size + len(out.seen)])
        used = out.seen > 0
        out.weights[used] = weights.reshape(out.weights.shape)[used] / out.seen[used, None]
        out.followed = followed.reshape(out.followed.shape)
        return out


def spelling_mixer() -> Mixer:
    """Starts with the two longest contexts."""
    return Mixer(np.tile([0.0] * (len(CELL_BITS) - 2) + [0.5, 0.5], (PREFIX_GATES * BYTES_GATES, 1)), POSITIONS)


def _inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gate and log-odds, from a row of counts per predictor; each leans on the next shorter context."""
    seen = zeros + ones
    chance, odds = np.full(zeros.shape[1], 0.5, zeros.dtype), np.empty(zeros.shape, zeros.dtype)
    for i in range(len(zeros)):
        chance = np.clip((ones[i] + PRIOR * chance) / (seen[i] + PRIOR), 1e-7, 1 - 1e-7)
        odds[i] = np.log(chance / (1 - chance))
    level = np.log2(seen[[-1, -2]] + 1).astype(np.int64)
    return np.minimum(level[0], PREFIX_GATES - 1) * BYTES_GATES + np.minimum(level[1], BYTES_GATES - 1), odds


def learn_spelling(mixer: Mixer, counts: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weight: np.ndarray) -> None:
    """Learn from words that occur ``weight`` times each and are part of ``counts``."""
    for step in steps(data, starts, ends):
        seen = counts[step.cells].astype(np.float32)
        zeros, ones = np.maximum(seen[..., 0] - (step.bit == 0), 0), np.maximum(seen[..., 1] - (step.bit == 1), 0)
        mixer.learn(*_inputs(zeros, ones), step.bit, weight[step.words], step.position)


def log10_spelled(mixer: Mixer, counts: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How likely each word is to be spelled as it is."""
    out = np.zeros(len(starts))
    for step in steps(data, starts, ends):
        seen = counts[step.cells].astype(np.float32)
        np.add.at(out, step.words, mixer.log10_chance(*_inputs(seen[..., 0], seen[..., 1]), step.bit, step.position))
    return out
