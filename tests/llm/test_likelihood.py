"""Text scores: counts against plain Python, the model against the counts on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertrail.llm import blocks, successors
from ordertrail.llm.likelihood import _follower, _speller, document_likelihoods, score_texts
from ordertrail.llm.mixing import CELLS, log10_spelled, spelling_mixer
from tests.conftest import data_root
from tests.llm.corpus import documents


def word(rng):
    return "".join(rng.choice(["ka", "lo", "mi", "tu", "re", "x"]) for _ in range(rng.randint(1, 5)))


def test_counts_and_held_out_gain(spark):
    rng = random.Random(1)
    common = [word(rng) for _ in range(40)]
    texts = {i: " ".join(rng.choice(common) if rng.random() < 0.6 else word(rng) for _ in range(80)) for i in range(300)}
    texts |= {400: None, 401: "", 402: "KA\tka\n", 403: "z" * 5000, 404: "é ü " * 3000, 405: "new"}
    got = score_texts(documents(spark, texts).withColumn("learn", F.col("doc_id") % 7 != 2)).collect()
    words = {i: re.findall(r"[^ \t-\r]+", (t or "").lower()) for i, t in texts.items()}
    learned = [ws for i, ws in words.items() if i % 7 != 2]
    counts = Counter(w for ws in learned for w in ws)
    n, distinct = sum(counts.values()) + len(learned), len(counts) + 1
    assert len(got) == len(texts)
    for r in got:
        own = [*(counts[w] for w in words[r.doc_id]), len(learned)]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (n + distinct + 1)) for c in own))
        assert r.score < 0
    held = [r for r in got if r.doc_id % 7 == 2 and r.doc_id < 300]
    # Half of a word's five syllables would take 3 bits a byte to spell if all were as likely.
    assert sum(r.bits_per_byte for r in held) / len(held) < 2.5
    assert sum(r.score for r in held if r.n_known == r.n_tokens) >= 1.05 * sum(r.base_score for r in held if r.n_known == r.n_tokens)


def test_word_order_counts(spark):
    rng = random.Random(2)
    follows = {f"w{i}": [f"w{rng.randrange(300)}" for _ in range(3)] for i in range(300)}
    texts = {}
    for i in range(0, 400, 2):
        words = [f"w{rng.randrange(300)}"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        texts[i] = " ".join(words)
        texts[i + 1] = " ".join(rng.sample(words, len(words)))
    rows = score_texts(documents(spark, texts).withColumn("learn", F.col("doc_id") % 14 < 12).filter("learn = false or doc_id % 2 = 0")).collect()
    score = {r.doc_id: r.score for r in rows}
    held = [i for i in range(0, 400, 2) if i % 14 == 12 and i + 1 in score]
    assert held and all(score[i] > score[i + 1] + 10 for i in held)
    assert all(r.score > r.base_score for r in rows if r.doc_id in held)


def test_held_out_documents_beat_word_counts(spark):
    sums = document_likelihoods(spark, f"{data_root()}/sf0.1").filter("held_out").agg(F.sum("score"), F.sum("base_score")).head()
    assert sums[0] > 0.97 * sums[1]  # both are negative


def test_every_rare_word_teaches_spelling(spark):
    words = [f"w{i}".encode() for i in range(500)]
    times = np.arange(500) % 5
    row = (b"".join(w + b" " for w in words), blocks.to_planes(times))
    tables = spark.sparkContext.broadcast(np.zeros((CELLS, 2), np.float16))
    mixer = _speller(spark.createDataFrame([row], "words binary, counts binary"), tables, 4)
    bits = sum(8 * (len(w) + 1) * int(n) for w, n in zip(words, times, strict=True) if n < 4)
    assert mixer.seen.sum() == pytest.approx(bits)


def test_every_pair_teaches_what_follows(spark):
    hashes = np.arange(1, 301, dtype=np.uint64)
    vocabulary = successors.Vocabulary(hashes, np.full(300, 9), 10, 10)
    symbols = np.random.default_rng(4).integers(2, 302, 4000)
    keys, times = np.unique(successors.pairs(symbols, np.zeros(4000, np.uint16), np.array([0, 4000])), return_counts=True)
    edges = blocks.range_edges(keys, 16, successors.KEY_BITS)
    rows = [
        (p, 0, blocks.to_planes(keys[a:b]), blocks.to_planes(times[a:b].astype(np.uint32)))
        for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a
    ]
    asked = spark.createDataFrame(rows, "part int, block long, pairs binary, counts binary")
    mixer = _follower(asked, spark.sparkContext.broadcast(vocabulary))
    assert mixer.seen.sum() == pytest.approx(4001 * successors.BITS)


def test_blocks_take_all_rows_in_order():
    texts = ["a" * n for n in (3, 0, 50, 4, 4, 4, 1)] + [None, "b"]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=4)
    tables = list(blocks.consecutive(iter(batches), 8))
    assert [t for table in tables for t in table["text"].to_pylist()] == texts
    assert all(sum(len(t or "") for t in table["text"].to_pylist()) <= 8 or len(table) == 1 for table in tables if "a" * 50 not in table["text"].to_pylist())
    assert list(blocks.consecutive(iter([]))) == []


def test_chances_of_symbols_add_up_to_one():
    rng = np.random.default_rng(3)
    hashes = rng.integers(1, 1 << 60, 5000).astype(np.uint64)
    vocabulary = successors.Vocabulary(hashes, rng.integers(2, 900, 5000), 70, 30)
    keys = np.arange(successors.SYMBOLS, dtype=np.uint64)
    counts = rng.integers(0, 5, len(keys)) * (rng.random(len(keys)) < 0.01)
    mixer = successors.mixer()
    seen = counts > 0
    successors.learn(mixer, keys[seen], counts[seen], vocabulary)
    # Pairs that nobody asks about change nothing, so each chance can be taken with all others present.
    assert (10.0 ** successors.log10_following(mixer, keys, counts, vocabulary)).sum() == pytest.approx(1, abs=1e-3)


def test_chances_add_up_to_one():
    counts = np.random.default_rng(1).integers(0, 50, (CELLS, 2)).astype(np.float32)
    data = np.frombuffer(b"".join(bytes([b]) + b" " for b in range(256)), np.uint8)
    starts = np.arange(0, 512, 2)
    first = log10_spelled(spelling_mixer(), counts, data, starts, starts)  # the first byte only
    assert len(first) == 256
    ends = np.full(256, 0)
    assert (10.0 ** log10_spelled(spelling_mixer(), counts, data, starts, ends + starts)).sum() == pytest.approx(1, abs=1e-3)


def test_nothing_to_learn(spark):
    assert score_texts(documents(spark, []).withColumn("learn", F.lit(True))).count() == 0
    rows = score_texts(documents(spark, {1: "a b"}).withColumn("learn", F.lit(None).cast("boolean"))).collect()
    assert rows[0].n_known == 0 and rows[0].train_tokens == 0
