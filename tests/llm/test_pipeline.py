"""The corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import json
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import STAGES, drop_benchmark_passages, run
from ordertrail.llm import sketch


def words(seed: int, syllables: str, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n))


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = "red fox runs over seven green hills before the rain comes down"
    clean = {i: words(i, "ka lo mi tu re", 60) for i in range(10, 40)}
    base = words(1, "sch ein ung erk ach", 100)
    texts = clean | {50: clean[10] + "\n", 51: base, 52: base + " more", 53: f"{words(2, 'sch ein ung erk ach', 30)} {item}", 54: "1234 !!", 55: None}
    rows = [(i, t, "aa" if i < 51 else "bb", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert len(STAGES) == 5
    packed = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    kept_copy = {10, 50} & packed
    assert len(kept_copy) == 1 and packed - {10, 50} == set(clean) - {10} | {51}


def test_null_and_repeated_ids_lose_only_copies(spark, tmp_path, monkeypatch):
    # Made up for the test: a vocabulary of single bytes.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = [chr(b) for b in printable] + [chr(256 + i) for i in range(256 - len(printable))]
    (tmp_path / "byte_bpe_50k.json").write_text(json.dumps({"model": {"vocab": {c: i for i, c in enumerate(letters)}}}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    item = "red fox runs over seven green hills before the rain comes down"
    text = [words(i, "ka lo mi tu re", 60) for i in range(40)]
    texts = [(i, text[i]) for i in range(20)] + [(None, text[i]) for i in (20, 21, 22, 22)]
    texts += [(60, text[23])] * 3 + [(61, text[24]), (61, text[25]), (62, text[26]), (62, f"{text[27]} {item}")]
    texts += [(None, f"{text[28]} {item}"), (None, text[29]), (None, text[29] + " ka")]
    other = [(100 + i, words(i, "sch ein ung erk ach", 60)) for i in range(5)]
    rows = [(i, t, lang, "s", len(t)) for lang, own in (("aa", texts), ("bb", other)) for i, t in own]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = Counter(r.doc_id for r in run(spark, str(tmp_path)).filter("piece = 0").collect())
    assert packed == Counter([*range(20), *range(100, 105), None, None, None, None, 60, 61, 61, 62])


def test_texts_do_not_move_to_drop_benchmark_passages(spark, tmp_path):
    passage = " ".join(f"made{i}" for i in range(12))  # made up for the test
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, f"see {passage}", 1), (2, "other words", 2)], "doc_id long, text string, row_id long").write.parquet(f"{tmp_path}/docs")
    kept = drop_benchmark_passages(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [r.doc_id for r in kept.collect()] == [2]


def test_partial_sketches_take_little_more_than_their_keys():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 1 << 21).astype(np.uint64)
    tracemalloc.start()
    for _ in sketch.partial_sketches(keys, 26):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * keys.nbytes
