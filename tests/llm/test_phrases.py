"""Benchmark passages against a search of every position in plain Python."""

from __future__ import annotations

import re

import pytest

from ordertrail.llm import phrases
from tests.llm.corpus import documents, sentences


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(texts, items, window, near):
    out = []
    for i, text in texts:
        ws, hit, found, close = words(text), set(), set(), set()
        for name, item in items:
            own = words(item)
            for k in range(max(1, len(own) - window + 1) if own else 0):
                phrase = own[k : k + window]
                for at in range(len(ws) - len(phrase) + 1):
                    if ws[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        found.add(name)
        out.append((i, len(ws), len(hit), sorted(found)))
    return sorted(out)


@pytest.mark.parametrize("query_words", [4_000_000, 50])
def test_matches_search_of_all_positions(spark, monkeypatch, query_words):
    monkeypatch.setattr(phrases, "QUERY_WORDS", query_words)
    items = [(str(k), sentences(k, 12 + k, 60)) for k in range(20)]
    items += [("a", "W1, w2"), ("b", None), ("c", "..."), ("d", "É w3 é"), ("e", "w1 " * 15), ("5", "w7 w7 w8")]
    texts = [(i, sentences(i + 90, 80, 60)) for i in range(30)]
    texts += [(i, f"{sentences(i, 9, 60)}. {items[i % 20][1].upper()}! {sentences(i, 5, 60)}") for i in range(30, 90)]
    texts += [(100, None), (101, ""), (102, "w1"), (103, "w1 " * 40000), (104, "w2 É-w3,é w1 w2"), (104, "w2 É-w3,é w1 w2")]
    table = spark.createDataFrame([(n, t, "x") for n, t in [*items, (None, "w1 w1")]], "item_id string, text string, hit string")
    got = phrases.find_items(documents(spark, texts), table).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == expected(texts, items, 10, 20)
    assert all(set(r["items"]) <= set(r.near_items) for r in got)


def test_near_match_and_empty_tables(spark):
    items = spark.createDataFrame([("q", "alpha beta gamma delta")], "item_id string, text string")
    texts = {1: "delta x gamma x beta x alpha", 2: "alpha beta gamma " + "x " * 30 + "delta", 3: "alpha beta"}
    got = {r.doc_id: (r.n_hit, r.near_items) for r in phrases.find_items(documents(spark, texts), items).collect()}
    assert got == {1: (0, ["q"]), 2: (0, []), 3: (0, [])}
    assert phrases.find_items(documents(spark, []), items).count() == 0
    assert phrases.find_items(documents(spark, texts), items.limit(0)).filter("n_hit > 0").count() == 0
