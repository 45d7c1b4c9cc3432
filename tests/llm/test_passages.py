"""Passage removal against a search of every window in plain Python."""

from __future__ import annotations

import re

from ordertrail.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, sentences


def expected(texts: list[tuple[int, str | None]], window: int) -> dict[tuple, int]:
    words = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in texts]
    first: dict[tuple, int] = {}
    for i, ws in words:
        for k in range(len(ws) - window + 1):
            key = tuple(ws[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, ws in words:
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out.append((i, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out)


def test_matches_search_of_all_windows(spark):
    shared = sentences(1, 40)
    texts = [(i, f"{sentences(i, 30 + i)}  {shared}\n{sentences(i + 500, 25)}") for i in range(10, 60)]
    texts += [(i, shared) for i in range(60, 160)]
    texts += [(1, None), (2, ""), (3, " \t "), (4, "a " * 3000), (5, "a " * 50), (6, "one"), (6, "one"), (200, sentences(9, 20000) + shared)]
    texts += [(201, " ".join(shared.split()[5:18])), (202, " ".join(shared.split()[5:17])), (203, "é" + shared + "é"), (204, shared + " x " + shared)]
    got = remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == expected(texts, 13)
    got = remove_repeated_passages(documents(spark, texts), window=3).collect()
    assert sorted(map(tuple, got)) == expected(texts, 3)


def test_empty_table_and_null_ids(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    text = sentences(3, 20)
    got = remove_repeated_passages(documents(spark, [(None, text), (1, text)])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {None: 0, 1: 20}
