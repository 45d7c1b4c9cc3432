"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import re

from ordertrail.llm.exact import exact_duplicates
from tests.llm.corpus import documents, sentences


def expected(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[ \t-\r]", "", t or ""), []).append((-len(t or ""), i is not None, i or 0, i))
    out = []
    for key, rows in groups.items():
        keep = min(rows)[3]
        out += [(i, keep, len(rows), i == keep, hashlib.sha256(key.encode()).hexdigest()) for *_, i in rows]
    return sorted(out, key=str)


def test_matches_grouping(spark):
    texts = [(i, sentences(i % 7, 30)) for i in range(300)]
    texts += [(i, sentences(3, 30).replace(" ", "\n\t ", i % 5)) for i in range(300, 700)]
    texts += [(900, None), (901, ""), (902, " \r\n"), (903, "\u00a0"), (904, "a b"), (904, "a b"), (None, "é x"), (906, "éx"), (907, "z" * 300000)]
    assert sorted(map(tuple, exact_duplicates(documents(spark, texts)).collect()), key=str) == expected(texts)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
