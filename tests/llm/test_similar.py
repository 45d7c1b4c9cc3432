"""Near duplicates against a comparison of all pairs in plain Python."""

from __future__ import annotations

import random
import re

import pytest

from ordertrail.llm import similar
from tests.llm.corpus import documents, sentences


def expected(texts, size, percent):
    sets = []
    for _, text in texts:
        ws = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(ws[k : k + size]) for k in range(max(1, len(ws) - size + 1))} if ws else set())
    label = [i for i, _ in texts]
    while True:
        before = list(label)
        for x, a in enumerate(sets):
            for y in range(x):
                both = len(a & sets[y])
                if both and 100 * both >= percent * (len(a) + len(sets[y]) - both):
                    label[x] = label[y] = min(label[x], label[y])
        if label == before:
            return sorted((i, len(s), c) for (i, _), s, c in zip(texts, sets, label, strict=True))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(similar, "GROUP_DOCUMENTS", 20)
    rng, texts = random.Random(4), []
    for base, copies, edits in ((1, 120, 5), (2, 60, 3), (3, 20, 8), (4, 3, 1)):
        words = sentences(base, 110).split()
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.randint(0, edits)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            texts.append((len(texts) * 3 % 1009 + 10, " ".join(own)))
    texts += [(2000 + i, sentences(i + 50, rng.randint(1, 60), 30)) for i in range(60)]
    texts += [(3000 + i, "A b") for i in range(40)] + [(5, None), (6, ""), (7, "a  B"), (8, "a"), (9, "b a"), (9, "b a")]
    texts += [(4000, sentences(8, 30000)), (4001, sentences(8, 30000) + " more")]
    got = similar.near_duplicates(documents(spark, texts), size, percent).collect()
    assert sorted(map(tuple, got)) == expected(texts, size, percent)


def test_passages_shared_without_copies_do_not_join_groups(spark):
    rng, texts = random.Random(3), []
    for family in range(50):
        passages = [" ".join(f"f{family}p{p}w{w}" for w in range(rng.randint(4, 12))) for p in range(9)]
        for _ in range(10):
            texts.append((len(texts), " ".join(passages[p] for p in sorted(rng.sample(range(9), rng.randint(3, 6))))))
    got = similar.near_duplicates(documents(spark, texts), 2, 60).collect()
    assert sorted(map(tuple, got)) == expected(texts, 2, 60)


def test_empty_table_and_missing_ids(spark):
    assert similar.near_duplicates(documents(spark, [])).count() == 0
    got = similar.near_duplicates(documents(spark, [(None, "a b c"), (4, "a b c"), (None, "q")])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(4, 4), (None, 4), (None, None)}
