"""Spelling variants against comparing all pairs of words; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from ordertrail.llm.spelling import document_spelling, document_words, spelling_variants
from tests.llm.corpus import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], form[w] and counts[form[w]], root(w)) for w, n in counts.items()}


def typed(seed):
    """Words with typing errors, typing errors of those, and rare characters."""
    rng = random.Random(seed)
    letters = "abcdeéßÀÿxyz"
    words = []
    for i in range(40):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 12)))
        for n in (300, 25, 2, 2):
            words += [word] * rng.choice([n, n, 1 + n // 12])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] * 2]) + word[at + 1 :]
    return words


def test_matches_all_pairs(spark):
    words = typed(1) + typed(2) + ["straßen", "strassen", "aaaaaaa", "aaaaaaaa", "aaaaaaaaa"] * 2 + ["z" * n for n in (63, 64, 65, 66, 30000, 30001)] * 2
    words += [w for i in (0, 31, 32, 64) for w in ["ab" * 32 + "c", "ab" * 32 + "cd", "ab" * 32, ("ab" * 40)[:i] + "x" + ("ab" * 40)[i:65]] * 2]
    rows = spelling_variants(spark.createDataFrame([(w,) for w in [*words, None]], "word string")).collect()
    found = {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert found == expected(words)
    assert len(rows) == len(found)
    assert any(r.form and r.form != r.root for r in rows)


def test_words_of_documents(spark, tmp_path):
    texts = {1: "Straße, ÀB-x2y ×", 2: None, 3: "", 4: "Wörter wörter Wörterr WÖRTER"}
    rows = document_words(documents(spark, texts)).collect()
    plain = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in texts.items() for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, rows)) == sorted(plain)
    documents(spark, {i: "Wörterbuch Satzbau wörterbuch" for i in range(9)} | {20: "Worterbuch " * 2}).write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.word, r.n, r.n_near, r.form) for r in document_spelling(spark, str(tmp_path)).collect()} == {
        ("wörterbuch", 18, 1, None), ("satzbau", 9, 0, None), ("worterbuch", 2, 1, None),
    }


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
