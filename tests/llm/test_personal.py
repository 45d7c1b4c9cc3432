"""Personal data against searches with whole regular expressions. All data here are made up."""

from __future__ import annotations

import random
import re

from ordertrail.llm.personal import KINDS, _automaton, find_personal_data, find_spans
from tests.llm.corpus import documents

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def valid(kind: int, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def expected(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found)


def test_random_texts_match_the_patterns():
    rng, automaton = random.Random(3), _automaton()
    parts = ["@", ".", "+", "1", "20", "255", "256", " ", "-", "a", "b.c", "x@y.z", "(", ")", "é", "4111111111111111", "0001.2.3.4", "\n", "9807915762804490", "+1 (017) 555-7713", "%"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        got = [s for s in find_spans(text, automaton) if s[1] < 4]
        assert got == expected(text), text


def test_announced_values():
    # Numbers and keys are made up for the test or are published examples.
    values = {
        "IBAN: DE89 3704 0044 0532 0130 00 BIC": "DE89 3704 0044 0532 0130 00",
        "Iban: BE68 5390 0754 7034 is mine": "BE68 5390 0754 7034",
        "iban=GB82WEST12345698765432.": "GB82WEST12345698765432",
        "account number: 12345678": "12345678",
        "API key: ab12cd34ef": "ab12cd34ef",
        "IBAN: DE88 3704 0044 0532 0130 00": None,
        "account numbers: 12345678": None,
    }
    automaton = _automaton()
    for text, value in values.items():
        got = [text[a:b] for a, k, b in find_spans(text, automaton) if KINDS[k] == "account"]
        assert got == ([value] if value else []), text


def test_identifiers_and_odd_rows(spark):
    texts = {
        1: 'mail a@b.example token = "0b96a8c8d79c4a5085c9", ssh://bob:pw1@host/x',
        2: None, 3: "", 4: "clean words only, section 3.2 of 2020", 5: "x" * 200000 + " 10.0.0.1",
    }
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_personal_data(documents(spark, texts)).collect()}
    assert got[1] == [("email", "a@b.example"), ("account", "0b96a8c8d79c4a5085c9"), ("login", "bob:pw1")]
    assert got[2] == got[3] == got[4] == [] and got[5] == [("ip", "10.0.0.1")]
    assert {k for row in got.values() for k, _ in row} <= set(KINDS)
    assert find_personal_data(documents(spark, [])).count() == 0
