"""Conversation repair against trying every sequence of edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ordertrail.llm.dialogue import Repair, fault_of, repair_conversations, repair_summaries

SCHEMA = "conv_id long, turn long, role string, text string, repeated int, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """(cost, letters, turns) of the best repair of ``(role, text, fault)`` rows, by full search."""
    best = (3 * len(rows), "D" * len(rows), [])
    stack = [(0, "", [], 0)]
    while stack:
        cost, letters, turns, at = stack.pop()
        if cost > best[0]:
            continue
        if at == len(rows) and SOUND.fullmatch("".join(r[:1] for r, _ in turns)):
            best = min(best, (cost, letters, turns), key=lambda b: b[:2])
        for role in ("user", "assistant"):
            stack.append((cost + 2, letters + "I", [*turns, (role, "")], at))
        if at < len(rows):
            role, text, fault = rows[at]
            stack.append((cost + 3, letters + "D", turns, at + 1))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                stack.append((cost + more, letters + "K", [*turns, (role, text)], at + 1))
                for new in ("user", "assistant"):
                    stack.append((cost + 2 + more, letters + "R", [*turns, (new, text)], at + 1))
    return best


def expected(rows):
    """The summary of one conversation from ``(turn, role, text)``."""
    rows = sorted(
        ((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]),
    )
    faults, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None
        faults.append(fault or (None if stripped[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    cost, letters, turns = cheapest([(r, x, f) for (_, r, x), f in zip(rows, faults, strict=True)])
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_up(seed, n, length):
    rng = random.Random(seed)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    texts = ["Hi.", "Yes!", "no end", "", " \n", "Ü?", None, "more. ", "a", "b.", "c.", "d."]
    return [
        (conv, rng.choice([*range(length + 1), None]), rng.choice(roles), rng.choice(texts), 1, "x")
        for conv in range(n)
        for _ in range(rng.randint(1, length))
    ]


def test_matches_full_search(spark):
    rows = [*made_up(5, 400, 4), (None, 3, "user", "no id.", 1, "x")]
    found = {r.conv_id: tuple(r)[1:] for r in repair_summaries(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role, text))
    assert found == {conv: expected(group) for conv, group in groups.items()}


def test_long_conversations_become_final_early():
    """The same edits come out whether or not they leave the tree on the way."""
    rng = random.Random(3)
    rows = [(rng.choice(["user", "assistant", "system"]), "x", i, None) for i in range(5000)]
    repair, held = Repair(), Repair()
    held.limit = 1 << 40
    early, most = [], 0
    for row in rows:
        early += repair.add(row, False, False)
        held.add(row, False, False)
        most = max(most, repair.best["a"][1].depth - repair.root.depth)
    letters = "".join(e.letter for e in early + repair.finish())
    assert letters == "".join(e.letter for e in held.finish())
    assert len(early) > 4900
    assert most <= 64


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", 0, ""), (1, 1, "user", "There", 0, ""), (1, 2, "user", "", 0, "")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.edit, r.turn, r.role, r.text, r.given_role, r.fault, r.cost) for r in found] == [
        ("K", 0, "user", "Hi.", "user", None, 0),
        ("R", 1, "assistant", "There", "user", "truncated", 3),
        ("D", 2, None, None, "user", "blank", 3),
    ]


def test_empty_table_and_faults(spark):
    assert repair_summaries(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fault_of("\u00a0", False) == "truncated"
    assert fault_of("Done. \n", True) == "duplicate"
