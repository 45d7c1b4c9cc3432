"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, or
nothing at all. Each row may be kept (K, 0), given the role user or assistant (R, 2) or deleted
(D, 3); turns with empty text may be inserted anywhere (I, 2). Blank and repeated rows must be
deleted, and a truncated row that stays costs 1. Of the cheapest repairs the one whose letters come
first in ASCII order is taken.

The rows of a conversation stream through a Viterbi search over the four states that a sound
beginning can be in. The best edits per state are the leaves of a tree with reference counts. Once
all of them share an ancestor, the edits up to it are final and leave the tree, so memory holds
only the edits that later rows can still change, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
#: What may follow the role initials so far; "" is the beginning. Only "" and "a" may be the end.
NEXT_PAIRED = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: From state t the rest of a repair costs at most so much more than from state s, so s is hopeless
#: once it is dearer than t by more than that.
DETOUR = (("", "a", 3), ("", "u", 5), ("", "s", 4), ("s", "a", 0), ("s", "u", 2))

BATCH_ROWS = 4096
BATCH_CHARS = 1 << 22
EDITS = "conv_id long, turn long, role string, text string, given_role string, edit string, fault string, cost int"


class Edit:
    """A node of the tree of best edits; ``uses`` counts its children and the states it stands for."""

    __slots__ = ("depth", "letter", "parent", "row", "state", "uses")

    def __init__(self, parent: Edit | None, letter: str, state: str, row: tuple | None) -> None:
        self.parent, self.letter, self.state, self.row = parent, letter, state, row
        self.depth = parent.depth + 1 if parent else 0
        self.uses = 0
        if parent:
            parent.uses += 1


def release(edit: Edit) -> None:
    """Give up one use; edits that nothing uses any more leave the tree."""
    edit.uses -= 1
    while edit.uses == 0 and edit.parent is not None:
        edit = edit.parent
        edit.uses -= 1


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the letters up to ``a`` are less than those up to ``b``.

    Both are compared in full back to where they part, as their last letters decide nothing.
    """
    ours, theirs = [], []
    while a is not b:
        if a.depth >= b.depth:
            ours.append(a.letter)
            a = a.parent
        else:
            theirs.append(b.letter)
            b = b.parent
    return ours[::-1] < theirs[::-1]


class Repair:
    """The search over one conversation; ``add`` and ``finish`` return edits that have become final."""

    def __init__(self) -> None:
        self.root = Edit(None, "", "", None)
        self.root.uses = 1
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self.limit = 32
        self._insert(self.best)

    @staticmethod
    def _offer(best: dict, state: str, cost: int, parent: Edit, letter: str, row: tuple | None) -> bool:
        """Let an edit stand for ``state`` if it is cheaper, or as cheap and first in order."""
        held = best.get(state)
        if held is not None and held[0] < cost:
            return False
        edit = Edit(parent, letter, state, row)
        edit.uses = 1
        if held is not None and held[0] == cost and not comes_first(edit, held[1]):
            release(edit)
            return False
        best[state] = (cost, edit)
        if held is not None:
            release(held[1])
        return True

    def _insert(self, best: dict) -> None:
        """Let each state be reached by inserted turns too."""
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            cost, edit = best[state]
            following = NEXT_PAIRED[state]
            if self._offer(best, following, cost + COST[INSERT], edit, INSERT, None):
                waiting.append(following)

    def add(self, row: tuple, must_go: bool, truncated: bool) -> list[Edit]:
        """``row`` begins with the role."""
        best: dict[str, tuple[int, Edit]] = {}
        initial, extra = row[0][:1], TRUNCATED_COST if truncated else 0
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE, row)
            if must_go:
                continue
            following = NEXT_PAIRED[state]
            if initial == following or (initial == "s" and state == ""):
                self._offer(best, initial, cost + extra, edit, KEEP, row)
            self._offer(best, following, cost + COST[REROLE] + extra, edit, REROLE, row)
        for _, edit in self.best.values():
            release(edit)
        self._insert(best)
        for state, other, detour in DETOUR:
            if state in best and other in best and best[other][0] + detour < best[state][0]:
                release(best.pop(state)[1])
        self.best = best
        return self._final()

    def _final(self) -> list[Edit]:
        """Take the edits that all states share from the tree. Looking for them costs a walk over the
        tree's depth, so that is done again only after the depth has doubled."""
        edit = next(iter(self.best.values()))[1]
        if edit.depth - self.root.depth < self.limit:
            return []
        path, done = self._path(edit), []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.parent = None
            done.append(self.root)
        self.limit = max(32, 2 * len(path))
        return done

    def finish(self) -> list[Edit]:
        """The edits of the cheapest repair that were not final before."""
        ends = [self.best[s] for s in ("", "a") if s in self.best]
        cost, edit = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and comes_first(other, edit)):
                cost, edit = other_cost, other
        return self._path(edit)[::-1]

    def _path(self, edit: Edit) -> list[Edit]:
        """The edits from ``edit`` back to the last final one."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.parent
        return path


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def in_batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], text: int | None = None) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``BATCH_ROWS`` rows, cut earlier where column ``text`` is long."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[text] or "") if text is not None else 0
        if len(waiting) >= BATCH_ROWS or size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting, strict=True), types, strict=True)], names=names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting, strict=True), types, strict=True)], names=names)


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a row: blank, duplicate, truncated or none."""
    end = text.rstrip(SPACE)[-1:]
    if not end:
        return "blank"
    if repeated:
        return "duplicate"
    return None if end in SENTENCE_ENDS else "truncated"


def edited(conv_id: int | None, edits: list[Edit]) -> Iterator[tuple]:
    """Result rows for edits that are final."""
    for e in edits:
        if e.row is None:
            yield conv_id, None, NAMES[e.state], "", None, e.letter, None, COST[INSERT]
            continue
        given, text, turn, fault = e.row
        role = {KEEP: given, REROLE: NAMES.get(e.state), DELETE: None}[e.letter]
        extra = TRUNCATED_COST if fault == "truncated" and e.letter != DELETE else 0
        yield conv_id, turn, role, None if e.letter == DELETE else text, given, e.letter, fault, COST[e.letter] + extra


def repaired_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Result rows for sorted ``(conv_id, turn, role, text, repeated)``."""
    current, repair = None, None
    for conv_id, turn, role, text, repeated in rows:
        if repair is None or conv_id != current:
            if repair is not None:
                yield from edited(current, repair.finish())
            current, repair = conv_id, Repair()
        fault = fault_of(text, repeated)
        must_go = fault in ("blank", "duplicate")
        # A deleted row's text is not needed again.
        yield from edited(current, repair.add((role, None if must_go else text, turn, fault), must_go, fault == "truncated"))
    if repair is not None:
        yield from edited(current, repair.finish())


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that make each conversation sound, in order within each partition.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, nulls first; rows with one turn by role and text. A null role or text
    counts as one space. Rows with a null ``conv_id`` are one conversation. A row is judged by its
    first fault: ``blank``, ``duplicate`` (role and text stood in an earlier row) or ``truncated``
    (it does not end in ``.``, ``!`` or ``?``).

    A result row is an edit: ``edit`` is one of K, R, D and I, ``role`` and ``text`` are the repaired
    turn (null if deleted), ``given_role`` is the row's own role (null if inserted). An empty table
    gives an empty table.
    """
    blank = F.lit(" ")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), blank).alias("role"),
        F.coalesce(F.col("text").cast("string"), blank).alias("text"),
    ).repartition("conv_id")
    # One shuffle serves both orders: Spark sorts within partitions, on disk where needed.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.withColumn("repeated", F.row_number().over(earlier) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    names = ["conv_id", "turn", "role", "text", "given_role", "edit", "fault", "cost"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int32()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(repaired_rows(rows_of(batches)), names, types, text=3)

    return ordered.mapInArrow(repair, EDITS)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Summary:
    """Counts over one conversation's edits in order; holds one letter for each edit."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.before = None
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.any_output = False

    def add(self, turn, role, text, given_role, edit, fault, cost) -> None:
        self.letters.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if self.before is not None and (self.before[:1] + given_role[:1]) not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = given_role
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.last_turn = turn
                self.first_turn = turn if self.first_turn is None else self.first_turn
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.any_output else ''}{role}:{text}".encode())
            self.any_output = True

    def row(self, conv_id) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()


def summarised(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, summary = None, None
    for conv_id, *edit in rows:
        if summary is None or conv_id != current:
            if summary is not None:
                yield summary.row(current)
            current, summary = conv_id, Summary()
        summary.add(*edit)
    if summary is not None:
        yield summary.row(current)


def repair_summaries(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a checksum.

    ``gaps`` counts turn numbers missing between the first and the last one, ``illegal`` neighbours
    whose roles may not follow each other, both before the repair. ``repaired_sha256`` is that of
    the repaired turns as ``role:text``, joined by line feeds.
    """
    names = [part.split()[0] for part in SUMMARY.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(summarised(rows_of(batches)), names, types, text=7)

    return repair_conversations(conversations).mapInArrow(summarise, SUMMARY)
