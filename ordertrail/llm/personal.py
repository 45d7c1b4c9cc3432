"""Personal data in text, found by anchors and read outwards from them.

One pass of an Aho-Corasick automaton finds what such data cannot do without: at-signs, URL
schemes, plus signs, digits, and words that announce an identifier. A small parser for each kind
then finds the boundaries around the anchor and checks the value, so that text without anchors
costs no more than that one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "login")
CUES = ("account", "api key", "api_key", "iban", "password", "passwd", "secret", "token", "username")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANNOUNCED = re.compile(r"([ _-](?i:number|no\.?|nr\.?|id|key|code))?\s{0,3}[:=]\s{0,3}[\"']?")
_VALUE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}( ?[A-Za-z0-9]{4}){2,7}( ?[A-Za-z0-9]{1,3})?(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_DIGITS = frozenset("0123456789")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]


def _automaton() -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for anchor in ("@", "+", "://"):
        out.add_word(anchor, anchor)
    for digit in _DIGITS:
        out.add_word(digit, "0")
    for cue in CUES:
        for form in product(*({c, c.upper()} for c in cue)):
            out.add_word("".join(form), "cue")
    out.make_automaton()
    return out


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban_end(text: str, start: int) -> int:
    """Where the IBAN at ``start`` ends, written in groups or not; ``start`` if there is none."""
    match = _IBAN.match(text, start)
    end = match.end() if match else start
    while end > start:
        value = text[start:end].replace(" ", "")
        if 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
            return end
        # The last group may be a word that follows the number.
        end = max(text.rfind(" ", start, end), start)
    return start


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """(start, kind, end) of every find, sorted; finds of one kind do not overlap."""
    found: list[Span] = []
    done = [0] * len(KINDS)

    def take(kind: int, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((start, kind, end))

    for last, anchor in automaton.iter(text):
        if anchor == "0":
            for kind, pattern in ((1, _IP), (2, _CARD)):
                # Only the first digit of a run, or the first one after the last find, begins one.
                if last < done[kind] or (last > done[kind] and text[last - 1] in _DIGITS):
                    continue
                if match := pattern.match(text, last):
                    if kind == 1:
                        valid = all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split("."))
                    else:
                        digits = _NOT_DIGIT.sub("", match[0])
                        valid = 14 <= len(digits) <= 19 and _luhn(digits)
                    take(kind, last, match.end(), valid)
        elif anchor == "@":
            start = last
            while start > done[0] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                take(0, start, match.end(), True)
        elif anchor == "+":
            if last >= done[3] and (match := _PHONE.match(text, last)):
                take(3, last, match.end(), 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15)
        elif anchor == "cue":
            if last >= done[4] and (announced := _ANNOUNCED.match(text, last + 1)):
                start = announced.end()
                if (end := _iban_end(text, start)) > start:
                    take(4, start, end, True)
                elif match := _VALUE.match(text, start):
                    take(4, start, match.end(), any(c in _DIGITS for c in match[0]))
        elif last >= done[5] and (match := _LOGIN.match(text, last + 1)):
            take(5, match.start(), match.end(), True)
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (kind, start, end) in code points, one row per row.

    Kinds: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check, international
    phone numbers, ``account`` values after words like "token =" or "Account number:", and ``login`` parts of URLs.
    Spans are sorted by start, then kind. A null or empty text has none. Other columns are
    ignored; repeated rows give equal results; an empty table gives an empty table.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            found = [find_spans(text.as_py() or "", automaton) for text in batch.column("text")]
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in each document: how much of each kind, and where."""
    found = find_personal_data(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    base = KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, base),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
