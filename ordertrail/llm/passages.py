"""Remove passages that repeat across documents, keeping the copy in the smallest document id.

A window is a fixed number of consecutive words. Most windows of a corpus occur once, and a
count-min sketch of the whole corpus proves it for nearly all of those. Only windows that the
sketch takes for repeated are grouped exactly. The sketch never counts too low, so no repeated
window is lost; where it counts too high, the exact pass finds the window alone and leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import blocks, sketch
from ordertrail.llm.words import NOT_SPACE, chunks, inside_texts, sequence_hashes, span_hashes, word_spans

#: Texts hold a little over six bytes per word; a sketch row gets one to two cells per window.
BYTES_PER_WINDOW = 4
SKETCHED_AT_ONCE = 1 << 22


class _Windows:
    """The windows of a table of documents: two hashes, the first word and the document of each."""

    def __init__(self, text: pa.ChunkedArray | pa.Array, window: int) -> None:
        keys, checks, starts, first_words, words = [], [], [], [np.zeros(1, np.int64)], 0
        for texts in chunks(text):
            begins, ends, first = word_spans(texts, NOT_SPACE)
            hashes = span_hashes(texts.data, begins, ends)
            found = sequence_hashes(hashes, window)
            whole = inside_texts(first, window, len(found))
            keys.append(found[whole])
            checks.append((sequence_hashes(hashes, window, seed=2)[whole] >> np.uint64(32)).astype(np.uint32))
            starts.append(np.flatnonzero(whole) + words)
            first_words.append(first[1:] + words)
            words += len(begins)
        self.first_word = np.concatenate(first_words)
        self.keys = np.concatenate(keys or [np.zeros(0, np.uint64)])
        self.checks = np.concatenate(checks or [np.zeros(0, np.uint32)])
        self.starts = np.concatenate(starts or [np.zeros(0, np.int64)])

    def documents(self, doc_ids: np.ndarray) -> np.ndarray:
        """The document id of each window."""
        return doc_ids[np.searchsorted(self.first_word, self.starts, side="right") - 1]


class _Question:
    """The distinct windows of a block that may repeat, sorted, with the smallest document of each."""

    def __init__(self, table: pa.Table, window: int, rows: list[np.ndarray], bits: int) -> None:
        self.windows = _Windows(table["text"], window)
        self.asked = np.flatnonzero(sketch.maybe_repeated(self.windows.keys, rows, bits))
        keys, checks = self.windows.keys[self.asked], self.windows.checks[self.asked]
        self.document = self.windows.documents(blocks.ids(table["doc_id"]))[self.asked]
        order = np.lexsort((self.document, checks, keys))
        keys, checks = keys[order], checks[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
        self.keys, self.checks, self.smallest = keys[new], checks[new], self.document[order][new]
        self.group = np.empty(len(keys), dtype=np.int64)
        self.group[order] = np.cumsum(new) - 1


def _answers(key: tuple[pa.Scalar, ...], questions: pa.Table) -> pa.Table:
    """For each window that a block asked about: does a smaller document of another block have it?"""
    keys = [blocks.from_planes(x.as_py(), np.uint64) for x in questions["keys"]]
    checks = np.concatenate([blocks.from_planes(x.as_py(), np.uint32) for x in questions["checks"]])
    smallest = np.concatenate([blocks.from_planes(x.as_py(), np.int64) for x in questions["smallest"]])
    edges = np.cumsum([len(x) for x in keys])[:-1]
    together = np.concatenate(keys)
    order = np.lexsort((smallest, checks, together))
    together, checks, ordered = together[order], checks[order], smallest[order]
    new = np.ones(len(together), dtype=bool)
    new[1:] = (together[1:] != together[:-1]) | (checks[1:] != checks[:-1])
    smaller = np.empty(len(together), dtype=bool)
    smaller[order] = ordered[new][np.cumsum(new) - 1] < ordered
    answers = [np.packbits(x).tobytes() for x in np.split(smaller, edges)]
    return pa.table({"block": questions["block"], "part": questions["part"], "smaller": pa.array(answers, pa.binary())})


def _without(text: pa.ChunkedArray, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not ``removed``, joined by one space."""
    out, words = [], 0
    for texts in chunks(text):
        begins, ends, first = word_spans(texts, NOT_SPACE)
        kept = ~removed[words : words + len(begins)]
        words += len(begins)
        # Each kept word gives its bytes and the one after it, which is made a space.
        change = np.zeros(len(texts.data) + 1, dtype=np.int8)
        change[begins[kept]] += 1
        change[ends[kept] + 1] -= 1
        stays = np.cumsum(change[:-1], dtype=np.int8) > 0
        flat = np.where(NOT_SPACE[texts.data], texts.data, np.uint8(32))[stays].tobytes()
        size = np.concatenate([[0], np.cumsum(np.where(kept, ends - begins + 1, 0))])[first].tolist()
        out += [flat[a : max(a, b - 1)] for a, b in zip(size[:-1], size[1:], strict=True)]
    return out


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Documents without the passages of ``window`` or more words that an earlier document has.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs of
    characters other than ASCII white space. A word goes if a window that covers it also starts
    in a document with a smaller id; windows are those of the input. Returns ``doc_id``, ``text``
    (the kept words joined by one space), ``n_words`` and ``n_removed``, one row per input row.
    A null text has no words; a repeated row keeps what its copy keeps, since neither id is
    smaller; a null id counts as the smallest. An empty table gives an empty table. Windows are
    compared by 96 bits of hash.
    """
    spark = docs.sparkSession
    total = blocks.text_bytes(docs)
    bits = sketch.bits_for(total // BYTES_PER_WINDOW)
    n_blocks = blocks.block_count(docs, total)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(_Windows(batch.column("text"), window).keys)
            if sum(map(len, held)) >= SKETCHED_AT_ONCE:
                yield from sketch.partial_sketches(np.concatenate(held), bits)
                held = []
        if held:
            yield from sketch.partial_sketches(np.concatenate(held), bits)

    partials = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, sketch.SCHEMA)
    repeated = spark.sparkContext.broadcast(sketch.merged_sketch(partials, bits))

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        question = _Question(table, window, repeated.value, bits)
        edges = blocks.range_edges(question.keys, n_blocks)
        parts = np.flatnonzero(np.diff(edges))
        cut = [slice(edges[p], edges[p + 1]) for p in parts]
        return pa.table(
            {
                "part": pa.array(parts.astype(np.int32)),
                "block": pa.array(np.full(len(parts), key[0].as_py(), np.int32)),
                "keys": pa.array([blocks.to_planes(question.keys[c]) for c in cut], pa.binary()),
                "checks": pa.array([blocks.to_planes(question.checks[c]) for c in cut], pa.binary()),
                "smallest": pa.array([blocks.to_planes(question.smallest[c]) for c in cut], pa.binary()),
            }
        )

    def remove(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        question = _Question(table, window, repeated.value, bits)
        smaller = np.zeros(len(question.keys), dtype=bool)
        edges = blocks.range_edges(question.keys, n_blocks)
        for part, found in zip(answers["part"].to_pylist(), answers["smaller"].to_pylist(), strict=True):
            a, b = edges[part], edges[part + 1]
            smaller[a:b] = np.unpackbits(np.frombuffer(found, np.uint8), count=b - a)
        first = question.windows.first_word
        repeats = smaller[question.group] | (question.document > question.smallest[question.group])
        starts = question.windows.starts[question.asked[repeats]]
        change = np.zeros(first[-1] + 1, dtype=np.int64)
        change[starts] += 1
        change[starts + window] -= 1
        removed = np.cumsum(change)[:-1] > 0
        gone = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "text": pa.array(_without(table["text"], removed), pa.binary()).cast(pa.string()),
                "n_words": pa.array(np.diff(first).astype(np.int64)),
                "n_removed": pa.array(np.diff(gone[first]).astype(np.int64)),
            }
        )

    dealt = blocks.in_blocks(docs, n_blocks)
    questions = dealt.groupBy("block").applyInArrow(
        ask, "part int, block int, keys binary, checks binary, smallest binary"
    )
    answers = questions.groupBy("part").applyInArrow(_answers, "block int, part int, smaller binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What stays of each document once repeated passages of 13 words are gone, as a digest."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
