"""Find benchmark items in a corpus through a positional inverted index.

The index is spread like the corpus: every task keeps postings, the sorted positions of each
term, for the documents it holds, so building and searching it shuffles nothing. A phrase starts
with the postings of its rarest term, moved back by the term's offset, and intersects them with
those of its next rarest terms until none or all are done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.words import LOWER, Texts, byte_class, chunks, span_hashes, word_spans

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD_BYTES = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Words of items searched for at once; more items are searched in several blocks.
QUERY_WORDS = 4_000_000
#: How far from its rarest word the other words of a phrase may stand in a proximity match.
NEAR = 20

STATE = "doc_id long, text string, n_words long, n_hit long, hit binary, items array<string>, near_items array<string>"


def _hashed_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each lower-cased word, and where each text's words begin."""
    lowered = Texts(LOWER[texts.data], texts.offsets, texts.first)
    starts, ends, first = word_spans(lowered, WORD_BYTES)
    return span_hashes(lowered.data, starts, ends), first


class Phrases:
    """The distinct windows of a block of items, as numbers of terms; short ones end in -1."""

    def __init__(self, names: list[str], texts: list[str | None], window: int) -> None:
        items: dict[tuple[int, ...], set[int]] = {}
        for piece in chunks(pa.array(texts, pa.string())):
            words, first = _hashed_words(piece)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                own = words[a:b].tolist()
                for k in range(max(1, len(own) - window + 1) if own else 0):
                    items.setdefault(tuple(own[k : k + window]), set()).add(piece.first + i)
        self.names = names
        self.items = [sorted(x) for x in items.values()]
        self.vocabulary = np.unique(np.array([w for key in items for w in key], dtype=np.uint64))
        self.terms = np.full((len(items), window), -1, dtype=np.int64)
        for row, key in enumerate(items):
            self.terms[row, : len(key)] = np.searchsorted(self.vocabulary, np.array(key, dtype=np.uint64))


class Index:
    """Postings of the terms of a vocabulary in a few documents."""

    def __init__(self, words: np.ndarray, first: np.ndarray, vocabulary: np.ndarray) -> None:
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[vocabulary >> np.uint64(44)] = True
        at = np.flatnonzero(maybe[words >> np.uint64(44)])
        found = np.searchsorted(vocabulary, words[at])
        found[found == len(vocabulary)] = 0
        same = vocabulary[found] == words[at] if len(vocabulary) else np.zeros(len(at), dtype=bool)
        at, found = at[same], found[same]
        order = np.argsort(found, kind="stable")
        self.positions = at[order]
        self.edges = np.searchsorted(found[order], np.arange(len(vocabulary) + 1))
        self.sizes = np.append(np.diff(self.edges), np.iinfo(np.int64).max)  # -1: no term, never rare
        self.term_at = np.full(len(words), -1, dtype=np.int64)
        self.term_at[at] = found
        self.first = first

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.edges[term] : self.edges[term + 1]]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1

    def exact(self, terms: np.ndarray) -> np.ndarray:
        """Where the phrase starts."""
        by_rarity = np.argsort(self.sizes[terms], kind="stable")
        starts = self.postings(terms[by_rarity[0]]) - by_rarity[0]
        starts = starts[(starts >= 0) & (starts + len(terms) <= len(self.term_at))]
        for offset in by_rarity[1:]:
            if not len(starts):
                break
            starts = starts[self.term_at[starts + offset] == terms[offset]]
        return starts[self.document(starts) == self.document(starts + len(terms) - 1)]

    def near(self, terms: np.ndarray, distance: int) -> np.ndarray:
        """The documents in which all terms stand within ``distance`` words of the rarest one."""
        by_rarity = terms[np.argsort(self.sizes[terms], kind="stable")]
        at = self.postings(by_rarity[0])
        owner = self.document(at)
        low, high = np.maximum(at - distance, self.first[owner]), np.minimum(at + distance + 1, self.first[owner + 1])
        for term in dict.fromkeys(by_rarity[1:].tolist()):
            if not len(at):
                break
            own = self.postings(term)
            there = np.searchsorted(own, high) > np.searchsorted(own, low)
            at, low, high, owner = at[there], low[there], high[there], owner[there]
        return np.unique(owner)


def _search(column: pa.Array, phrases: Phrases, near: int) -> Iterator[tuple[np.ndarray, set[str], set[str]]]:
    """For each text, which words are hit, and the names of items with exact and near matches."""
    lengths = (phrases.terms >= 0).sum(axis=1)
    for texts in chunks(column):
        words, first = _hashed_words(texts)
        index = Index(words, first, phrases.vocabulary)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        exact: dict[int, set[str]] = {}
        close: dict[int, set[str]] = {}
        for row in np.flatnonzero(index.sizes[phrases.terms].min(axis=1) > 0) if len(lengths) else ():
            terms = phrases.terms[row, : lengths[row]]
            names = [phrases.names[i] for i in phrases.items[row]]
            starts = index.exact(terms)
            np.add.at(change, starts, 1)
            np.subtract.at(change, starts + len(terms), 1)
            for found, documents in ((exact, np.unique(index.document(starts))), (close, index.near(terms, near))):
                for i in documents.tolist():
                    found.setdefault(i, set()).update(names)
        hit = np.cumsum(change)[:-1] > 0
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            yield hit[a:b], exact.get(i, set()), close.get(i, set())


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, near: int = NEAR) -> DataFrame:
    """Which words of ``docs`` stand in a passage of ``items``, and in which.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of items. A passage is
    ``window`` consecutive words of an item, or the whole item if it has fewer. Returns, one row
    per document row, ``doc_id``, ``n_words``, ``n_hit`` (words within any occurrence), ``items``
    (sorted ids of items with an exact match) and ``near_items`` (those with a passage whose
    words all stand within ``near`` words of its rarest one, in any order; it includes the exact
    ones unless ``near`` is smaller than the window). Null and empty texts have no words and
    match nothing; items without an id or words are skipped; repeated rows get equal results.
    Items are sent to all tasks in blocks of a fixed size; the documents pass the blocks in turn.
    """
    spark = docs.sparkSession
    state = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<string>").alias("items"), F.array().cast("array<string>").alias("near_items"),
    )

    def searched(state: DataFrame, names: list[str], texts: list[str | None], more: bool) -> DataFrame:
        block = spark.sparkContext.broadcast(Phrases(names, texts, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, n_hit, hits, exact, close = [], [], [], [], []
                before = zip(*(batch.column(c).to_pylist() for c in ("hit", "items", "near_items")), strict=True)
                for (old, old_exact, old_close), (hit, own, own_close) in zip(before, _search(batch.column("text"), block.value, near), strict=True):
                    n_words.append(len(hit))
                    if old:
                        hit = hit | np.unpackbits(np.frombuffer(old, np.uint8), count=len(hit)).astype(bool)
                    n_hit.append(int(hit.sum()))
                    hits.append(np.packbits(hit).tobytes() if more and n_hit[-1] else None)
                    exact.append(sorted(own.union(old_exact)))
                    close.append(sorted(own_close.union(old_close)))
                strings = pa.list_(pa.string())
                text = batch.column("text") if more else pa.nulls(len(batch), pa.string())
                counts = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64())]
                found = [pa.array(hits, pa.binary()), pa.array(exact, strings), pa.array(close, strings)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, *counts, *found], names=batch.schema.names)

        return state.mapInArrow(search, STATE)

    names: list[str] = []
    texts: list[str | None] = []
    held = 0
    wanted = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("item_id is not null")
    for item in wanted.toLocalIterator():
        names.append(item.item_id)
        texts.append(item.text)
        held += len(item.text or "") // 4
        if held >= QUERY_WORDS:
            state, names, texts, held = searched(state, names, texts, True), [], [], 0
    return searched(state, names, texts, False).select("doc_id", "n_words", "n_hit", "items", "near_items")


def benchmark_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of each document stands in passages of ten words that benchmark items have too."""
    tables = (spark.read.parquet(f"{corpus_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_items(*tables).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
