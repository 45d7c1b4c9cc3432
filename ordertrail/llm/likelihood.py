"""How likely texts are under a language model learned from the same corpus.

Blocks of documents send each distinct word with its count once. The merged dictionary, spread by
ranges of hashes, gives the most frequent words a symbol and teaches the model how others are
spelled. Blocks then send each distinct pair of neighbouring words once, as symbols; merged by the
first word, these teach the model what follows what. Each pair and each spelled word is scored
once, and blocks add up the scores of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertrail.llm import blocks, successors
from ordertrail.llm.mixing import CELLS, Mixer, count_bits, learn_spelling, log10_spelled, spelling_mixer
from ordertrail.llm.successors import SPELLED, SYMBOLS, Vocabulary
from ordertrail.llm.words import LOWER, NOT_SPACE, Texts, chunks, span_hashes, word_spans

CHUNK_CELLS = 1 << 16
#: Scores travel with three to four digits; the errors of a text's many words even out.
SCORE = np.float16


class _Words:
    """The distinct words of a block by hash, and which of them stands at each place."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        hashes, firsts, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
        endings, sizes = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)]
        spans, held, size = [np.zeros((2, 0), np.int64)], [], 0
        for texts in chunks(column):
            data = LOWER[texts.data]
            starts, ends, first = word_spans(Texts(data, texts.offsets, texts.first), NOT_SPACE)
            hashes.append(span_hashes(data, starts, ends))
            spans.append(np.stack([starts, ends]) + size)
            held.append(data.tobytes())
            size += len(data)
            endings.append(data[ends - 1] | np.where(ends - starts > 1, data[ends - 2], 32).astype(np.uint16) << 8)
            firsts.append(first[1:] + total)
            sizes.append(np.diff(texts.offsets) - 1)
            total += len(starts)
        self.first, self.sizes = np.concatenate(firsts), np.concatenate(sizes)
        self.keys, at, self.place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        self.endings = np.concatenate(endings)[at]
        raw = b"".join(held)
        self.spelled = [raw[a:b] for a, b in zip(*np.concatenate(spans, axis=1)[:, at].tolist(), strict=True)]


#: A block whose words have been asked for: the texts as places of words, which are much shorter.
BLOCK_COLUMNS = ("block", "tokens", "keys", "endings", "ids", "texts")


class _Block:
    def __init__(self, row: dict) -> None:
        self.place = blocks.from_planes(row["tokens"], np.uint32)
        self.keys = blocks.from_planes(row["keys"], np.uint64)
        self.endings = blocks.from_planes(row["endings"], np.uint16)
        ends, learn, self.sizes = blocks.from_planes(row["texts"], np.int64).reshape(3, -1)
        self.first, self.learn = np.concatenate([[0], ends]), learn > 0

    def pairs(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of each word or text end with the word before it, and their places."""
        symbols = vocabulary.symbols(self.keys)
        return np.unique(successors.pairs(symbols[self.place], self.endings[self.place], self.first), return_inverse=True)


def _joined(words: list[bytes]) -> bytes:
    return b"".join(w + b" " for w in words)


def _spans(joined: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``_joined`` in their order."""
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 32)
    return data, np.concatenate([[0], ends[:-1] + 1])[: len(ends)], ends


def _dictionary(key: tuple[pa.Scalar, ...], questions: pa.Table) -> pa.Table:
    """The distinct words of one range, sorted by hash, with their counts in learned texts."""
    joined = b"".join(questions["words"].to_pylist())
    data, starts, ends = _spans(joined)
    counts = np.concatenate([blocks.from_planes(c.as_py(), np.int64) for c in questions["counts"]])
    hashes = np.concatenate([_hashed(w.as_py()) for w in questions["words"]])
    _, at, place = np.unique(hashes, return_index=True, return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    words = _joined([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
    return pa.table(
        {
            "part": pa.array([key[0].as_py()], pa.int32()),
            "words": pa.array([words], pa.binary()),
            "counts": pa.array([blocks.to_planes(total)], pa.binary()),
            "tokens": pa.array([int(total.sum())], pa.int64()),
            "known": pa.array([int((total > 0).sum())], pa.int64()),
        }
    )


def _hashed(joined: bytes) -> np.ndarray:
    """Hashes of joined words, as those of the same words in texts."""
    out = [span_hashes(t.data, *word_spans(t, NOT_SPACE)[:2]) for t in chunks(pa.array([joined], pa.binary()).cast(pa.string(), safe=False))]
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _vocabulary(dictionary: DataFrame, tokens: int, texts: int) -> tuple[Vocabulary, int]:
    """The most frequent words, and from which count on words are among them.

    Words seen once never are: how they are spelled tells most about words not seen at all.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [blocks.from_planes(c.as_py(), np.int64) for c in batch.column("counts")]
            times, words = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(times[times > 1]), pa.array(words[times > 1])], names=["times", "words"])

    tallied = dictionary.select("counts").mapInArrow(tally, "times long, words long").groupBy("times").agg(F.sum("words").alias("words"))
    # Each count has a word at least, so no more rows than symbols can matter.
    rows = tallied.orderBy(F.desc("times")).limit(SYMBOLS).collect()
    fitting = int(np.searchsorted(np.cumsum([r.words for r in rows]), SYMBOLS - 2, side="right"))
    least = rows[fitting - 1].times if fitting else np.iinfo(np.int64).max

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
                own = blocks.from_planes(counts.as_py(), np.int64)
                chosen = own >= least
                yield pa.RecordBatch.from_arrays([pa.array(_hashed(words.as_py())[chosen].view(np.int64)), pa.array(own[chosen])], names=["word", "times"])

    found = dictionary.select("words", "counts").mapInArrow(frequent, "word long, times long").toPandas()
    counts = found["times"].to_numpy(np.int64)
    return Vocabulary(found["word"].to_numpy(np.int64).view(np.uint64), counts, tokens - int(counts.sum()), texts), least


def _added(states: DataFrame, mixer: Mixer) -> Mixer:
    """One mixer from those that tasks have taught."""
    summed = states.select(F.posexplode("state")).groupBy("pos").agg(F.sum("col").alias("value")).collect()
    state = np.zeros(len(mixer.state()))
    state[[r.pos for r in summed]] = [r.value for r in summed]
    return mixer.joined(state)


def _speller(dictionary: DataFrame, tables: Broadcast, least: int) -> Mixer:
    """A mixer taught on every learned word with fewer than ``least`` occurrences."""

    def practise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = spelling_mixer()
        for batch in batches:
            for words, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
                data, starts, ends = _spans(words.as_py())
                own = blocks.from_planes(counts.as_py(), np.int64)
                rare = (own > 0) & (own < least)
                learn_spelling(mixer, tables.value, data, starts[rare], ends[rare], own[rare].astype(np.float64))
        yield pa.RecordBatch.from_arrays([pa.array([mixer.state()], pa.list_(pa.float64()))], names=["state"])

    return _added(dictionary.select("words", "counts").mapInArrow(practise, "state array<double>"), spelling_mixer())


def _follower(asked: DataFrame, vocabulary: Broadcast) -> Mixer:
    """A mixer taught on every learned pair of neighbouring words."""

    def practise(key: tuple[pa.Scalar, ...], questions: pa.Table) -> pa.Table:
        mixer = successors.mixer()
        keys, counts, *_ = _merged(questions)
        successors.learn(mixer, keys[counts > 0], counts[counts > 0], vocabulary.value)
        return pa.table({"state": pa.array([mixer.state()], pa.list_(pa.float64()))})

    return _added(asked.groupBy("part").applyInArrow(practise, "state array<double>"), successors.mixer())


def _merged(questions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct pairs of one range with counts, the place of each asked pair, and where blocks end."""
    asked = [blocks.from_planes(k.as_py(), np.uint64) for k in questions["pairs"]]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([blocks.from_planes(c.as_py(), np.uint32) for c in questions["counts"]])
    return keys, np.bincount(place, counts, len(keys)).astype(np.int64), place, np.cumsum([len(a) for a in asked])[:-1].tolist()


def _bit_counts(dictionary: DataFrame, least: int) -> np.ndarray:
    """How words with fewer than ``least`` occurrences are spelled: partial counts per task, added up by ranges of cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CELLS, 2))
        for batch in batches:
            for words, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
                data, starts, ends = _spans(words.as_py())
                own = blocks.from_planes(counts.as_py(), np.int64)
                rare = (own > 0) & (own < least)
                total += count_bits(data, starts[rare], ends[rare], own[rare].astype(np.float64))
        cells = np.flatnonzero(total.any(axis=1))
        edges = np.searchsorted(cells, np.arange(0, CELLS + CHUNK_CELLS, CHUNK_CELLS))
        for chunk in np.flatnonzero(np.diff(edges)):
            own = cells[edges[chunk] : edges[chunk + 1]]
            packed = [blocks.to_planes((own % CHUNK_CELLS).astype(np.uint32)), blocks.to_planes(total[own].ravel().astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array([int(chunk)], pa.int32()), *(pa.array([x], pa.binary()) for x in packed)], names=["chunk", "cells", "counts"])

    def add(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        total = np.zeros((CHUNK_CELLS, 2), dtype=np.int64)
        for cells, counts in zip(parts["cells"], parts["counts"], strict=True):
            total[blocks.from_planes(cells.as_py(), np.uint32)] += blocks.from_planes(counts.as_py(), np.int64).reshape(-1, 2)
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([blocks.to_planes(total.ravel().astype(np.float32))], pa.binary())})

    out = np.zeros((CELLS + CHUNK_CELLS, 2), dtype=np.float32)
    partial = dictionary.select("words", "counts").mapInArrow(count, "chunk int, cells binary, counts binary")
    for row in partial.groupBy("chunk").applyInArrow(add, "chunk int, counts binary").toLocalIterator():
        out[row.chunk * CHUNK_CELLS : (row.chunk + 1) * CHUNK_CELLS] = blocks.from_planes(row.counts, np.float32).reshape(-1, 2)
    # Large counts shrink in proportion, so that half the bytes hold them.
    return (out * np.minimum(1, 60000 / np.maximum(out.sum(axis=1, keepdims=True), 1)))[:CELLS].astype(np.float16)


def score_texts(docs: DataFrame) -> DataFrame:
    """How likely every text is under a model learned from the rows whose ``learn`` is true.

    Takes ``doc_id``, ``text`` and ``learn``; other columns are ignored. Tokens are runs of
    characters other than ASCII white space, with A-Z in lower case, and one end per text; a null
    text has the end only. Returns one row per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that stand in learned texts), ``train_tokens``, ``base_score`` (log10 probability under
    counts plus one), ``score`` (under the mixed model) and ``bits_per_byte`` of the model.
    Repeated rows count repeatedly; with nothing to learn from, all predictors start even.
    """
    spark = docs.sparkSession
    total = blocks.text_bytes(docs)
    n_blocks = blocks.block_count(docs, total)
    n_ranges = blocks.range_count(n_blocks)
    # A block is named by the number of its first row.
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce("learn", F.lit(False)).alias("learn"),
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.consecutive(batches):
            yield from ask_words(table).to_batches()

    def ask_words(table: pa.Table) -> pa.Table:
        words = _Words(table["text"])
        learn = np.asarray(table["learn"], dtype=bool)
        counts = np.bincount(words.place, np.repeat(learn, np.diff(words.first)), len(words.keys)).astype(np.int64)
        edges = blocks.range_edges(words.keys, n_ranges)
        parts = np.flatnonzero(np.diff(edges))
        rows = [
            {"part": int(p), "words": _joined(words.spelled[edges[p] : edges[p + 1]]), "counts": blocks.to_planes(counts[edges[p] : edges[p + 1]])}
            for p in parts
        ]
        rows.append(
            {
                "tokens": blocks.to_planes(words.place.astype(np.uint32)), "keys": blocks.to_planes(words.keys),
                "endings": blocks.to_planes(words.endings), "ids": table["doc_id"].to_pylist(),
                "texts": blocks.to_planes(np.concatenate([words.first[1:], learn, words.sizes]).astype(np.int64)),
            }
        )
        return pa.Table.from_pylist([row | {"block": table["row"][0].as_py()} for row in rows], to_arrow_schema(asked))

    asked = StructType.fromDDL(
        "part int, block long, words binary, counts binary, tokens binary, keys binary, endings binary, ids array<bigint>, texts binary"
    )
    stored = blocks.stored(numbered.mapInArrow(ask, asked), "asked_words", "zstd")
    questions = stored.filter("part IS NOT NULL").select("part", "block", "words", "counts")
    texts_left = stored.filter("part IS NULL").select(*BLOCK_COLUMNS)
    dictionary = blocks.stored(
        questions.groupBy("part").applyInArrow(_dictionary, "part int, words binary, counts binary, tokens long, known long"), "dictionary"
    )
    sums = dictionary.agg(F.sum("tokens").alias("tokens"), F.sum("known").alias("known")).head()
    texts = docs.filter("learn").count()
    n_train = (sums.tokens or 0) + texts
    n_distinct = (sums.known or 0) + (texts > 0)
    found, least = _vocabulary(dictionary, sums.tokens or 0, texts)
    vocabulary = spark.sparkContext.broadcast(found)
    tables = spark.sparkContext.broadcast(_bit_counts(dictionary, least))

    speller = spark.sparkContext.broadcast(_speller(dictionary, tables, least))

    def answer(key: tuple[pa.Scalar, ...], asked: pa.Table, entries: pa.Table) -> pa.Table:
        joined = entries["words"][0].as_py()
        data, starts, ends = _spans(joined)
        counts, known = blocks.from_planes(entries["counts"][0].as_py(), np.int64), _hashed(joined)
        scores, rare = np.zeros(len(counts), SCORE), counts < least
        scores[rare] = log10_spelled(speller.value, tables.value, data, starts[rare], ends[rare])
        at = [np.searchsorted(known, _hashed(w.as_py())) for w in asked["words"]]
        return pa.table(
            {
                "block": asked["block"], "part": asked["part"],
                "counts": pa.array([blocks.to_planes(counts[a]) for a in at], pa.binary()),
                "scores": pa.array([scores[a].tobytes() for a in at], pa.binary()),
            }
        )

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                keys, place = block.pairs(vocabulary.value)
                counts = np.bincount(place, np.repeat(block.learn, np.diff(block.first) + 1), len(keys)).astype(np.uint32)
                edges = blocks.range_edges(keys, n_ranges, successors.KEY_BITS)
                parts = np.flatnonzero(np.diff(edges)).tolist()
                own = [slice(edges[p], edges[p + 1]) for p in parts]
                columns = [
                    pa.array(parts, pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
                    pa.array([blocks.to_planes(keys[o]) for o in own], pa.binary()),
                    pa.array([blocks.to_planes(counts[o]) for o in own], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "pairs", "counts"])

    # Cheaper to find again than to store.
    asked_pairs = texts_left.mapInArrow(ask_pairs, "part int, block long, pairs binary, counts binary")
    follower = spark.sparkContext.broadcast(_follower(asked_pairs, vocabulary))

    def answer_pairs(key: tuple[pa.Scalar, ...], questions: pa.Table) -> pa.Table:
        keys, counts, place, ends = _merged(questions)
        scores = successors.log10_following(follower.value, keys, counts, vocabulary.value).astype(SCORE)
        own = np.split(scores[place], ends)
        return pa.table({"block": questions["block"], "part": questions["part"], "scores": pa.array([s.tobytes() for s in own], pa.binary())})

    def add_up(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.select(["tokens", "keys", "endings", "texts"]).to_pylist()[0]
        words = _Block(row)
        answers = answers.sort_by("part")
        of_pairs = np.asarray(answers["counts"].is_null())
        following, answers = answers.filter(of_pairs), answers.filter(~of_pairs)
        counts = np.concatenate([np.zeros(0, np.int64), *(blocks.from_planes(c.as_py(), np.int64) for c in answers["counts"])])
        spelled, followed = (
            np.concatenate([np.zeros(0), *(np.frombuffer(s.as_py(), SCORE) for s in a["scores"])]) for a in (answers, following)
        )
        scale = np.log10(n_train + n_distinct + 1)

        def per_text(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values[words.place])])
            return np.diff(sums[words.first])

        n = np.diff(words.first)
        place = words.pairs(vocabulary.value)[1]
        sums = np.concatenate([[0], np.cumsum(followed[place])])
        score = np.diff(sums[words.first + np.arange(len(words.first))])
        score += per_text(np.where(vocabulary.value.symbols(words.keys) == SPELLED, spelled, 0))
        columns = {
            "doc_id": table["ids"].combine_chunks().flatten(),
            "n_tokens": pa.array((n + 1).astype(np.int64)),
            "n_known": pa.array((per_text((counts > 0).astype(np.int64)) + (texts > 0)).astype(np.int64)),
            "base_score": pa.array(per_text(np.log10(counts + 1.0) - scale) + np.log10(texts + 1.0) - scale),
            "score": pa.array(score),
            "bits_per_byte": pa.array(-score / np.log10(2) / np.maximum(words.sizes, 1)),
        }
        return pa.table(columns)

    answers = questions.select("part", "block", "words").groupBy("part").cogroup(dictionary.groupBy("part")).applyInArrow(
        answer, "block long, part int, counts binary, scores binary"
    )
    followers = asked_pairs.groupBy("part").applyInArrow(answer_pairs, "block long, part int, scores binary")
    answers = answers.unionByName(followers, allowMissingColumns=True)
    scored = texts_left.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))


def held_out_texts() -> Column:
    """A seventh of the documents, by a checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text", (~held_out_texts()).alias("learn"))
    return score_texts(docs).select(
        "doc_id", held_out_texts().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
