"""Token counts under a unigram model, with one computation per shared prefix.

The distinct pre-tokens form a trie, and sorted order visits it depth first: a pre-token keeps
the forward scores of the prefix it shares with the one before and adds only its own branch. A
forward score is that of the likeliest way to cut a prefix into vocabulary pieces; at the end of a
pre-token, its number of pieces is stored as the count.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.pretokens import PretokenCoder, byte_vocabulary

VOCABULARY = "byte_bpe_50k.json"
TEXTS_AT_ONCE = 500


def piece_scores(vocabulary: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: the vocabulary lists its pieces by falling frequency."""
    total = sum(1 / (rank + 1) for rank in vocabulary.values())
    return {piece: -math.log((rank + 1) * total) for piece, rank in vocabulary.items()}


class UnigramCounter:
    """Counts the pieces of sorted pre-tokens."""

    def __init__(self, scores: dict[bytes, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores))

    def __call__(self, pretokens: list[bytes]) -> list[bytes]:
        best, count, before, out = [0.0], [0], b"", []
        for text in pretokens:
            shared = len(os.path.commonprefix((before, text)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                top, pieces = -math.inf, 0
                for start in range(max(0, end - self.longest), end):
                    score = self.scores.get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, pieces = best[start] + score, count[start] + 1
                best.append(top)
                count.append(pieces)
            out.append(count[len(text)].to_bytes(4, "little"))
            before = text
        return out


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_pretokens`` and ``n_tokens``, one row per row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file on the driver, which is sent to all tasks.
    A null or empty text has no tokens; repeated rows get equal counts; other columns are
    ignored; an empty table gives an empty table. Among equally likely cuts the one whose last
    piece is longest counts.
    """
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(byte_vocabulary(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PretokenCoder(UnigramCounter(scores.value))
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                results, place, first = coder([t or "" for t in batch.column("text").to_pylist()])
                sums = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(results), np.uint32)[place], dtype=np.int64)])
                counts = [pa.array(np.diff(first).astype(np.int64)), pa.array(np.diff(sums[first]))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts], names=["doc_id", "n_pretokens", "n_tokens"])

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(count, "doc_id long, n_pretokens long, n_tokens long")


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Unigram tokens of each document, with the vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(spark.read.parquet(f"{corpus_dir}/documents.parquet"), path)
