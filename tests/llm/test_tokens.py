"""Tokens, token counts and packing, against the tokenizers library and brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordertrail.llm import packing
from ordertrail.llm.pretokens import byte_vocabulary
from ordertrail.llm.tokencounts import UnigramCounter, count_tokens, piece_scores
from tests.llm.corpus import documents, sentences


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> dict[int, str | None]:
    rng = random.Random(2)
    parts = ["a", "word", " ", "  ", "\n", "\t", "'s", "'", "'ll", "'re", "12", "½", "é", "…", "!!", "　", " ", "x", "日本", "🙂", "S", "<|endoftext|>"]
    texts: dict[int, str | None] = {i: "".join(rng.choices(parts, k=rng.randint(1, 40))) for i in range(1500)}
    return texts | {2000: None, 2001: "", 2002: " ", 2003: sentences(1, 9000), 2004: "a" * 3000} | {3000 + i: sentences(i, 20 + 9 * i) for i in range(60)}


def test_pieces_have_the_ids_of_the_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts), vocabulary, with_ids=True).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(by_document[i], key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == ids, text
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == max(1, math.ceil(len(ids) / 1024))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= math.ceil(sum(r.length for r in rows) / 1024) + 2


def test_islands_pack_closely(spark, monkeypatch):
    monkeypatch.setattr(packing, "ISLAND_PIECES", 500)
    rng = random.Random(1)
    rows = [(i, 0, min(1024, int(rng.lognormvariate(5.8, 0.8)) + 2)) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed = packing.pack_pieces(pieces).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in packed) == rows
    assert len({r.sequence_id for r in packed}) <= 1.03 * sum(r[2] for r in rows) / 1024
    assert packing.pack_pieces(pieces.limit(0)).count() == 0


def test_counts_match_a_search_of_all_cuts(spark, vocabulary):
    scores = piece_scores(byte_vocabulary(vocabulary))

    def best(text: bytes) -> tuple[float, int]:
        found = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            found.append(max((found[s][0] + scores[text[s:end]], found[s][1] + 1) for s in range(end) if text[s:end] in scores))
        return found[-1]

    words = sorted({w.encode() for t in odd_texts().values() for w in (t or "")[:60].split()})
    counts = [int.from_bytes(c, "little") for c in UnigramCounter(scores)(words)]
    assert sum(c == best(w)[1] for c, w in zip(counts, words, strict=True)) >= 0.999 * len(words)
    got = {r.doc_id: r for r in count_tokens(documents(spark, odd_texts()), vocabulary).collect()}
    assert len(got) == len(odd_texts()) and got[2000].n_tokens == got[2001].n_tokens == 0 and got[2002].n_tokens == 1
    assert all(r.n_tokens >= r.n_pretokens for r in got.values())
    assert count_tokens(documents(spark, []), vocabulary).count() == 0
