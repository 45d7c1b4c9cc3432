"""Sharding: sizes, places, and what happens to the slot map when shards come and go."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from ordertrail.llm.sharding import SLOTS, document_shards, shard_documents, with_shard
from ordertrail.streaming.buckets import committed_version, read_buckets
from tests.llm.corpus import documents, sentences

TEXTS = [(i, sentences(i, 1 + i * 7 % 60)) for i in range(900)]
TEXTS += [(2000, None), (2001, ""), (2002, "ü" * 9000), (None, "x"), (None, "y"), (7, "a b"), (7, "a b")]


def versions(spark, folder):
    return [
        {r.virtual_slot: r.shard for r in read_buckets(spark, folder, "virtual_slot int, shard int", before=v + 1).collect()}
        for v in range(committed_version(spark, folder) + 1)
    ]


def test_sizes_checksums_and_places(spark, tmp_path):
    rows = shard_documents(documents(spark, TEXTS), f"{tmp_path}/map").collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(8))
    assert all(sorted(r.place for r in group) == list(range(len(group))) for group in by_shard.values())
    sizes = [sum(r["size"] for r in group) for group in by_shard.values()]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8 or max(sizes) <= 18002


def test_slots_move_only_where_the_balance_needs_it(spark, tmp_path):
    folder = f"{tmp_path}/map"
    docs = documents(spark, TEXTS[:900])
    shard_documents(docs, folder, 4).count()
    shard_documents(docs, folder, 4).count()
    assert len(versions(spark, folder)) == 1
    shard_documents(docs, folder, 5).count()
    four, five = versions(spark, folder)
    assert set(four) == set(five) == set(range(SLOTS))
    sizes = {r.virtual_slot: r.bytes for r in read_buckets(spark, folder, "virtual_slot int, bytes long").collect()}
    moved = [s for s in five if five[s] != four[s]]
    assert {five[s] for s in moved if sizes[s]} == {4}
    assert sum(sizes[s] for s in moved) <= 0.21 * sum(sizes.values())
    shard_documents(docs, folder, 4).count()
    again = versions(spark, folder)[2]
    assert all(again[s] == five[s] for s in five if five[s] != 4 and sizes[s])


def test_with_shard_keeps_all_columns_and_agrees_with_places(spark, tmp_path):
    docs = documents(spark, TEXTS[:50])
    placed = {r.doc_id: r.shard for r in shard_documents(docs, f"{tmp_path}/map", 3).collect()}
    found = with_shard(docs.withColumn("shard", docs.source), read_buckets(spark, f"{tmp_path}/map", "virtual_slot int, shard int"))
    assert {r.doc_id: r.shard for r in found.collect()} == placed
    assert found.columns == [*docs.columns, "shard"]


def test_empty_table(spark, tmp_path):
    assert shard_documents(documents(spark, []), f"{tmp_path}/map").count() == 0


def test_job_over_a_folder(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
