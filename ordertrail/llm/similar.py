"""Near duplicates: documents whose sets of word shingles overlap by a given share.

Documents with equal sets are one node. Shingles are ordered from rare to frequent, and two sets
that overlap enough must share one of their first few. A document whose first shingles are costly
takes a longer prefix and in return needs more of it shared, as many as the shorter of the two
prefixes was lengthened by.

A group of thousands of copies would give millions of pairs. So each shared shingle first offers
its documents to one of them, its centre, and what is found so joins into components. Then only
pairs from different components are left to compare, and every one of those is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import blocks, sketch
from ordertrail.llm.words import LOWER, NOT_SPACE, Texts, chunks, mixed, sequence_hashes, span_hashes, word_spans
from ordertrail.operators.components import connected_components

#: Cells of the shingle frequency estimate; they only order shingles, so their number is fixed.
FREQUENCY_BITS = 20
MAX_LENGTHENING = 4
#: How much dearer it is to compare two documents than to read one entry of a shared shingle.
COMPARISON_COST = 20
SKETCHED_AT_ONCE = 1 << 22
RUNS = 64
GROUP_DOCUMENTS = 200


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; fewer words than ``size`` make one."""
    for texts in chunks(column):
        lowered = Texts(LOWER[texts.data], texts.offsets, texts.first)
        starts, ends, first = word_spans(lowered, NOT_SPACE)
        words = span_hashes(lowered.data, starts, ends)
        runs = sequence_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            own = runs[a : b - size + 1] if b - a >= size else sequence_hashes(words[a:b], b - a) if b > a else runs[:0]
            yield np.unique(own)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Size and digest of every document's set, and partial counts of shingles per cell."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)

        def rows(ids: pa.Array, n: list[int], first: list[int], second: list[int], cells: list[bytes | None]) -> pa.RecordBatch:
            columns = [ids, pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(cells, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "first", "second", "cells"])

        for batch in batches:
            n, first, second = [], [], []
            for own in shingle_sets(batch.column("text"), size):
                np.add.at(counts, own >> np.uint64(64 - FREQUENCY_BITS), np.uint32(1))
                n.append(len(own))
                first.append(int(own.sum(dtype=np.uint64).astype(np.int64)))
                second.append(int(np.bitwise_xor.reduce(mixed(own)).astype(np.int64)) if len(own) else 0)
            yield rows(batch.column("doc_id"), n, first, second, [None] * len(n))
        yield rows(pa.nulls(1, pa.int64()), [-1], [0], [0], [blocks.to_planes(counts)])

    return docs.mapInArrow(profile, "doc_id long, n long, first long, second long, cells binary")


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """How many documents hit each cell, above what unrelated shingles add to every cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint32)
        for batch in batches:
            for cells in batch.column("cells"):
                total += blocks.from_planes(cells.as_py(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([blocks.to_planes(total)], pa.binary())], names=["cells"])

    total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for row in profiles.filter("n = -1").select("cells").coalesce(8).mapInArrow(add, "cells binary").toLocalIterator():
        total += blocks.from_planes(row.cells, np.uint32)
    return np.maximum(total - 2 * int(total.mean()), 0).astype(np.uint32)


def _repeated(docs: DataFrame, size: int, bits: int) -> list[np.ndarray]:
    """A sketch of which shingles stand in more than one set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for own in shingle_sets(batch.column("text"), size):
                held.append(own)
            if sum(map(len, held)) >= SKETCHED_AT_ONCE:
                yield from sketch.partial_sketches(np.concatenate(held), bits)
                held = []
        if held:
            yield from sketch.partial_sketches(np.concatenate(held), bits)

    return sketch.merged_sketch(docs.select("text").mapInArrow(count, sketch.SCHEMA), bits)


def _prefixes(docs: DataFrame, size: int, percent: int, frequencies: np.ndarray, bits: int) -> DataFrame:
    """The rarest shingles of every set, so many that a similar set must share some of them.

    ``needed`` is how many a similar set with as long a prefix shares at least.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequencies, _repeated(docs, size, bits)))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, repeated = shared.value
        for batch in batches:
            n, needed, prefixes = [], [], []
            for own in shingle_sets(batch.column("text"), size):
                weight = often[own >> np.uint64(64 - FREQUENCY_BITS)]
                # Any fixed order is right. Shingles of no other set come first: they cannot be in
                # an overlap. Steps of powers of two keep near ties in hash order.
                order = np.argsort(np.ceil(np.log2(weight + 1.0)) + sketch.maybe_repeated(own, repeated, bits), kind="stable")
                shortest = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                entries = np.cumsum(weight[order] + 1.0)[shortest - 1 : shortest - 1 + MAX_LENGTHENING]
                # Documents that share k prefix shingles stand k times in the entries read.
                steps = np.arange(1, len(entries) + 1)
                more = int(np.argmin(entries + COMPARISON_COST * entries / steps)) if len(entries) else 0
                n.append(len(own))
                needed.append(more + 1)
                prefixes.append(own[order[: shortest + more]].astype(np.int64))
            flat = pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64))
            edges = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(needed, pa.int32()), pa.ListArray.from_arrays(edges, flat)],
                names=["doc_id", "n", "needed", "prefix"],
            )

    return docs.mapInArrow(shorten, "doc_id long, n long, needed int, prefix array<long>")


def _shared_shingles(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` without the shingles that certainly stand in no other prefix.

    ``reaches`` has, for each one left, how many shingles of the set do not come before it. Two
    sets have none in common before the first that their prefixes share, so the ``reach`` of that
    one bounds their intersection.
    """
    spark = prefixes.sparkSession
    entries = prefixes.agg(F.sum(F.size("prefix"))).head()[0] or 0
    bits = sketch.bits_for(4 * entries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("prefix").flatten().to_numpy().astype(np.uint64)
            yield from sketch.partial_sketches(keys, bits)

    rows = spark.sparkContext.broadcast(sketch.merged_sketch(prefixes.select("prefix").mapInArrow(count, sketch.SCHEMA), bits))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            keys = prefix.flatten().to_numpy()
            stays = sketch.maybe_repeated(keys.astype(np.uint64), rows.value, bits)
            before = np.asarray(prefix.offsets) - prefix.offsets[0].as_py()
            edges = pa.array(np.concatenate([[0], np.cumsum(stays)])[before].astype(np.int32))
            reach = np.repeat(batch.column("n").to_numpy() + before[:-1], np.diff(before)) - np.arange(len(keys))
            kept = [pa.ListArray.from_arrays(edges, pa.array(x[stays])) for x in (keys, reach)]
            columns = [batch.column(c) for c in ("doc_id", "n", "needed")]
            yield pa.RecordBatch.from_arrays([*columns, *kept], names=["doc_id", "n", "needed", "prefix", "reaches"])

    return prefixes.mapInArrow(keep, "doc_id long, n long, needed int, prefix array<long>, reaches array<long>")


def _links(docs: DataFrame, pairs: DataFrame, size: int, percent: int, name: str) -> DataFrame:
    """Compare the documents of ``pairs`` (``centre``, ``other``) and return ``node`` and ``link``.

    A centre with many others is copied to several groups of a bounded size. Within a group all
    documents are compared, and those found connected get a common link. A document can be a
    centre in several calls; ``name`` keeps the links of one call apart from those of others.
    """
    sizes = pairs.groupBy("centre").agg(F.count(F.lit(1)).alias("others"))
    part = F.pmod(F.xxhash64("other"), F.ceil(F.col("others") / GROUP_DOCUMENTS))
    dealt = pairs.join(sizes, "centre").select("centre", part.alias("part"), "other")
    centres = dealt.select("centre", "part", F.col("centre").alias("doc_id")).distinct()
    places = dealt.withColumnRenamed("other", "doc_id").unionByName(centres)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], size))
        n = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), n)
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.flatnonzero(counts > 1)
        place = np.full(len(values), -1)
        place[common] = np.arange(len(common))
        overlap = np.zeros((len(sets), len(sets)))
        for start in range(0, len(common), 1 << 14):
            own = (place[column] >= start) & (place[column] < start + (1 << 14))
            has = np.zeros((len(sets), min(1 << 14, len(common) - start)), dtype=np.float32)
            has[owner[own], place[column][own] - start] = 1
            overlap += has @ has.T
        linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
        np.fill_diagonal(linked, True)
        label = np.arange(len(sets))
        while True:
            lower = np.where(linked, label[None, :], len(sets)).min(axis=1)
            if (lower == label).all():
                break
            label = np.minimum(label, lower)
        ids = blocks.ids(table["doc_id"])
        joined = np.flatnonzero(np.bincount(label, minlength=len(sets))[label] > 1)
        names = [f"{name}/{key[0].as_py()}/{key[1].as_py()}/{i}" for i in label[joined]]
        return pa.table({"node": pa.array(ids[joined]), "link": pa.array(names, pa.string())})

    # Most documents are in no group; a filter of a fixed size spares them the shuffle.
    places = blocks.stored(places, "compared")
    rows, bits = sketch.present_keys(places, "doc_id", places.count())
    wanted = docs.sparkSession.sparkContext.broadcast(rows)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = mixed(blocks.ids(batch.column("doc_id")).astype(np.uint64))
            yield batch.filter(pa.array(sketch.maybe_repeated(keys, wanted.value, bits)))

    chosen = docs.mapInArrow(choose, "doc_id long, text string")
    texts = chosen.join(places, "doc_id").select("centre", "part", "doc_id", "text")
    return blocks.stored(texts.groupBy("centre", "part").applyInArrow(compare, "node long, link string"), "links")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A document
    is the set of its distinct runs of ``shingle`` words; one with fewer words is one run. Two
    documents link when their intersection is at least ``percent`` per cent of their union, and
    ``component_id`` is the smallest ``doc_id`` reached by links. A null or empty text has no
    shingles and no links. A row without an id is its own component, with a null id, unless
    others have an equal set. Other columns are ignored; an empty table gives an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = blocks.stored(_profiles(texts, shingle), "shingle_profiles")
    members = profiles.filter("n >= 0").drop("cells").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)))
    digest = ["first", "second", "n"]
    sets = members.filter("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"), F.collect_set("run").alias("runs"))
    sets = blocks.stored(sets, "shingle_sets")

    bits = sketch.bits_for((members.agg(F.sum("n")).head()[0] or 0) * 2)
    prefixes = blocks.stored(_prefixes(texts, shingle, percent, _frequencies(profiles), bits), "shingle_prefixes")
    # One document stands for all with its set; of its prefix, what no other set shares is counted.
    kept = _shared_shingles(prefixes.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"))
    kept = blocks.stored(kept.filter(F.size("prefix") > 0), "shared_prefixes")

    def may_link(a: str, b: str) -> Column:
        """Could two sets be similar if at most ``reach`` of their shingles are in common?"""
        return (100 + percent) * F.least(f"{a}.reach", f"{b}.reach") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    entries = kept.select("doc_id", "n", F.array_max("reaches").alias("reach"), F.explode("prefix").alias("shingle"))
    entries = entries.filter(100 * F.col("reach") >= percent * F.col("n"))
    centres = entries.groupBy("shingle").agg(
        F.max(F.struct((F.col("reach") - F.col("n")).alias("whole"), "doc_id", "reach", "n")).alias("c"), F.count(F.lit(1)).alias("size")
    ).filter("size > 1").select("shingle", "c.doc_id", "c.reach", "c.n")
    offered = entries.alias("a").join(centres.alias("b"), "shingle").filter((F.col("a.doc_id") != F.col("b.doc_id")) & may_link("a", "b"))
    pairs = offered.select(F.col("b.doc_id").alias("centre"), F.col("a.doc_id").alias("other")).distinct()
    links = _links(texts, blocks.stored(pairs, "centre_pairs"), shingle, percent, "first")
    labels = connected_components(links)

    labelled = kept.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    # Two similar sets meet at the first shingle they share, where enough of both is still to come;
    # where less is left, they have met before or are not similar.
    labelled = labelled.select(
        "doc_id", "n", "label", F.inline(F.arrays_zip(F.col("prefix").alias("shingle"), F.col("reaches").alias("reach")))
    ).filter(100 * F.col("reach") >= percent * F.col("n"))
    largest = labelled.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("size")).groupBy("shingle").agg(
        F.max_by("label", "size").alias("largest"), F.count(F.lit(1)).alias("labels")
    ).filter("labels > 1").drop("labels")
    # Documents outside the largest component of a shingle meet all of other components.
    outside = labelled.join(largest, "shingle").filter("label != largest")
    apart = outside.alias("a").join(labelled.alias("b"), "shingle").filter(
        (F.col("a.label") != F.col("b.label"))
        & ((F.col("b.label") == F.col("a.largest")) | (F.col("a.doc_id") < F.col("b.doc_id")))
        & may_link("a", "b")
    )
    left = apart.select(F.least("a.doc_id", "b.doc_id").alias("centre"), F.greatest("a.doc_id", "b.doc_id").alias("other")).distinct()
    for side in ("centre", "other"):
        left = left.join(kept.select(F.col("doc_id").alias(side), F.struct("needed", "prefix").alias(f"of_{side}")), side)
    common = F.size(F.array_intersect("of_centre.prefix", "of_other.prefix"))
    left = left.filter(common >= F.least("of_centre.needed", "of_other.needed"))
    left = blocks.stored(left.select("centre", "other"), "pairs_apart")
    if not left.isEmpty():
        labels = connected_components(links.unionByName(_links(texts, left, shingle, percent, "apart")))

    found = sets.join(labels, "node", "left").select(
        *digest, F.explode("runs").alias("run"), F.coalesce("label", "node").alias("component_id")
    )
    return members.join(found, [*digest, "run"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return near_duplicates(spark.read.parquet(f"{corpus_dir}/documents.parquet"), shingle=3, percent=90)
