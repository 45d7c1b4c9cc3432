"""Pack documents into as few token sequences of a fixed length as possible.

Documents are dealt to islands of a bounded size, which all evolve their own packing by a grouping
genetic algorithm: a crossover puts whole full sequences of one parent into the other, removes the
sequences that hold any of the same documents, and places those left over by best fit. Then every
island sends its elite to the next one. Islands hold different documents, so what migrates is how
lengths fill a sequence exactly; the receiver repeats that with its own documents.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import blocks
from ordertrail.llm.pretokens import PretokenCoder, byte_vocabulary

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
TEXTS_AT_ONCE = 500
ISLAND_PIECES = 16_384
POPULATION, GENERATIONS, MIGRANTS = 4, 6, 4_096

Bins = list[list[int]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    A document is the ids of its text and END_OF_DOCUMENT; a null text counts as empty. Only one
    longer than ``capacity`` is cut, into full pieces after a first one with the rest. ``ids``
    follows if ``with_ids`` is set. ``vocabulary`` is a byte-level BPE file on the driver.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(vocabulary))
    fields = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("bytes", pat_str=r"[\s\S]+", mergeable_ranks=ranks.value, special_tokens={})
        single = encoding._encode_single_piece
        coder = PretokenCoder(lambda new: [np.array(single(t), dtype="<u4").tobytes() for t in new])
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                results, place, first = coder([t or "" for t in batch.column("text").to_pylist()])
                rows: list[tuple] = []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
                    ids = b"".join([results[k] for k in place[a:b].tolist()]) + END_OF_DOCUMENT.to_bytes(4, "little")
                    n = len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    for piece, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append((i, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end]), ids[4 * start : 4 * end]))
                document, piece, start, length, crc, own = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in own], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=fields)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return chosen.mapInArrow(cut, schema)


def best_fit(bins: Bins, items: Iterable[int], lengths: list[int], capacity: int) -> Bins:
    """Add ``items``, longest first, each to the fullest bin that has room for it."""
    by_room: dict[int, Bins] = defaultdict(list)
    rooms = 0  # bit r is set while a bin has room r
    for held in bins:
        room = capacity - sum(lengths[i] for i in held)
        by_room[room].append(held)
        rooms |= 1 << room
    out = list(bins)
    for item in sorted(items, key=lambda i: -lengths[i]):
        fits = rooms >> lengths[item]
        if fits:
            room = lengths[item] + (fits & -fits).bit_length() - 1
            held = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, held = capacity, []
            out.append(held)
        held.append(item)
        room -= lengths[item]
        by_room[room].append(held)
        rooms |= 1 << room
    return out


def _fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better; of as many, those with the rest gathered in few of them."""
    return len(bins), -sum(sum(lengths[i] for i in held) ** 2 for held in bins)


def crossover(giver: Bins, taker: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """``taker`` with some of the full bins of ``giver``."""
    injected = [held for held in giver if sum(lengths[i] for i in held) == capacity and rng.random() < 0.5]
    taken = {i for held in injected for i in held}
    kept, displaced = [list(held) for held in injected], []
    for held in taker:
        if taken.isdisjoint(held):
            kept.append(list(held))
        else:
            displaced += [i for i in held if i not in taken]
    # A few poorly filled bins are opened as well, or displaced documents meet no new partners.
    kept.sort(key=lambda held: sum(lengths[i] for i in held))
    loose = kept[: max(1, len(kept) // 50)]
    return best_fit(kept[len(loose) :], displaced + [i for held in loose for i in held], lengths, capacity)


def _first_packing(lengths: list[int], capacity: int, patterns: Iterable[tuple[int, ...]]) -> Bins:
    """Bins that repeat ``patterns`` of lengths as far as there are documents, then best fit."""
    free: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        free[n].append(i)
    bins: Bins = []
    for pattern in patterns:
        while all(len(free[n]) >= pattern.count(n) for n in pattern):
            bins.append([free[n].pop() for n in pattern])
    return best_fit(bins, [i for own in free.values() for i in own], lengths, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, starts: list[Bins]) -> Bins:
    """The best packing after some generations that begin with ``starts``."""
    rng = random.Random(seed)
    population = list(starts)
    while len(population) < POPULATION:
        mixed = list(range(len(lengths)))
        rng.shuffle(mixed)
        part = len(mixed) // 3
        population.append(best_fit(best_fit([], mixed[:part], lengths, capacity), mixed[part:], lengths, capacity))
    lower = -(-sum(lengths) // capacity)
    for _ in range(GENERATIONS):
        population.sort(key=lambda p: _fitness(p, lengths))
        if len(population[0]) <= lower:
            break
        child = crossover(population[rng.randrange(1, len(population))], population[0], lengths, capacity, rng)
        other = crossover(population[0], population[-1], lengths, capacity, rng)
        population = [*population[:-2], child, other]
    return min(population, key=lambda p: _fitness(p, lengths))


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, without gaps from 0 in each sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read several
    times. Ties are broken by a hash of the id and piece; repeated rows are packed each for itself.
    """
    count = pieces.count()
    islands = max(1, math.ceil(count / ISLAND_PIECES))
    dealt = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands)))
    names = pieces.columns

    def ordered(table: pa.Table) -> tuple[pa.Table, list[int]]:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        return table, table["length"].to_pylist()

    def settle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, lengths = ordered(table)
        best = evolve(lengths, capacity, key[0].as_py(), [_first_packing(lengths, capacity, ())])
        place = np.empty(len(lengths), dtype=np.int32)
        for number, held in enumerate(best):
            place[held] = number
        full = {tuple(sorted(lengths[i] for i in held)) for held in best if len(held) > 1 and sum(lengths[i] for i in held) == capacity}
        elite = sorted(full, key=lambda p: (len(p), p))[:MIGRANTS]
        flat = np.array([n for pattern in elite for n in (*pattern, 0)], dtype=np.int32)
        return pa.table({"island": pa.array([key[0].as_py()], pa.int64()), "place": pa.array([place.tobytes()], pa.binary()), "elite": pa.array([flat.tobytes()], pa.binary())})

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, states: pa.Table) -> pa.Table:
        table, lengths = ordered(table)
        own: Bins = []
        patterns: list[tuple[int, ...]] = []
        for place, elite in zip(states["place"].to_pylist(), states["elite"].to_pylist(), strict=True):
            if place is not None:
                numbers = np.frombuffer(place, dtype=np.int32)
                own = [x.tolist() for x in np.split(np.argsort(numbers, kind="stable"), np.cumsum(np.bincount(numbers))[:-1])]
            if elite is not None:
                flat = np.frombuffer(elite, dtype=np.int32)
                patterns += [tuple(x[x > 0].tolist()) for x in np.split(flat, np.flatnonzero(flat == 0) + 1)[:-1]]
        best = evolve(lengths, capacity, key[0].as_py() + islands, [own, _first_packing(lengths, capacity, patterns)])
        sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
        for number, held in enumerate(best):
            sequence[held] = number * islands + key[0].as_py()
            offset[held] = np.cumsum([0, *(lengths[i] for i in held[:-1])])
        return table.select(names).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    settled = blocks.stored(dealt.select("island", "doc_id", "piece", "length").groupBy("island").applyInArrow(settle, "island long, place binary, elite binary"), "packed_islands")
    own = settled.select("island", "place", F.lit(None).cast("binary").alias("elite"))
    visitors = settled.select(((F.col("island") + 1) % islands).alias("island"), F.lit(None).cast("binary").alias("place"), "elite")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    return dealt.groupBy("island").cogroup(own.unionByName(visitors).groupBy("island")).applyInArrow(finish, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pieces of ``docs`` (see ``token_pieces``) with their places in sequences.

    Takes ``doc_id`` and ``text`` and ignores other columns. An empty table gives no sequences.
    """
    return pack_pieces(blocks.stored(token_pieces(docs, vocabulary, capacity, with_ids), "token_pieces"), capacity)


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every document's place in sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet"), path)
