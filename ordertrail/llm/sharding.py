"""Sharding by fixed virtual slots.

Every document hashes to one of a fixed number of slots, and a stored map says which shard owns
each slot. The map is small whatever the corpus holds, so it is edited, not recomputed: when shards
are added or removed, or one has grown too large, only as many slots change their owner as the new
balance needs. Each edit is written as a new version of the map; old versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.llm.blocks import stored
from ordertrail.session import run_folder
from ordertrail.streaming.buckets import committed_version, read_buckets, write_buckets

SLOTS = 4096
#: Places within a shard are counted by this many parts of each slot, so that no task numbers a whole shard.
PARTS = 16
SHARDS = 8
#: A shard may exceed the mean size by this share before slots are moved away from it.
SLACK = 0.01
MAP_SCHEMA = "virtual_slot int, shard int, bytes long"


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slot_hash() -> Column:
    """The hash that places a document, from its id and its text's checksum.

    The text counts because ids may be null or repeat; rows with one id would else share a slot.
    """
    return F.xxhash64(F.col("doc_id").cast("string"), F.crc32(text_of()))


def virtual_slot() -> Column:
    return F.pmod(slot_hash(), F.lit(SLOTS)).cast("int")


def _balanced(slots: DataFrame, shards: int, slack: float) -> DataFrame:
    """An owner for each row of ``slots`` (``virtual_slot``, ``bytes``, ``shard`` or null).

    A shard keeps its largest slots as long as they fit into the mean size and the slack. The
    others go, largest first, to the shard that is smallest by then. The fold runs over an array
    of ``SLOTS`` entries.
    """
    owned = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    everything = Window.partitionBy(F.lit(0))
    fits = F.sum("bytes").over(owned) <= F.sum("bytes").over(everything) / shards * (1 + slack)
    row = slots.select("virtual_slot", "bytes", F.when(fits & (F.col("shard") < shards), F.col("shard")).alias("shard")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("rank"), "virtual_slot", "shard"))).alias("slots")
    )
    kept = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate("slots", F.lit(0).cast("long"), lambda total, x: total - F.when(x.shard == s, x["rank"]).otherwise(0)),
    )

    def assign(state: Column, slot: Column) -> Column:
        smallest = (F.array_position(state.sizes, F.array_min(state.sizes)) - 1).cast("int")
        owner = F.coalesce(slot.shard, smallest)
        grown = F.transform(state.sizes, lambda size, i: size - F.when(slot.shard.isNull() & (i == smallest), slot["rank"]).otherwise(0))
        return F.struct(grown.alias("sizes"), F.concat(state.owners, F.array(owner)).alias("owners"))

    start = F.struct(kept.alias("sizes"), F.array().cast("array<int>").alias("owners"))
    owners = F.aggregate("slots", start, assign).owners
    pairs = row.select(F.explode(F.arrays_zip("slots", owners.alias("owner"))).alias("x"))
    return pairs.select(
        F.col("x.slots.virtual_slot").alias("virtual_slot"),
        F.col("x.owner").alias("shard"),
        (-F.col("x.slots.rank")).alias("bytes"),
    )


def edit_slot_map(sizes: DataFrame, map_dir: str, shards: int = SHARDS, slack: float = SLACK) -> DataFrame:
    """The newest slot map under ``map_dir`` after adapting it to ``sizes`` and ``shards``.

    ``sizes`` has ``virtual_slot`` and ``bytes``; slots that are not in it are empty. The first call
    makes the map. Later ones write a new version only if a slot has to change its owner.
    """
    spark = sizes.sparkSession
    newest = committed_version(spark, map_dir)
    before = read_buckets(spark, map_dir, MAP_SCHEMA).select("virtual_slot", "shard")
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot")).join(sizes, "virtual_slot", "left")
    slots = slots.join(before, "virtual_slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("long"))
    edited = stored(_balanced(slots, shards, slack), "slot_map")
    if newest is None or not edited.select("virtual_slot", "shard").exceptAll(before).isEmpty():
        write_buckets(edited, map_dir, ["virtual_slot"], 0 if newest is None else newest + 1, count=1)
    return read_buckets(spark, map_dir, MAP_SCHEMA)


def with_shard(docs: DataFrame, slot_map: DataFrame, name: str = "shard") -> DataFrame:
    """``docs`` with the number of each document's shard in a column ``name``, which is replaced if
    it exists; ready to be written with ``partitionBy(name)``."""
    owners = slot_map.select(F.col("virtual_slot").alias("__slot"), F.col("shard").alias("__shard"))
    joined = docs.withColumn("__slot", virtual_slot()).join(F.broadcast(owners), "__slot", "left")
    return joined.withColumn(name, F.col("__shard")).drop("__slot", "__shard")


def shard_documents(docs: DataFrame, map_dir: str, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``place``, one row per document.

    ``size`` is the text's UTF-8 bytes and one more, so that empty texts count; null is empty. The
    shards are nearly equal in size. ``place`` numbers the documents of a shard from 0 without
    gaps. Rows with equal ids and texts share a slot. Other columns are ignored, and an empty table
    gives an empty table. ``map_dir`` holds the versions of the slot map (see ``edit_slot_map``).
    """
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text_of()) + 1).cast("long").alias("size"),
            F.crc32(text_of()).alias("text_crc32"),
            virtual_slot().alias("virtual_slot"),
            F.pmod(F.shiftright(slot_hash(), 32), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "sharding",
    )
    cells = placed.groupBy("virtual_slot", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    slot_map = edit_slot_map(cells.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes")), map_dir, shards)
    earlier = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    # At most SLOTS * PARTS rows: where each part of a slot begins within its shard.
    starts = cells.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot").select(
        "virtual_slot", "part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    in_part = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("number", F.row_number().over(in_part))
    return numbered.join(F.broadcast(starts), ["virtual_slot", "part"]).select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("number") - 1).alias("place")
    )


def document_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The shard of every document and its place there, by a new slot map that balances bytes."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return shard_documents(docs, run_folder(spark, "slot_maps")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
