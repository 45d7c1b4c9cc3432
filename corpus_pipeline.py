"""Prepare a corpus for training: five stages, each over all that the one before kept.

``run(spark, corpus_dir)`` reads ``documents`` and ``benchmark`` from a folder of Parquet tables.
Every stage is written to the shared checkpoint folder before the next one reads it.

Ids of documents may be null or repeat. The first stage numbers the rows it keeps in ``row_id``, and
the later ones tell rows apart by that number.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm import blocks
from ordertrail.llm.exact import exact_duplicates
from ordertrail.llm.language import identify_language, learn_languages
from ordertrail.llm.packing import VOCABULARY, pack_documents
from ordertrail.llm.phrases import find_items
from ordertrail.llm.similar import near_duplicates


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of the row in place of the document's id."""
    return docs.withColumn("doc_id", F.col("row_id"))


def first_of_groups(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The row of each group that is first by ``order``, then by id, with null ids last.

    ``groups`` has ``row_id`` and ``group``.
    """
    rank = F.struct(*order, F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    first = docs.select("row_id", rank.alias("rank")).join(groups, "row_id").groupBy("group").agg(F.min("rank").alias("rank"))
    return docs.join(first.select("rank.row_id"), "row_id", "left_semi").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is a near tie; number the others."""
    found = identify_language(docs, learn_languages(docs))
    return found.filter(~F.col("rejected")).select(*docs.columns).withColumn("row_id", F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts: the longest, then the smallest id."""
    found = exact_duplicates(by_row(docs)).select(F.col("doc_id").alias("row_id"), F.col("keep_id").alias("group"))
    return first_of_groups(docs, found, (-F.char_length("text")).alias("longest"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates(by_row(docs)).select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("group"))
    return first_of_groups(docs, found)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    hit = find_items(by_row(docs), items).filter("n_hit > 0").select(F.col("doc_id").alias("row_id"))
    # Once stored, the hits have a known size; where they are few, no text has to move to meet them.
    hit = blocks.stored(hit, "benchmark_hits")
    return docs.join(hit, "row_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Place every document in a sequence of 1024 tokens."""
    packed = pack_documents(by_row(docs), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.withColumnRenamed("doc_id", "row_id").join(docs.select("row_id", "doc_id"), "row_id").select(*packed.columns)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The packed corpus."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = blocks.stored(stage(spark, docs, corpus_dir), name.replace(" ", "_"))
    return docs
