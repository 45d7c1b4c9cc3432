"""Exact duplicates by sorting contents.

The normalised texts are range-partitioned by splitters that Spark samples, sorted within each
partition (on disk where memory is short), and compared in full with their neighbours. Equal
neighbours are a run. A text that makes up a large part of the corpus is cut into several runs by a
few bits of the document id, so that no partition holds it alone; its runs meet again as one short
row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.llm.blocks import stored

#: Characters that do not count when texts are compared.
IGNORED = " \t\n\v\f\r"
#: Characters of a text that the sampled splitters compare; whole texts are compared in the sort.
SPLITTER_CHARS = 32
RUNS = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null counts as empty. Of
    equal texts the one with the most characters stays, then the smallest ``doc_id`` (null first).
    Repeated rows with one id form a group; ``kept`` is then true for each of them. Other columns
    are ignored, and an empty table gives an empty table.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = text
    for character in IGNORED:
        content = F.replace(content, F.lit(character), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).alias("n_chars"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"),
        content.alias("content"),
    )
    # Texts that begin alike are spread by a hash of the rest; equal ones keep one place for each run.
    place = ["head", "mark", "run"]
    rows = rows.withColumns({"head": F.substring("content", 1, SPLITTER_CHARS), "mark": F.xxhash64("content")})
    in_order = Window.partitionBy(*place).orderBy("content", F.desc("n_chars"), "doc_id")
    to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sorted_rows = rows.repartitionByRange(*place).withColumns({
        "number": F.row_number().over(in_order),
        "begins": ~F.col("content").eqNullSafe(F.lag("content").over(in_order)),
        "ends": ~F.col("content").eqNullSafe(F.lead("content").over(in_order)),
    })
    first = F.struct("number", (-F.col("n_chars")).alias("rank"), "doc_id")
    placed = stored(
        sorted_rows.withColumn("first", F.last(F.when(F.col("begins"), first), ignorenulls=True).over(to_here)).select(
            "doc_id",
            "run",
            F.sha2("content", 256).alias("text_sha256"),
            F.struct("first.rank", "first.doc_id").alias("best"),
            F.when(F.col("ends"), F.col("number") - F.col("first.number") + 1).alias("run_size"),
        ),
        "exact_duplicates",
    )
    # The last row of each run stands for it.
    groups = placed.filter(F.col("run_size").isNotNull()).groupBy("text_sha256").agg(
        F.min("best").alias("best"), F.sum("run_size").alias("group_size"), F.collect_list("run").alias("runs")
    )
    by_run = groups.select(
        "text_sha256", F.explode("runs").alias("run"), F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    return placed.join(by_run, ["text_sha256", "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def equal_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Which documents are copies of each other, and which one of them stays."""
    return exact_duplicates(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
