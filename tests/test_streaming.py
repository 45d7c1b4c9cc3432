"""Streaming jobs fed file by file, out of order, stopped and resumed."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ordertrail import jobs
from ordertrail.sources.raw import read_table, table_path
from ordertrail.streaming import jobs as streams
from tests.rows import bag


def feed_folder(spark, raw_dir: str, streamed: str, parts: int):
    """A raw folder whose ``streamed`` table is a folder of shuffled part files, and a
    function that releases the next part files into it."""
    feed = tempfile.mkdtemp(prefix="feed-")
    for name in ("move_order", "order_product", "product_catalog"):
        if name == streamed:
            continue
        read_table(spark, raw_dir, name).write.parquet(table_path(feed, name))
    rows = read_table(spark, raw_dir, streamed).withColumn("_part", (F.rand(7) * parts).cast("int"))
    staged = f"{feed}/staged"
    rows.write.partitionBy("_part").parquet(staged)

    def release(*part_numbers: int) -> None:
        for n in part_numbers:
            part = spark.read.parquet(f"{staged}/_part={n}")
            part.coalesce(1).write.mode("append").parquet(table_path(feed, streamed))

    return feed, release


@pytest.mark.parametrize(
    "stream, batch, table",
    [
        (streams.payments_stream_rollup, jobs.customer_payments, "payment_txn"),
        (streams.line_change_stream, jobs.line_snapshot_latest, "order_product"),
        (streams.review_stream_scores, jobs.order_reviews, "order_review"),
    ],
)
def test_resumed_stream_equals_batch(spark, odd, stream, batch, table):
    feed, release = feed_folder(spark, odd, table, 4)
    release(2)
    rest = (0, 1, 3)
    work = tempfile.mkdtemp(prefix="stream-")
    stream(spark, feed, work, files_per_batch=1)
    release(*rest)
    stream(spark, feed, work, files_per_batch=1)
    final = stream(spark, feed, work, files_per_batch=1)
    assert bag(tuple(r) for r in final.collect()) == bag(tuple(r) for r in batch(spark, odd).collect())
