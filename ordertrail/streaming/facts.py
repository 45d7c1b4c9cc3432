"""The order fact table kept current while all raw tables arrive as streams of files.

One streaming query reads the referring columns of every raw table. Each micro-batch says which keys
got new rows; the orders that these reach are rebuilt from all files present and replace their rows
in the stored table. A file that is already there but comes in a later batch only means that its
orders are rebuilt again, so the order of arrival does not matter, and neither does a batch that is
repeated after a restart.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ordertrail.plans.changes import REFERENCES, keys_of
from ordertrail.plans.refresh import changed_orders, read_facts, rebuild_orders, replace_facts
from ordertrail.sources.raw import read_raw
from ordertrail.streaming.buckets import committed_version
from ordertrail.streaming.upserts import raw_stream


def order_fact_stream_refresh(
    spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Process the files that arrived since the last run with ``work``; return the fact table.

    The first run builds the table in full. ``files_per_batch`` bounds the files of each raw table
    in one micro-batch.
    """
    table = f"{work}/table"
    streams = [keys_of(raw_stream(spark, raw_dir, name, files_per_batch), name) for name in REFERENCES]

    def apply(batch: DataFrame, _: int) -> None:
        raw = read_raw(batch.sparkSession, raw_dir)
        if committed_version(batch.sparkSession, table) is None:
            replace_facts(raw, table, run_ts)
        else:
            rebuild_orders(raw, table, changed_orders(raw, batch), run_ts)

    query = (
        reduce(DataFrame.union, streams)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_facts(spark, table)
