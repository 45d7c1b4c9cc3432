"""Streaming jobs that merge each micro-batch into a keyed result table.

Two kinds of merge:

- rollups: a streaming aggregation in update mode (its state is checkpointed, so a restart
  neither loses nor double-counts rows) emits the changed groups; they replace their keys;
- snapshots: newest version per key wins, which is idempotent, so no aggregation state is
  needed and versions may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.operators.snapshots import merge_snapshot
from ordertrail.sources.raw import table_path
from ordertrail.sources.schemas import RAW_SCHEMAS
from ordertrail.streaming.buckets import Merge, merge_buckets, read_buckets


def raw_stream(spark: SparkSession, raw_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of appended files, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob lets the source be one Parquet file or a folder that receives new files.
    return reader.parquet(table_path(raw_dir, name)[:-1] + "[t]")


def replace_keys(keys: Sequence[str]) -> Merge:
    """Merge that replaces the rows of every key present in the batch (NULL keys included)."""

    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(batch[k])
            cond = c if cond is None else cond & c
        kept = current.join(batch.select(*keys), cond, "left_anti")
        return kept.unionByName(batch.select(*current.columns))

    return merge


def newest_version(key: str) -> Merge:
    def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
        return merge_snapshot(current, batch, key)

    return merge


def run_upserts(
    updates: DataFrame,
    schema: T.StructType,
    keys: Sequence[str],
    merge: Merge,
    table_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    once: bool = True,
):
    """Start the stream; each micro-batch merges into the buckets of the table that it touches.

    With ``once`` the stream processes everything available and stops (``availableNow``);
    otherwise it keeps running and the caller owns the returned query.
    """
    columns = schema.fieldNames()

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(batch.select(*columns), table_dir, schema, keys, merge, batch_id)

    writer = (
        updates.writeStream.outputMode(output_mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def result(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The current result table."""
    return read_buckets(spark, table_dir, schema)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
