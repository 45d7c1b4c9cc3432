"""The history of every order: which states it went through, and from when to when each held.

A state is a run of successive versions with equal values. The stored history keeps the times of all
versions of a state, since a version that arrives late may fall between two equal ones and split
their state in three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.operators.snapshots import VERSION
from ordertrail.sources.schemas import MOVE_ORDER
from ordertrail.streaming.buckets import merge_buckets, read_buckets

KEY = "order_sfid"
VALUES = tuple(c for c in MOVE_ORDER.fieldNames() if c not in (KEY, VERSION))
_TIME = T.TimestampNTZType()
HISTORY = T.StructType(
    [f for f in MOVE_ORDER.fields if f.name != VERSION]
    + [
        T.StructField("valid_from", _TIME),
        T.StructField("valid_to", _TIME),
        T.StructField("changed_columns", T.ArrayType(T.StringType())),
        T.StructField("version_times", T.ArrayType(_TIME)),
    ]
)

_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES)
HISTORY_SQL = f"""
WITH compared AS (
    SELECT *, row_number() OVER w = 1 AS is_first, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changes
    FROM (SELECT DISTINCT * FROM move_order) WINDOW w AS (PARTITION BY order_sfid ORDER BY system_updated_ts)
)
SELECT {KEY}, {", ".join(VALUES)}, system_updated_ts AS valid_from,
    lead(system_updated_ts) OVER (PARTITION BY order_sfid ORDER BY system_updated_ts) AS valid_to,
    CASE WHEN is_first THEN [] ELSE changes END AS changed_columns
FROM compared WHERE is_first OR len(changes) > 0
"""


def states(versions: DataFrame) -> DataFrame:
    """Order versions as states, with the columns of ``HISTORY``."""
    in_time = Window.partitionBy(KEY).orderBy(VERSION)
    # Rows equal in id and time are copies.
    rows = versions.dropDuplicates([KEY, VERSION]).withColumn("_before", F.lag(F.struct(*VALUES)).over(in_time))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in VALUES]
    changes = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    rows = rows.withColumn("changed_columns", changes)
    begins = F.col("_before").isNull() | (F.size("changed_columns") > 0)
    rows = rows.withColumn("valid_from", F.max(F.when(begins, F.col(VERSION))).over(in_time))
    first = F.min_by(F.struct(*VALUES, "changed_columns"), VERSION)
    found = rows.groupBy(KEY, "valid_from").agg(first.alias("s"), F.sort_array(F.collect_set(VERSION)).alias("version_times"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from"))
    return found.select(KEY, "valid_from", valid_to.alias("valid_to"), "version_times", "s.*").select(*HISTORY.fieldNames())


def merge_history(held: DataFrame, versions: DataFrame) -> DataFrame:
    """A history with new versions of its orders at their places in time."""
    known = held.select(KEY, *VALUES, F.explode("version_times").alias(VERSION))
    return states(known.unionByName(versions.select(*known.columns)))


def order_history(move_order: DataFrame, table_dir: str) -> DataFrame:
    """Merge order versions into the history stored under ``table_dir`` and return the whole history.

    ``changed_columns`` names what differs from the state before, in the table's column order.
    Versions may arrive in any order and more than once.
    """
    merge_buckets(move_order, table_dir, HISTORY, [KEY], merge_history)
    return read_buckets(move_order.sparkSession, table_dir, HISTORY).drop("version_times")
