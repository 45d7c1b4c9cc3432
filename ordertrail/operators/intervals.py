"""Merge overlapping intervals of very frequent keys.

A running maximum of the ends shows where an interval begins that no earlier one reaches. Run over
all rows of a key it would gather them in one task, so it runs per key and day; what earlier days
reach is carried over by a second, small running maximum over the days of the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _from_earlier_days(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """The greatest ``value`` on all earlier days of a key, for each of its days."""
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(key, "_day").agg(F.max(value).alias("_most")).select(
        key, "_day", F.max("_most").over(earlier).alias(name)
    )


def with_merged_start(rows: DataFrame, key: str, start: str, end: str, name: str) -> DataFrame:
    """``rows`` with the start of the merged interval that each row belongs to in a column ``name``.

    Intervals of a key are merged if they overlap or touch, directly or through others. No key or
    time may be null, and no interval may end before it starts.
    """
    rows = rows.withColumn("_day", F.to_date(start))
    rows = rows.join(_from_earlier_days(rows, key, F.col(end), "_reached"), [key, "_day"])
    day = Window.partitionBy(key, "_day").orderBy(start, end)
    before = F.max(end).over(day.rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("_reached", before)
    begins = reached.isNull() | (F.col(start) > reached)
    rows = rows.withColumn("_begins", F.when(begins, F.col(start)))
    rows = rows.withColumn("_begun", F.max("_begins").over(day.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.join(_from_earlier_days(rows, key, F.col("_begun"), "_open"), [key, "_day"])
    return rows.withColumn(name, F.coalesce("_begun", "_open")).drop("_day", "_reached", "_begins", "_begun", "_open")
