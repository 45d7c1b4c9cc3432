"""Row numbering within groups that may be very large.

``row_number() OVER (PARTITION BY g ORDER BY time)`` sends every row of a group to one task. One
order of a corporate programme owns a tenth of all order lines, so that task would hold a tenth of
the table. ``number_rows`` numbers the rows of each day of a group and adds how many rows the group
has on earlier days, which a small aggregate gives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a missing time, which sorts as the latest.
_NEVER = "9999-12-31"


def number_rows(
    df: DataFrame, key: str, time: str, name: str, ties: Sequence[Column] = (), latest_first: bool = False, from_end: str | None = None
) -> DataFrame:
    """Add ``name``, the number of each row in its group of equal ``key``, counted from 1.

    Rows are numbered by ``time``, earliest first, with NULL as the latest time; ``latest_first``
    turns that round. ``ties`` order rows with equal times. NULL keys are one group. ``from_end``
    names a further column that counts from the other end.
    """
    group = F.when(F.col(key).isNotNull(), F.concat(F.lit("="), key)).otherwise("")
    day = F.coalesce(F.to_date(time), F.lit(_NEVER).cast("date"))
    rows = df.withColumns({"_group": group, "_day": day})
    days = Window.partitionBy("_group").orderBy(F.desc("_day") if latest_first else F.asc("_day"))
    offsets = rows.groupBy("_group", "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        "_group",
        "_day",
        F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_group")).alias("_all"),
    )
    first = F.desc_nulls_first(time) if latest_first else F.asc_nulls_last(time)
    number = F.row_number().over(Window.partitionBy("_group", "_day").orderBy(first, *ties))
    numbered = rows.withColumn("_number", number).join(offsets, ["_group", "_day"])
    place = F.col("_before") + F.col("_number")
    added = {name: place.cast("int")}
    if from_end:
        added[from_end] = (F.col("_all") - place + 1).cast("int")
    return numbered.withColumns(added).select(*df.columns, *added)
