"""Booked move windows: per booking batch, and per order at first and last booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import first_key, last_key
from ordertrail.operators.lines import CN
from ordertrail.operators.revenue import number_batches
from ordertrail.operators.rollups import batch_rollup


def schedule_batches(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Earliest start and latest end of each booking batch, numbered from both ends."""
    batches = batch_rollup(move_order, order_product, product_catalog).filter(
        F.col("scheduled_lines") > 0
    )
    return number_batches(batches.select(CN, "created_ts", "start_ts", "end_ts")).select(
        CN, "created_ts", "start_ts", "end_ts", "created_start_rn", "created_end_rn"
    )


def first_and_last_window(batches: DataFrame) -> DataFrame:
    """Scheduled window of each order's first and last batch, picked by aggregation."""
    first = first_key("created_ts")
    last = last_key("created_ts")
    return batches.groupBy(CN).agg(
        F.min_by("start_ts", first).alias("booked_start_time_at_booking"),
        F.min_by("end_ts", first).alias("booked_end_time_at_booking"),
        F.max_by("start_ts", last).alias("booked_start_time_at_move_start"),
        F.max_by("end_ts", last).alias("booked_end_time_at_move_start"),
    )


def booked_times(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Booked move window per order at first booking and at the last booking batch."""
    batches = batch_rollup(move_order, order_product, product_catalog).filter(
        F.col("scheduled_lines") > 0
    )
    return first_and_last_window(batches)
