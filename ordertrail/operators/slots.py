"""Worker slots: clock times, minutes worked, actual move times and actual staffing.

Slots join lines by ``order_product_uuid``. A line's slots are ranked by required
qualification, highest first with NULL above every level; the top slot of each line gives the
actual times unless it was cancelled (the runner-up is not promoted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions import minutes_between
from ordertrail.operators.lines import CN, order_lines
from ordertrail.operators.rollups import TRANSIT

KEPT_SLOT_STATUSES = ("Assigned", "Unassigned", "Cancelled")
CANCELLED = "Cancelled"
# Tied slots may be ranked in any order; ordering by every output column makes rows that stay
# tied identical, so the result does not depend on the order rows arrive in.
_SLOT_TIEBREAK = (
    "job_slot_sfid", CN, "product_code", "clock_in_ts", "clock_out_ts", "job_slot_status",
)


def slot_pairs(move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame) -> DataFrame:
    """Joined lines paired with their kept slots, with minutes on the clock."""
    lines = order_lines(move_order, order_product).select(
        CN, "order_product_sfid", "order_product_uuid", "product_code"
    )
    slots = job_slot.filter(F.col("job_slot_status").isin(*KEPT_SLOT_STATUSES)).select(
        "order_product_uuid",
        "job_slot_sfid",
        "job_slot_status",
        "minimum_qualification_level",
        "clock_in_ts",
        "clock_out_ts",
    )
    pairs = lines.join(slots, "order_product_uuid", "inner")
    return pairs.withColumn("minutes_worked", minutes_between("clock_in_ts", "clock_out_ts"))


def slot_times(move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame) -> DataFrame:
    """Slots of order lines with clock times, minutes and rank by required qualification."""
    pairs = slot_pairs(move_order, order_product, job_slot)
    # A line has a handful of slots, so a plain window per line is enough.
    order = [F.desc_nulls_first("minimum_qualification_level"), *[F.asc_nulls_first(c) for c in _SLOT_TIEBREAK]]
    ranked = pairs.withColumn("rn", F.row_number().over(Window.partitionBy("order_product_sfid").orderBy(*order)))
    return ranked.select(
        CN, "rn", "clock_in_ts", "clock_out_ts", "product_code", "job_slot_status", "minutes_worked"
    )


def top_slot_key(*extra_fields: str):
    """Struct whose maximum is a line's top slot: highest level, NULL above all.

    Among slots tied on level, a slot that is not cancelled wins, so an order has actual times
    whenever some choice of tied slots gives it times; remaining ties go to the greatest id.
    """
    level = F.col("minimum_qualification_level")
    return F.struct(
        level.isNull().alias("k0"),
        level.alias("k1"),
        (F.col("job_slot_status") != CANCELLED).alias("k2"),
        F.col("job_slot_sfid").alias("k3"),
        *[F.col(f) for f in extra_fields],
    )


def top_slots(pairs: DataFrame) -> DataFrame:
    """The top-ranked slot of each line, picked by a partial aggregate instead of a window."""
    top = F.max(top_slot_key(CN, "clock_in_ts", "clock_out_ts", "job_slot_status"))
    return pairs.groupBy("order_product_sfid").agg(top.alias("top")).select(
        F.col(f"top.{CN}").alias(CN),
        F.col("top.job_slot_status").alias("job_slot_status"),
        F.col("top.clock_in_ts").alias("clock_in_ts"),
        F.col("top.clock_out_ts").alias("clock_out_ts"),
    )


def times_from_top_slots(top: DataFrame) -> DataFrame:
    return (
        top.filter(F.col("job_slot_status") != CANCELLED)
        .groupBy(CN)
        .agg(
            F.min("clock_in_ts").alias("actual_start_time_ts"),
            F.max("clock_out_ts").alias("actual_end_time_ts"),
        )
    )


def actual_times(move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame) -> DataFrame:
    """Actual move start and end per order from each line's top slot, unless it was cancelled."""
    return times_from_top_slots(top_slots(slot_pairs(move_order, order_product, job_slot)))


def actual_times_corrected(
    move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame
) -> DataFrame:
    """Actual times where cancelled slots are dropped before each line's top slot is chosen."""
    pairs = slot_pairs(move_order, order_product, job_slot).filter(
        F.col("job_slot_status") != CANCELLED
    )
    return times_from_top_slots(top_slots(pairs))


def staffing_from_pairs(pairs: DataFrame) -> DataFrame:
    worked = pairs.filter(F.col("minutes_worked") > 0)
    code = F.col("product_code")
    return worked.groupBy(CN).agg(
        F.count(F.lit(1)).alias("number_of_pros_actual"),
        F.count_if(code == TRANSIT).alias("number_of_driver_pros_actual"),
        F.count_if(code != TRANSIT).alias("number_of_labor_pros_actual"),
        F.sum("minutes_worked").cast("long").alias("total_minutes_worked"),
        F.sum(F.when(code == TRANSIT, F.col("minutes_worked")))
        .cast("long")
        .alias("transit_minutes_worked"),
    )


def actual_staffing(move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame) -> DataFrame:
    """Slots with positive minutes per order, split into drivers and labor, and minutes worked."""
    return staffing_from_pairs(slot_pairs(move_order, order_product, job_slot))
