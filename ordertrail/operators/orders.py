"""One row per order with its line measures: booked and executed revenue, schedule, crew and promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import first_key, last_key
from ordertrail.operators.lines import CN
from ordertrail.operators.rollups import REVENUE_MONEY, batch_rollup, order_aggregates, order_measures


def first_last_aggregates() -> list[Column]:
    """Booked revenue and schedule of the first and last batch, as aggregates over batches.

    A batch counts for revenue if it has booked lines and for the schedule if it has scheduled
    lines; a key that is NULL for the other batches makes ``min_by``/``max_by`` skip them.
    """
    booked = F.col("booked_lines") > 0
    scheduled = F.col("scheduled_lines") > 0
    first_booked = F.when(booked, first_key("created_ts"))
    last_booked = F.when(booked, last_key("created_ts"))
    first_scheduled = F.when(scheduled, first_key("created_ts"))
    last_scheduled = F.when(scheduled, last_key("created_ts"))
    return [
        F.count_if(booked).alias("booked_batches"),
        F.count_if(scheduled).alias("scheduled_batches"),
        F.min_by("booked_revenue", first_booked).alias("rev_first"),
        F.max_by("booked_revenue", last_booked).alias("rev_last"),
        F.min_by("start_ts", first_scheduled).alias("first_start"),
        F.min_by("end_ts", first_scheduled).alias("first_end"),
        F.max_by("start_ts", last_scheduled).alias("last_start"),
        F.max_by("end_ts", last_scheduled).alias("last_end"),
    ]


def order_rollup(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Every line measure that reports need of an order, from one aggregate over batches.

    Only orders with both a booked and a scheduled batch are kept (they are inner-joined).
    """
    batches = batch_rollup(move_order, order_product, product_catalog)
    rollup = batches.filter(F.col(CN).isNotNull()).groupBy(CN).agg(
        *order_aggregates(), *first_last_aggregates()
    )
    rollup = rollup.filter((F.col("booked_batches") > 0) & (F.col("scheduled_batches") > 0))
    measures = rollup.select(
        CN,
        *order_measures(),
        F.col("rev_first").cast(REVENUE_MONEY).alias("booked_revenue_at_booking"),
        F.col("rev_last").cast(REVENUE_MONEY).alias("booked_revenue_at_move_start"),
        F.col("first_start").alias("booked_start_time_at_booking"),
        F.col("first_end").alias("booked_end_time_at_booking"),
        F.col("last_start").alias("booked_start_time_at_move_start"),
        F.col("last_end").alias("booked_end_time_at_move_start"),
    )
    executed = F.when(
        F.col("current_lines") > 0,
        F.coalesce(F.col("current_revenue"), F.lit(0)) + F.coalesce(F.col("legacy_revenue"), F.lit(0)),
    )
    promo = F.col("number_of_promos") > 0
    return measures.select(
        CN,
        executed.cast(REVENUE_MONEY).alias("executed_revenue"),
        "booked_revenue_at_booking",
        "booked_revenue_at_move_start",
        "booked_start_time_at_booking",
        "booked_end_time_at_booking",
        "booked_start_time_at_move_start",
        "booked_end_time_at_move_start",
        "number_of_pros_booked",
        "number_of_driver_pros_booked",
        "number_of_labor_pros_booked",
        F.when(promo, F.col("promo_amount")).alias("promo_amount"),
        F.when(promo, F.col("number_of_promos")).alias("number_of_promos"),
    )
