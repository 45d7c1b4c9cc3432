"""Booked and executed revenue per order.

Booked revenue is taken per booking batch (lines sharing ``created_ts``): the first batch gives
revenue at booking, the last batch alone gives revenue at move start. Executed revenue comes
from two sources that are added, as the warehouse has always reported it: current revenue of
completed orders (hourly lines priced at the order's package duration) and legacy revenue of
orders whose confirmation number contains 'ord'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import contains_ord, first_key, is_masked_legacy, last_key
from ordertrail.operators.lines import CN, order_lines, with_product
from ordertrail.operators.rollups import (
    REVENUE_MONEY,
    LineTests,
    batch_rollup,
    order_line_rollup,
)
from ordertrail.operators.sequence import number_rows


def number_batches(batches: DataFrame) -> DataFrame:
    """Number each order's batches from the first (NULL created_ts last) and from the last."""
    return number_rows(batches, CN, "created_ts", "created_start_rn", from_end="created_end_rn")


def booked_revenue_batches(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Booked revenue of every booking batch, numbered from the first and from the last batch."""
    batches = batch_rollup(move_order, order_product, product_catalog).filter(
        F.col("booked_lines") > 0
    )
    return number_batches(batches.select(CN, "created_ts", "booked_revenue")).select(
        CN, "created_ts", "booked_revenue", "created_start_rn", "created_end_rn"
    )


def first_and_last_booked(batches: DataFrame) -> DataFrame:
    """Revenue of each order's first and last booking batch, picked by aggregation.

    ``min_by``/``max_by`` over a key that sorts NULL last replace the two row numberings, so
    the pick is a partial aggregate and a large order is never gathered into one task.
    """
    key = first_key("created_ts")
    return batches.groupBy(CN).agg(
        F.min_by("booked_revenue", key).cast(REVENUE_MONEY).alias("booked_revenue_at_booking"),
        F.max_by("booked_revenue", last_key("created_ts"))
        .cast(REVENUE_MONEY)
        .alias("booked_revenue_at_move_start"),
    )


def booked_revenue(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Booked revenue per order at first booking and at its last booking batch."""
    batches = batch_rollup(move_order, order_product, product_catalog).filter(
        F.col("booked_lines") > 0
    )
    return first_and_last_booked(batches)


def package_duration(move_order: DataFrame, order_product: DataFrame) -> DataFrame:
    """Longest billable duration among live quoted lines of each completed order."""
    t = LineTests()
    lines = order_lines(move_order, order_product).filter(t.package)
    return lines.groupBy(CN).agg(
        F.max("billable_duration").cast("decimal(9,2)").alias("billable_duration_calc")
    )


def legacy_lines(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Billable unquoted lines of completed legacy orders, one row per joined line."""
    lines = with_product(order_lines(move_order, order_product), product_catalog, "inner")
    return lines.filter(LineTests().legacy_line).select(
        CN,
        "order_product_uuid",
        "product_code",
        "unitprice",
        "pricing_strategy_code",
        "billable_duration",
        "family",
    )


def legacy_revenue(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Executed revenue of legacy orders that have no live quoted line."""
    rollup = order_line_rollup(move_order, order_product, product_catalog)
    return rollup.filter("has_legacy_revenue").select(
        CN, F.col("legacy_revenue").alias("executed_revenue")
    )


def current_revenue(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Executed revenue of completed orders from unquoted lines, hourly lines at package hours."""
    rollup = order_line_rollup(move_order, order_product, product_catalog)
    return rollup.filter(F.col("current_lines") > 0).select(
        CN, F.col("current_revenue").alias("executed_revenue")
    )


def combine_executed(rollup: DataFrame) -> DataFrame:
    """Current plus legacy revenue, grouped by the current side's confirmation number.

    This is a full outer join on the confirmation number grouped by the left key: an order
    found only in legacy revenue, and current revenue's NULL-number row, fall together into
    one row with a NULL number whose value is their total.
    """
    has_current = F.col("current_lines") > 0
    has_legacy = F.col("has_legacy_revenue")
    value = F.coalesce(F.col("current_revenue"), F.lit(0)) + F.coalesce(
        F.col("legacy_revenue"), F.lit(0)
    )
    return (
        rollup.filter(has_current | has_legacy)
        .select(F.when(has_current, F.col(CN)).alias(CN), value.alias("value"))
        .groupBy(CN)
        .agg(F.sum("value").cast(REVENUE_MONEY).alias("executed_revenue"))
    )


def executed_revenue(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Executed revenue per order: current plus legacy revenue."""
    return combine_executed(order_line_rollup(move_order, order_product, product_catalog))


def executed_revenue_corrected(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Executed revenue where legacy revenue replaces current revenue, legacy-only orders kept."""
    rollup = order_line_rollup(move_order, order_product, product_catalog)
    has_current = F.col("current_lines") > 0
    has_legacy = F.col("has_legacy_revenue")
    value = F.when(has_legacy, F.col("legacy_revenue")).otherwise(F.col("current_revenue"))
    return rollup.filter(F.col(CN).isNotNull() & (has_current | has_legacy)).select(
        CN, value.cast(REVENUE_MONEY).alias("executed_revenue")
    )


def legacy_booked_mask(move_order: DataFrame) -> DataFrame:
    """Per confirmation number: is booked revenue masked, and does legacy revenue apply."""
    cns = move_order.select(CN).filter(F.col(CN).isNotNull()).distinct()
    return cns.select(
        CN,
        is_masked_legacy(CN).alias("is_masked"),
        contains_ord(CN).alias("is_legacy_revenue"),
    )
