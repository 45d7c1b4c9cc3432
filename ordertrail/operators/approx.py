"""Approximate rollups: distinct counts with HyperLogLog++, quantiles with Greenwald-Khanna.

Both sketches merge across partitions (partial aggregation), so a group of any size costs one
sketch per task, never a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import minutes_between, month_start
from ordertrail.operators import markets, slots
from ordertrail.operators.lines import CN
from ordertrail.operators.orders import order_rollup
from ordertrail.operators.reports import order_months

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most 1/10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_customers_by_market_month(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Orders and approximate distinct customers per start market and creation month."""
    start = markets.order_markets(move_order, order_product).select(CN, "start_market_code")
    orders = (
        order_rollup(move_order, order_product, product_catalog)
        .select(CN)
        .join(order_months(move_order), CN, "left")
        .join(start, CN, "left")
    )
    # An order has one row of its own, which counts it. Counting distinct orders beside the sketch
    # would keep a sketch for each order.
    accounts = move_order.select(CN, "account_sfid", F.lit(0).alias("own"))
    own = move_order.select(CN).distinct().select(CN, F.lit(None).cast("string").alias("account_sfid"), F.lit(1).alias("own"))
    rows = orders.join(accounts.unionByName(own), CN)
    return rows.groupBy("start_market_code", "created_month").agg(
        F.sum("own").alias("orders"),
        F.approx_count_distinct("account_sfid", DISTINCT_RSD).alias("approx_customers"),
    )


def approx_distinct_pros_by_month(job_slot: DataFrame) -> DataFrame:
    """Worked slots and approximate distinct workers per month of clock-in."""
    worked = job_slot.filter(
        F.col("pro_sfid").isNotNull() & (minutes_between("clock_in_ts", "clock_out_ts") > 0)
    )
    return worked.groupBy(month_start("clock_in_ts").alias("clock_in_month")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.approx_count_distinct("pro_sfid", DISTINCT_RSD).alias("approx_pros"),
    )


def approx_minutes_quantiles_by_market(
    move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame
) -> DataFrame:
    """Approximate median and 90th percentile of minutes worked per slot, per start market."""
    pairs = slots.slot_pairs(move_order, order_product, job_slot).filter(F.col("minutes_worked") > 0)
    start = markets.order_markets(move_order, order_product).select(CN, "start_market_code")
    rows = pairs.select(CN, "minutes_worked").join(start, CN, "left")
    q = F.percentile_approx("minutes_worked", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("start_market_code").agg(
        F.count(F.lit(1)).alias("slots"), q.alias("q")
    ).select(
        "start_market_code",
        "slots",
        F.col("q")[0].cast("long").alias("p50_minutes"),
        F.col("q")[1].cast("long").alias("p90_minutes"),
    )


def approx_top_products(order_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent product codes on order lines, with their line counts.

    Product codes come from a small catalog, so exact counts cost no more than a sketch:
    a partial aggregate leaves one row per code and task, and the top ``k`` is taken from the
    per-code totals.
    """
    counts = (
        order_product.filter(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
    )
    return counts.orderBy(F.desc("approx_lines"), F.asc("product_code")).limit(k)
