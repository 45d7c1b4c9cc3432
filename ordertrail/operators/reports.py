"""Reports built on the order operators: by month, by market, by partner and per order.

Several reports share an order set: confirmation numbers (non-NULL) that have both booked
revenue and a booked schedule, i.e. the orders that reach the fact table. Each counts once,
whatever its package lines or stored versions, so these reports aggregate per-order rollups
(one row per order) rather than fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import minutes_between, month_start
from ordertrail.operators import adjustments, markets, payments, revenue, schedule, slots, snapshots
from ordertrail.operators.lines import CN, order_lines, with_product
from ordertrail.operators.orders import order_rollup
from ordertrail.operators.rollups import MONEY, REVENUE_MONEY


def order_months(move_order: DataFrame) -> DataFrame:
    """Each confirmation number's month: that of the earliest created_ts of its order rows."""
    return move_order.filter(F.col(CN).isNotNull()).groupBy(CN).agg(
        month_start(F.min("created_ts")).alias("created_month")
    )


def order_status_by_month(move_order: DataFrame) -> DataFrame:
    """Current-state orders per creation month and status as stored."""
    current = snapshots.latest_versions(move_order, "order_sfid", ["created_ts", "order_status"])
    return current.groupBy(
        month_start("created_ts").alias("created_month"), F.col("order_status")
    ).agg(F.count(F.lit(1)).alias("orders"))


def cancellation_breakdown(move_order: DataFrame) -> DataFrame:
    """Cancelled current-state orders by cancellation type and reason, as stored."""
    columns = ["order_status", "cancellation_type", "cancellation_reason"]
    current = snapshots.latest_versions(move_order, "order_sfid", columns)
    return (
        current.filter(F.col("order_status") == "CANCELLED")
        .groupBy("cancellation_type", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def refund_summary_by_month(payment_txn: DataFrame, move_order: DataFrame) -> DataFrame:
    """Kept customer payments and refunds per month of processing.

    A payment matching two order rows counts twice; partial sums per (order code, month) are
    joined to the order rows, so the join never sees more than one row per code and month.
    """
    kept = payments.kept_customer_payments(payment_txn)
    desc = F.col("description")
    partials = kept.groupBy("order_uuid", month_start("processed_ts").alias("processed_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(desc == "Refund", F.col("amount"))).alias("refund_amount"),
        F.count(F.when(desc == "Refund", F.col("amount"))).alias("refunds"),
    )
    orders = move_order.select(F.col("order_code").alias("order_uuid"))
    return (
        partials.join(orders, "order_uuid", "inner")
        .groupBy("processed_month")
        .agg(
            F.sum("payments").cast("long").alias("payments"),
            F.sum("total_amount").cast(MONEY).alias("total_amount"),
            F.sum("refund_amount").cast(MONEY).alias("refund_amount"),
            F.sum("refunds").cast("long").alias("refunds"),
        )
    )


def revenue_by_market_month(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Booked and executed revenue per start market and order-creation month."""
    orders = order_rollup(move_order, order_product, product_catalog)
    start = markets.order_markets(move_order, order_product).select(CN, "start_market_code")
    rows = orders.join(order_months(move_order), CN, "left").join(start, CN, "left")
    return rows.groupBy("start_market_code", "created_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("booked_revenue_at_booking").cast(REVENUE_MONEY).alias("booked_at_booking"),
        F.sum("booked_revenue_at_move_start").cast(REVENUE_MONEY).alias("booked_at_move_start"),
        F.sum("executed_revenue").cast(REVENUE_MONEY).alias("executed_revenue"),
    )


def booked_vs_executed_gap(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Per reported order, executed revenue against revenue booked at the last batch."""
    rows = order_rollup(move_order, order_product, product_catalog)
    return rows.select(
        CN,
        "booked_revenue_at_move_start",
        "executed_revenue",
        (F.col("executed_revenue") - F.col("booked_revenue_at_move_start"))
        .cast(REVENUE_MONEY)
        .alias("revenue_gap"),
    )


def schedule_adherence(
    move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Minutes between the booked start and the first clock-in of an assigned slot, per order."""
    times = schedule.booked_times(move_order, order_product, product_catalog).filter(
        F.col(CN).isNotNull()
    )
    pairs = slots.slot_pairs(move_order, order_product, job_slot)
    first_in = (
        pairs.filter((F.col("job_slot_status") == "Assigned") & F.col("clock_in_ts").isNotNull())
        .groupBy(CN)
        .agg(F.min("clock_in_ts").alias("first_clock_in"))
    )
    rows = times.join(first_in, CN, "inner")
    return rows.select(
        CN,
        F.col("booked_start_time_at_move_start").alias("booked_start"),
        "first_clock_in",
        minutes_between("booked_start_time_at_move_start", "first_clock_in").alias(
            "start_delay_minutes"
        ),
    )


def staffing_gap(
    move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Slots actually worked against workers booked, per order."""
    booked = adjustments.booked_staffing(move_order, order_product, product_catalog).filter(
        F.col(CN).isNotNull()
    )
    actual = slots.actual_staffing(move_order, order_product, job_slot).select(
        CN, "number_of_pros_actual"
    )
    rows = booked.join(actual, CN, "left")
    return rows.select(
        CN,
        "number_of_pros_booked",
        "number_of_pros_actual",
        (F.col("number_of_pros_actual") - F.col("number_of_pros_booked")).alias("staffing_gap"),
    )


def order_margin(
    move_order: DataFrame,
    order_product: DataFrame,
    product_catalog: DataFrame,
    job_slot: DataFrame,
    payment_txn: DataFrame,
) -> DataFrame:
    """Executed revenue minus processed payouts to workers, per order."""
    executed = revenue.executed_revenue(move_order, order_product, product_catalog).filter(
        F.col(CN).isNotNull()
    )
    payouts = payments.worker_payouts(move_order, order_product, job_slot, payment_txn).filter(
        F.col(CN).isNotNull()
    )
    rows = executed.join(payouts, CN, "full")
    margin = F.coalesce(F.col("executed_revenue"), F.lit(0)) - F.coalesce(
        F.col("pro_payment_total"), F.lit(0)
    )
    return rows.select(
        CN, "executed_revenue", "pro_payment_total", margin.cast(REVENUE_MONEY).alias("margin")
    )


def partner_revenue(
    move_order: DataFrame,
    order_product: DataFrame,
    product_catalog: DataFrame,
    partner_account: DataFrame,
) -> DataFrame:
    """Reported orders and their revenue per referral partner, with the partner's name.

    One partner holds about a third of partner orders; the grouping is a partial aggregate and
    the partner table is a broadcast dimension, so that partner is never gathered.
    """
    orders = order_rollup(move_order, order_product, product_catalog)
    pairs = (
        move_order.filter(F.col("affiliated_partner_sfid").isNotNull())
        .select(CN, "affiliated_partner_sfid")
        .distinct()
    )
    names = partner_account.select(
        F.col("account_sfid").alias("affiliated_partner_sfid"), F.col("name").alias("partner_name")
    )
    rows = pairs.join(orders, CN, "inner")
    per_partner = rows.groupBy("affiliated_partner_sfid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("booked_revenue_at_booking").cast(REVENUE_MONEY).alias("booked_at_booking"),
        F.sum("executed_revenue").cast(REVENUE_MONEY).alias("executed_revenue"),
    )
    return per_partner.join(names, "affiliated_partner_sfid", "left").select(
        "affiliated_partner_sfid", "partner_name", "orders", "booked_at_booking", "executed_revenue"
    )


def damage_rate_by_market(
    move_order: DataFrame, order_product: DataFrame, support_case: DataFrame
) -> DataFrame:
    """Per start market: orders, orders with live damage claims and damage paid out."""
    start = markets.order_markets(move_order, order_product).select(CN, "start_market_code")
    sfids = move_order.filter(F.col(CN).isNotNull()).select(CN, "order_sfid").distinct()
    damage = adjustments.damage_claims(support_case, order_product)
    per_order = (
        sfids.join(damage, "order_sfid", "inner")
        .groupBy(CN)
        .agg(F.sum("damage_amount").alias("damage_amount"), F.lit(True).alias("has_damage"))
    )
    rows = start.join(per_order, CN, "left")
    return rows.groupBy("start_market_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("has_damage")).alias("orders_with_damage"),
        F.sum("damage_amount").cast(MONEY).alias("damage_amount"),
    )


def review_score_by_market(
    move_order: DataFrame, order_product: DataFrame, order_review: DataFrame
) -> DataFrame:
    """Review volume and mean rating per start market, for reviews matching an order exactly."""
    start = markets.order_markets(move_order, order_product).select(CN, "start_market_code")
    per_code = order_review.groupBy(F.col("order_code").alias(CN)).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    )
    rows = per_code.join(start, CN, "inner")
    per_market = rows.groupBy("start_market_code").agg(
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum("rated").cast("long").alias("rated_reviews"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return per_market.select(
        "start_market_code",
        "reviews",
        "rated_reviews",
        F.when(F.col("rated_reviews") > 0, F.col("rating_sum") / F.col("rated_reviews"))
        .cast("double")
        .alias("mean_rating"),
    )


def promo_usage_by_month(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Orders using promo codes, promo count and amount per order-creation month."""
    promos = adjustments.promotions(move_order, order_product, product_catalog).filter(
        F.col(CN).isNotNull()
    )
    rows = promos.join(order_months(move_order), CN, "left")
    return rows.groupBy("created_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("number_of_promos").cast("long").alias("promos"),
        F.sum("promo_amount").cast(MONEY).alias("promo_amount"),
    )


def package_mix_by_month(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Package lines and distinct orders per package product and month the line was booked."""
    lines = with_product(order_lines(move_order, order_product), product_catalog, "inner").filter(
        (F.col("family") == "Package") & (F.col("order_product_status") != "REMOVED")
    )
    return lines.groupBy("product_code", month_start("created_ts").alias("created_month")).agg(
        F.count(F.lit(1)).alias("package_lines"),
        F.count_distinct(CN).alias("orders"),
    )


def pro_activity(job_slot: DataFrame, payment_txn: DataFrame) -> DataFrame:
    """Per worker: slots with positive minutes, minutes worked and processed payouts."""
    per_slot = (
        payment_txn.filter(F.col("processed_ts").isNotNull())
        .groupBy("job_slot_sfid")
        .agg(F.sum("amount").alias("payout"))
    )
    minutes = minutes_between("clock_in_ts", "clock_out_ts")
    rows = (
        job_slot.filter(F.col("pro_sfid").isNotNull())
        .select("pro_sfid", "job_slot_sfid", minutes.alias("minutes"))
        .join(per_slot, "job_slot_sfid", "left")
    )
    worked = F.col("minutes") > 0
    return rows.groupBy("pro_sfid").agg(
        F.count_if(worked).alias("slots_worked"),
        F.sum(F.when(worked, F.col("minutes"))).cast("long").alias("minutes_worked"),
        F.sum("payout").cast(MONEY).alias("payout_total"),
    )
