"""Customer payments per order and payouts to workers.

Transactions are reduced before they are joined: customer payments to one row per
``order_uuid``, payouts to one row per slot, then per line and per order. Sums and counts add
up exactly across the joins (each joined row contributes its partial once per matching row),
and a hot order or slot never reaches a join with more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.lines import CN
from ordertrail.operators.rollups import MONEY

DEPOSIT = "Deposit"
REFUND = "Refund"


def kept_customer_payments(payment_txn: DataFrame) -> DataFrame:
    """Processed customer transactions whose lower-cased description does not contain 'tip'.

    A NULL description fails the test, and so does 'Multiple charges'.
    """
    return payment_txn.filter(
        F.col("processed_ts").isNotNull() & ~F.lower(F.col("description")).like("%tip%")
    )


def payments_by_order_code(kept: DataFrame) -> DataFrame:
    """Partial payment measures per ``order_uuid``."""
    desc = F.col("description")
    amount = F.col("amount")
    return kept.groupBy("order_uuid").agg(
        F.sum(amount).alias("total_amount"),
        F.sum(F.when(desc == DEPOSIT, amount)).alias("deposit_amount"),
        F.sum(F.when(desc == REFUND, amount)).alias("refund_amount"),
        F.count(F.when(desc == REFUND, amount)).alias("number_of_refunds"),
        F.sum(F.when(desc != REFUND, amount)).alias("total_amount_without_refunds"),
        F.min(F.when(desc == DEPOSIT, F.col("processed_ts"))).alias("deposit_ts"),
    )


def payments_per_order(partials: DataFrame, move_order: DataFrame) -> DataFrame:
    """Roll partial measures per ``order_uuid`` up to confirmation numbers."""
    orders = move_order.select(F.col("order_code").alias("order_uuid"), CN)
    joined = partials.join(orders, "order_uuid", "inner")
    return joined.groupBy(CN).agg(
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.sum("deposit_amount").cast(MONEY).alias("deposit_amount"),
        F.sum("refund_amount").cast(MONEY).alias("refund_amount"),
        F.sum("number_of_refunds").cast("long").alias("number_of_refunds"),
        F.sum("total_amount_without_refunds").cast(MONEY).alias("total_amount_without_refunds"),
        F.min("deposit_ts").alias("deposit_ts"),
    )


def customer_payments(payment_txn: DataFrame, move_order: DataFrame) -> DataFrame:
    """Payment totals per order: total, deposits, refunds and first deposit time."""
    return payments_per_order(payments_by_order_code(kept_customer_payments(payment_txn)), move_order)


def worker_payouts(
    move_order: DataFrame, order_product: DataFrame, job_slot: DataFrame, payment_txn: DataFrame
) -> DataFrame:
    """Processed payouts per order through its lines' slots (joined by line sfid).

    Every description counts, tips and reversals included. A group reduced before a join exists
    only if it has rows, so an order whose payouts all lack an amount still gets a row, with a
    NULL total.
    """
    per_slot = (
        payment_txn.filter(F.col("processed_ts").isNotNull())
        .groupBy("job_slot_sfid")
        .agg(F.sum("amount").alias("amount"))
    )
    per_line = (
        job_slot.select("job_slot_sfid", "order_product_sfid")
        .join(per_slot, "job_slot_sfid", "inner")
        .groupBy("order_product_sfid")
        .agg(F.sum("amount").alias("amount"))
    )
    per_order = (
        order_product.select("order_product_sfid", "order_sfid")
        .join(per_line, "order_product_sfid", "inner")
        .groupBy("order_sfid")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        move_order.select("order_sfid", CN)
        .join(per_order, "order_sfid", "inner")
        .groupBy(CN)
        .agg(F.sum("amount").cast(MONEY).alias("pro_payment_total"))
    )
