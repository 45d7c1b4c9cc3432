"""Month-end balances: what customers owe for finished moves, and payments held for unbilled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions import month_start
from ordertrail.operators.adjustments import promotions
from ordertrail.operators.lines import CN
from ordertrail.operators.payments import kept_customer_payments
from ordertrail.operators.revenue import executed_revenue_corrected
from ordertrail.operators.rollups import MONEY, REVENUE_MONEY
from ordertrail.operators.schedule import booked_times
from ordertrail.operators.snapshots import line_snapshot_latest, order_snapshot_latest


def _zero(column: str) -> F.Column:
    return F.coalesce(column, F.lit(0))


def account_entries(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame, payment_txn: DataFrame
) -> DataFrame:
    """``billed`` and ``received`` per confirmation number and month.

    A move is billed its executed revenue and promotions when its booked window ends. Orders that
    are billed without such a time are left out with their payments.
    """
    orders, lines = order_snapshot_latest(move_order), line_snapshot_latest(order_product)
    bills = (
        executed_revenue_corrected(orders, lines, product_catalog)
        .filter(F.col(CN).isNotNull())
        .join(promotions(orders, lines, product_catalog), CN, "left")
        .join(booked_times(orders, lines, product_catalog), CN, "left")
        .select(
            CN,
            month_start("booked_end_time_at_move_start").alias("month_start"),
            (_zero("executed_revenue") + _zero("promo_amount")).cast(REVENUE_MONEY).alias("billed"),
            F.lit(0).cast(MONEY).alias("received"),
        )
    )
    undated = bills.filter(F.col("month_start").isNull()).select(CN)
    paid = (
        kept_customer_payments(payment_txn)
        .distinct()
        .groupBy("order_uuid", month_start("processed_ts").alias("month_start"))
        .agg(F.sum("amount").alias("amount"))
        .join(orders.select(CN, F.col("order_code").alias("order_uuid")), "order_uuid")
        .filter(F.col(CN).isNotNull())
        .select(CN, "month_start", F.lit(0).cast(REVENUE_MONEY).alias("billed"), _zero("amount").cast(MONEY).alias("received"))
    )
    entries = bills.filter(F.col("month_start").isNotNull()).unionByName(paid.join(undated, CN, "left_anti").select(*bills.columns))
    return entries.groupBy(CN, "month_start").agg(F.sum("billed").alias("billed"), F.sum("received").alias("received"))


def balances(entries: DataFrame) -> DataFrame:
    """Totals per month from the first entry to the last, with what is owed and held at its end.

    An order changes the totals only in months in which it has entries: by how much its balance
    above zero, and below zero, differs from before. Summed up over the months these changes give
    the totals, without a row for every order and month.
    """
    so_far = Window.partitionBy(CN).orderBy("month_start")
    balance = F.sum(F.col("billed") - F.col("received")).over(so_far)
    rows = entries.withColumn("balance", balance).withColumn("before", F.coalesce(F.lag("balance").over(so_far), F.lit(0)))
    zero = F.lit(0)
    months = rows.groupBy("month_start").agg(
        F.sum("billed").alias("billed"),
        F.sum("received").alias("received"),
        F.sum(F.greatest("balance", zero) - F.greatest("before", zero)).alias("owed"),
        F.sum(F.least("before", zero) - F.least("balance", zero)).alias("held"),
    )
    # From here on there is one row per month.
    span = months.agg(F.sequence(F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")).alias("m"))
    every = span.select(F.explode("m").alias("month_start")).join(months, "month_start", "left")
    to_here = Window.partitionBy(F.lit(0)).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return every.select(
        "month_start",
        _zero("billed").cast(REVENUE_MONEY).alias("billed"),
        _zero("received").cast(MONEY).alias("received"),
        F.coalesce(F.sum("owed").over(to_here), zero).cast(REVENUE_MONEY).alias("receivables"),
        F.coalesce(F.sum("held").over(to_here), zero).cast(REVENUE_MONEY).alias("payments_held"),
    )


def month_end_balances(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame, payment_txn: DataFrame
) -> DataFrame:
    """What was billed and received each month, what customers owed at its end, and what was held."""
    return balances(account_entries(move_order, order_product, product_catalog, payment_txn))
