"""Reconcile the fact table with its source: orders that it leaves out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.lines import CN
from ordertrail.operators.payments import kept_customer_payments
from ordertrail.operators.rollups import MONEY, LineTests, joined_lines

OMISSIONS_SQL = """
WITH line AS (
    SELECT o.confirmation_number AS cn,
        p.package_quote_uuid IS NULL AND c.family NOT IN ('Reduction', 'Tip') AS booked,
        p.start_ts IS NOT NULL AND c.family NOT IN ('Reduction', 'Tip') AS scheduled
    FROM move_order o JOIN order_product p USING (order_sfid) LEFT JOIN product_catalog c USING (product_code)
), number AS (
    SELECT cn, coalesce(bool_or(booked), false) AS booked, coalesce(bool_or(scheduled), false) AS scheduled
    FROM line WHERE cn IS NOT NULL GROUP BY cn
), state AS (
    SELECT order_sfid, max_by(order_status, system_updated_ts) AS order_status,
        bool_or(confirmation_number IS NOT NULL) AS has_confirmation_number,
        coalesce(bool_or(booked), false) AS has_booked_revenue,
        coalesce(bool_or(scheduled), false) AS has_booked_times,
        coalesce(bool_or(booked AND scheduled), false) AS in_facts
    FROM (SELECT order_sfid, confirmation_number, system_updated_ts, coalesce(order_status, '') AS order_status FROM move_order)
    LEFT JOIN number ON cn = confirmation_number GROUP BY order_sfid
), paid AS (
    SELECT order_sfid, sum(amount)::decimal(38, 2) AS amount
    FROM (SELECT DISTINCT order_sfid, order_code AS order_uuid FROM move_order)
    JOIN (SELECT DISTINCT * FROM payment_txn) USING (order_uuid)
    WHERE processed_ts IS NOT NULL AND lower(description) NOT LIKE '%tip%' GROUP BY order_sfid
)
SELECT order_sfid, nullif(order_status, '') AS order_status, has_confirmation_number,
    order_sfid IN (SELECT order_sfid FROM order_product) AS has_line,
    has_booked_revenue, has_booked_times, amount AS missing_payments
FROM state LEFT JOIN paid USING (order_sfid) WHERE NOT in_facts
"""


def order_fact_omissions(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame, payment_txn: DataFrame
) -> DataFrame:
    """Orders of which no version reaches the fact table, what each lacks, and its customer payments.

    A version reaches the table if its confirmation number has both booked revenue and a booked
    schedule. Payments are those that the fact table would count; a repeated row counts once, and
    so does a payment that several versions of the order refer to.
    """
    t = LineTests()
    numbers = (
        joined_lines(move_order, order_product, product_catalog)
        .filter(F.col(CN).isNotNull())
        .groupBy(CN)
        .agg(F.coalesce(F.bool_or(t.booked), F.lit(False)).alias("booked"), F.coalesce(F.bool_or(t.scheduled), F.lit(False)).alias("scheduled"))
    )

    def any_version(test: F.Column) -> F.Column:
        return F.coalesce(F.bool_or(test), F.lit(False))

    orders = move_order.select("order_sfid", CN, "order_status", "system_updated_ts").join(numbers, CN, "left")
    omitted = (
        orders.groupBy("order_sfid")
        .agg(
            F.max_by("order_status", "system_updated_ts").alias("order_status"),
            F.bool_or(F.col(CN).isNotNull()).alias("has_confirmation_number"),
            any_version(F.col("booked")).alias("has_booked_revenue"),
            any_version(F.col("scheduled")).alias("has_booked_times"),
            any_version(F.col("booked") & F.col("scheduled")).alias("in_facts"),
        )
        .filter(~F.col("in_facts"))
    )
    with_lines = order_product.select("order_sfid").distinct().withColumn("has_line", F.lit(True))
    paid_codes = kept_customer_payments(payment_txn).distinct().groupBy("order_uuid").agg(F.sum("amount").alias("amount"))
    codes = move_order.select("order_sfid", F.col("order_code").alias("order_uuid")).distinct()
    paid = codes.join(paid_codes, "order_uuid").groupBy("order_sfid").agg(F.sum("amount").cast(MONEY).alias("missing_payments"))
    return (
        omitted.join(with_lines, "order_sfid", "left")
        .join(paid, "order_sfid", "left")
        .select(
            "order_sfid", "order_status", "has_confirmation_number",
            F.coalesce("has_line", F.lit(False)).alias("has_line"),
            "has_booked_revenue", "has_booked_times", "missing_payments",
        )
    )
