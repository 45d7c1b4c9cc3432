"""Customer cohorts: who orders again in the months after a first completed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions import month_start
from ordertrail.operators.rollups import COMPLETED
from ordertrail.operators.snapshots import latest_versions

RETENTION_SQL = """
WITH latest AS (
    SELECT DISTINCT order_sfid, order_status, account_sfid, created_ts FROM move_order
    QUALIFY rank() OVER (PARTITION BY order_sfid ORDER BY system_updated_ts DESC) = 1
), used AS (
    SELECT account_sfid, date_trunc('month', created_ts)::date AS month,
        min(date_trunc('month', created_ts)::date) OVER (PARTITION BY account_sfid) AS cohort_month
    FROM latest WHERE order_status = 'COMPLETED' AND account_sfid IS NOT NULL
), size AS (
    SELECT cohort_month, count(DISTINCT account_sfid) AS cohort_size FROM used GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month)::int AS months_since, cohort_size,
    count(DISTINCT account_sfid) AS customers, count(*) AS orders, count(DISTINCT account_sfid) / cohort_size AS retention
FROM used JOIN size USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""


def customer_retention(move_order: DataFrame) -> DataFrame:
    """Customers and orders per month of first completed order and months since then.

    Only the newest version of an order counts. Orders are reduced to one row per customer and
    month before a customer's months are compared, so a customer with very many orders is no burden.
    """
    latest = latest_versions(move_order, "order_sfid", ["order_sfid", "order_status", "account_sfid", "created_ts"])
    used = latest.filter((F.col("order_status") == COMPLETED) & F.col("account_sfid").isNotNull())
    months = used.groupBy("account_sfid", month_start("created_ts").alias("month")).agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("account_sfid"))
    months = months.withColumn("cohort_month", first)
    since = F.months_between("month", "cohort_month").cast("int")
    cells = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")
    )
    # Every customer orders in the month of the first order: the largest cell is the whole cohort.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders",
        (F.col("customers") / size).alias("retention"),
    )
