"""Streaming versions of the rollups and snapshots, each fed by one raw table as a stream.

Every job reads its feed from the raw table's location (a folder that receives new files, or
a single file), keeps its checkpoint and result table under the given folder, and returns the
result table once all available input has been processed. Running it again with the same
folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.functions import minutes_between
from ordertrail.operators.lines import CN, order_lines
from ordertrail.operators.payments import DEPOSIT, REFUND, kept_customer_payments
from ordertrail.operators.rollups import MONEY, TRANSIT
from ordertrail.operators.slots import KEPT_SLOT_STATUSES
from ordertrail.sources.raw import read_raw
from ordertrail.sources.schemas import MOVE_ORDER, ORDER_PRODUCT
from ordertrail.streaming.upserts import (
    newest_version,
    raw_stream,
    replace_keys,
    result,
    run_upserts,
    typed,
)

PAYMENTS = T.StructType(
    [
        T.StructField(CN, T.StringType()),
        T.StructField("total_amount", T.DecimalType(38, 2)),
        T.StructField("deposit_amount", T.DecimalType(38, 2)),
        T.StructField("refund_amount", T.DecimalType(38, 2)),
        T.StructField("number_of_refunds", T.LongType()),
        T.StructField("total_amount_without_refunds", T.DecimalType(38, 2)),
        T.StructField("deposit_ts", T.TimestampNTZType()),
    ]
)

STAFFING = T.StructType(
    [
        T.StructField(CN, T.StringType()),
        T.StructField("number_of_pros_actual", T.LongType()),
        T.StructField("number_of_driver_pros_actual", T.LongType()),
        T.StructField("number_of_labor_pros_actual", T.LongType()),
        T.StructField("total_minutes_worked", T.LongType()),
        T.StructField("transit_minutes_worked", T.LongType()),
    ]
)

REVIEWS = T.StructType(
    [
        T.StructField(CN, T.StringType()),
        T.StructField("order_review_score", T.DoubleType()),
        T.StructField("number_of_order_reviews", T.LongType()),
    ]
)

DAILY = T.StructType(
    [
        T.StructField("processed_date", T.DateType()),
        T.StructField("payments", T.LongType()),
        T.StructField("total_amount", T.DecimalType(38, 2)),
    ]
)


def _paths(work: str) -> tuple[str, str]:
    return f"{work}/table", f"{work}/checkpoint"


def payments_stream_rollup(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-order customer payment totals from the transaction feed; orders read as a table."""
    table, checkpoint = _paths(work)
    orders = read_raw(spark, raw_dir).move_order.select(F.col("order_code").alias("order_uuid"), CN)
    kept = kept_customer_payments(raw_stream(spark, raw_dir, "payment_txn", files_per_batch))
    desc, amount = F.col("description"), F.col("amount")
    rollup = kept.join(orders, "order_uuid", "inner").groupBy(CN).agg(
        F.sum(amount).alias("total_amount"),
        F.sum(F.when(desc == DEPOSIT, amount)).alias("deposit_amount"),
        F.sum(F.when(desc == REFUND, amount)).alias("refund_amount"),
        F.count(F.when(desc == REFUND, amount)).alias("number_of_refunds"),
        F.sum(F.when(desc != REFUND, amount)).alias("total_amount_without_refunds"),
        F.min(F.when(desc == DEPOSIT, F.col("processed_ts"))).alias("deposit_ts"),
    )
    run_upserts(typed(rollup, PAYMENTS), PAYMENTS, [CN], replace_keys([CN]), table, checkpoint)
    return result(spark, table, PAYMENTS)


def daily_payments_stream(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily kept customer payments by processing day; late rows update their day.

    No watermark: a row arriving months late still counts, and the state holds one small row
    per calendar day.
    """
    table, checkpoint = _paths(work)
    orders = read_raw(spark, raw_dir).move_order.select(F.col("order_code").alias("order_uuid"))
    kept = kept_customer_payments(raw_stream(spark, raw_dir, "payment_txn", files_per_batch))
    daily = (
        kept.join(orders, "order_uuid", "inner")
        .groupBy(F.to_date("processed_ts").alias("processed_date"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("total_amount"))
    )
    run_upserts(typed(daily, DAILY), DAILY, ["processed_date"], replace_keys(["processed_date"]), table, checkpoint)
    return result(spark, table, DAILY)


def slot_minutes_stream(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Per-order actual staffing from the job-slot feed; orders and lines read as tables."""
    table, checkpoint = _paths(work)
    r = read_raw(spark, raw_dir)
    lines = order_lines(r.move_order, r.order_product).select(CN, "order_product_uuid", "product_code")
    slots = raw_stream(spark, raw_dir, "job_slot", files_per_batch).filter(
        F.col("job_slot_status").isin(*KEPT_SLOT_STATUSES)
    )
    minutes = minutes_between("clock_in_ts", "clock_out_ts")
    worked = (
        slots.select("order_product_uuid", minutes.alias("minutes_worked"))
        .filter(F.col("minutes_worked") > 0)
        .join(lines, "order_product_uuid", "inner")
    )
    code = F.col("product_code")
    rollup = worked.groupBy(CN).agg(
        F.count(F.lit(1)).alias("number_of_pros_actual"),
        F.count_if(code == TRANSIT).alias("number_of_driver_pros_actual"),
        F.count_if(code != TRANSIT).alias("number_of_labor_pros_actual"),
        F.sum("minutes_worked").alias("total_minutes_worked"),
        F.sum(F.when(code == TRANSIT, F.col("minutes_worked"))).alias("transit_minutes_worked"),
    )
    run_upserts(typed(rollup, STAFFING), STAFFING, [CN], replace_keys([CN]), table, checkpoint)
    return result(spark, table, STAFFING)


def review_stream_scores(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Review score and count per confirmation number from the review feed."""
    table, checkpoint = _paths(work)
    reviews = raw_stream(spark, raw_dir, "order_review", files_per_batch)
    rollup = reviews.groupBy(F.col("order_code").alias(CN)).agg(
        F.avg("rating").alias("order_review_score"),
        F.count(F.lit(1)).alias("number_of_order_reviews"),
    )
    run_upserts(typed(rollup, REVIEWS), REVIEWS, [CN], replace_keys([CN]), table, checkpoint)
    return result(spark, table, REVIEWS)


def order_change_stream(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Current-state orders maintained from the order-version feed."""
    table, checkpoint = _paths(work)
    versions = raw_stream(spark, raw_dir, "move_order", files_per_batch)
    run_upserts(versions, MOVE_ORDER, ["order_sfid"], newest_version("order_sfid"), table, checkpoint, "append")
    return result(spark, table, MOVE_ORDER)


def line_change_stream(spark: SparkSession, raw_dir: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Current-state order lines maintained from the line-version feed."""
    table, checkpoint = _paths(work)
    versions = raw_stream(spark, raw_dir, "order_product", files_per_batch)
    run_upserts(versions, ORDER_PRODUCT, ["order_product_sfid"], newest_version("order_product_sfid"), table, checkpoint, "append")
    return result(spark, table, ORDER_PRODUCT)
