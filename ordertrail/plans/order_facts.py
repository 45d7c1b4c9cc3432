"""The 55-column order fact table.

One row per stored order version with a confirmation number that has markets, booked revenue
and a booked schedule, repeated once per live package line of its order. The plan is organized
by grain rather than by column group:

- one conditional aggregate over order lines, per booking batch, then one aggregate over the
  batches of each order give executed revenue, booked crew, promos, and booked revenue and
  schedule of the first and the last batch (``min_by``/``max_by``, no window);
- slots, payments, payouts, reviews, damage and appeasements are each reduced to one row per
  key before they are joined;
- the order rows are shuffled once by ``order_sfid`` (damage, appeasements) and once by
  confirmation number; every rollup is already partitioned by its key, so the chained joins
  add no further exchanges;
- packages, which multiply rows, are joined last, and the small market and partner tables are
  broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import is_masked_legacy
from ordertrail.operators.adjustments import (
    appeasements,
    damage_claims,
    damage_claims_corrected,
    order_packages,
    order_packages_latest,
    order_reviews,
)
from ordertrail.operators.lines import CN
from ordertrail.operators.markets import order_markets, order_markets_first_last, with_market_names
from ordertrail.operators.orders import order_rollup
from ordertrail.operators.payments import customer_payments, worker_payouts
from ordertrail.operators.revenue import executed_revenue_corrected
from ordertrail.operators.slots import (
    actual_times_corrected,
    slot_pairs,
    staffing_from_pairs,
    times_from_top_slots,
    top_slots,
)
from ordertrail.sources.raw import RawTables

FACT_COLUMNS = (
    "confirmation_number", "order_code", "order_sfid", "start_market_code", "start_market_name",
    "end_market_code", "end_market_name", "is_guaranteed", "executed_revenue", "currency",
    "order_status", "booked_revenue_at_booking", "booked_revenue_at_move_start", "package_code",
    "package_name", "is_longdistance", "affiliated_partner_code", "affiliated_partner_sfid",
    "affiliated_partner_name", "account_sfid", "account_uuid", "booked_start_time_at_booking",
    "booked_end_time_at_booking", "booked_start_time_at_move_start",
    "booked_end_time_at_move_start", "actual_start_time_ts", "actual_end_time_ts",
    "number_of_pros_booked", "number_of_driver_pros_booked", "number_of_labor_pros_booked",
    "number_of_pros_actual", "number_of_driver_pros_actual", "number_of_labor_pros_actual",
    "total_minutes_worked", "transit_minutes_worked", "payment_amount", "payment_currency",
    "deposit_amount", "deposit_ts", "total_discount_ammount", "number_of_discounts",
    "promo_amount", "number_of_promos", "appeasement_count", "appeasement_amount",
    "cancellation_reason", "cancellation_type", "order_review_score", "number_of_order_reviews",
    "pro_payment_total", "number_of_damage_claims", "damage_amount", "created_ts",
    "modified_at_ts", "etl_updated_ts",
)

CURRENCY = "USD"


def slot_measures(raw: RawTables, corrected: bool = False) -> tuple[DataFrame, DataFrame]:
    """Actual times and actual staffing per confirmation number, from one slot join."""
    pairs = slot_pairs(raw.move_order, raw.order_product, raw.job_slot)
    if corrected:
        times = actual_times_corrected(raw.move_order, raw.order_product, raw.job_slot)
    else:
        times = times_from_top_slots(top_slots(pairs))
    return times, staffing_from_pairs(pairs)


def payment_measures(raw: RawTables) -> DataFrame:
    pay = customer_payments(raw.payment_txn, raw.move_order)
    return pay.select(
        CN,
        F.round("total_amount", 2).alias("payment_amount"),
        "deposit_amount",
        "deposit_ts",
        F.col("refund_amount").alias("total_discount_ammount"),
        F.col("number_of_refunds").alias("number_of_discounts"),
    )


def run_timestamp(run_ts: dt.datetime | None) -> Column:
    """The stamp of this run: ``run_ts`` if given, else the present time in UTC."""
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_ts).cast("timestamp_ntz")


def order_fact_table(
    raw: RawTables, run_ts: dt.datetime | None = None, corrected: bool = False
) -> DataFrame:
    """The fact table sorted by confirmation number; ``corrected`` switches to the corrected operators."""
    # One order has a tenth of all rows; the further keys let several tasks sort it.
    return order_fact_rows(raw, run_ts, corrected).orderBy(CN, "order_sfid", "modified_at_ts", "package_code")


def order_fact_rows(
    raw: RawTables, run_ts: dt.datetime | None = None, corrected: bool = False
) -> DataFrame:
    """The rows of the fact table in no particular order."""
    mo, op, pc = raw.move_order, raw.order_product, raw.product_catalog
    base = mo.filter(F.col(CN).isNotNull())

    if corrected:
        markets = order_markets_first_last(mo, op)
        damage = damage_claims_corrected(raw.support_case, op)
        packages = order_packages_latest(mo, op, pc)
    else:
        markets = order_markets(mo, op)
        damage = damage_claims(raw.support_case, op)
        packages = order_packages(mo, op, pc)
    lines = order_rollup(mo, op, pc)
    if corrected:
        executed = executed_revenue_corrected(mo, op, pc)
        lines = lines.drop("executed_revenue").join(executed, CN, "left")
    times, staffing = slot_measures(raw, corrected)
    payouts = worker_payouts(mo, op, raw.job_slot, raw.payment_txn)

    facts = (
        base.join(damage, "order_sfid", "left")
        .join(appeasements(op), "order_sfid", "left")
        .join(markets, CN, "inner")
        .join(lines, CN, "inner")
        .join(times, CN, "left")
        .join(staffing, CN, "left")
        .join(payment_measures(raw), CN, "left")
        .join(payouts, CN, "left")
        .join(order_reviews(raw.order_review), CN, "left")
    )
    pkg = packages.select(
        CN, F.col("product_code").alias("package_code"), F.col("name").alias("package_name")
    )
    facts = facts.join(pkg, CN, "left")
    facts = with_market_names(facts, raw.market_area)
    partners = raw.partner_account.select(
        F.col("account_sfid").alias("affiliated_partner_sfid"),
        F.col("name").alias("affiliated_partner_name"),
    )
    facts = facts.join(partners, "affiliated_partner_sfid", "left")

    masked = is_masked_legacy(F.col(CN))
    stamp = run_timestamp(run_ts)
    return facts.select(
        CN,
        "order_code",
        "order_sfid",
        "start_market_code",
        "start_market_name",
        "end_market_code",
        "end_market_name",
        "is_guaranteed",
        "executed_revenue",
        F.lit(CURRENCY).alias("currency"),
        "order_status",
        F.when(~masked, F.col("booked_revenue_at_booking")).alias("booked_revenue_at_booking"),
        F.when(~masked, F.col("booked_revenue_at_move_start")).alias("booked_revenue_at_move_start"),
        "package_code",
        "package_name",
        F.col("long_distance").alias("is_longdistance"),
        "affiliated_partner_code",
        "affiliated_partner_sfid",
        "affiliated_partner_name",
        "account_sfid",
        "account_uuid",
        "booked_start_time_at_booking",
        "booked_end_time_at_booking",
        "booked_start_time_at_move_start",
        "booked_end_time_at_move_start",
        "actual_start_time_ts",
        "actual_end_time_ts",
        "number_of_pros_booked",
        "number_of_driver_pros_booked",
        "number_of_labor_pros_booked",
        "number_of_pros_actual",
        "number_of_driver_pros_actual",
        "number_of_labor_pros_actual",
        "total_minutes_worked",
        "transit_minutes_worked",
        "payment_amount",
        F.lit(CURRENCY).alias("payment_currency"),
        "deposit_amount",
        "deposit_ts",
        "total_discount_ammount",
        "number_of_discounts",
        "promo_amount",
        "number_of_promos",
        "appeasement_count",
        "appeasement_amount",
        "cancellation_reason",
        "cancellation_type",
        "order_review_score",
        "number_of_order_reviews",
        "pro_payment_total",
        F.col("damage_claims").alias("number_of_damage_claims"),
        "damage_amount",
        "created_ts",
        F.col("system_updated_ts").alias("modified_at_ts"),
        stamp.alias("etl_updated_ts"),
    )
