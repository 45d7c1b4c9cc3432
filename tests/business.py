"""A small made-up business with four orders, in which every measure of the fact table has a value of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ordertrail.sources.raw import RawTables
from tests.builders import case, line, order, raw_tables, review, slot, ts, txn

LATER = dt.datetime(2020, 2, 3, 8)


def business(spark: SparkSession) -> RawTables:
    full = order(
        "HX1", order_sfid="S1", is_guaranteed=True, long_distance=True, affiliated_partner_sfid="PA1", affiliated_partner_code="PC1",
        account_sfid="A1", account_uuid="AU1", cancellation_reason="none", cancellation_type="soft", system_updated_ts=ts(11),
    )
    hourly = order("HX2", order_sfid="S2", created_ts=LATER)
    legacy = order("ord_3", order_sfid="S3", account_sfid="A3")
    gone = order("HX4", order_sfid="S4", order_status="CANCELLED", cancellation_reason="price", cancellation_type="hard", created_ts=LATER)
    work = line(full, "LABOR", order_product_sfid="L1", unitprice=100, workers=3, start_ts=ts(9), end_ts=ts(12), start_market_code="ATL", end_market_code="BOS")
    drive = line(full, "TRANSIT", order_product_sfid="L2", unitprice=40, workers=7, start_ts=ts(8), end_ts=ts(13), start_market_code="ATL", end_market_code="ATL")
    rebooked = line(full, "HAUL", order_product_sfid="L3", unitprice=70, workers=2, start_ts=ts(10), end_ts=ts(15), created_ts=ts(10))
    package = line(
        full, "PKG_A", order_product_sfid="L4", unitprice=500, billable_duration=2, package_quote_uuid="Q1", created_ts=ts(10),
        start_ts=None, end_ts=None,
    )
    by_hour = line(hourly, "HAUL", unitprice=30, estimated_duration=4, billable_duration=5, pricing_strategy_code="HOURLY", workers=2, start_market_code="SEA", end_market_code="SEA", created_ts=LATER)
    old = line(legacy, "LABOR", unitprice=80, order_product_sfid="L6")
    extras = [
        line(full, code, unitprice=price, start_ts=None, end_ts=None)
        for code, price, times in (("PROMOCODE", "-3.50", 6), ("SETTLEMENT", -33, 1), ("APPEASEMENT", -5, 4))
        for _ in range(times)
    ]
    slots = [
        slot(work, job_slot_sfid="J1", clock_in_ts=ts(10, 5), clock_out_ts=ts(12)),
        slot(work, job_slot_sfid="J2", pro_sfid="P2", minimum_qualification_level=2, clock_in_ts=ts(10, 10), clock_out_ts=ts(12, 10)),
        slot(drive, job_slot_sfid="J3", pro_sfid="P2", clock_in_ts=ts(7, 50), clock_out_ts=ts(8, 20)),
    ]
    code = full["order_code"]
    return raw_tables(
        spark,
        move_order=[full, hourly, legacy, gone],
        order_product=[work, drive, rebooked, package, by_hour, old, *extras],
        job_slot=slots,
        payment_txn=[
            txn(order_uuid=code, description="Deposit", amount=50, processed_ts=ts(16)),
            txn(order_uuid=code, description="Charge", amount=200, processed_ts=LATER),
            *[txn(order_uuid=code, description="Refund", amount="-1.50", processed_ts=LATER) for _ in range(8)],
            txn(order_uuid=code, description="Tip", amount=9),
            txn(job_slot_sfid="J1", description="Payout", amount=61), txn(job_slot_sfid="J2", description="Payout", amount=64),
        ],
        support_case=[*[case("S1") for _ in range(9)], case("S1", claim_type="Billing")],
        order_review=[*[review("HX1", rating) for rating in (5, 2) * 5], review("HX2", None)],
        partner_account=[dict(account_sfid="PA1", name="Partner One", created_ts=ts(0))],
    )
