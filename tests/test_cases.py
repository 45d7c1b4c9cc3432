"""Hand-worked cases, each with the value it must produce."""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

import pytest

from ordertrail.operators import adjustments, markets, payments, revenue, schedule, slots
from ordertrail.plans.order_facts import order_fact_table
from tests.builders import case, line, order, raw_tables, review, slot, ts, txn


def rows_by_cn(df):
    return {r["confirmation_number"]: r.asDict() for r in df.collect()}


def test_markets_are_maxima_not_first_and_last(spark):
    o = order("CN-1")
    lines = [
        line(o, start_market_code="ATL", end_market_code="SEA", start_ts=ts(9), end_ts=ts(10)),
        line(o, start_market_code="SEA", end_market_code="BOS", start_ts=ts(11), end_ts=ts(12)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(markets.order_markets(raw.move_order, raw.order_product))["CN-1"]
    assert (got["start_market_code"], got["end_market_code"]) == ("SEA", "SEA")
    fixed = rows_by_cn(markets.order_markets_first_last(raw.move_order, raw.order_product))["CN-1"]
    assert (fixed["start_market_code"], fixed["end_market_code"]) == ("ATL", "BOS")


def test_booked_revenue_first_and_last_batch(spark):
    o = order("CN-1")
    lines = [
        line(o, unitprice=100, created_ts=ts(8)),
        line(o, pricing_strategy_code="HOURLY", unitprice=50, estimated_duration=2, created_ts=ts(8)),
        line(o, unitprice=30, order_product_status="REMOVED", created_ts=ts(8, day=2)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(revenue.booked_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert got["CN-1"]["booked_revenue_at_booking"] == Decimal("200")
    assert got["CN-1"]["booked_revenue_at_move_start"] == Decimal("30")


def test_partner_order_books_hourly_at_price(spark):
    o = order("CN-1", affiliated_partner_sfid="ACC1")
    lines = [line(o, pricing_strategy_code="HOURLY", unitprice=50, estimated_duration=2)]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(revenue.booked_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert got["CN-1"]["booked_revenue_at_booking"] == Decimal("50")
    assert got["CN-1"]["booked_revenue_at_move_start"] == Decimal("50")


def test_null_created_batch_is_the_last(spark):
    o = order("CN-1")
    lines = [line(o, unitprice=100, created_ts=ts(8)), line(o, unitprice=7, created_ts=None)]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(revenue.booked_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert got["CN-1"]["booked_revenue_at_booking"] == Decimal("100")
    assert got["CN-1"]["booked_revenue_at_move_start"] == Decimal("7")
    batches = revenue.booked_revenue_batches(raw.move_order, raw.order_product, raw.product_catalog)
    ranks = {r["created_ts"]: (r["created_start_rn"], r["created_end_rn"]) for r in batches.collect()}
    assert ranks == {ts(8): (1, 2), None: (2, 1)}


def test_hourly_lines_use_package_duration(spark):
    o = order("CN-1")
    lines = [
        line(o, package_quote_uuid="Q1", billable_duration=3),
        line(o, package_quote_uuid="Q1", billable_duration=4),
        line(o, pricing_strategy_code="HOURLY", unitprice=50, billable_duration=2),
        line(o, unitprice=20),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(revenue.executed_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert got["CN-1"]["executed_revenue"] == Decimal("220")


def test_hourly_without_package_is_null_then_zero(spark):
    o = order("CN-1")
    lines = [line(o, pricing_strategy_code="HOURLY", unitprice=50, billable_duration=2)]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    current = rows_by_cn(revenue.current_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert current["CN-1"]["executed_revenue"] is None
    got = rows_by_cn(revenue.executed_revenue(raw.move_order, raw.order_product, raw.product_catalog))
    assert got["CN-1"]["executed_revenue"] == Decimal("0")


def test_legacy_revenue_is_added_to_current(spark):
    o = order("ord_1")
    lines = [
        line(o, unitprice=100),
        line(o, pricing_strategy_code="HOURLY", unitprice=50, billable_duration=2),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    args = (raw.move_order, raw.order_product, raw.product_catalog)
    assert rows_by_cn(revenue.executed_revenue(*args))["ord_1"]["executed_revenue"] == Decimal("300")
    assert rows_by_cn(revenue.executed_revenue_corrected(*args))["ord_1"]["executed_revenue"] == Decimal("200")


def test_legacy_only_revenue_falls_into_null_row(spark):
    o = order("ord_2")
    lines = [line(o, unitprice=80, order_product_status="CANCELLED")]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    args = (raw.move_order, raw.order_product, raw.product_catalog)
    got = rows_by_cn(revenue.executed_revenue(*args))
    assert got == {None: {"confirmation_number": None, "executed_revenue": Decimal("80")}}
    fixed = rows_by_cn(revenue.executed_revenue_corrected(*args))
    assert fixed["ord_2"]["executed_revenue"] == Decimal("80")


def test_quoted_legacy_line_blocks_legacy_revenue(spark):
    o = order("ord_3")
    lines = [
        line(o, package_quote_uuid="Q1", billable_duration=3),
        line(o, pricing_strategy_code="HOURLY", unitprice=50, billable_duration=2),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    args = (raw.move_order, raw.order_product, raw.product_catalog)
    assert revenue.legacy_revenue(*args).count() == 0
    assert rows_by_cn(revenue.executed_revenue(*args))["ord_3"]["executed_revenue"] == Decimal("150")


def test_two_legacy_patterns(spark):
    cns = ["ord_1", "ordx1", "ORD-1", "record1", "ord"]
    raw = raw_tables(spark, move_order=[order(c) for c in cns])
    got = rows_by_cn(revenue.legacy_booked_mask(raw.move_order))
    assert {c: got[c]["is_masked"] for c in cns} == {
        "ord_1": True, "ordx1": True, "ORD-1": False, "record1": False, "ord": False,
    }
    assert all(got[c]["is_legacy_revenue"] for c in cns)


def test_booked_window_first_and_last_batch(spark):
    o = order("CN-1")
    lines = [
        line(o, start_ts=ts(9), end_ts=ts(11), created_ts=ts(7)),
        line(o, start_ts=ts(10), end_ts=ts(13), created_ts=ts(7)),
        line(o, start_ts=ts(14), end_ts=ts(15), created_ts=ts(8)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(schedule.booked_times(raw.move_order, raw.order_product, raw.product_catalog))["CN-1"]
    assert (got["booked_start_time_at_booking"], got["booked_end_time_at_booking"]) == (ts(9), ts(13))
    assert (got["booked_start_time_at_move_start"], got["booked_end_time_at_move_start"]) == (ts(14), ts(15))


def test_minutes_count_boundaries(spark):
    o = order("CN-1")
    ln = line(o)
    js = [
        slot(ln, clock_in_ts=ts(10, 0, 59), clock_out_ts=ts(10, 1, 0)),
        slot(ln, clock_in_ts=ts(10, 0, 0), clock_out_ts=ts(10, 0, 59)),
        slot(ln, clock_in_ts=ts(10, 1, 0), clock_out_ts=ts(10, 0, 59)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=[ln], job_slot=js)
    minutes = sorted(r["minutes_worked"] for r in slots.slot_times(raw.move_order, raw.order_product, raw.job_slot).collect())
    assert minutes == [-1, 0, 1]
    staff = rows_by_cn(slots.actual_staffing(raw.move_order, raw.order_product, raw.job_slot))
    assert staff["CN-1"]["number_of_pros_actual"] == 1


def test_cancelled_top_slot_is_not_replaced(spark):
    o = order("CN-1")
    ln = line(o)
    js = [
        slot(ln, minimum_qualification_level=3, job_slot_status="Cancelled", clock_in_ts=ts(9), clock_out_ts=ts(10)),
        slot(ln, minimum_qualification_level=1, clock_in_ts=ts(9), clock_out_ts=ts(11)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=[ln], job_slot=js)
    args = (raw.move_order, raw.order_product, raw.job_slot)
    assert slots.actual_times(*args).count() == 0
    staff = rows_by_cn(slots.actual_staffing(*args))["CN-1"]
    assert (staff["number_of_pros_actual"], staff["number_of_driver_pros_actual"]) == (2, 0)
    assert (staff["total_minutes_worked"], staff["transit_minutes_worked"]) == (180, None)
    fixed = rows_by_cn(slots.actual_times_corrected(*args))["CN-1"]
    assert (fixed["actual_start_time_ts"], fixed["actual_end_time_ts"]) == (ts(9), ts(11))


def test_null_level_ranks_first(spark):
    o = order("CN-1")
    ln = line(o)
    js = [
        slot(ln, minimum_qualification_level=None, clock_in_ts=ts(8), clock_out_ts=ts(9)),
        slot(ln, minimum_qualification_level=3, clock_in_ts=ts(10), clock_out_ts=ts(12)),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=[ln], job_slot=js)
    got = rows_by_cn(slots.actual_times(raw.move_order, raw.order_product, raw.job_slot))["CN-1"]
    assert (got["actual_start_time_ts"], got["actual_end_time_ts"]) == (ts(8), ts(9))


def test_customer_payments(spark):
    o = order("CN-1")
    code = o["order_code"]
    tx = [
        txn(order_uuid=code, description="Deposit", amount=50, processed_ts=ts(8)),
        txn(order_uuid=code, description="Charge", amount=200),
        txn(order_uuid=code, description="Refund", amount=-30),
        txn(order_uuid=code, description="Refund", amount=None),
        txn(order_uuid=code, description="Tip", amount=20),
        txn(order_uuid=code, description="Multiple charges", amount=40),
        txn(order_uuid=code, description=None, amount=5),
        txn(order_uuid=code, description="Charge", amount=99, processed_ts=None),
    ]
    raw = raw_tables(spark, move_order=[o], payment_txn=tx)
    got = rows_by_cn(payments.customer_payments(raw.payment_txn, raw.move_order))["CN-1"]
    assert got["total_amount"] == Decimal("220.00")
    assert got["deposit_amount"] == Decimal("50.00")
    assert (got["refund_amount"], got["number_of_refunds"]) == (Decimal("-30.00"), 1)
    assert got["total_amount_without_refunds"] == Decimal("250.00")
    assert got["deposit_ts"] == ts(8)


def test_worker_payouts(spark):
    o = order("CN-1")
    ln = line(o)
    js = slot(ln)
    tx = [
        txn(job_slot_sfid=js["job_slot_sfid"], description="Payout", amount=60),
        txn(job_slot_sfid=js["job_slot_sfid"], description="Tip", amount=10),
        txn(job_slot_sfid=js["job_slot_sfid"], description="Payout", amount=5, processed_ts=None),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=[ln], job_slot=[js], payment_txn=tx)
    got = rows_by_cn(payments.worker_payouts(raw.move_order, raw.order_product, raw.job_slot, raw.payment_txn))
    assert got["CN-1"]["pro_payment_total"] == Decimal("70.00")


def test_packages_repeat_fact_rows(spark):
    o = order("CN-1")
    lines = [
        line(o, "PKG_A", created_ts=ts(7)),
        line(o, "PKG_B", order_product_status="CANCELLED", created_ts=ts(8)),
        line(o, "PKG_A", order_product_status="REMOVED", created_ts=ts(9)),
        line(o, unitprice=10),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    args = (raw.move_order, raw.order_product, raw.product_catalog)
    assert adjustments.order_packages(*args).count() == 2
    latest = rows_by_cn(adjustments.order_packages_latest(*args))["CN-1"]
    assert latest["product_code"] == "PKG_B"
    facts = order_fact_table(raw)
    assert sorted(r["package_code"] for r in facts.collect()) == ["PKG_A", "PKG_B"]
    assert order_fact_table(raw, corrected=True).count() == 1


def test_booked_crew(spark):
    o = order("CN-1")
    lines = [
        line(o, "TRANSIT", workers=1),
        line(o, "LABOR", workers=2, order_product_status="REMOVED"),
        line(o, None, workers=4),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    got = rows_by_cn(adjustments.booked_staffing(raw.move_order, raw.order_product, raw.product_catalog))["CN-1"]
    assert (got["number_of_pros_booked"], got["number_of_driver_pros_booked"], got["number_of_labor_pros_booked"]) == (7, 1, 2)


def test_promos_and_appeasements(spark):
    o = order("CN-1")
    lines = [
        line(o, "PROMOCODE", unitprice=-10),
        line(o, "PROMOCODE", unitprice=-5, order_product_status="REMOVED"),
        line(o, "APPEASEMENT", unitprice=-20),
        line(o, "APPEASEMENT", unitprice=-5, order_product_status="REMOVED"),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines)
    promo = rows_by_cn(adjustments.promotions(raw.move_order, raw.order_product, raw.product_catalog))["CN-1"]
    assert (promo["promo_amount"], promo["number_of_promos"]) == (Decimal("-10.00"), 1)
    app = adjustments.appeasements(raw.order_product).collect()[0]
    assert (app["appeasement_count"], app["appeasement_amount"]) == (2, Decimal("25.00"))


def test_damage_claims_multiply(spark):
    o = order("CN-1")
    sfid = o["order_sfid"]
    cases = [case(sfid), case(sfid), case(sfid, is_deleted=None), case(sfid, claim_type="damage"), case(None)]
    lines = [line(o, "SETTLEMENT", unitprice=p) for p in (-10, -20, -30)]
    raw = raw_tables(spark, move_order=[o], order_product=lines, support_case=cases)
    got = adjustments.damage_claims(raw.support_case, raw.order_product).collect()
    assert [(r["order_sfid"], r["damage_claims"], r["damage_amount"]) for r in got] == [(sfid, 6, Decimal("120.00"))]
    fixed = adjustments.damage_claims_corrected(raw.support_case, raw.order_product).collect()
    assert [(r["damage_claims"], r["damage_amount"]) for r in fixed] == [(2, Decimal("60.00"))]


def test_damage_case_without_settlement(spark):
    o = order("CN-1")
    raw = raw_tables(spark, move_order=[o], support_case=[case(o["order_sfid"])])
    got = adjustments.damage_claims(raw.support_case, raw.order_product).collect()
    assert [(r["damage_claims"], r["damage_amount"]) for r in got] == [(1, None)]


def test_reviews_mean_and_count(spark):
    raw = raw_tables(spark, order_review=[review("CN-1", 4), review("CN-1", 5), review("CN-1", None), review(" CN-1", 1)])
    got = rows_by_cn(adjustments.order_reviews(raw.order_review))
    assert (got["CN-1"]["order_review_score"], got["CN-1"]["number_of_order_reviews"]) == (4.5, 3)
    assert got[" CN-1"]["number_of_order_reviews"] == 1


def test_orders_without_qualifying_lines_are_dropped(spark):
    no_lines = order("CN-A")
    tips = order("CN-B")
    quoted = order("CN-C")
    unscheduled = order("CN-D")
    kept = order("CN-E")
    lines = [
        line(tips, "TIP", unitprice=5),
        line(quoted, package_quote_uuid="Q1", unitprice=5),
        line(unscheduled, start_ts=None, unitprice=5),
        line(kept, unitprice=5),
    ]
    raw = raw_tables(spark, move_order=[no_lines, tips, quoted, unscheduled, kept], order_product=lines)
    facts = order_fact_table(raw)
    assert [r["confirmation_number"] for r in facts.collect()] == ["CN-E"]
    assert len(facts.columns) == 55


@pytest.mark.parametrize("partitions", ["1", "3", "16"])
def test_fact_table_independent_of_partitioning(spark, tiny, partitions):
    from ordertrail import jobs
    from tests.rows import bag

    stamp = dt.datetime(2020, 6, 1)
    base = bag(jobs.order_fact_build(spark, tiny, run_ts=stamp).collect())
    lines = bag(jobs.line_sequence(spark, tiny).drop("end_rn").collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        facts = jobs.order_fact_build(spark, tiny, run_ts=stamp)
        assert bag(facts.collect()) == base and {r[-1] for r in facts.collect()} == {stamp}
        assert bag(jobs.line_sequence(spark, tiny).drop("end_rn").collect()) == lines
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
