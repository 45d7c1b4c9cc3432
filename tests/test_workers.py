"""Shifts and payout checks: hand-worked cases, a brute-force merge and reference SQL."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ordertrail import jobs
from ordertrail.operators.workers import PAYOUT_CHECK_SQL, PEAK_CREW_SQL, TIMESHEETS_SQL, market_peak_crew, payout_rate_check, worker_timesheets
from tests.builders import line, money, order, raw_tables, slot, ts, txn
from tests.statements import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_reference_sql(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    assert_same(jobs.worker_timesheets(spark, raw_dir), TIMESHEETS_SQL, raw_dir)
    assert_same(jobs.payout_rate_check(spark, raw_dir), PAYOUT_CHECK_SQL, raw_dir)
    assert_same(jobs.market_peak_crew(spark, raw_dir), PEAK_CREW_SQL, raw_dir)


def shifts(spark, slots):
    return sorted(tuple(r) for r in worker_timesheets(raw_tables(spark, job_slot=slots).job_slot).collect())


def test_touching_slots_and_shifts_past_midnight(spark):
    ln = line(order("HX1"))
    twice = slot(ln, clock_in_ts=ts(9), clock_out_ts=ts(10))
    found = shifts(spark, [
        twice, twice,
        slot(ln, clock_in_ts=ts(10), clock_out_ts=ts(12)),
        slot(ln, clock_in_ts=ts(11, 30), clock_out_ts=ts(11, 40)),
        slot(ln, clock_in_ts=ts(12, 0, 1), clock_out_ts=ts(13)),
        slot(ln, clock_in_ts=ts(22), clock_out_ts=ts(1, day=3)),
        slot(ln, clock_in_ts=ts(0, day=3), clock_out_ts=ts(6, day=3)),
        slot(ln, clock_in_ts=ts(6, day=3), clock_out_ts=ts(6, 30, day=3)),
        slot(ln, clock_in_ts=ts(7, day=3), clock_out_ts=ts(6, day=3)),
        slot(ln, clock_in_ts=ts(7, day=3)),
        slot(ln, clock_in_ts=ts(7), clock_out_ts=ts(8), pro_sfid=None),
    ])
    assert found == [
        ("P1", ts(9), ts(12), 3, 180, 190, 10),
        ("P1", ts(12, 0, 1), ts(13), 1, 60, 60, 0),
        ("P1", ts(22), ts(6, 30, day=3), 3, 1950, 2010, 60),
    ]


def test_shifts_equal_a_brute_force_merge(spark):
    rng, ln, slots, expected = random.Random(4), line(order("HX1")), [], []
    for pro in ("P1", "P2", "P3"):
        times = []
        for _ in range(120):
            start = ts(0) + dt.timedelta(minutes=rng.randrange(60 * 24 * 40))
            times.append((start, start + dt.timedelta(minutes=rng.choice([5, 60, 400, 400, 3000]))))
        slots += [slot(ln, pro_sfid=pro, clock_in_ts=a, clock_out_ts=b) for a, b in times]
        merged = []
        for a, b in sorted(times):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]), merged[-1][2] + 1)
            else:
                merged.append((a, b, 1))
        expected += [(pro, *m) for m in merged]
    assert [s[:4] for s in shifts(spark, slots)] == sorted(expected)


def rate(value, start, end, **kw):
    return dict(market_code="ATL", qualification_level=1, hourly_rate=money(value), valid_from=start, valid_to=end, created_ts=start) | kw


def test_rates_at_clock_in_and_rounding(spark):
    old, new, other = line(order("HX1")), line(order("HX1")), line(order("HX1"), start_market_code="SEA")
    old = dict(old, order_product_sfid="L0", start_market_code="BOS", system_updated_ts=ts(1))
    new = dict(new, order_product_sfid="L0", system_updated_ts=ts(2))
    rates = [
        rate(20, ts(0), ts(0, day=5)), rate(20, ts(0), ts(0, day=5)),
        rate("20.10", ts(0, day=4), ts(0, day=6)), rate(None, ts(0, day=6), None),
        rate(99, ts(0), None, market_code="atl"), rate(50, ts(0), None, market_code="BOS"),
    ]

    def worked(name, day, minutes, ln=new, **kw):
        start = ts(0, day=day)
        return slot(ln, job_slot_sfid=name, clock_in_ts=start, clock_out_ts=start + dt.timedelta(minutes=minutes), **kw)

    slots = [
        worked("start", 1, 60), worked("overlap", 4, 25), worked("end", 5, 1), worked("null rate", 6, 60),
        worked("other market", 2, 60, other), worked("other level", 2, 60, minimum_qualification_level=None),
        worked("backwards", 2, -5), slot(new, job_slot_sfid="not worked"), worked("nobody", 2, 60, pro_sfid=None),
    ]
    paid = txn(job_slot_sfid="start", description="Payout", amount=30)
    txns = [
        paid, paid, txn(job_slot_sfid="start", description="Payout reversal", amount="-9.99"),
        txn(job_slot_sfid="start", description="Bonus", amount=5),
        txn(job_slot_sfid="overlap", description="Payout", amount="8.38"),
        txn(job_slot_sfid="end", description="Payout", amount=1, processed_ts=None),
    ]
    r = raw_tables(spark, job_slot=slots, order_product=[old, new, other], payment_txn=txns, pay_rate=rates)
    found = {x[0]: tuple(x)[2:] for x in payout_rate_check(r.job_slot, r.order_product, r.payment_txn, r.pay_rate).collect()}
    zero, d = Decimal("0.00"), Decimal
    assert found == {
        "start": (60, d("20.00"), d("20.00"), d("20.01"), d("0.01"), "OVER"),
        # 25 minutes at 20.10 are 8.375: halves round up.
        "overlap": (25, d("20.10"), d("8.38"), d("8.38"), zero, "EVEN"),
        "end": (1, d("20.10"), d("0.34"), zero, d("-0.34"), "UNDER"),
        "null rate": (60, None, None, zero, None, None),
        "other market": (60, None, None, zero, None, None),
        "other level": (60, None, None, zero, None, None),
        "backwards": (-5, d("20.00"), None, zero, None, None),
        "not worked": (None, None, None, zero, None, None),
    }


def test_peaks_at_midnight_and_with_changing_workers(spark):
    ln = line(order("HX1"))
    lost = dict(ln, order_product_sfid="unknown")
    slots = [
        slot(ln, pro_sfid="P1", clock_in_ts=ts(22), clock_out_ts=ts(2, day=2)),
        slot(ln, pro_sfid="P1", clock_in_ts=ts(23), clock_out_ts=ts(23, 30)),
        slot(ln, pro_sfid="P2", clock_in_ts=ts(23), clock_out_ts=ts(0, day=2)),
        # One leaves as the next one comes: never two at once.
        slot(ln, pro_sfid="P3", clock_in_ts=ts(2, day=2), clock_out_ts=ts(3, day=2)),
        slot(lost, pro_sfid="P1", clock_in_ts=ts(5), clock_out_ts=ts(5, 0, 1)),
    ]
    r = raw_tables(spark, job_slot=slots, order_product=[ln])
    assert sorted(map(tuple, market_peak_crew(r.job_slot, r.order_product).collect()), key=str) == [
        ("ATL", dt.date(2020, 1, 1), 2, 2, ts(23)),
        ("ATL", dt.date(2020, 1, 2), 2, 1, ts(0, day=2)),
        (None, dt.date(2020, 1, 1), 1, 1, ts(5)),
    ]
