"""Order histories and month-end balances."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ordertrail import jobs
from ordertrail.operators.balances import account_entries, balances
from ordertrail.operators.history import HISTORY_SQL, order_history
from ordertrail.sources.raw import read_raw
from tests.builders import order, raw_tables, ts
from tests.business import business
from tests.rows import bag
from tests.statements import sql_rows


def listed(df):
    return bag(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_history_equals_sql_in_any_batching(spark, odd, tmp_path):
    versions = read_raw(spark, odd).move_order
    for part in (1, 2, 0, 2):
        found = order_history(versions.filter(F.abs(F.hash("system_updated_ts")) % 3 == part), f"{tmp_path}/h")
    names, rows = sql_rows(HISTORY_SQL, odd)
    expected = bag(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    assert listed(found.select(*names)) == expected
    assert listed(jobs.order_history(spark, odd).select(*names)) == expected


def test_a_late_version_splits_a_state(spark, tmp_path):
    first = order("HX1", order_sfid="S1", system_updated_ts=ts(1))
    same, again = dict(first, system_updated_ts=ts(3)), dict(first, system_updated_ts=ts(5), account_sfid=None, order_status="BOOKED")
    late = dict(first, system_updated_ts=ts(2), order_status=None)

    def merged(*rows):
        found = order_history(raw_tables(spark, move_order=list(rows)).move_order, f"{tmp_path}/h")
        return sorted((r.valid_from, r.valid_to, r.order_status, tuple(r.changed_columns)) for r in found.collect())

    assert merged(same, first) == [(ts(1), None, "COMPLETED", ())]
    assert merged(again) == [(ts(1), ts(5), "COMPLETED", ()), (ts(5), None, "BOOKED", ("order_status", "account_sfid"))]
    assert merged(late, first) == [
        (ts(1), ts(2), "COMPLETED", ()), (ts(2), ts(3), None, ("order_status",)),
        (ts(3), ts(5), "COMPLETED", ("order_status",)), (ts(5), None, "BOOKED", ("order_status", "account_sfid")),
    ]


def test_balances_against_adding_up_every_order(spark, odd):
    raw = read_raw(spark, odd)
    entries = account_entries(raw.move_order, raw.order_product, raw.product_catalog, raw.payment_txn).collect()
    months = sorted({e.month_start for e in entries})
    month, held, expected = months[0], defaultdict(int), []
    while month <= months[-1]:
        now = [e for e in entries if e.month_start == month]
        for e in now:
            held[e.confirmation_number] += e.billed - e.received
        totals = sum(e.billed for e in now), sum(e.received for e in now)
        expected.append((month, *totals, sum(b for b in held.values() if b > 0), -sum(b for b in held.values() if b < 0)))
        month = (month + dt.timedelta(days=31)).replace(day=1)
    found = jobs.month_end_balances(spark, odd)
    assert bag(found.collect()) == bag(tuple(Decimal(v) if type(v) is int else v for v in r) for r in expected)


def test_balances_of_a_small_business(spark):
    r = business(spark)
    entries = account_entries(r.move_order, r.order_product, r.product_catalog, r.payment_txn)
    # HX1 is billed 210 less 21 of promotions, HX2 nothing, ord_3 80; HX1 pays 50, then 188.
    assert [tuple(map(str, x)) for x in balances(entries).orderBy("month_start").collect()] == [
        ("2020-01-01", "269.0000", "50.00", "219.0000", "0.0000"),
        ("2020-02-01", "0.0000", "188.00", "80.0000", "49.0000"),
    ]
