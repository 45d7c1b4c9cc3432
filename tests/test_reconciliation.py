"""Orders missing from the fact table, and customer cohorts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordertrail import jobs
from ordertrail.operators.omissions import OMISSIONS_SQL, order_fact_omissions
from ordertrail.operators.retention import RETENTION_SQL, customer_retention
from ordertrail.plans.order_facts import order_fact_table
from ordertrail.sources.raw import read_raw
from tests.builders import line, order, raw_tables, ts, txn
from tests.statements import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_reference_sql(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    assert_same(jobs.order_fact_omissions(spark, raw_dir), OMISSIONS_SQL, raw_dir)
    assert_same(jobs.customer_retention(spark, raw_dir), RETENTION_SQL, raw_dir)


def test_every_order_is_a_fact_or_an_omission(spark, odd):
    r = read_raw(spark, odd)
    facts = {x[0] for x in order_fact_table(r).select("order_sfid").collect()}
    missing = [x[0] for x in order_fact_omissions(r.move_order, r.order_product, r.product_catalog, r.payment_txn).collect()]
    assert len(missing) == len(set(missing)) > 0
    assert not facts & set(missing)
    assert facts | set(missing) == {x[0] for x in r.move_order.select("order_sfid").collect()}


def test_what_omitted_orders_lack(spark):
    good, empty, quoted = order("HX1"), order("HX2"), order("HX3")
    later = order(None, order_sfid="S-none", order_code="U1", order_status="BOOKED", system_updated_ts=ts(12))
    earlier = dict(later, order_status="DRAFT", order_code="U2", system_updated_ts=ts(11))
    paid = txn(order_uuid="U2", description="Charge", amount=10)
    r = raw_tables(
        spark,
        move_order=[good, empty, quoted, later, earlier, dict(earlier, order_code="U2", order_status="OLD", system_updated_ts=ts(10))],
        order_product=[line(good), line(quoted, package_quote_uuid="Q"), line(later)],
        payment_txn=[
            paid, paid, txn(order_uuid="U1", description="Deposit", amount=5), txn(order_uuid="U1", description="Tip", amount=7),
            txn(order_uuid="U1", description=None, amount=7), txn(order_uuid="U1", description="Charge", amount=7, processed_ts=None),
            txn(order_uuid=empty["order_code"], description="Charge", amount=None),
        ],
    )
    found = {x[0]: tuple(x)[1:] for x in order_fact_omissions(r.move_order, r.order_product, r.product_catalog, r.payment_txn).collect()}
    assert found == {
        empty["order_sfid"]: ("COMPLETED", True, False, False, False, None),
        quoted["order_sfid"]: ("COMPLETED", True, True, False, True, None),
        "S-none": ("BOOKED", False, True, False, False, Decimal("15.00")),
    }


def test_cohorts_with_versions_and_repeats(spark):
    def done(customer, month, day=3, **kw):
        return order("HX", account_sfid=customer, created_ts=dt.datetime(2019, month, day), **kw)

    again = done("A", 3)
    orders = [
        done("A", 1), again, again, dict(again, order_status="CANCELLED", system_updated_ts=dt.datetime(2019, 1, 1)),
        done("A", 3, 31), done("B", 1, 31), done("C", 2), done("a", 2), done("C", 1, order_status="Completed"), done(None, 1),
    ]
    assert sorted(map(tuple, customer_retention(raw_tables(spark, move_order=orders).move_order).collect())) == [
        (dt.date(2019, 1, 1), 0, 2, 2, 2, 1.0),
        (dt.date(2019, 1, 1), 2, 2, 1, 2, 0.5),
        (dt.date(2019, 2, 1), 0, 2, 2, 2, 1.0),
    ]
