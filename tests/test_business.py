"""All fact columns and all reports over one small made-up business, worked out by hand."""

from __future__ import annotations

import datetime as dt
import inspect
from decimal import Decimal

import pytest

from ordertrail import jobs
from ordertrail.operators import reports
from ordertrail.operators.markets import order_market_names
from ordertrail.plans.order_facts import order_fact_table
from tests.builders import ts
from tests.business import business
from tests.rows import bag
from tests.statements import sql_rows

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)


def test_every_fact_column(spark):
    run = dt.datetime(2021, 1, 1)
    facts = {r.confirmation_number: r.asDict() for r in order_fact_table(business(spark), run).collect()}
    assert list(facts) == ["HX1", "HX2", "ord_3"]
    assert facts["HX1"] == {
        "confirmation_number": "HX1", "order_code": "U-S1", "order_sfid": "S1",
        "start_market_code": "ATL", "start_market_name": "ATL market", "end_market_code": "BOS", "end_market_name": "BOS market",
        "is_guaranteed": True,
        # Three fixed lines that are not reductions: 100 + 40 + 70.
        "executed_revenue": 210, "currency": "USD", "order_status": "COMPLETED",
        # The first batch is labor and driving, the last one only the second haul.
        "booked_revenue_at_booking": 140, "booked_revenue_at_move_start": 70,
        "package_code": "PKG_A", "package_name": "PKG_A name", "is_longdistance": True,
        "affiliated_partner_code": "PC1", "affiliated_partner_sfid": "PA1", "affiliated_partner_name": "Partner One",
        "account_sfid": "A1", "account_uuid": "AU1",
        "booked_start_time_at_booking": ts(8), "booked_end_time_at_booking": ts(13),
        "booked_start_time_at_move_start": ts(10), "booked_end_time_at_move_start": ts(15),
        # From the most qualified slot of each line.
        "actual_start_time_ts": ts(7, 50), "actual_end_time_ts": ts(12, 10),
        "number_of_pros_booked": 12, "number_of_driver_pros_booked": 7, "number_of_labor_pros_booked": 5,
        "number_of_pros_actual": 3, "number_of_driver_pros_actual": 1, "number_of_labor_pros_actual": 2,
        "total_minutes_worked": 265, "transit_minutes_worked": 30,
        "payment_amount": 238, "payment_currency": "USD", "deposit_amount": 50, "deposit_ts": ts(16),
        "total_discount_ammount": -12, "number_of_discounts": 8, "promo_amount": -21, "number_of_promos": 6,
        "appeasement_count": 4, "appeasement_amount": 20, "cancellation_reason": "none", "cancellation_type": "soft",
        "order_review_score": 3.5, "number_of_order_reviews": 10, "pro_payment_total": 125,
        # Nine cases, each with the one settlement of 33.
        "number_of_damage_claims": 9, "damage_amount": 297,
        "created_ts": ts(9), "modified_at_ts": ts(11), "etl_updated_ts": run,
    }
    assert (facts["HX2"]["executed_revenue"], facts["HX2"]["booked_revenue_at_booking"]) == (0, 120)
    assert (facts["ord_3"]["executed_revenue"], facts["ord_3"]["booked_revenue_at_booking"]) == (160, None)


REPORTS = {
    "order_status_by_month": [(JAN, "COMPLETED", 2), (FEB, "CANCELLED", 1), (FEB, "COMPLETED", 1)],
    "cancellation_breakdown": [("hard", "price", 1)],
    "refund_summary_by_month": [(JAN, 1, 50, None, 0), (FEB, 9, 188, -12, 8)],
    "revenue_by_market_month": [("SEA", FEB, 1, 120, 120, 0), ("ATL", JAN, 2, 220, 150, 370)],
    "booked_vs_executed_gap": [("HX1", 70, 210, 140), ("HX2", 120, 0, -120), ("ord_3", 80, 160, 80)],
    "schedule_adherence": [("HX1", ts(10), ts(7, 50), -130)],
    "staffing_gap": [("HX1", 12, 3, -9), ("HX2", 2, None, None), ("ord_3", None, None, None)],
    "order_margin": [("HX1", 210, 125, 85), ("HX2", 0, None, 0), ("ord_3", 160, None, 160)],
    "partner_revenue": [("PA1", "Partner One", 1, 140, 210)],
    "damage_rate_by_market": [("ATL", 2, 1, 297), ("SEA", 1, 0, None)],
    "review_score_by_market": [("ATL", 10, 10, 3.5), ("SEA", 1, 0, None)],
    "promo_usage_by_month": [(JAN, 1, 6, -21)],
    "package_mix_by_month": [("PKG_A", JAN, 1, 1)],
    "pro_activity": [("P1", 1, 115, 61), ("P2", 2, 150, 64)],
}


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, name):
    raw, report = business(spark), getattr(reports, name)
    found = report(*[raw.table(table) for table in inspect.signature(report).parameters])
    assert bag(found.collect()) == bag(tuple(Decimal(v) if type(v) is int else v for v in row) for row in REPORTS[name])


def test_market_names(spark):
    raw = business(spark)
    found = order_market_names(raw.move_order, raw.order_product, raw.market_area)
    assert ("HX1", "ATL", "ATL market", "BOS", "BOS market") in [tuple(r) for r in found.collect()]
    assert found.count() == 3


def test_audits_count_what_sql_counts(spark, odd):
    keys = jobs.raw_key_audit(spark, odd).collect()
    assert len(keys) == 8
    for r in keys:
        statement = f"""
            SELECT sum(n), sum(n) FILTER (v IS NULL), count(v), count(v) FILTER (n > 1)
            FROM (SELECT {r.column_name} AS v, count(*) AS n FROM {r.table_name} GROUP BY 1)
        """
        found = tuple(x or 0 for x in sql_rows(statement, odd)[1][0])
        assert tuple(r)[2:] == found, r
    references = jobs.orphan_reference_audit(spark, odd).collect()
    assert len({tuple(r)[:4] for r in references}) == 13
    for r in references:
        statement = f"""
            SELECT count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM {r.parent_table} p WHERE p.{r.parent_column} = c.{r.child_column}))
            FROM {r.child_table} c WHERE c.{r.child_column} IS NOT NULL
        """
        assert tuple(r)[4:] == sql_rows(statement, odd)[1][0], r
