"""Small raw tables built in memory for hand-worked cases.

Every id, code and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import SparkSession

from ordertrail.sources.raw import RawTables
from ordertrail.sources.schemas import SCHEMAS

T0 = dt.datetime(2020, 1, 1, 9, 0)
_ids = itertools.count(1)

CATALOG = [
    ("LABOR", "Service"), ("HAUL", "Service"), ("PKG_A", "Package"), ("PKG_B", "Package"),
    ("TRANSIT", "Transit"), ("PROMOCODE", "Reduction"), ("SETTLEMENT", "Reduction"),
    ("APPEASEMENT", "Reduction"), ("TIP", "Tip"), ("LEGACY_FEE", "Fee"), ("MISC", None),
]


def ts(hour: int, minute: int = 0, second: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour, minute, second)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def order(cn: str | None, **kw) -> dict:
    sfid = kw.pop("order_sfid", f"S{next(_ids)}")
    row = dict(
        order_sfid=sfid, confirmation_number=cn, order_code=f"U-{sfid}", order_status="COMPLETED",
        is_guaranteed=False, long_distance=False, affiliated_partner_sfid=None,
        affiliated_partner_code=None, account_sfid="A1", account_uuid="AU1",
        cancellation_reason=None, cancellation_type=None, created_ts=T0, system_updated_ts=T0,
    )
    row.update(kw)
    return row


def line(o: dict, code: str | None = "LABOR", **kw) -> dict:
    sfid = kw.pop("order_product_sfid", f"L{next(_ids)}")
    row = dict(
        order_product_sfid=sfid, order_product_uuid=f"LU-{sfid}", order_sfid=o["order_sfid"],
        product_code=code, order_product_status="ACTIVE", pricing_strategy_code="FIXED",
        unitprice=money(0), estimated_duration=None, billable_duration=None,
        package_quote_uuid=None, workers=None, start_market_code="ATL", end_market_code="ATL",
        start_ts=ts(9), end_ts=ts(10), created_ts=T0, system_updated_ts=T0,
    )
    for k in ("unitprice", "estimated_duration", "billable_duration"):
        if k in kw:
            kw[k] = money(kw[k])
    row.update(kw)
    return row


def slot(ln: dict, **kw) -> dict:
    row = dict(
        job_slot_sfid=f"J{next(_ids)}", order_product_sfid=ln["order_product_sfid"],
        order_product_uuid=ln["order_product_uuid"], job_slot_status="Assigned",
        minimum_qualification_level=1, pro_sfid="P1", clock_in_ts=None, clock_out_ts=None,
        created_ts=T0,
    )
    row.update(kw)
    return row


def txn(**kw) -> dict:
    row = dict(
        transaction_sfid=f"X{next(_ids)}", order_uuid=None, job_slot_sfid=None, description=None,
        amount=None, processed_ts=T0, created_ts=T0,
    )
    if "amount" in kw:
        kw["amount"] = money(kw["amount"])
    row.update(kw)
    return row


def case(order_sfid: str | None, **kw) -> dict:
    row = dict(
        case_sfid=f"C{next(_ids)}", order_sfid=order_sfid, claim_type="Damage", is_deleted=False,
        subject="made-up subject", description="made-up description", created_ts=T0,
    )
    row.update(kw)
    return row


def review(code: str | None, rating: int | None) -> dict:
    return dict(review_id=f"R{next(_ids)}", order_code=code, rating=rating, review_text=None, created_ts=T0)


def raw_tables(spark: SparkSession, **rows: list[dict]) -> RawTables:
    """RawTables holding the given rows; tables not given are empty (catalog and markets default)."""
    rows.setdefault(
        "product_catalog",
        [dict(product_code=c, family=f, name=f"{c} name", created_ts=T0) for c, f in CATALOG],
    )
    rows.setdefault(
        "market_area",
        [dict(market_code=m, name=f"{m} market", created_ts=T0) for m in ("ATL", "SEA", "BOS")],
    )
    frames = {}
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return RawTables(spark, None, tables=frames)
