"""Which orders a changed raw row can reach.

Every raw table refers to orders through some of its columns. A change is noted as ``kind`` and
``key``: what the column identifies, and its value. ``affected_orders`` carries such keys along the
references between tables to confirmation numbers. Stops and locations do not reach the fact table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.lines import CN
from ordertrail.sources.raw import RawTables

#: For each table its referring columns and what they identify.
REFERENCES = {
    "move_order": {CN: CN},
    "order_product": {"order_sfid": "order_sfid"},
    "support_case": {"order_sfid": "order_sfid"},
    "job_slot": {"order_product_uuid": "order_product_uuid", "order_product_sfid": "order_product_sfid"},
    "payment_txn": {"order_uuid": "order_code", "job_slot_sfid": "job_slot_sfid"},
    "order_review": {"order_code": CN},
    "product_catalog": {"product_code": "product_code"},
    "market_area": {"market_code": "market_code"},
    "partner_account": {"account_sfid": "affiliated_partner_sfid"},
}


def keys_of(rows: DataFrame, table: str, *more: str) -> DataFrame:
    """``kind`` and ``key`` of each reference in ``rows`` of a table, next to the columns ``more``."""
    pairs = [F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key")) for column, kind in REFERENCES[table].items()]
    found = rows.select(*more, F.explode(F.array(*pairs)).alias("_ref"))
    return found.select(*more, "_ref.kind", "_ref.key").filter(F.col("key").isNotNull())


def affected_orders(raw: RawTables, keys: DataFrame) -> DataFrame:
    """Distinct confirmation numbers whose fact rows may depend on the keys (``kind``, ``key``)."""
    lines, orders = raw.order_product, raw.move_order
    kinds = {r[0] for r in keys.select("kind").distinct().collect()}

    def reached(table: DataFrame, to: str, **columns: str) -> list[DataFrame]:
        """``to`` of the rows whose column has a changed key, for each kind of key that there is."""
        found = []
        for column, kind in columns.items():
            if kind in kinds:
                changed = keys.filter(F.col("kind") == kind).select(F.col("key").alias(column)).distinct()
                found.append(table.join(changed, column, "left_semi").select(to))
        return found

    def onward(table: DataFrame, to: str, by: list[DataFrame]) -> list[DataFrame]:
        if not by:
            return []
        ids = reduce(DataFrame.union, by).distinct()
        return [table.join(ids, ids.columns[0], "left_semi").select(to)]

    def changed(kind: str) -> list[DataFrame]:
        return [keys.filter(F.col("kind") == kind).select(F.col("key").alias(kind))] if kind in kinds else []

    line_ids = changed("order_product_sfid") + reached(raw.job_slot, "order_product_sfid", job_slot_sfid="job_slot_sfid")
    order_ids = changed("order_sfid") + onward(lines, "order_sfid", line_ids) + reached(
        lines,
        "order_sfid",
        order_product_uuid="order_product_uuid",
        product_code="product_code",
        start_market_code="market_code",
        end_market_code="market_code",
    )
    numbers = changed(CN) + onward(orders, CN, order_ids) + reached(
        orders, CN, order_code="order_code", affiliated_partner_sfid="affiliated_partner_sfid"
    )
    if not numbers:
        return orders.select(CN).limit(0)
    return reduce(DataFrame.union, numbers).filter(F.col(CN).isNotNull()).distinct()
