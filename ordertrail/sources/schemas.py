"""Declared schemas of the eleven raw tables behind the order facts, and of the agreed pay rates.

Ids are text, money is DECIMAL(18,2), durations are DECIMAL(9,2) hours and timestamps carry no
zone (TIMESTAMP_NTZ), so minute arithmetic never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
HOURS = T.DecimalType(9, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MOVE_ORDER = _schema(
    ("order_sfid", _S),
    ("confirmation_number", _S),
    ("order_code", _S),
    ("order_status", _S),
    ("is_guaranteed", _B),
    ("long_distance", _B),
    ("affiliated_partner_sfid", _S),
    ("affiliated_partner_code", _S),
    ("account_sfid", _S),
    ("account_uuid", _S),
    ("cancellation_reason", _S),
    ("cancellation_type", _S),
    ("created_ts", _TS),
    ("system_updated_ts", _TS),
)

ORDER_PRODUCT = _schema(
    ("order_product_sfid", _S),
    ("order_product_uuid", _S),
    ("order_sfid", _S),
    ("product_code", _S),
    ("order_product_status", _S),
    ("pricing_strategy_code", _S),
    ("unitprice", MONEY),
    ("estimated_duration", HOURS),
    ("billable_duration", HOURS),
    ("package_quote_uuid", _S),
    ("workers", _I),
    ("start_market_code", _S),
    ("end_market_code", _S),
    ("start_ts", _TS),
    ("end_ts", _TS),
    ("created_ts", _TS),
    ("system_updated_ts", _TS),
)

PRODUCT_CATALOG = _schema(
    ("product_code", _S),
    ("family", _S),
    ("name", _S),
    ("created_ts", _TS),
)

JOB_SLOT = _schema(
    ("job_slot_sfid", _S),
    ("order_product_sfid", _S),
    ("order_product_uuid", _S),
    ("job_slot_status", _S),
    ("minimum_qualification_level", _I),
    ("pro_sfid", _S),
    ("clock_in_ts", _TS),
    ("clock_out_ts", _TS),
    ("created_ts", _TS),
)

PAYMENT_TXN = _schema(
    ("transaction_sfid", _S),
    ("order_uuid", _S),
    ("job_slot_sfid", _S),
    ("description", _S),
    ("amount", MONEY),
    ("processed_ts", _TS),
    ("created_ts", _TS),
)

SUPPORT_CASE = _schema(
    ("case_sfid", _S),
    ("order_sfid", _S),
    ("claim_type", _S),
    ("is_deleted", _B),
    ("subject", _S),
    ("description", _S),
    ("created_ts", _TS),
)

ORDER_REVIEW = _schema(
    ("review_id", _S),
    ("order_code", _S),
    ("rating", _I),
    ("review_text", _S),
    ("created_ts", _TS),
)

ORDER_PRODUCT_LOCATION = _schema(
    ("order_product_sfid", _S),
    ("location_sfid", _S),
    ("stop_number", _I),
)

SERVICE_LOCATION = _schema(
    ("location_sfid", _S),
    ("market_code", _S),
    ("postal_code", _S),
    ("created_ts", _TS),
)

MARKET_AREA = _schema(
    ("market_code", _S),
    ("name", _S),
    ("created_ts", _TS),
)

PARTNER_ACCOUNT = _schema(
    ("account_sfid", _S),
    ("name", _S),
    ("created_ts", _TS),
)

PAY_RATE = _schema(
    ("market_code", _S),
    ("qualification_level", _I),
    ("hourly_rate", MONEY),
    ("valid_from", _TS),
    ("valid_to", _TS),
    ("created_ts", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "move_order": MOVE_ORDER,
    "order_product": ORDER_PRODUCT,
    "product_catalog": PRODUCT_CATALOG,
    "order_product_location": ORDER_PRODUCT_LOCATION,
    "service_location": SERVICE_LOCATION,
    "job_slot": JOB_SLOT,
    "payment_txn": PAYMENT_TXN,
    "support_case": SUPPORT_CASE,
    "order_review": ORDER_REVIEW,
    "market_area": MARKET_AREA,
    "partner_account": PARTNER_ACCOUNT,
}

#: Every table that can be read by name.
SCHEMAS = {**RAW_SCHEMAS, "pay_rate": PAY_RATE}

# Tables of fixed size that do not grow with the business: catalog, markets and partners.
DIMENSION_TABLES = ("product_catalog", "market_area", "partner_account")
