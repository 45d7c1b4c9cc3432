"""Order lines joined to their orders and products.

Every line operator starts from ``move_order`` inner-joined to ``order_product`` on
``order_sfid``. Rows count as given: an order with two stored versions joins each of its lines
twice. The hot master order's key is split by adaptive execution's skew-join handling; the
catalog is a broadcast dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CN = "confirmation_number"

# Order columns carried onto each line; line columns keep their own names.
ORDER_COLUMNS = ("order_sfid", CN, "order_status", "affiliated_partner_sfid")


def order_lines(move_order: DataFrame, order_product: DataFrame) -> DataFrame:
    """Lines with their order's confirmation number, status and partner (inner join)."""
    orders = move_order.select(*ORDER_COLUMNS)
    return orders.join(order_product, "order_sfid", "inner")


def with_product(lines: DataFrame, product_catalog: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``family`` and ``product_name`` by exact ``product_code``."""
    catalog = product_catalog.select(
        "product_code", "family", F.col("name").alias("product_name")
    )
    return lines.join(catalog, "product_code", how)
