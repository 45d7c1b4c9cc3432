"""Packages, booked crew, promotions, damage claims, appeasements and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.lines import CN, order_lines, with_product
from ordertrail.operators.rollups import MONEY, order_line_rollup

PACKAGE_FAMILY = "Package"
SETTLEMENT = "SETTLEMENT"
APPEASEMENT = "APPEASEMENT"
DAMAGE = "Damage"


def package_lines(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Joined lines of family 'Package' that are not REMOVED, with the line's created_ts."""
    lines = with_product(order_lines(move_order, order_product), product_catalog, "inner")
    return lines.filter(
        (F.col("family") == PACKAGE_FAMILY) & (F.col("order_product_status") != "REMOVED")
    ).select(CN, "product_code", F.col("product_name").alias("name"), "created_ts")


def order_packages(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Package lines of each order; an order with several package lines appears several times."""
    return package_lines(move_order, order_product, product_catalog).select(CN, "product_code", "name")


def order_packages_latest(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """One package per order: the most recently created live package line (NULL oldest)."""
    lines = package_lines(move_order, order_product, product_catalog).filter(F.col(CN).isNotNull())
    ts = F.col("created_ts")
    newest = F.max(F.struct(ts.isNotNull().alias("k0"), ts.alias("k1"), "product_code", "name"))
    return lines.groupBy(CN).agg(newest.alias("p")).select(
        CN, F.col("p.product_code").alias("product_code"), F.col("p.name").alias("name")
    )


def booked_staffing(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Workers booked per order over all lines, split into drivers (TRANSIT) and labor."""
    return order_line_rollup(move_order, order_product, product_catalog).select(
        CN, "number_of_pros_booked", "number_of_driver_pros_booked", "number_of_labor_pros_booked"
    )


def promotions(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Promo-code amount (stored sign) and count per order, from lines that are not REMOVED."""
    rollup = order_line_rollup(move_order, order_product, product_catalog)
    return rollup.filter(F.col("number_of_promos") > 0).select(CN, "promo_amount", "number_of_promos")


def live_damage_cases(support_case: DataFrame) -> DataFrame:
    """Damage cases that are not deleted (NULL counts as unknown, not as false) and have an order."""
    return support_case.filter(
        F.col("is_deleted").eqNullSafe(False)
        & (F.col("claim_type") == DAMAGE)
        & F.col("order_sfid").isNotNull()
    )


def damage_claims(support_case: DataFrame, order_product: DataFrame) -> DataFrame:
    """Damage claim count and settled amount per order, as cases times settlement lines.

    Each live case pairs with every settlement line of its order, or stands alone without one.
    With ``c`` cases and ``s`` settlement rows that is ``c x max(s, 1)`` claims and ``c`` times
    the negated settlement total, computed from one row per order on each side.
    """
    cases = live_damage_cases(support_case).groupBy("order_sfid").agg(F.count(F.lit(1)).alias("c"))
    settlements = (
        order_product.filter(F.col("product_code") == SETTLEMENT)
        .groupBy("order_sfid")
        .agg(F.count(F.lit(1)).alias("s"), F.sum(-F.col("unitprice")).alias("settled"))
    )
    joined = cases.join(settlements, "order_sfid", "left")
    pairs = F.col("c") * F.greatest(F.coalesce(F.col("s"), F.lit(0)), F.lit(1))
    return joined.select(
        "order_sfid",
        pairs.cast("long").alias("damage_claims"),
        (F.col("settled") * F.col("c")).cast(MONEY).alias("damage_amount"),
    )


def damage_claims_corrected(support_case: DataFrame, order_product: DataFrame) -> DataFrame:
    """Each live damage case and each settlement line counted once, lines at their latest version."""
    cases = live_damage_cases(support_case).groupBy("order_sfid").agg(
        F.count_distinct("case_sfid").alias("damage_claims")
    )
    latest_lines = (
        order_product.filter(F.col("product_code") == SETTLEMENT)
        .groupBy("order_sfid", "order_product_sfid")
        .agg(F.max_by("unitprice", "system_updated_ts").alias("unitprice"))
    )
    settled = latest_lines.groupBy("order_sfid").agg(F.sum(-F.col("unitprice")).alias("settled"))
    return cases.join(settled, "order_sfid", "left").select(
        "order_sfid",
        F.col("damage_claims").cast("long"),
        F.col("settled").cast(MONEY).alias("damage_amount"),
    )


def appeasements(order_product: DataFrame) -> DataFrame:
    """Count and negated total of appeasement lines per order, in any status."""
    return (
        order_product.filter(F.col("product_code") == APPEASEMENT)
        .groupBy("order_sfid")
        .agg(
            F.count(F.lit(1)).alias("appeasement_count"),
            F.sum(-F.col("unitprice")).cast(MONEY).alias("appeasement_amount"),
        )
    )


def order_reviews(order_review: DataFrame) -> DataFrame:
    """Mean rating and review count per confirmation number as written on the review."""
    return order_review.groupBy(F.col("order_code").alias(CN)).agg(
        F.avg("rating").cast("double").alias("order_review_score"),
        F.count(F.lit(1)).alias("number_of_order_reviews"),
    )
