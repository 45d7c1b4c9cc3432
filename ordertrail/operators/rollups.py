"""Shared aggregates over order lines, one row per order or per booking batch.

The fact table needs about a dozen per-order line measures. Computing each with its own join
and aggregate would scan and shuffle the line table a dozen times. Instead, every measure is a
conditional aggregate over one join of lines to orders and products. Each standalone operator
selects its measures from these rollups; Catalyst prunes the aggregates nobody reads.

Each measure keeps a count of the lines that qualified for it, because an operator that used
to filter before grouping yields no row for an order without qualifying lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions import contains_ord, not_in
from ordertrail.operators.lines import CN, order_lines, with_product

FIXED = "FIXED"
HOURLY = "HOURLY"
COMPLETED = "COMPLETED"
TRANSIT = "TRANSIT"
PROMOCODE = "PROMOCODE"

REVENUE_MONEY = "decimal(38,4)"
MONEY = "decimal(38,2)"


class LineTests:
    """Line predicates, each with SQL semantics: a NULL operand rejects the line.

    Built per call, since Column objects need an active Spark session.
    """

    def __init__(self) -> None:
        self.status = F.col("order_product_status")
        self.family = F.col("family")
        self.pricing = F.col("pricing_strategy_code")
        self.quoted = F.col("package_quote_uuid").isNotNull()
        self.unquoted = F.col("package_quote_uuid").isNull()
        self.completed = F.col("order_status") == COMPLETED
        # Booked revenue and schedules ignore reductions and tips; a line without a product fails.
        self.billable_family = not_in("family", ("Reduction", "Tip"))
        # Executed revenue drops removed and cancelled lines (exact codes).
        self.live = not_in("order_product_status", ("REMOVED", "CANCELLED"))
        # Legacy revenue drops any status containing 'removed' in any case.
        self.not_removed_any_case = ~F.col("order_product_status").ilike("%removed%")
        self.is_fixed = F.coalesce(self.pricing == FIXED, F.lit(False))
        # Lines of the current (package-era) executed revenue.
        self.current = self.live & self.billable_family & self.completed & self.unquoted
        # Quoted lines whose billable duration prices the order's hourly lines.
        self.package = self.completed & self.live & self.quoted
        # Legacy orders: 'ord' anywhere in the confirmation number, any case.
        self.legacy_base = (
            contains_ord(F.col(CN)) & self.not_removed_any_case & (self.family != "Reduction")
        )
        self.legacy_line = (
            self.legacy_base
            & not_in("product_code", ("TIP", "LEGACY_FEE"))
            & self.unquoted
            & self.completed
        )
        self.legacy_quoted = self.legacy_base & self.quoted
        # Booking batches.
        self.booked = self.unquoted & self.billable_family
        self.scheduled = self.billable_family & F.col("start_ts").isNotNull()


def booked_line_value() -> Column:
    """What a booked line is worth: its price if FIXED or partner-referred, else price x hours."""
    return (
        F.when(F.col("pricing_strategy_code") == FIXED, F.col("unitprice"))
        .when(F.col("affiliated_partner_sfid").isNotNull(), F.col("unitprice"))
        .otherwise(F.col("unitprice") * F.col("estimated_duration"))
    )


def add_nullable(a: Column, b: Column) -> Column:
    """a + b where a NULL term adds nothing; NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def joined_lines(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Order lines with order attributes and product family (catalog left-joined)."""
    return with_product(order_lines(move_order, order_product), product_catalog, "left")


def batch_rollup(move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """One row per (confirmation number, line created_ts) with every line measure, partially.

    Lines booked together share ``created_ts``; such a group is a booking batch. Besides the
    batch's own booked value and schedule, it carries partial sums, counts and maxima of the
    per-order measures, so ``order_line_rollup`` is a second, much smaller aggregate and the
    line table is scanned and joined once for all of them.
    """
    t = LineTests()
    lines = joined_lines(move_order, order_product, product_catalog)
    legacy_value = F.when(t.legacy_line & (t.pricing == FIXED), F.col("unitprice")).when(
        t.legacy_line & (t.pricing == HOURLY), F.col("unitprice") * F.col("billable_duration")
    )
    code = F.col("product_code")
    promo = (code == PROMOCODE) & (t.status != "REMOVED")
    return lines.groupBy(CN, "created_ts").agg(
        F.count_if(t.booked).alias("booked_lines"),
        F.sum(F.when(t.booked, booked_line_value())).cast(REVENUE_MONEY).alias("booked_revenue"),
        F.count_if(t.scheduled).alias("scheduled_lines"),
        F.min(F.when(t.scheduled, F.col("start_ts"))).alias("start_ts"),
        F.max(F.when(t.scheduled, F.col("end_ts"))).alias("end_ts"),
        F.count_if(t.package).alias("package_lines"),
        F.max(F.when(t.package, F.col("billable_duration"))).alias("package_duration"),
        F.count_if(t.current).alias("current_lines"),
        F.sum(F.when(t.current & t.is_fixed, F.col("unitprice"))).alias("current_fixed"),
        F.sum(F.when(t.current & ~t.is_fixed, F.col("unitprice"))).alias("current_other"),
        F.count_if(t.legacy_line).alias("legacy_lines"),
        F.count_if(t.legacy_quoted).alias("legacy_quoted_lines"),
        F.sum(legacy_value).alias("legacy_value"),
        F.sum("workers").alias("pros"),
        F.sum(F.when(code == TRANSIT, F.col("workers"))).alias("driver_pros"),
        F.sum(F.when(code != TRANSIT, F.col("workers"))).alias("labor_pros"),
        F.count_if(promo).alias("promos"),
        F.sum(F.when(promo, F.col("unitprice"))).alias("promo_value"),
    )


def order_aggregates() -> list[Column]:
    """Aggregates over batch rows that complete the per-order line measures."""
    return [
        F.sum("package_lines").alias("package_lines"),
        F.max("package_duration").alias("package_duration"),
        F.sum("current_lines").alias("current_lines"),
        F.sum("current_fixed").alias("current_fixed"),
        F.sum("current_other").alias("current_other"),
        F.sum("legacy_lines").alias("legacy_lines"),
        F.sum("legacy_quoted_lines").alias("legacy_quoted_lines"),
        F.sum("legacy_value").alias("legacy_value"),
        F.sum("pros").alias("pros"),
        F.sum("driver_pros").alias("driver_pros"),
        F.sum("labor_pros").alias("labor_pros"),
        F.sum("promos").alias("promos"),
        F.sum("promo_value").alias("promo_value"),
    ]


def order_measures() -> list[Column]:
    """Final per-order line measures, over the columns ``order_aggregates`` produces.

    Executed revenue of hourly lines is ``unitprice x package duration``; the package duration
    is constant per order, so the hourly sum is ``duration x sum(unitprice)``, computed without
    joining lines back to the per-order duration.
    """
    # A NULL confirmation number never finds a package duration: that lookup is a join on it.
    duration = F.when(F.col(CN).isNotNull(), F.col("package_duration"))
    current = F.when(
        F.col("current_lines") > 0,
        add_nullable(F.col("current_fixed"), duration * F.col("current_other")),
    )
    has_legacy = (F.col("legacy_lines") > 0) & (F.col("legacy_quoted_lines") == 0)
    return [
        F.col("package_lines"),
        F.col("package_duration").cast("decimal(9,2)").alias("billable_duration_calc"),
        F.col("current_lines"),
        current.cast(REVENUE_MONEY).alias("current_revenue"),
        has_legacy.alias("has_legacy_revenue"),
        F.when(has_legacy, F.col("legacy_value")).cast(REVENUE_MONEY).alias("legacy_revenue"),
        F.col("pros").cast("long").alias("number_of_pros_booked"),
        F.col("driver_pros").cast("long").alias("number_of_driver_pros_booked"),
        F.col("labor_pros").cast("long").alias("number_of_labor_pros_booked"),
        F.col("promos").cast("long").alias("number_of_promos"),
        F.col("promo_value").cast(MONEY).alias("promo_amount"),
    ]


def order_line_rollup(
    move_order: DataFrame, order_product: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """One row per confirmation number (NULL is one group) with every per-order line measure."""
    batches = batch_rollup(move_order, order_product, product_catalog)
    return batches.groupBy(CN).agg(*order_aggregates()).select(CN, *order_measures())
