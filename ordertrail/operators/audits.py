"""Data-quality audits of the raw tables that the order job's joins rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.sources.raw import RawTables

# Columns the order job treats as unique keys.
KEY_COLUMNS = (
    ("move_order", "order_sfid"),
    ("move_order", "confirmation_number"),
    ("order_product", "order_product_sfid"),
    ("order_product", "order_product_uuid"),
    ("product_catalog", "product_code"),
    ("job_slot", "job_slot_sfid"),
    ("market_area", "market_code"),
    ("partner_account", "account_sfid"),
)

# References the order job follows: child table and column to parent table and column.
REFERENCES = (
    ("order_product", "order_sfid", "move_order", "order_sfid"),
    ("order_product", "product_code", "product_catalog", "product_code"),
    ("order_product", "start_market_code", "market_area", "market_code"),
    ("order_product", "end_market_code", "market_area", "market_code"),
    ("job_slot", "order_product_uuid", "order_product", "order_product_uuid"),
    ("job_slot", "order_product_sfid", "order_product", "order_product_sfid"),
    ("payment_txn", "order_uuid", "move_order", "order_code"),
    ("payment_txn", "job_slot_sfid", "job_slot", "job_slot_sfid"),
    ("support_case", "order_sfid", "move_order", "order_sfid"),
    ("order_review", "order_code", "move_order", "confirmation_number"),
    ("order_product_location", "order_product_sfid", "order_product", "order_product_sfid"),
    ("order_product_location", "location_sfid", "service_location", "location_sfid"),
    ("move_order", "affiliated_partner_sfid", "partner_account", "account_sfid"),
)


def key_profile(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows, NULLs, distinct values and values on more than one row, for one column.

    Counted per value first (a partial aggregate), then summed, so a value repeated on a third
    of all rows is never gathered in one place.
    """
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
        F.count_if(F.col("v").isNotNull()).alias("distinct_values"),
        F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).alias("repeated_values"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.col("distinct_values").cast("long"),
        F.col("repeated_values").cast("long"),
    )


def raw_key_audit(raw: RawTables) -> DataFrame:
    """How far the keys the order job assumes unique are unique in the raw tables."""
    parts = [key_profile(raw.table(t), t, c) for t, c in KEY_COLUMNS]
    return reduce(DataFrame.unionByName, parts)


def orphan_count(
    child: DataFrame, child_table: str, child_column: str,
    parent: DataFrame, parent_table: str, parent_column: str,
) -> DataFrame:
    """Child rows with a non-NULL reference, and those whose value has no parent row.

    Child values are counted per value before the anti join, so each distinct value is looked
    up once and a hot value costs one row.
    """
    per_value = (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    flagged = per_value.join(parents.withColumn("found", F.lit(True)), "v", "left")
    return flagged.agg(
        F.sum("n").alias("referencing_rows"),
        F.sum(F.when(F.col("found").isNull(), F.col("n"))).alias("orphan_rows"),
    ).select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.lit(parent_table).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        F.coalesce(F.col("referencing_rows"), F.lit(0)).cast("long").alias("referencing_rows"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
    )


def orphan_reference_audit(raw: RawTables) -> DataFrame:
    """Raw rows whose reference finds no parent row, per reference the order job follows."""
    parts = [
        orphan_count(raw.table(ct), ct, cc, raw.table(pt), pt, pc) for ct, cc, pt, pc in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)
