"""Crews: workers linked, directly or through others, by worked slots on the same line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.operators.components import connected_components

WORKED_STATUSES = ("Assigned", "Completed")


def crew_edges(job_slot: DataFrame) -> DataFrame:
    """Distinct (worker, line) pairs of worked slots."""
    return (
        job_slot.filter(
            F.col("pro_sfid").isNotNull()
            & F.col("order_product_sfid").isNotNull()
            & F.col("job_slot_status").isin(*WORKED_STATUSES)
        )
        .select("pro_sfid", F.col("order_product_sfid").alias("line"))
        .distinct()
    )


def crew_components(job_slot: DataFrame) -> DataFrame:
    """One row per worker: its crew (smallest worker id in the crew) and the crew's size."""
    members = crew_edges(job_slot).select(F.col("pro_sfid").alias("node"), F.col("line").alias("link"))
    labels = connected_components(members).withColumnRenamed("node", "pro_sfid")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("crew_size"))
    return labels.join(sizes, "label").select(
        "pro_sfid", F.col("label").alias("crew_id"), F.col("crew_size").cast("long")
    )
