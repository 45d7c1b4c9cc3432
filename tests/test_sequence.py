"""Numbering in two steps against a plain window over whole groups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertrail import jobs
from ordertrail.operators.lines import CN
from ordertrail.operators.sequence import number_rows
from ordertrail.sources.raw import read_raw
from tests.rows import bag


@pytest.mark.parametrize("latest_first", [False, True])
def test_equals_a_plain_window(spark, odd, latest_first):
    lines = read_raw(spark, odd).order_product.select("order_sfid", "order_product_sfid", "start_ts", "created_ts").distinct()
    lines = lines.withColumn("order_sfid", F.when(F.hash("order_sfid") % 5 != 0, F.substring("order_sfid", -1, 1)))
    ties = [F.asc("order_product_sfid"), F.asc_nulls_first("created_ts")]
    order = F.desc_nulls_first("start_ts") if latest_first else F.asc_nulls_last("start_ts")
    group = Window.partitionBy("order_sfid")
    plain = lines.withColumn("rn", F.row_number().over(group.orderBy(order, *ties)))
    plain = plain.withColumn("back", F.count(F.lit(1)).over(group) - F.col("rn") + 1)
    found = number_rows(lines, "order_sfid", "start_ts", "rn", ties, latest_first, from_end="back")
    assert bag(found.collect()) == bag(plain.collect())
    assert found.filter("order_sfid is null and start_ts is null").count() > 0


def test_batches_are_numbered_from_both_ends(spark, odd):
    """The batches of an order have numbers 1 to n from either end, in the order of their times."""
    for job in (jobs.booked_revenue_batches, jobs.schedule_batches):
        rows = job(spark, odd)
        group = Window.partitionBy(CN)
        expected = rows.select(
            CN, "created_ts",
            F.row_number().over(group.orderBy(F.asc_nulls_last("created_ts"))).alias("created_start_rn"),
            F.row_number().over(group.orderBy(F.desc_nulls_first("created_ts"))).alias("created_end_rn"),
        )
        assert bag(rows.select(expected.columns).collect()) == bag(expected.collect())
