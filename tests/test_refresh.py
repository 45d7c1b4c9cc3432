"""The incremental fact refresh against full rebuilds."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ordertrail.plans.order_facts import order_fact_table
from ordertrail.plans.refresh import committed_version, refresh_facts
from ordertrail.sources.raw import read_raw
from ordertrail.sources.schemas import RAW_SCHEMAS
from ordertrail.streaming.facts import order_fact_stream_refresh
from tests.rows import bag

RUN_1 = dt.datetime(2021, 1, 1)
RUN_2 = dt.datetime(2021, 1, 2)


def rows(df):
    return bag(tuple(r) for r in df.drop("etl_updated_ts").collect())


def test_refresh_rewrites_changed_orders_only(spark, odd):
    full = read_raw(spark, odd)
    # An earlier state: some payments, reviews and lines had not arrived yet.
    earlier = full.replace(
        payment_txn=full.payment_txn.filter(F.xxhash64("transaction_sfid") % 5 != 0),
        order_review=full.order_review.filter(F.xxhash64("review_id") % 3 != 0),
        order_product=full.order_product.filter(F.xxhash64("order_product_sfid") % 7 != 0),
    )
    table = tempfile.mkdtemp(prefix="facts-")
    first = refresh_facts(earlier, table, RUN_1)
    assert rows(first) == rows(order_fact_table(earlier, RUN_1))

    second = refresh_facts(full, table, RUN_2)
    assert rows(second) == rows(order_fact_table(full, RUN_2))
    stamps = {r[0] for r in second.select("etl_updated_ts").distinct().collect()}
    assert stamps == {RUN_1, RUN_2}

    # No new input: the table keeps its rows.
    third = refresh_facts(full, table, RUN_2)
    assert rows(third) == rows(second)
    assert committed_version(spark, table) == 2


def test_interrupted_refresh_leaves_no_trace(spark, tiny):
    raw = read_raw(spark, tiny)
    table = tempfile.mkdtemp(prefix="facts-")
    refresh_facts(raw, table, RUN_1)
    # A refresh that stopped after writing facts but before committing.
    order_fact_table(raw, RUN_2).write.parquet(f"{table}/v=00000002/facts")
    assert committed_version(spark, table) == 1
    changed = raw.replace(order_review=raw.order_review.filter("rating > 3"))
    again = refresh_facts(changed, table, RUN_2)
    assert committed_version(spark, table) == 2
    assert rows(again) == rows(order_fact_table(changed, RUN_2))
    refresh_facts(changed, table, RUN_2)
    assert committed_version(spark, table) == 2  # nothing had changed


def test_refresh_follows_moved_deleted_and_renamed_values(spark, tiny, tmp_path):
    raw, stamp = read_raw(spark, tiny), dt.datetime(2020, 6, 1)
    refresh_facts(raw, f"{tmp_path}/t", stamp)
    lines = raw.order_product
    moved = lines.withColumns({"end_market_code": F.col("start_market_code"), "start_market_code": F.lit(None).cast("string")})
    some = raw.move_order.filter("abs(hash(order_sfid)) % 5 > 0")
    renamed = raw.market_area.withColumn("name", F.upper("name"))
    for changed in (raw.replace(order_product=moved), raw.replace(move_order=some), raw.replace(market_area=renamed)):
        assert bag(refresh_facts(changed, f"{tmp_path}/t", stamp).collect()) == bag(order_fact_table(changed, stamp).collect())


def copied(raw_dir: str, folder: str) -> str:
    """A copy of the raw tables in which every table is a folder that can receive more files."""
    for name in RAW_SCHEMAS:
        os.makedirs(f"{folder}/{name}.parquet")
        shutil.copyfile(f"{raw_dir}/{name}.parquet", f"{folder}/{name}.parquet/first.parquet")
    return folder


def test_refresh_reads_only_new_files(spark, tiny, tmp_path):
    feed, table = copied(tiny, f"{tmp_path}/raw"), f"{tmp_path}/facts"
    refresh_facts(read_raw(spark, feed), table, RUN_1)
    refresh_facts(read_raw(spark, feed), table, RUN_2)
    assert committed_version(spark, table) == 1
    first = read_raw(spark, tiny)
    order = first.move_order.filter("confirmation_number like 'HX%'").orderBy("order_sfid").limit(1)
    order.withColumn("system_updated_ts", F.lit(RUN_1).cast("timestamp_ntz")).write.mode("append").parquet(f"{feed}/move_order.parquet")
    first.order_review.filter("order_code is null").limit(1).write.mode("append").parquet(f"{feed}/order_review.parquet")
    found = refresh_facts(read_raw(spark, feed), table, RUN_2)
    assert rows(found) == rows(order_fact_table(read_raw(spark, feed)))
    assert {r[0] for r in found.filter(F.col("etl_updated_ts") == RUN_2).select("order_sfid").collect()} == {order.first().order_sfid}
    # A file that is replaced is compared with what its table held before.
    first.order_review.filter("rating > 2").coalesce(1).write.parquet(f"{tmp_path}/reviews")
    shutil.copy(next(Path(f"{tmp_path}/reviews").glob("*.parquet")), f"{feed}/order_review.parquet/first.parquet")
    assert rows(refresh_facts(read_raw(spark, feed), table, RUN_2)) == rows(order_fact_table(read_raw(spark, feed)))


def test_facts_follow_streams_in_any_file_order(spark, tiny, tmp_path):
    """Tables arrive in parts and in different orders; the stream stops and resumes between them."""
    raw, feed, work = read_raw(spark, tiny), f"{tmp_path}/raw", f"{tmp_path}/work"
    parts = {"move_order": (1, 0, 2), "order_product": (0, 2, 1), "payment_txn": (2, 1, 0), "market_area": (0, 1, 2), "job_slot": (1, 2, 0)}
    for step in range(3):
        for name in RAW_SCHEMAS:
            rows_now = raw.table(name)
            if name in parts:
                rows_now = rows_now.filter(F.pmod(F.hash(rows_now.columns[0]), F.lit(3)) == parts[name][step])
            elif step:
                continue
            rows_now.coalesce(1).write.mode("append").parquet(f"{feed}/{name}.parquet")
        found = order_fact_stream_refresh(spark, feed, work)
    assert rows(found) == rows(order_fact_table(raw))
    numbers = [r[0] for r in found.select("confirmation_number").collect()]
    assert numbers == sorted(numbers)
