"""Approximate rollups against exact answers, crews against a brute-force search, and the loader."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from ordertrail import jobs
from ordertrail.functions import minutes_between, month_start
from ordertrail.operators import crews, markets
from ordertrail.operators.orders import order_rollup
from ordertrail.operators.reports import order_months
from ordertrail.sources.loader import load_raw_tables
from ordertrail.sources.raw import read_raw, read_table, table_path
from ordertrail.sources.schemas import RAW_SCHEMAS
from tests.builders import raw_tables, slot, line, order


def test_distinct_pros_within_five_percent(spark, sf001):
    approx = {r[0]: (r[1], r[2]) for r in jobs.approx_distinct_pros_by_month(spark, sf001).collect()}
    js = read_table(spark, sf001, "job_slot").filter(
        F.col("pro_sfid").isNotNull() & (minutes_between("clock_in_ts", "clock_out_ts") > 0)
    )
    exact = js.groupBy(month_start("clock_in_ts")).agg(F.count("*"), F.count_distinct("pro_sfid")).collect()
    assert len(exact) == len(approx)
    for month, slots, pros in exact:
        assert approx[month][0] == slots
        assert abs(approx[month][1] - pros) <= 0.05 * pros


def test_customers_within_five_percent_with_a_sketch_per_market_and_month(spark, sf001):
    raw = read_raw(spark, sf001)
    found = jobs.approx_customers_by_market_month(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    sketches = [ln for ln in plan.splitlines() if "approx_count_distinct" in ln]
    assert sketches and not any("confirmation_number" in ln.split("functions=")[0] for ln in sketches)
    orders = order_rollup(raw.move_order, raw.order_product, raw.product_catalog).select("confirmation_number")
    start = markets.order_markets(raw.move_order, raw.order_product).drop("end_market_code")
    rows = orders.join(order_months(raw.move_order), "confirmation_number").join(start, "confirmation_number")
    rows = rows.join(raw.move_order.select("confirmation_number", "account_sfid"), "confirmation_number")
    exact = rows.groupBy("start_market_code", "created_month").agg(F.count_distinct("confirmation_number"), F.count_distinct("account_sfid")).collect()
    approx = {(r[0], r[1]): (r[2], r[3]) for r in found.collect()}
    assert len(exact) == len(approx)
    for market, month, n, customers in exact:
        assert approx[market, month][0] == n
        assert abs(approx[market, month][1] - customers) <= 0.05 * customers


def test_minute_quantiles_within_one_percent_of_rank(spark, sf001):
    from ordertrail.operators import markets, slots
    from ordertrail.sources.raw import read_raw

    raw = read_raw(spark, sf001)
    pairs = slots.slot_pairs(raw.move_order, raw.order_product, raw.job_slot).filter("minutes_worked > 0")
    start = markets.order_markets(raw.move_order, raw.order_product).select("confirmation_number", "start_market_code")
    values = defaultdict(list)
    for code, minutes in pairs.join(start, "confirmation_number", "left").select("start_market_code", "minutes_worked").collect():
        values[code].append(minutes)
    for code, n, p50, p90 in jobs.approx_minutes_quantiles_by_market(spark, sf001).collect():
        ordered = sorted(values[code])
        assert n == len(ordered)
        for q, got in ((0.5, p50), (0.9, p90)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_are_the_most_frequent(spark, odd):
    got = [(r[0], r[1]) for r in jobs.approx_top_products(spark, odd).collect()]
    counts = read_table(spark, odd, "order_product").filter("product_code IS NOT NULL").groupBy("product_code").count().collect()
    ranked = sorted(((c, p) for p, c in counts), reverse=True)
    assert len(got) == min(10, len(ranked))
    tenth = ranked[len(got) - 1][0]
    assert all(c >= tenth for _, c in got)
    assert dict(got) == {p: c for p, c in counts if p in dict(got)}


def brute_force_crews(pairs):
    by_line = defaultdict(set)
    for pro, ln in pairs:
        by_line[ln].add(pro)
    neighbours = defaultdict(set)
    for pros in by_line.values():
        for p in pros:
            neighbours[p] |= pros
    crew = {}
    for start in sorted(neighbours):
        if start in crew:
            continue
        seen, todo = {start}, [start]
        while todo:
            for nxt in neighbours[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        for p in seen:
            crew[p] = (min(seen), len(seen))
    return crew


def test_crews_match_brute_force(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in jobs.crew_components(spark, sf001).collect()}
    edges = crews.crew_edges(read_table(spark, sf001, "job_slot")).collect()
    assert got == brute_force_crews([(r[0], r[1]) for r in edges])


def test_crews_chain_and_repeats(spark):
    o = order("CN-1")
    lines = [line(o) for _ in range(4)]
    # A chain P4-P3-P2-P1 through shared lines, a repeated row, and a worker alone.
    rows = [
        slot(lines[0], pro_sfid="P4"), slot(lines[0], pro_sfid="P3"),
        slot(lines[1], pro_sfid="P3"), slot(lines[1], pro_sfid="P2"),
        slot(lines[2], pro_sfid="P2"), slot(lines[2], pro_sfid="P1"), slot(lines[2], pro_sfid="P1"),
        slot(lines[3], pro_sfid="P9", job_slot_status="Completed"),
        slot(lines[3], pro_sfid="P8", job_slot_status="Cancelled"),
    ]
    raw = raw_tables(spark, move_order=[o], order_product=lines, job_slot=rows)
    got = {r[0]: (r[1], r[2]) for r in crews.crew_components(raw.job_slot).collect()}
    assert got == {"P1": ("P1", 4), "P2": ("P1", 4), "P3": ("P1", 4), "P4": ("P1", 4), "P9": ("P9", 1)}


def test_loader_quarantines_and_rejects(spark, tiny):
    raw_dir = tempfile.mkdtemp(prefix="raw-")
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(table_path(tiny, name))
        if name == "order_review":
            # Made-up bad rows: a rating that is not a number and a missing record id.
            df = df.withColumn("rating", F.col("rating").cast("string"))
            bad = spark.createDataFrame(
                [("R-x", "CN-x", "five", None, None), (None, "CN-y", "4", None, None)], df.schema
            )
            df = df.unionByName(bad)
        if name == "market_area":
            df = df.withColumn("extra", F.lit(1))
        df.write.parquet(table_path(raw_dir, name))
    out = tempfile.mkdtemp(prefix="load-")
    report = {r[0]: r[1:] for r in load_raw_tables(spark, raw_dir, out).collect()}
    assert "market_area" not in report and len(report) == 10
    reviews = spark.read.parquet(table_path(tiny, "order_review")).count()
    assert report["order_review"] == (reviews + 2, reviews, 2)
    quarantined = spark.read.parquet(f"{out}/quarantine").filter("table_name = 'order_review'")
    assert quarantined.count() == 2
    assert spark.read.parquet(f"{out}/tables/order_review").schema == RAW_SCHEMAS["order_review"]
