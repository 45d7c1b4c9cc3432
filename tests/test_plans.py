"""Plan shape: no row-at-a-time Python, no cartesian products, filters reach the scans."""

from __future__ import annotations

from ordertrail import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm(spark, tiny):
    text = plan_text(jobs.order_fact_build(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInArrow"):
        assert node not in text


def test_filters_and_columns_reach_the_scan(spark, tiny):
    text = plan_text(jobs.appeasements(spark, tiny))
    assert "PushedFilters: [IsNotNull(product_code), EqualTo(product_code,APPEASEMENT)]" in text
    assert "ReadSchema: struct<order_sfid:string,product_code:string,unitprice:decimal(18,2)>" in text


def test_windows_are_partitioned(spark, tiny):
    text = plan_text(jobs.line_sequence(spark, tiny))
    assert "CartesianProduct" not in text
    for line in text.splitlines():
        if "windowspecdefinition" in line:
            assert "windowspecdefinition(" in line and "windowspecdefinition(__rn" not in line


def test_numbering_stays_in_the_jvm(spark, tiny):
    for job in (jobs.line_sequence, jobs.booked_revenue_batches, jobs.schedule_batches):
        text = plan_text(job(spark, tiny))
        assert "MapInArrow" not in text and "EvalPython" not in text
