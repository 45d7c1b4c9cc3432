"""One entry point per query: ``job(spark, raw_dir) -> DataFrame``.

Each job reads the raw tables under ``raw_dir`` (see ``ordertrail.sources``) and applies one
operator. The returned DataFrame is lazy; write or collect it to run the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import (
    adjustments,
    approx,
    audits,
    balances,
    crews,
    history,
    markets,
    omissions,
    payments,
    reports,
    retention,
    revenue,
    schedule,
    slots,
    snapshots,
    workers,
)
from ordertrail.models import demand
from ordertrail.models import orders as order_models
from ordertrail.plans import order_facts, refresh
from ordertrail.session import run_folder
from ordertrail.sources.loader import load_raw_tables
from ordertrail.sources.raw import read_raw
from ordertrail.streaming import facts as fact_streams
from ordertrail.streaming import jobs as streams


def line_sequence(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return markets.line_sequence(r.move_order, r.order_product, r.order_product_location)


def order_markets(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return markets.order_markets(r.move_order, r.order_product)


def order_market_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return markets.order_market_names(r.move_order, r.order_product, r.market_area)


def order_markets_first_last(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return markets.order_markets_first_last(r.move_order, r.order_product)


def booked_revenue_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.booked_revenue_batches(r.move_order, r.order_product, r.product_catalog)


def booked_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.booked_revenue(r.move_order, r.order_product, r.product_catalog)


def package_duration(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.package_duration(r.move_order, r.order_product)


def legacy_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.legacy_lines(r.move_order, r.order_product, r.product_catalog)


def legacy_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.legacy_revenue(r.move_order, r.order_product, r.product_catalog)


def current_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.current_revenue(r.move_order, r.order_product, r.product_catalog)


def executed_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.executed_revenue(r.move_order, r.order_product, r.product_catalog)


def executed_revenue_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return revenue.executed_revenue_corrected(r.move_order, r.order_product, r.product_catalog)


def legacy_booked_mask(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue.legacy_booked_mask(read_raw(spark, raw_dir).move_order)


def schedule_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return schedule.schedule_batches(r.move_order, r.order_product, r.product_catalog)


def booked_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return schedule.booked_times(r.move_order, r.order_product, r.product_catalog)


def slot_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return slots.slot_times(r.move_order, r.order_product, r.job_slot)


def actual_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return slots.actual_times(r.move_order, r.order_product, r.job_slot)


def actual_times_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return slots.actual_times_corrected(r.move_order, r.order_product, r.job_slot)


def actual_staffing(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return slots.actual_staffing(r.move_order, r.order_product, r.job_slot)


def customer_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return payments.customer_payments(r.payment_txn, r.move_order)


def worker_payouts(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return payments.worker_payouts(r.move_order, r.order_product, r.job_slot, r.payment_txn)


def order_packages(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.order_packages(r.move_order, r.order_product, r.product_catalog)


def order_packages_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.order_packages_latest(r.move_order, r.order_product, r.product_catalog)


def booked_staffing(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.booked_staffing(r.move_order, r.order_product, r.product_catalog)


def promotions(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.promotions(r.move_order, r.order_product, r.product_catalog)


def damage_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.damage_claims(r.support_case, r.order_product)


def damage_claims_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return adjustments.damage_claims_corrected(r.support_case, r.order_product)


def appeasements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return adjustments.appeasements(read_raw(spark, raw_dir).order_product)


def order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return adjustments.order_reviews(read_raw(spark, raw_dir).order_review)


def order_snapshot_latest(spark: SparkSession, raw_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order versions into the snapshot table in ``table_dir`` and return it. Without
    ``table_dir`` a new folder under the checkpoint folder is used."""
    versions = read_raw(spark, raw_dir).move_order
    return snapshots.keep_snapshot(versions, "order_sfid", table_dir or run_folder(spark, "order_snapshot"))


def line_snapshot_latest(spark: SparkSession, raw_dir: str, table_dir: str | None = None) -> DataFrame:
    """As ``order_snapshot_latest``, for order lines."""
    versions = read_raw(spark, raw_dir).order_product
    return snapshots.keep_snapshot(versions, "order_product_sfid", table_dir or run_folder(spark, "line_snapshot"))


def order_fact_build(
    spark: SparkSession, raw_dir: str, table_dir: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Build the fact table, replace the one in ``table_dir`` and return it; ``run_ts`` (default:
    now) stamps every row. Without ``table_dir`` a new folder under the checkpoint folder is used."""
    return refresh.replace_facts(read_raw(spark, raw_dir), table_dir or run_folder(spark, "order_facts"), run_ts)


def order_fact_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_facts.order_fact_table(read_raw(spark, raw_dir), corrected=True)


def order_status_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_status_by_month(read_raw(spark, raw_dir).move_order)


def cancellation_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.cancellation_breakdown(read_raw(spark, raw_dir).move_order)


def refund_summary_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.refund_summary_by_month(r.payment_txn, r.move_order)


def revenue_by_market_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.revenue_by_market_month(r.move_order, r.order_product, r.product_catalog)


def booked_vs_executed_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.booked_vs_executed_gap(r.move_order, r.order_product, r.product_catalog)


def schedule_adherence(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.schedule_adherence(r.move_order, r.order_product, r.job_slot, r.product_catalog)


def staffing_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.staffing_gap(r.move_order, r.order_product, r.job_slot, r.product_catalog)


def order_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.order_margin(
        r.move_order, r.order_product, r.product_catalog, r.job_slot, r.payment_txn
    )


def partner_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.partner_revenue(r.move_order, r.order_product, r.product_catalog, r.partner_account)


def damage_rate_by_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.damage_rate_by_market(r.move_order, r.order_product, r.support_case)


def review_score_by_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.review_score_by_market(r.move_order, r.order_product, r.order_review)


def promo_usage_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.promo_usage_by_month(r.move_order, r.order_product, r.product_catalog)


def package_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.package_mix_by_month(r.move_order, r.order_product, r.product_catalog)


def pro_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return reports.pro_activity(r.job_slot, r.payment_txn)


def raw_key_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.raw_key_audit(read_raw(spark, raw_dir))


def orphan_reference_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.orphan_reference_audit(read_raw(spark, raw_dir))


def raw_table_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate and copy the raw tables into a new folder under the checkpoint folder."""
    return load_raw_tables(spark, raw_dir, run_folder(spark, "raw_load"))


def approx_customers_by_market_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return approx.approx_customers_by_market_month(r.move_order, r.order_product, r.product_catalog)


def approx_distinct_pros_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_distinct_pros_by_month(read_raw(spark, raw_dir).job_slot)


def approx_minutes_quantiles_by_market(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return approx.approx_minutes_quantiles_by_market(r.move_order, r.order_product, r.job_slot)


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_top_products(read_raw(spark, raw_dir).order_product)


def crew_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return crews.crew_components(read_raw(spark, raw_dir).job_slot)


def payments_stream_rollup(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.payments_stream_rollup(spark, raw_dir, work or run_folder(spark, "payments_stream"))


def daily_payments_stream(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.daily_payments_stream(spark, raw_dir, work or run_folder(spark, "daily_payments"))


def slot_minutes_stream(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.slot_minutes_stream(spark, raw_dir, work or run_folder(spark, "slot_minutes"))


def review_stream_scores(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.review_stream_scores(spark, raw_dir, work or run_folder(spark, "review_scores"))


def order_change_stream(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.order_change_stream(spark, raw_dir, work or run_folder(spark, "order_changes"))


def line_change_stream(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """With the same folder ``work`` a later run resumes where this one stopped."""
    return streams.line_change_stream(spark, raw_dir, work or run_folder(spark, "line_changes"))


def order_fact_refresh(
    spark: SparkSession, raw_dir: str, table_dir: str | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Refresh the fact table in ``table_dir``: the first time builds it in full, later ones rewrite
    only changed orders. Without ``table_dir`` a new folder under the checkpoint folder is used."""
    return refresh.refresh_facts(read_raw(spark, raw_dir), table_dir or run_folder(spark, "order_facts"), run_ts)


def rating_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return order_models.rating_prediction(order_facts.order_fact_table(r), r.move_order)


def cancellation_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return order_models.cancellation_risk(order_facts.order_fact_table(r), r.move_order)


def order_fact_omissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return omissions.order_fact_omissions(r.move_order, r.order_product, r.product_catalog, r.payment_txn)


def worker_timesheets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return workers.worker_timesheets(read_raw(spark, raw_dir).job_slot)


def payout_rate_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return workers.payout_rate_check(r.job_slot, r.order_product, r.payment_txn, r.pay_rate)


def customer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return retention.customer_retention(read_raw(spark, raw_dir).move_order)


def order_fact_stream_refresh(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """Carry files that arrived since the last run with the folder ``work`` into the fact table there."""
    return fact_streams.order_fact_stream_refresh(spark, raw_dir, work or run_folder(spark, "fact_stream"))


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return demand.demand_forecast(r.move_order, r.order_product, r.product_catalog)


def market_peak_crew(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return workers.market_peak_crew(r.job_slot, r.order_product)


def month_end_balances(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = read_raw(spark, raw_dir)
    return balances.month_end_balances(r.move_order, r.order_product, r.product_catalog, r.payment_txn)


def order_history(spark: SparkSession, raw_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the order versions into the history table in ``table_dir`` and return it. Without
    ``table_dir`` a new folder under the checkpoint folder is used."""
    return history.order_history(read_raw(spark, raw_dir).move_order, table_dir or run_folder(spark, "order_history"))
