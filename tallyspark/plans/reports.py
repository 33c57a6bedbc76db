"""Report jobs over a folder of payments tables.

Each function takes a session and the folder holding ``merchants.parquet``,
``txns.parquet`` and the other tables, scans them with their declared schemas
and returns the report as a lazy DataFrame with default parameters. They are
the entry points a scheduler or notebook calls; the DataFrame-level functions
in ``tallyspark.operators`` take the tables and parameters directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, channels, cohorts, cube, integrity, merchants, revenue, risk, risk_history, settlements, statements, survival
from ..sources.tables import Tables


def monthly_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_type_totals(Tables(spark, tables_dir).txns)


def monthly_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_type_pivot(revenue.monthly_type_totals(Tables(spark, tables_dir).txns))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue(Tables(spark, tables_dir).txns)


def net_revenue_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.net_revenue_scorecard(Tables(spark, tables_dir).txns)


def monthly_revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_growth(Tables(spark, tables_dir).txns)


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_volume(Tables(spark, tables_dir).txns)


def monthly_refund_chargeback_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_refund_chargeback_rates(Tables(spark, tables_dir).txns)


def merchant_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.merchant_monthly_activity(Tables(spark, tables_dir).txns)


def merchant_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue.merchant_payouts(t.merchants, t.txns)


def channel_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.channel_status_counts(Tables(spark, tables_dir).merchants)


def channel_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return channels.channel_payment_totals(t.merchants, t.txns)


def channel_signup_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.channel_signup_velocity(Tables(spark, tables_dir).merchants)


def channel_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return channels.channel_performance(t.merchants, t.txns)


def merchant_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.merchant_status_summary(Tables(spark, tables_dir).merchants)


def business_type_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return channels.business_type_performance(t.merchants, t.txns)


def channel_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return channels.channel_monthly_revenue(t.merchants, t.txns)


def monthly_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.monthly_signups(Tables(spark, tables_dir).merchants)


def merchant_base_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.merchant_base_by_month(spark, Tables(spark, tables_dir).merchants)


def monthly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.monthly_churn(spark, Tables(spark, tables_dir).merchants)


def cohort_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_churn(Tables(spark, tables_dir).merchants)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.cohort_retention(t.merchants, t.txns)


def cohort_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.cohort_monthly_revenue(t.merchants, t.txns)


def channel_cohort_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.channel_cohort_revenue(t.merchants, t.txns)


def merchant_payment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchant_payment_profile(t.merchants, t.txns)


def merchant_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchant_activity_profile(t.merchants, t.txns)


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.top_merchants(t.merchants, t.txns)


def revenue_concentration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.revenue_concentration_curve(t.merchants, t.txns)


def merchant_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchant_recency(t.merchants, t.txns)


def merchants_without_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.merchants_without_txns(t.merchants, t.txns)


def top_merchants_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.top_merchants_by_channel(t.merchants, t.txns)


def enrich_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merchants.enrich_txns(t.merchants, t.txns)


def merchant_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk.merchant_risk_flags(t.merchants, t.txns)


def revenue_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk.revenue_leakage(t.merchants, t.txns)


def merchant_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk.merchant_scorecard(t.merchants, t.txns)


def approx_monthly_active_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_merchants(Tables(spark, tables_dir).txns)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx.approx_amount_quantiles(t.merchants, t.txns)


def duplicate_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.duplicate_txns(Tables(spark, tables_dir).txns)


def orphan_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.orphan_txns(t.merchants, t.txns)


def txns_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return integrity.txns_before_signup(t.merchants, t.txns)


def scan_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).merchants


def scan_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).txns


def merchant_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.merchant_ledger(Tables(spark, tables_dir).txns)


def refund_lag_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.refund_lag_days(Tables(spark, tables_dir).txns)


def unusual_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.unusual_payments(Tables(spark, tables_dir).txns)


def revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.revenue_movements(Tables(spark, tables_dir).txns)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.revenue_restatements(Tables(spark, tables_dir).txns)


def merchant_settlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return settlements.merchant_settlements(t.merchants, t.txns)


def cohort_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return survival.cohort_survival(t.merchants, t.txns)


def risk_flag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return risk_history.risk_flag_history(t.merchants, t.txns)


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cube.dashboard_cube(t.merchants, t.txns)
