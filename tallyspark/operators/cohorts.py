"""Merchant base, churn and cohort reports.

There is no churn date: a merchant's current status is all that is known, so
"churned" always means "now Churned". Month ranges come from a spine of at most
a few rows per year; merchants are counted per month before they meet it, so no
step pairs each merchant with each month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from ..functions.dates import as_date, month_label, month_spine, month_start
from ..functions.exact import ratio
from ..functions.sqltext import exact_ratio_sql
from ..schema import CHURNED, PAYMENT
from .dedupe import distinct_txns
from .summary import count_if, is_type, merchant_txn_summary

DEFAULT_START = "2026-01-01"
DEFAULT_END = "2026-04-30"


def monthly_signups(merchants: DataFrame) -> DataFrame:
    """Signups of any status per signup month."""
    return merchants.groupBy(month_start("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("new_merchants")
    )


def merchant_base_by_month(
    spark: SparkSession, merchants: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Per month of the range: merchants signed up on or before its first day, and how many are now Churned.

    Each signup date is mapped to the first spine month whose first day is on or
    after it (earlier dates to the first month); counting per mapped month and a
    running sum over the spine gives each month's base.
    """
    first = as_date(start).replace(day=1)
    last = as_date(end).replace(day=1)
    spine = month_spine(spark, first, last).withColumnRenamed("month", "analysis_month")
    d = F.col("signup_date")
    mapped = (
        F.when(d <= F.lit(first), F.lit(first))
        .when(F.dayofmonth(d) == 1, d)
        .otherwise(F.add_months(F.trunc(d, "month"), 1))
    )
    per_month = (
        merchants.select(mapped.alias("analysis_month"), (F.col("status") == CHURNED).alias("_churned"))
        .where(F.col("analysis_month") <= F.lit(last))
        .groupBy("analysis_month")
        .agg(F.count(F.lit(1)).alias("_n"), count_if(F.col("_churned")).alias("_c"))
    )
    running = Window.orderBy("analysis_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(per_month, "analysis_month", "left")
        .select(
            "analysis_month",
            F.sum(F.coalesce("_n", F.lit(0))).over(running).cast(LongType()).alias("starting_merchants"),
            F.sum(F.coalesce("_c", F.lit(0))).over(running).cast(LongType()).alias("cumulative_churned"),
        )
        .where(F.col("starting_merchants") > 0)
    )


def monthly_churn(spark: SparkSession, merchants: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Base, churned, signups, cumulative churn rate and net change per month of the range.

    Suspended merchants count as active here. The first row charges all earlier
    churn to its month, as there is no earlier row to compare with.
    """
    base = merchant_base_by_month(spark, merchants, start, end)
    signups = monthly_signups(merchants).withColumnRenamed("signup_month", "analysis_month")
    joined = base.join(signups, "analysis_month", "left")
    w = Window.orderBy("analysis_month")
    prev = F.coalesce(F.lag("cumulative_churned").over(w), F.lit(0))
    new = F.coalesce("new_merchants", F.lit(0)).cast(LongType())
    report = joined.select(
        month_label("analysis_month").alias("month"),
        (F.col("starting_merchants") - F.col("cumulative_churned")).alias("active_merchants"),
        F.col("cumulative_churned").alias("churned_merchants"),
        new.alias("new_signups"),
        ratio("cumulative_churned", "starting_merchants", 1, scale=100, precision=10).alias(
            "cumulative_churn_rate_pct"
        ),
        (new - (F.col("cumulative_churned") - prev)).cast(LongType()).alias("net_merchant_change"),
    )
    return report.orderBy("month")


def cohort_churn(merchants: DataFrame) -> DataFrame:
    """Merchants, now-Churned merchants and churn percent per signup month and channel."""
    grouped = merchants.groupBy(month_label("signup_date").alias("signup_month"), "channel").agg(
        F.count(F.lit(1)).alias("merchants"),
        count_if(F.col("status") == CHURNED).alias("churned_merchants"),
    )
    return grouped.withColumn(
        "churn_rate_pct", ratio("churned_merchants", "merchants", 1, scale=100, precision=10)
    )


def _merchant_payment_months(txns: DataFrame) -> DataFrame:
    """One row per (merchant_id, month) with a payment, with the month's payment volume."""
    rows = distinct_txns(
        txns.where(is_type(PAYMENT)).select("id", "merchant_id", "transaction_date", "amount")
    )
    return rows.groupBy("merchant_id", month_start("transaction_date").alias("activity_month")).agg(
        F.sum("amount").alias("volume")
    )


def cohort_retention(merchants: DataFrame, txns: DataFrame, end=DEFAULT_END) -> DataFrame:
    """Share of each signup-month cohort paying in each month from its signup month to ``end``'s month."""
    end_month = as_date(end).replace(day=1)
    cohorts = merchants.select(F.col("id").alias("merchant_id"), month_start("signup_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.where(F.col("cohort_month") <= F.lit(end_month)).select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence("cohort_month", F.lit(end_month), F.expr("INTERVAL 1 MONTH"))).alias("activity_month"),
    )
    paying = (
        _merchant_payment_months(txns)
        .join(cohorts, "merchant_id")
        .where((F.col("activity_month") >= F.col("cohort_month")) & (F.col("activity_month") <= F.lit(end_month)))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("paying_merchants"))
    )
    out = grid.join(paying, ["cohort_month", "activity_month"], "left")
    paying_col = F.coalesce("paying_merchants", F.lit(0)).cast(LongType())
    return out.select(
        month_label("cohort_month").alias("cohort_month"),
        month_label("activity_month").alias("activity_month"),
        F.months_between("activity_month", "cohort_month").cast(IntegerType()).alias("month_offset"),
        "cohort_size",
        paying_col.alias("paying_merchants"),
        ratio(paying_col, "cohort_size", 1, scale=100, precision=10).alias("retention_pct"),
    )


def cohort_monthly_revenue(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Paying merchants and payment volume per signup cohort month and activity month."""
    joined = _merchant_payment_months(txns).join(
        merchants.select(F.col("id").alias("merchant_id"), month_label("signup_date").alias("cohort_month")),
        "merchant_id",
    )
    return joined.groupBy("cohort_month", month_label("activity_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("paying_merchants"),
        F.sum("volume").cast("decimal(22,2)").alias("payment_volume"),
    )




def channel_cohort_revenue(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """All-time payment volume per acquisition channel and signup cohort month.

    For each (channel, signup month): merchants in the cohort, how many have
    ever paid, their payment volume and the volume per cohort merchant
    (rounded once to cents), to compare what each channel's cohorts bring in.
    Payments are summed per merchant before meeting the merchants table.
    """
    per_merchant = merchant_txn_summary(txns, payments_only=True).select(
        "merchant_id", "payment_count", "payment_volume"
    )
    joined = merchants.select(
        F.col("id").alias("merchant_id"), "channel", month_label("signup_date").alias("cohort_month")
    ).join(per_merchant, "merchant_id", "left")
    grouped = joined.groupBy("channel", "cohort_month").agg(
        F.count(F.lit(1)).alias("merchants"),
        count_if(F.col("payment_count") > 0).alias("paying_merchants"),
        F.coalesce(F.sum("payment_volume"), F.lit(0)).cast("decimal(22,2)").alias("payment_volume"),
    )
    return grouped.withColumn("volume_per_merchant", ratio("payment_volume", "merchants", 2, precision=22))

# Reference SQL (DuckDB, tables as views) stating what each report returns.

MONTHLY_SIGNUPS_SQL = """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, CAST(count(*) AS BIGINT) AS new_merchants
FROM merchants GROUP BY 1
"""

MERCHANT_BASE_BY_MONTH_SQL = """
WITH s AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS analysis_month)
SELECT s.analysis_month, CAST(count(*) AS BIGINT) AS starting_merchants,
       CAST(count(*) FILTER (WHERE m.status = 'Churned') AS BIGINT) AS cumulative_churned
FROM s JOIN merchants m ON m.signup_date <= s.analysis_month
GROUP BY s.analysis_month
"""

MONTHLY_CHURN_SQL = f"""
WITH b AS ({MERCHANT_BASE_BY_MONTH_SQL}), n AS ({MONTHLY_SIGNUPS_SQL}),
j AS (SELECT b.*, CAST(coalesce(n.new_merchants, 0) AS BIGINT) AS new_signups
      FROM b LEFT JOIN n ON n.signup_month = b.analysis_month)
SELECT strftime(analysis_month, '%Y-%m') AS month,
       starting_merchants - cumulative_churned AS active_merchants,
       cumulative_churned AS churned_merchants, new_signups,
       {exact_ratio_sql('cumulative_churned', 'starting_merchants', 1, 100, 0, 0, 10)} AS cumulative_churn_rate_pct,
       CAST(new_signups - (cumulative_churned - coalesce(lag(cumulative_churned) OVER (ORDER BY analysis_month), 0)) AS BIGINT)
         AS net_merchant_change
FROM j ORDER BY analysis_month
"""

COHORT_CHURN_SQL = f"""
WITH g AS (SELECT strftime(signup_date, '%Y-%m') AS signup_month, channel, CAST(count(*) AS BIGINT) AS merchants,
                  CAST(count(*) FILTER (WHERE status = 'Churned') AS BIGINT) AS churned_merchants
           FROM merchants GROUP BY 1, 2)
SELECT *, {exact_ratio_sql('churned_merchants', 'merchants', 1, 100, 0, 0, 10)} AS churn_rate_pct FROM g
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort FROM merchants),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT cohort, cohort_size,
                CAST(unnest(generate_series(CAST(cohort AS TIMESTAMP), TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS DATE) AS act
         FROM sz WHERE cohort <= DATE '2026-04-01'),
pm AS (SELECT DISTINCT merchant_id, CAST(date_trunc('month', timezone('UTC', transaction_date)) AS DATE) AS act
       FROM txns WHERE transaction_type = 'payment'),
pay AS (SELECT c.cohort, pm.act, count(*) AS paying FROM pm JOIN c ON pm.merchant_id = c.id GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, strftime(g.act, '%Y-%m') AS activity_month,
       CAST(datediff('month', g.cohort, g.act) AS INTEGER) AS month_offset,
       CAST(g.cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(p.paying, 0) AS BIGINT) AS paying_merchants,
       {exact_ratio_sql('coalesce(p.paying, 0)', 'g.cohort_size', 1, 100, 0, 0, 10)} AS retention_pct
FROM grid g LEFT JOIN pay p ON p.cohort = g.cohort AND p.act = g.act
"""

COHORT_MONTHLY_REVENUE_SQL = """
SELECT strftime(m.signup_date, '%Y-%m') AS cohort_month,
       strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS activity_month,
       CAST(count(DISTINCT t.merchant_id) AS BIGINT) AS paying_merchants,
       CAST(sum(t.amount) AS DECIMAL(22,2)) AS payment_volume
FROM (SELECT DISTINCT * FROM txns) t JOIN merchants m ON t.merchant_id = m.id
WHERE t.transaction_type = 'payment' GROUP BY 1, 2
"""

CHANNEL_COHORT_REVENUE_SQL = f"""
WITH p AS (SELECT merchant_id, count(*) AS n, sum(amount) AS v FROM (SELECT DISTINCT * FROM txns) t
           WHERE transaction_type = 'payment' GROUP BY merchant_id),
g AS (SELECT m.channel, strftime(m.signup_date, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS merchants,
             CAST(count(*) FILTER (WHERE p.n > 0) AS BIGINT) AS paying_merchants,
             CAST(coalesce(sum(p.v), 0) AS DECIMAL(22,2)) AS payment_volume
      FROM merchants m LEFT JOIN p ON p.merchant_id = m.id GROUP BY 1, 2)
SELECT *, {exact_ratio_sql('payment_volume', 'merchants', 2, 1, 2, 0, 22)} AS volume_per_merchant FROM g
"""
