"""When merchants entered and left each risk flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_start
from ..functions.exact import exceeds
from ..schema import CHARGEBACK, PAYMENT, REFUND
from .risk import CHARGEBACK_RISK, DEFAULT_THRESHOLD, HEALTHY, HIGH_REFUND_RATE, INACTIVE, NO_TRANSACTIONS
from .summary import is_type, merchant_month_facts

DEFAULT_END = "2026-04-30"


def risk_flag_history(merchants: DataFrame, txns: DataFrame, threshold=DEFAULT_THRESHOLD, end=DEFAULT_END) -> DataFrame:
    """Unbroken runs of months in which a merchant had the same flag.

    The flag of a month looks at everything up to its end: a high refund rate,
    a chargeback, no transaction since the month before, none at all, in this
    order. Every merchant is covered from its signup month to the month of
    ``end``. Status is left out, as its history is unknown. The transactions are
    summed up per merchant and month first, so a merchant's history has one row
    per month however much it sells.
    """
    last_month = F.lit(as_date(end).replace(day=1))
    rows_of = lambda kind: F.sum(F.when(is_type(kind), F.col("rows")).otherwise(F.lit(0)))
    active = merchant_month_facts(txns).where(F.col("month") <= last_month).groupBy("merchant_id", "month").agg(
        rows_of(PAYMENT).alias("payments"), rows_of(REFUND).alias("refunds"), rows_of(CHARGEBACK).alias("chargebacks"), F.lit(False).alias("covered")
    ).withColumn("active", F.col("month"))
    since = merchants.where(month_start("signup_date") <= last_month).select(F.col("id").alias("merchant_id"), month_start("signup_date").alias("start"))
    none = F.lit(0).cast("bigint")
    covered = since.select(
        "merchant_id", F.explode(F.sequence("start", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        none.alias("payments"), none.alias("refunds"), none.alias("chargebacks"), F.lit(True).alias("covered"), F.lit(None).cast("date").alias("active"),
    )
    months = covered.unionByName(active).groupBy("merchant_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("payments", "refunds", "chargebacks")], F.max("covered").alias("covered"), F.max("active").alias("active")
    )
    by_month = Window.partitionBy("merchant_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = months.select("merchant_id", "month", "covered", *[F.sum(c).over(so_far).alias(c) for c in ("payments", "refunds", "chargebacks")], F.max("active").over(so_far).alias("active"))
    flag = (
        F.when(exceeds("refunds", "payments", threshold), F.lit(HIGH_REFUND_RATE))
        .when(F.col("chargebacks") > 0, F.lit(CHARGEBACK_RISK))
        .when(F.col("active") < F.add_months("month", -1), F.lit(INACTIVE))
        .when(F.col("active").isNull(), F.lit(NO_TRANSACTIONS))
        .otherwise(F.lit(HEALTHY))
    )
    flagged = seen.where("covered").select("merchant_id", "month", flag.alias("risk_flag"))
    new = F.coalesce((F.lag("risk_flag", 1).over(by_month) != F.col("risk_flag")).cast("int"), F.lit(1))
    runs = flagged.withColumn("_new", new).withColumn("_run", F.sum("_new").over(so_far))
    label = lambda m: F.date_format(m, "yyyy-MM")
    return runs.groupBy("merchant_id", "_run", "risk_flag").agg(F.min("month").alias("a"), F.max("month").alias("b"), F.count("*").alias("months")).select(
        "merchant_id", label("a").alias("first_month"), label("b").alias("last_month"), "months", "risk_flag"
    )


#: Reference SQL (DuckDB, tables as views): each month is judged from the transactions before its end.
RISK_FLAG_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT id, merchant_id, transaction_type, timezone('UTC', transaction_date) AS at FROM txns),
s AS (
  SELECT id AS merchant_id, CAST(unnest(generate_series(date_trunc('month', signup_date), TIMESTAMP '2026-04-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS month
  FROM merchants),
c AS (
  SELECT s.merchant_id, s.month, count(t.id) AS n, max(t.at) AS last_at,
         count(*) FILTER (WHERE t.transaction_type = 'payment') AS p,
         count(*) FILTER (WHERE t.transaction_type = 'refund') AS r,
         count(*) FILTER (WHERE t.transaction_type = 'chargeback') AS b
  FROM s LEFT JOIN t ON t.merchant_id = s.merchant_id AND t.at < s.month + INTERVAL 1 MONTH GROUP BY ALL),
f AS (
  SELECT merchant_id, month, CASE
    WHEN p > 0 AND r > CAST(0.15 AS DECIMAL(4,3)) * p THEN 'HIGH REFUND RATE'
    WHEN b > 0 THEN 'CHARGEBACK RISK'
    WHEN last_at < month - INTERVAL 1 MONTH THEN 'INACTIVE - AT RISK'
    WHEN n = 0 THEN 'NO TRANSACTIONS'
    ELSE 'HEALTHY' END AS risk_flag
  FROM c),
g AS (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY month)
          - row_number() OVER (PARTITION BY merchant_id, risk_flag ORDER BY month) AS run
  FROM f)
SELECT merchant_id, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
       count(*) AS months, risk_flag
FROM g GROUP BY merchant_id, risk_flag, run
"""
