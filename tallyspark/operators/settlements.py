"""Monthly payouts to merchants, with debts carried forward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.dates import month_start
from ..functions.exact import round_half_up
from ..schema import CHARGEBACK, PAYMENT, REFUND
from .dedupe import distinct_txns
from .summary import commission, is_type

MONEY = DecimalType(22, 2)


def merchant_settlements(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """What each merchant is paid out per month, and the debt it takes into the next.

    A transaction is settled in the month it arrived (``created_at``) or in its own
    month, whichever is later, so late rows never change a month already paid.
    A payment adds its amount less commission, a refund or chargeback takes that
    back. A month that ends in debt pays nothing, and later months pay the debt
    off first. With running sums S of what is owed, the debt after a month is the
    highest S so far (0 at least) less the current S, so no month waits for another.
    """
    rows = distinct_txns(txns, ["merchant_id", "transaction_date", "created_at", "transaction_type", "amount", "commission_rate"])
    owed = F.col("amount") - commission()
    entry = F.when(is_type(PAYMENT), owed).when(is_type(REFUND) | is_type(CHARGEBACK), -owed).otherwise(F.lit(0))
    month = F.greatest(month_start("transaction_date"), month_start("created_at"))
    totals = rows.groupBy("merchant_id", month.alias("month")).agg(F.sum(entry.cast(DecimalType(15, 5))).alias("owed"))
    totals = totals.join(merchants.select(F.col("id").alias("merchant_id")), "merchant_id", "left_semi")
    totals = totals.select("merchant_id", "month", round_half_up("owed", 2, precision=22).alias("owed"))
    so_far = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY)
    running = totals.withColumn("_sum", F.sum("owed").over(so_far)).withColumn("_high", F.greatest(F.max("_sum").over(so_far), zero))
    closing = (F.col("_high") - F.col("_sum")).cast(MONEY)
    debts = running.select("merchant_id", "month", "owed", closing.alias("closing_debt"))
    before = F.lag("closing_debt", 1).over(Window.partitionBy("merchant_id").orderBy("month"))
    debts = debts.withColumn("opening_debt", F.coalesce(before, zero))
    payout = F.greatest(F.col("owed") - F.col("opening_debt"), zero).cast(MONEY)
    return debts.select("merchant_id", F.date_format("month", "yyyy-MM").alias("month_label"), "owed", "opening_debt", payout.alias("payout"), "closing_debt")


#: Reference SQL (DuckDB, tables as views): months are settled one after another.
MERCHANT_SETTLEMENTS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT id, merchant_id, transaction_type,
         strftime(greatest(timezone('UTC', transaction_date), coalesce(timezone('UTC', created_at), TIMESTAMP '1900-01-01')), '%Y-%m') AS month_label,
         amount - amount * commission_rate AS owed
  FROM txns WHERE merchant_id IN (SELECT id FROM merchants)),
m AS (
  SELECT merchant_id, month_label,
         CAST(round(sum(CASE WHEN transaction_type = 'payment' THEN owed WHEN transaction_type IN ('refund', 'chargeback') THEN -owed ELSE 0 END), 2) AS DECIMAL(22,2)) AS owed,
         row_number() OVER (PARTITION BY merchant_id ORDER BY month_label) AS k
  FROM t GROUP BY merchant_id, month_label),
s AS (
  SELECT merchant_id, month_label, owed, k, CAST(0 AS DECIMAL(22,2)) AS opening_debt, CAST(greatest(-owed, 0) AS DECIMAL(22,2)) AS closing_debt
  FROM m WHERE k = 1
  UNION ALL
  SELECT m.merchant_id, m.month_label, m.owed, m.k, s.closing_debt, CAST(greatest(s.closing_debt - m.owed, 0) AS DECIMAL(22,2))
  FROM s JOIN m ON m.merchant_id = s.merchant_id AND m.k = s.k + 1)
SELECT merchant_id, month_label, owed, opening_debt, CAST(greatest(owed - opening_debt, 0) AS DECIMAL(22,2)) AS payout, closing_debt FROM s
"""
