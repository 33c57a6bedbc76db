"""Revenue figures for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.dates import month_label
from ..schema import CHARGEBACK, PAYMENT, REFUND
from .summary import is_type, merchant_month_facts

ATTRIBUTES = ["channel", "business_type", "country"]
MONEY, COMMISSION = DecimalType(22, 2), DecimalType(24, 5)
_SUMS = ["transactions", "gross_revenue", "refunds", "chargebacks", "net_commission", "paying_merchants"]


def _cube(rows: DataFrame, fixed: list[str]) -> DataFrame:
    """Sums of rows for each subset of the merchant attributes, always split by ``fixed``."""
    keys = [*fixed, *ATTRIBUTES]
    base = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _SUMS])
    sets = [[*fixed, *(a for k, a in enumerate(ATTRIBUTES) if subset >> k & 1)] for subset in range(2 ** len(ATTRIBUTES))]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in keys])
    month = F.col("month_label") if fixed else F.lit(None).cast("string").alias("month_label")
    cubed = base.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(names.alias("grouped_by"), *[F.sum(c).alias(c) for c in _SUMS])
    return cubed.select("grouped_by", month, *ATTRIBUTES, *_SUMS)


def dashboard_cube(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Figures for each combination of month, channel, business type and country, with all subtotals.

    ``grouped_by`` names the dimensions a row is split by; the others are null.
    A dimension can also be null because a merchant has no value or is unknown.
    Transactions are first summed up per merchant and month. Since a merchant
    has one value of each attribute, it then counts once in each row with a
    month, and once in each row without one if its months are summed up before.
    So no distinct count has to look at merchants again for each of 16 subsets.
    """
    def total(kind: str, column: str) -> F.Column:
        return F.sum(F.when(is_type(kind), F.col(column)).otherwise(F.lit(0)))

    facts = merchant_month_facts(txns).groupBy("merchant_id", month_label("month").alias("month_label")).agg(
        F.sum("rows").alias("transactions"),
        total(PAYMENT, "amount").alias("gross_revenue"), total(REFUND, "amount").alias("refunds"), total(CHARGEBACK, "amount").alias("chargebacks"),
        (total(PAYMENT, "commission") - total(REFUND, "commission") - total(CHARGEBACK, "commission")).alias("net_commission"),
        F.max(is_type(PAYMENT).cast("int")).alias("paying"),
    )
    known = merchants.select(F.col("id").alias("merchant_id"), *ATTRIBUTES)
    monthly = facts.join(known, "merchant_id", "left").withColumn("paying_merchants", F.coalesce("paying", F.lit(0))).checkpoint()
    overall = monthly.groupBy("merchant_id", *ATTRIBUTES).agg(*[F.sum(c).alias(c) for c in _SUMS[:-1]], F.max("paying_merchants").alias("paying_merchants"))
    both = _cube(monthly, ["month_label"]).unionByName(_cube(overall, []))
    net = F.col("gross_revenue") - F.col("refunds") - F.col("chargebacks")
    return both.select(
        "grouped_by", "month_label", *ATTRIBUTES, F.col("transactions").cast("bigint").alias("transactions"),
        *[F.col(c).cast(MONEY).alias(c) for c in ("gross_revenue", "refunds", "chargebacks")], net.cast(MONEY).alias("net_revenue"),
        F.col("net_commission").cast(COMMISSION).alias("net_commission"), F.col("paying_merchants").cast("bigint").alias("paying_merchants"),
    )


#: Reference SQL (DuckDB, tables as views).
DASHBOARD_CUBE_SQL = """
WITH t AS (SELECT DISTINCT id, merchant_id, transaction_type, transaction_date, amount, commission_rate FROM txns),
r AS (
  SELECT strftime(timezone('UTC', t.transaction_date), '%Y-%m') AS month_label, m.channel, m.business_type, m.country, t.*
  FROM t LEFT JOIN merchants m ON m.id = t.merchant_id)
SELECT concat_ws(',', CASE WHEN grouping(month_label) = 0 THEN 'month_label' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                 CASE WHEN grouping(business_type) = 0 THEN 'business_type' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS grouped_by,
       month_label, channel, business_type, country, count(*) AS transactions,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'payment'), 0) AS gross_revenue,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS refunds,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'chargeback'), 0) AS chargebacks,
       coalesce(sum(CASE transaction_type WHEN 'payment' THEN amount WHEN 'refund' THEN -amount WHEN 'chargeback' THEN -amount END), 0) AS net_revenue,
       coalesce(sum(CASE transaction_type WHEN 'payment' THEN amount * commission_rate WHEN 'refund' THEN -amount * commission_rate
                    WHEN 'chargeback' THEN -amount * commission_rate END), 0) AS net_commission,
       count(DISTINCT merchant_id) FILTER (WHERE transaction_type = 'payment') AS paying_merchants
FROM r GROUP BY CUBE (month_label, channel, business_type, country) HAVING count(*) > 0
"""
