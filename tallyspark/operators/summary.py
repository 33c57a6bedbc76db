"""Per-merchant transaction totals, the shared base of the merchant and channel reports.

Transactions are reduced to one row per merchant before they meet the merchants
table: the per-merchant aggregate combines map-side, so a merchant that owns a
large share of the rows never concentrates in one task, and every later join
is one row per merchant on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..schema import CHARGEBACK, PAYMENT, REFUND
from .dedupe import distinct_txns

SUMMARY_COLUMNS = ["merchant_id", "transaction_date", "amount", "commission_rate", "transaction_type"]


def is_type(kind: str) -> Column:
    return F.col("transaction_type") == F.lit(kind)


def commission() -> Column:
    """Exact commission of one row: ``decimal(15,5)``."""
    return F.col("amount") * F.col("commission_rate")


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` where ``cond`` holds; NULL when no row matches."""
    return F.sum(F.when(cond, value))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def txn_measures() -> list[Column]:
    """Counts, sums and times by transaction type, over the rows of a group."""
    pay, ref, chb = is_type(PAYMENT), is_type(REFUND), is_type(CHARGEBACK)
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        count_if(pay).alias("payment_count"),
        count_if(ref).alias("refund_count"),
        count_if(chb).alias("chargeback_count"),
        sum_if(pay, F.col("amount")).alias("payment_volume"),
        sum_if(ref, F.col("amount")).alias("refund_volume"),
        sum_if(chb, F.col("amount")).alias("chargeback_volume"),
        sum_if(pay, commission()).alias("payment_commission"),
        sum_if(ref, commission()).alias("refund_commission"),
        sum_if(chb, commission()).alias("chargeback_commission"),
        F.min(F.when(pay, F.col("transaction_date"))).alias("first_payment"),
        F.max(F.when(pay, F.col("transaction_date"))).alias("last_payment"),
        F.max("transaction_date").alias("last_activity"),
    ]


def merchant_txn_summary(txns: DataFrame, payments_only: bool = False) -> DataFrame:
    """One row per ``merchant_id`` in ``txns`` (known or not), each transaction id counted once.

    With ``payments_only`` the scan keeps only payments, which Parquet filters
    at the source; the refund and chargeback measures are then 0 or NULL.
    """
    rows = txns.select(*["id"] + SUMMARY_COLUMNS)
    if payments_only:
        rows = rows.where(is_type(PAYMENT))
    return distinct_txns(rows).groupBy("merchant_id").agg(*txn_measures())


AMOUNT_SUM = DecimalType(20, 2)
COMMISSION_SUM = DecimalType(25, 5)


def merchant_month_facts(txns: DataFrame) -> DataFrame:
    """One row per (merchant_id, UTC month, transaction_type), each transaction id counted once.

    Holds the row count, exact amount and commission sums and the first and
    last transaction time. Every merchant and month report can be derived from
    it exactly, so a job that needs several of them reads and de-duplicates the
    transactions once and then works on this much smaller table.
    """
    rows = distinct_txns(txns.select("id", *SUMMARY_COLUMNS))
    return rows.groupBy(
        "merchant_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"), "transaction_type"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").cast(AMOUNT_SUM).alias("amount"),
        F.sum(commission()).cast(COMMISSION_SUM).alias("commission"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def summary_from_facts(facts: DataFrame) -> DataFrame:
    """The columns of ``merchant_txn_summary``, rolled up from ``merchant_month_facts``."""
    pay, ref, chb = is_type(PAYMENT), is_type(REFUND), is_type(CHARGEBACK)

    def rows_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint")

    def sum_of(cond: Column, col: str, dtype: DecimalType) -> Column:
        return F.sum(F.when(cond, F.col(col))).cast(dtype)

    return facts.groupBy("merchant_id").agg(
        F.sum("rows").cast("bigint").alias("total_transactions"),
        rows_if(pay).alias("payment_count"),
        rows_if(ref).alias("refund_count"),
        rows_if(chb).alias("chargeback_count"),
        sum_of(pay, "amount", AMOUNT_SUM).alias("payment_volume"),
        sum_of(ref, "amount", AMOUNT_SUM).alias("refund_volume"),
        sum_of(chb, "amount", AMOUNT_SUM).alias("chargeback_volume"),
        sum_of(pay, "commission", COMMISSION_SUM).alias("payment_commission"),
        sum_of(ref, "commission", COMMISSION_SUM).alias("refund_commission"),
        sum_of(chb, "commission", COMMISSION_SUM).alias("chargeback_commission"),
        F.min(F.when(pay, F.col("first_date"))).alias("first_payment"),
        F.max(F.when(pay, F.col("last_date"))).alias("last_payment"),
        F.max("last_date").alias("last_activity"),
    )
