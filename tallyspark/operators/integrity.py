"""Integrity checks over the stored tables.

Parquet enforces no key, reference or value rule, so these jobs find the rows a
relational store would have refused. Checks are table-wide joins and
aggregations rather than per-row lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..functions.dates import utc_date
from ..schema import TXNS_SCHEMA
from .dedupe import distinct_txns
from .skew import join_splitting_hot_keys

TXN_COLUMNS = [f.name for f in TXNS_SCHEMA.fields]


def duplicate_txns(txns: DataFrame) -> DataFrame:
    """Transaction ids stored in two or more rows, with whether all copies are equal.

    Rows are first counted per whole row (NULLs equal), then per id: the copies
    are identical exactly when the id has one distinct row. Both steps are
    buffer-free hash aggregates combined map-side, so an id with very many
    copies does not gather in one task.
    """
    versions = txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("id")
        .agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_versions"))
        .where(F.col("copies") > 1)
        .select("id", "copies", (F.col("_versions") == 1).alias("identical"))
    )


def orphan_txns(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per transaction id whose merchant is not in merchants."""
    rows = distinct_txns(txns.select("id", "merchant_id", "transaction_type", "amount"))
    known = merchants.select(F.col("id").alias("merchant_id"))
    return join_splitting_hot_keys(rows, known, "merchant_id", "left_anti").select(
        "id", "merchant_id", "transaction_type", "amount"
    )


def txns_before_signup(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Transactions of known merchants whose UTC date is before the merchant's signup date."""
    rows = distinct_txns(txns.select("id", "merchant_id", "transaction_date"))
    signups = merchants.select(F.col("id").alias("merchant_id"), "signup_date")
    joined = join_splitting_hot_keys(rows, signups, "merchant_id", "inner")
    early = F.datediff("signup_date", utc_date("transaction_date"))
    return joined.where(early >= 1).select(
        "id", "merchant_id", "transaction_date", "signup_date", early.cast(IntegerType()).alias("days_early")
    )


# Reference SQL (DuckDB, tables as views) stating what each check returns.

DUPLICATE_TXNS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (id, merchant_id, transaction_date, amount, commission_rate, transaction_type, created_at)) = 1 AS identical
FROM txns GROUP BY id HAVING count(*) > 1
"""

ORPHAN_TXNS_SQL = """
SELECT DISTINCT t.id, t.merchant_id, t.transaction_type, t.amount FROM txns t
WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = t.merchant_id)
"""

TXNS_BEFORE_SIGNUP_SQL = """
SELECT DISTINCT t.id, t.merchant_id, timezone('UTC', t.transaction_date) AS transaction_date, m.signup_date,
       CAST(datediff('day', CAST(timezone('UTC', t.transaction_date) AS DATE), m.signup_date) AS INTEGER) AS days_early
FROM txns t JOIN merchants m ON t.merchant_id = m.id
WHERE CAST(timezone('UTC', t.transaction_date) AS DATE) < m.signup_date
"""
