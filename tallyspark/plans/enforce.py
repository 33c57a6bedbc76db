"""Restoring the stored transaction table's rules: a clean copy and a quarantine.

Each stored row gets the first rule it breaks, in order: not_null, domain,
positive, primary_key (its id is shared with a row that differs), foreign_key.
Rows breaking none are kept once; their extra whole-row copies count as
duplicates. The work is done on distinct whole rows with their copy counts,
so a row repeated very many times is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import HOT_LIMIT, join_few_keys
from ..schema import TXN_REQUIRED, TXN_TYPES, TXNS_SCHEMA
from .storage import write_parquet

TXN_COLUMNS = [f.name for f in TXNS_SCHEMA.fields]
KEPT, DUPLICATE = "kept", "duplicate"


def classify_txns(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct whole rows with ``copies`` and ``rule`` (NULL when the row breaks no rule)."""
    rows = txns.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    versions = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_versions")).where("_versions > 1").checkpoint()
    # Few ids have more than one version, and those with the most are the only
    # heavy keys of this join.
    heavy = versions.orderBy(F.desc("_versions"), F.asc("id")).limit(HOT_LIMIT).select("id")
    with_versions = join_few_keys(rows, versions, "id", hot=heavy)
    # Missing merchants are few against the known ones, so they are looked up once and not with every row.
    known = merchants.select(F.col("id").alias("merchant_id"))
    named = rows.where(F.col("merchant_id").isNotNull()).select("merchant_id").distinct()
    unknown = named.join(known, "merchant_id", "left_anti").withColumn("_unknown", F.lit(True)).checkpoint()
    checked = join_few_keys(with_versions, unknown, "merchant_id")
    missing = None
    for c in ["id"] + TXN_REQUIRED:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    kind = F.col("transaction_type")
    rule = (
        F.when(missing, F.lit("not_null"))
        .when(kind.isNotNull() & ~kind.isin(TXN_TYPES), F.lit("domain"))
        .when(F.col("amount") <= 0, F.lit("positive"))
        .when(F.col("_versions") > 1, F.lit("primary_key"))
        .when(F.col("_unknown"), F.lit("foreign_key"))
    )
    return checked.select(*TXN_COLUMNS, "copies", rule.alias("rule"))


def enforce_txn_constraints(txns: DataFrame, merchants: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Writes the clean table (one row per id) and the quarantine (distinct rows with their
    rule and copy count) to new locations; returns ``outcome, rows`` counting every
    stored row once. The input table is left as it is."""
    classified = classify_txns(txns, merchants).checkpoint()
    write_parquet(classified.where(F.col("rule").isNull()).select(*TXN_COLUMNS), clean_path)
    write_parquet(classified.where(F.col("rule").isNotNull()), quarantine_path)
    kept = classified.where(F.col("rule").isNull())
    outcomes = (
        kept.select(F.lit(KEPT).alias("outcome"), F.lit(1).cast("bigint").alias("rows"))
        .unionByName(kept.select(F.lit(DUPLICATE).alias("outcome"), (F.col("copies") - 1).alias("rows")))
        .unionByName(classified.where(F.col("rule").isNotNull()).select(F.col("rule").alias("outcome"), F.col("copies").alias("rows")))
    )
    return outcomes.groupBy("outcome").agg(F.sum("rows").cast("bigint").alias("rows")).where(F.col("rows") > 0)


# Reference SQL (DuckDB, tables as views) for the outcome counts.

ENFORCE_OUTCOMES_SQL = """
WITH r AS (
  SELECT id, merchant_id, transaction_date, amount, commission_rate, transaction_type, created_at,
         CAST(count(*) AS BIGINT) AS copies
  FROM txns GROUP BY ALL),
v AS (SELECT id, count(*) AS versions FROM r WHERE id IS NOT NULL GROUP BY id),
c AS (
  SELECT r.*, CASE
    WHEN r.id IS NULL OR merchant_id IS NULL OR transaction_date IS NULL OR amount IS NULL OR commission_rate IS NULL
      THEN 'not_null'
    WHEN transaction_type IS NOT NULL AND transaction_type NOT IN ('payment', 'refund', 'chargeback') THEN 'domain'
    WHEN amount <= 0 THEN 'positive'
    WHEN v.versions > 1 THEN 'primary_key'
    WHEN NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = r.merchant_id) THEN 'foreign_key'
  END AS rule
  FROM r LEFT JOIN v ON v.id = r.id),
o AS (
  SELECT 'kept' AS outcome, 1 AS n FROM c WHERE rule IS NULL
  UNION ALL SELECT 'duplicate', copies - 1 FROM c WHERE rule IS NULL
  UNION ALL SELECT rule, copies FROM c WHERE rule IS NOT NULL)
SELECT outcome, CAST(sum(n) AS BIGINT) AS rows FROM o GROUP BY 1 HAVING sum(n) > 0
"""
