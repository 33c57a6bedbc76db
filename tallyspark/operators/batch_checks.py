"""Rule checks over insert batches, each returning one row per violation.

A violation row is ``(table_name, batch_id, line_no, column_name, rule)``.
Checks run table-wide: key and reference rules are joins against the stored
tables, not per-line lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CHANNELS, MERCHANT_REQUIRED, STATUSES, TXN_REQUIRED, TXN_TYPES
from ..sources.batches import (
    CONFORM_MERCHANT_BATCH_SQL,
    CONFORMED_TXN_LINES_SQL,
    MERCHANT_BATCHES,
    TXN_BATCHES,
)
from .skew import join_splitting_hot_keys

def _conform_failed(column: str):
    """True when conforming reported the column as unparsable or overflowing."""
    return F.arrays_overlap(F.col("errors"), F.array(F.lit(f"{column}:type"), F.lit(f"{column}:overflow")))


def check_primary_key(keyed_lines: DataFrame, stored_ids: dict[str, DataFrame]) -> DataFrame:
    """Lines whose key repeats within their batch, or already exists in the stored table.

    ``keyed_lines`` holds ``table_name, batch_id, line_no, id`` for both batch
    tables; ``stored_ids`` maps each batch table name to the stored table's
    ids. Every line of a repeated key is reported.
    """
    keyed = keyed_lines.where(F.col("id").isNotNull())
    repeated = (
        keyed.groupBy("table_name", "batch_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    in_batch = keyed.join(repeated, ["table_name", "batch_id", "id"], "left_semi")
    stored = None
    for table, ids in stored_ids.items():
        part = ids.where(F.col("id").isNotNull()).select(F.lit(table).alias("table_name"), "id")
        stored = part if stored is None else stored.unionByName(part)
    # The stored tables are probed with the (fewer) batch keys, so Spark can
    # broadcast the keys instead of shuffling every stored id.
    hits = stored.join(keyed.select("table_name", "id"), ["table_name", "id"], "left_semi").distinct()
    existing = keyed.join(hits, ["table_name", "id"], "left_semi")
    return (
        in_batch.unionByName(existing)
        .select("table_name", "batch_id", "line_no", F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"))
        .distinct()
    )


def check_foreign_key(txn_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transaction lines naming a merchant that is not in merchants (NULL is left to not-null)."""
    named = txn_lines.where(F.col("merchant_id").isNotNull())
    # Probe merchants with the named ids, then drop the lines whose id was found.
    found = merchants.select(F.col("id").alias("merchant_id")).join(
        named.select("merchant_id"), "merchant_id", "left_semi"
    ).distinct()
    # The found ids grow with the lines: all but the heaviest are merged, not broadcast.
    return (
        join_splitting_hot_keys(named, found.hint("merge"), "merchant_id", "left_anti")
        .select(
            F.lit(TXN_BATCHES).alias("table_name"),
            "batch_id",
            "line_no",
            F.lit("merchant_id").alias("column_name"),
            F.lit("foreign_key").alias("rule"),
        )
    )


def _rule_items(checks: list[tuple[str, str, object]]):
    items = [F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, cond in checks]
    return F.array_compact(F.array(*items))


def _error_items():
    return F.transform(
        F.col("errors"),
        lambda e: F.struct(
            F.split(e, ":").getItem(0).alias("column_name"), F.split(e, ":").getItem(1).alias("rule")
        ),
    )


def _explode_items(lines: DataFrame, table: str, items) -> DataFrame:
    return lines.select("batch_id", "line_no", F.explode(items).alias("_v")).select(
        F.lit(table).alias("table_name"),
        "batch_id",
        "line_no",
        F.col("_v.column_name").alias("column_name"),
        F.col("_v.rule").alias("rule"),
    )


def line_violations(merchant_conformed: DataFrame, txn_conformed: DataFrame) -> DataFrame:
    """Every rule that a single line can break on its own, in one pass per table.

    Covers the conform errors, missing required values, out-of-domain text and
    non-positive amounts. ``txn_conformed`` must carry ``merchant_id``; the
    channel, status and type columns pass through conforming unchanged.
    """
    m_rules = [(c, "not_null", F.col(c).isNull() & ~_conform_failed(c)) for c in MERCHANT_REQUIRED]
    m_rules += [
        ("channel", "domain", F.col("channel").isNotNull() & ~F.col("channel").isin(CHANNELS)),
        ("status", "domain", F.col("status").isNotNull() & ~F.col("status").isin(STATUSES)),
    ]
    t_rules = [(c, "not_null", F.col(c).isNull() & ~_conform_failed(c)) for c in TXN_REQUIRED]
    t_rules += [
        (
            "transaction_type",
            "domain",
            F.col("transaction_type").isNotNull() & ~F.col("transaction_type").isin(TXN_TYPES),
        ),
        ("amount", "positive", F.col("amount").isNotNull() & (F.col("amount") <= 0)),
    ]
    m = _explode_items(merchant_conformed, MERCHANT_BATCHES, F.concat(_error_items(), _rule_items(m_rules)))
    t = _explode_items(txn_conformed, TXN_BATCHES, F.concat(_error_items(), _rule_items(t_rules)))
    return m.unionByName(t)


def integrity_summary(violations: DataFrame) -> DataFrame:
    """Violating lines and batches per table, column and rule."""
    return violations.groupBy("table_name", "column_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("batch_id").alias("batches")
    )


# Reference SQL (DuckDB, tables as views) for the default load time.

_M = f"({CONFORM_MERCHANT_BATCH_SQL})"
_T = f"({CONFORMED_TXN_LINES_SQL})"

CHECK_NOT_NULL_SQL = f"""
SELECT 'merchant_batches' AS table_name, batch_id, line_no, c AS column_name, 'not_null' AS rule FROM (
  SELECT batch_id, line_no, errors, unnest([
    CASE WHEN name IS NULL THEN 'name' END,
    CASE WHEN signup_date IS NULL AND NOT list_contains(errors, 'signup_date:type') THEN 'signup_date' END,
    CASE WHEN channel IS NULL THEN 'channel' END,
    CASE WHEN status IS NULL THEN 'status' END]) AS c FROM {_M} m) x WHERE c IS NOT NULL
UNION ALL
SELECT 'txn_batches', batch_id, line_no, c, 'not_null' FROM (
  SELECT batch_id, line_no, unnest([
    CASE WHEN merchant_id IS NULL THEN 'merchant_id' END,
    CASE WHEN transaction_date IS NULL AND NOT list_contains(errors, 'transaction_date:type') THEN 'transaction_date' END,
    CASE WHEN amount IS NULL AND NOT list_has_any(errors, ['amount:type', 'amount:overflow']) THEN 'amount' END,
    CASE WHEN commission_rate IS NULL
          AND NOT list_has_any(errors, ['commission_rate:type', 'commission_rate:overflow']) THEN 'commission_rate' END
  ]) AS c FROM {_T} t) y WHERE c IS NOT NULL
"""

CHECK_DOMAINS_SQL = f"""
SELECT 'merchant_batches' AS table_name, batch_id, line_no, 'channel' AS column_name, 'domain' AS rule
FROM {_M} m WHERE channel IS NOT NULL AND channel NOT IN ('Direct Sales', 'Digital', 'Agency', 'Partner Referral')
UNION ALL
SELECT 'merchant_batches', batch_id, line_no, 'status', 'domain'
FROM {_M} m WHERE status IS NOT NULL AND status NOT IN ('Active', 'Churned', 'Suspended')
UNION ALL
SELECT 'txn_batches', batch_id, line_no, 'transaction_type', 'domain'
FROM {_T} t WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('payment', 'refund', 'chargeback')
"""

CHECK_POSITIVE_AMOUNT_SQL = f"""
SELECT batch_id, line_no, 'amount' AS column_name, 'positive' AS rule FROM {_T} t
WHERE amount IS NOT NULL AND amount <= 0
"""

CHECK_PRIMARY_KEY_SQL = """
WITH k AS (
  SELECT 'merchant_batches' AS table_name, batch_id, line_no, id FROM merchant_batches
  WHERE NOT list_contains(omitted, 'id') AND id IS NOT NULL
  UNION ALL
  SELECT 'txn_batches', batch_id, line_no, id FROM txn_batches
  WHERE NOT list_contains(omitted, 'id') AND id IS NOT NULL)
SELECT DISTINCT k.table_name, k.batch_id, k.line_no, 'id' AS column_name, 'primary_key' AS rule FROM k
WHERE EXISTS (SELECT 1 FROM k k2 WHERE k2.table_name = k.table_name AND k2.batch_id = k.batch_id
                AND k2.id = k.id AND k2.line_no <> k.line_no)
   OR (k.table_name = 'merchant_batches' AND EXISTS (SELECT 1 FROM merchants m WHERE m.id = k.id))
   OR (k.table_name = 'txn_batches' AND EXISTS (SELECT 1 FROM txns t WHERE t.id = k.id))
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT batch_id, line_no, 'merchant_id' AS column_name, 'foreign_key' AS rule FROM txn_batches b
WHERE merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.id = b.merchant_id)
"""

BATCH_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT 'merchant_batches' AS table_name, batch_id, line_no, split_part(e, ':', 1) AS column_name,
         split_part(e, ':', 2) AS rule FROM (SELECT batch_id, line_no, unnest(errors) AS e FROM {_M} m)
  UNION ALL
  SELECT 'txn_batches', batch_id, line_no, split_part(e, ':', 1), split_part(e, ':', 2)
  FROM (SELECT batch_id, line_no, unnest(errors) AS e FROM {_T} t)
  UNION ALL SELECT * FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT * FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT 'txn_batches', * FROM ({CHECK_POSITIVE_AMOUNT_SQL})
  UNION ALL SELECT * FROM ({CHECK_PRIMARY_KEY_SQL})
  UNION ALL SELECT 'txn_batches', * FROM ({CHECK_FOREIGN_KEY_SQL}))
SELECT DISTINCT * FROM v
"""

INTEGRITY_SUMMARY_SQL = f"""
SELECT table_name, column_name, rule, CAST(count(*) AS BIGINT) AS violations,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches
FROM ({BATCH_VIOLATIONS_SQL}) u GROUP BY 1, 2, 3
"""
