"""All-or-nothing loading of insert batches into the stored tables.

A batch is appended only if none of its lines breaks a rule. Batches are taken
in ascending ``batch_id``, so a key already claimed by an earlier accepted batch
is one more primary-key violation (see ``shared_keys``).

Restarts are safe. Each attempt writes its rows, with new keys, to a ledger
under a token of its own; the decisions come last and name the token, so what a
stopped attempt left behind is never read. A rerun reuses the decisions and
appends exactly the decided rows whose keys the target doesn't have yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.batch_checks import BATCH_VIOLATIONS_SQL
from ..operators.skew import join_splitting_hot_keys
from ..schema import MERCHANTS_SCHEMA, TXNS_SCHEMA
from ..sources.batches import MERCHANT_BATCHES, TXN_BATCHES
from ..sources.tables import read_declared
from .shared_keys import resolve_shared_keys
from .storage import exists, read_or_empty, write_parquet
from .validate import BatchValidation

SUMMARY_COLUMNS = ["batch_id", "lines", "violations", "accepted"]


def decide(lines: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-batch summary and the full violation list, cross-batch key rule included.

    ``lines``: ``batch_id, line_no, id``; ``violations``: ``batch_id, line_no,
    column_name, rule`` for the same table.
    """
    base = violations.select("batch_id", "line_no", "column_name", "rule").distinct()
    bad_batches = base.select("batch_id").distinct().withColumn("_bad", F.lit(True))
    batches = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    base_ok = batches.join(bad_batches, "batch_id", "left").select(
        "batch_id", F.col("_bad").isNull().alias("ok")
    )
    accepted = resolve_shared_keys(lines.select("batch_id", "id"), base_ok)
    first_accepted = (
        lines.join(accepted.where("accepted"), "batch_id", "left_semi")
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("batch_id").alias("_claimed_by"))
    )
    claimed = (
        join_splitting_hot_keys(lines, first_accepted.hint("merge"), "id")
        .where(F.col("_claimed_by") < F.col("batch_id"))
        .select("batch_id", "line_no", F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"))
    )
    every = base.unionByName(claimed).distinct()
    counts = every.groupBy("batch_id").agg(F.count(F.lit(1)).alias("violations"))
    summary = (
        batches.join(counts, "batch_id", "left")
        .join(accepted, "batch_id")
        .select(
            "batch_id",
            "lines",
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            "accepted",
        )
    )
    return summary, every


def _append_batches(
    spark: SparkSession,
    staged: DataFrame,
    summary: DataFrame,
    target_path: str,
    target_schema,
    ledger_dir: str,
) -> None:
    """Appends the staged rows of accepted batches not yet marked appended, then marks them."""
    appended_path = f"{ledger_dir}/appended"
    appended = read_or_empty(spark, appended_path, "batch_id bigint")
    pending = summary.where("accepted").select("batch_id").join(appended, "batch_id", "left_anti")
    marks = pending.checkpoint()
    todo = staged.join(marks, "batch_id", "left_semi")
    if exists(spark, target_path):
        # No accepted key was in the target when it was decided, so a staged key
        # found there now was appended by a run that stopped before the mark.
        stored_ids = read_declared(spark, target_path, target_schema, verify=False).select("id")
        present = stored_ids.join(todo.select("id"), "id", "left_semi").distinct()
        todo = todo.join(present, "id", "left_anti").checkpoint()
    write_parquet(todo.select(*[f.name for f in target_schema.fields]), target_path, mode="append")
    write_parquet(marks, appended_path, mode="append")


def read_ledger(spark: SparkSession, ledger_dir: str, part: str, schema: StructType | str) -> DataFrame:
    """Rows of ``violations``, ``staged`` or ``decided_lines`` that belong to a decision.

    ``schema`` is theirs without the token; rows of stopped attempts are left out.
    """
    token = "batch_id bigint, attempt string"
    decided = read_or_empty(spark, f"{ledger_dir}/decisions", token).select("batch_id", "attempt")
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = read_or_empty(spark, f"{ledger_dir}/{part}", StructType([*fields.fields, StructField("attempt", StringType())]))
    return rows.join(decided, ["batch_id", "attempt"], "left_semi").select(*[f.name for f in fields.fields])


def load_batches(
    spark: SparkSession,
    table: str,
    validation: BatchValidation,
    target_path: str,
    ledger_dir: str,
) -> DataFrame:
    """Validates and loads one batch table; returns ``batch_id, lines, violations, accepted``.

    ``table`` is ``txn_batches`` or ``merchant_batches``. Under ``ledger_dir``
    the load keeps, in this order, the violations of rejected batches, the
    typed rows of accepted batches with their new keys (``staged``), the lines
    each decision covered (``decided_lines``), the per-batch decisions, and the
    batches already appended. A rerun decides only batches without a decision
    and appends only staged rows, so keys never change between a stop and its
    restart. A line that arrives after its batch was decided cannot join it
    (the batch loads whole or not at all); it is kept in ``late_lines``
    instead of being dropped.
    """
    if table == TXN_BATCHES:
        lines = validation.txn_lines
        schema = TXNS_SCHEMA
    elif table == MERCHANT_BATCHES:
        lines = validation.merchant_lines
        schema = MERCHANTS_SCHEMA
    else:
        raise ValueError(f"unknown batch table {table}")
    # The steps below read the lines and their violations many times; each is worked out once.
    lines = lines.checkpoint()
    columns = [f.name for f in schema.fields]
    decisions_path = f"{ledger_dir}/decisions"
    batch_ids = lines.select("batch_id").distinct()
    decision_schema = "batch_id bigint, lines bigint, violations bigint, accepted boolean, attempt string"
    known = read_or_empty(spark, decisions_path, decision_schema)
    decided_lines = read_ledger(spark, ledger_dir, "decided_lines", "batch_id bigint, line_no int")
    late = (
        lines.join(known.select("batch_id"), "batch_id", "left_semi")
        .join(decided_lines.hint("merge"), ["batch_id", "line_no"], "left_anti")
    )
    if late.limit(1).count() > 0:
        write_parquet(late.select("batch_id", "line_no", *columns), f"{ledger_dir}/late_lines", mode="append")
    new_lines = lines.join(known.select("batch_id"), "batch_id", "left_anti")
    if new_lines.limit(1).count() > 0:
        attempt = F.lit(uuid.uuid4().hex).alias("attempt")
        violations = validation.violations().where(F.col("table_name") == table)
        new_violations = violations.join(known.select("batch_id"), "batch_id", "left_anti").checkpoint()
        summary, every = decide(new_lines.select("batch_id", "line_no", "id"), new_violations)
        summary = summary.checkpoint()
        rejected = summary.where(~F.col("accepted")).select("batch_id")
        write_parquet(
            every.join(rejected, "batch_id", "left_semi").select(
                "batch_id", "line_no", F.col("column_name").alias("column"), "rule", attempt
            ),
            f"{ledger_dir}/violations",
            mode="append",
        )
        accepted = summary.where("accepted").select("batch_id")
        write_parquet(
            new_lines.join(accepted, "batch_id", "left_semi").select("batch_id", *columns, attempt),
            f"{ledger_dir}/staged",
            mode="append",
        )
        write_parquet(new_lines.select("batch_id", "line_no", attempt), f"{ledger_dir}/decided_lines", mode="append")
        write_parquet(summary.select("*", attempt), decisions_path, mode="append")
    decisions = read_or_empty(spark, decisions_path, decision_schema)
    mine = decisions.join(batch_ids, "batch_id", "left_semi")
    staged = read_ledger(spark, ledger_dir, "staged", _staged_schema(schema))
    _append_batches(spark, staged, mine, target_path, schema, ledger_dir)
    return mine.select(*SUMMARY_COLUMNS)


def _staged_schema(schema: StructType) -> StructType:
    return StructType([StructField("batch_id", LongType())] + list(schema.fields))


# Reference SQL (DuckDB, tables as views) for the per-batch outcome of a load
# into the given stored tables. Batches are walked in ascending order with the
# keys claimed by accepted batches so far; only keys the senders gave can be
# shared, as new keys collide with nothing.


def _decisions_sql(table: str) -> str:
    return f"""
WITH RECURSIVE base AS (
  SELECT DISTINCT batch_id, line_no, column_name, rule FROM ({BATCH_VIOLATIONS_SQL}) x WHERE table_name = '{table}'),
lines AS (
  SELECT batch_id, line_no, CASE WHEN list_contains(omitted, 'id') THEN NULL ELSE id END AS id FROM {table}),
b AS (
  SELECT l.batch_id, CAST(count(*) AS BIGINT) AS lines,
         coalesce(list(DISTINCT l.id) FILTER (WHERE l.id IS NOT NULL), CAST([] AS VARCHAR[])) AS keys,
         NOT EXISTS (SELECT 1 FROM base WHERE base.batch_id = l.batch_id) AS ok
  FROM lines l GROUP BY l.batch_id),
o AS (SELECT *, row_number() OVER (ORDER BY batch_id) AS rn FROM b),
walk(rn, claimed) AS (
  SELECT CAST(0 AS BIGINT), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT o.rn, CASE WHEN o.ok AND NOT list_has_any(o.keys, w.claimed) THEN list_concat(w.claimed, o.keys)
                    ELSE w.claimed END
  FROM walk w JOIN o ON o.rn = w.rn + 1),
d AS (
  SELECT o.batch_id, o.lines, o.ok AND NOT list_has_any(o.keys, w.claimed) AS accepted, w.claimed AS before
  FROM o JOIN walk w ON w.rn = o.rn - 1),
cross_batch AS (
  SELECT l.batch_id, l.line_no, 'id' AS column_name, 'primary_key' AS rule
  FROM lines l JOIN d ON d.batch_id = l.batch_id WHERE l.id IS NOT NULL AND list_contains(d.before, l.id)),
every AS (SELECT * FROM base UNION SELECT batch_id, line_no, column_name, rule FROM cross_batch)
"""


def _load_sql(table: str) -> str:
    return f"""{_decisions_sql(table)}
SELECT d.batch_id, d.lines,
       CAST((SELECT count(*) FROM every e WHERE e.batch_id = d.batch_id) AS BIGINT) AS violations,
       d.accepted
FROM d
"""


def retry_sql(table: str) -> str:
    """The lines of rejected batches of one table with the reasons that keep each from loading."""
    return f"""
SELECT * FROM ({_decisions_sql(table)},
taken AS (SELECT DISTINCT l.id FROM lines l JOIN d USING (batch_id) WHERE d.accepted AND l.id IS NOT NULL),
own AS (SELECT batch_id, line_no, list(DISTINCT column_name || ':' || rule) AS own FROM every GROUP BY ALL),
unloaded AS (
  SELECT l.*, coalesce(own.own, CAST([] AS VARCHAR[])) AS own, l.id IS NOT NULL AND l.id IN (FROM taken) AS taken
  FROM lines l JOIN d USING (batch_id) LEFT JOIN own USING (batch_id, line_no) WHERE NOT d.accepted),
r AS (
  SELECT *, taken OR (id IS NOT NULL AND EXISTS (
    SELECT 1 FROM unloaded e WHERE e.id = u.id AND len(e.own) = 0 AND NOT e.taken AND (e.batch_id, e.line_no) < (u.batch_id, u.line_no))) AS late
  FROM unloaded u),
x AS (SELECT *, list_sort(list_distinct(own || CASE WHEN late THEN ['id:primary_key'] ELSE CAST([] AS VARCHAR[]) END)) AS reasons FROM r)
SELECT '{table}' AS table_name, batch_id, line_no, len(reasons) = 0 AS fit, reasons FROM x)
"""


LOAD_TXN_BATCH_SQL = _load_sql("txn_batches")
LOAD_MERCHANT_BATCH_SQL = _load_sql("merchant_batches")
