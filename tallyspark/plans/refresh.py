"""The nightly refresh: from waiting batches and deletion requests to published tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import MERCHANTS_SCHEMA, TXNS_SCHEMA
from ..sources.batches import DEFAULT_LOAD_TIME, MERCHANT_BATCHES, TXN_BATCHES
from ..sources.tables import Tables
from .enforce import enforce_txn_constraints
from .load import load_batches, read_ledger
from .maintenance import cascade_delete, dashboard_reports
from .storage import publish_tables, read_or_empty
from .validate import BatchValidation

COPIES_AT_ONCE = 100_000


def _violations(tables: Tables, table: str, ledger_dir: str) -> DataFrame:
    columns = "batch_id bigint, line_no int, column string, rule string"
    return read_ledger(tables.spark, ledger_dir, "violations", columns).select(F.lit(table).alias("table_name"), "*")


def _every_copy(rows: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says, unrolled in two steps so that no array holds all copies of a row."""
    blocks = F.explode(F.expr(f"sequence(0L, (copies - 1) div {COPIES_AT_ONCE})")).alias("_block")
    left = F.least(F.col("copies") - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return rows.select("*", blocks).select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), left)).alias("_copy")).drop("copies", "_block", "_copy")


def nightly_refresh(tables: Tables, database: str, folder: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Loads merchants, then transactions, enforces the constraints, deletes on request and publishes.

    The given tables stay as they are: accepted rows are kept under ``folder``
    and read together with them. Ten tables are published in ``database``:
    ``merchants``, ``transactions``, the six dashboard reports,
    ``batch_violations`` and ``quarantined_transactions``. Nothing is published
    before all ten are written. Returns ``table_name, rows, location``.
    """
    spark = tables.spark
    merchants, txns = tables.merchants, tables.txns
    check = BatchValidation(tables.merchant_batches, tables.txn_batches, merchants, txns, load_time)
    load_batches(spark, MERCHANT_BATCHES, check, f"{folder}/new-merchants", f"{folder}/merchant-ledger")
    merchants = merchants.unionByName(read_or_empty(spark, f"{folder}/new-merchants", MERCHANTS_SCHEMA))

    check = BatchValidation(tables.merchant_batches, tables.txn_batches, merchants, txns, load_time)
    load_batches(spark, TXN_BATCHES, check, f"{folder}/new-txns", f"{folder}/txn-ledger")
    txns = txns.unionByName(read_or_empty(spark, f"{folder}/new-txns", TXNS_SCHEMA))

    enforce_txn_constraints(txns, merchants, f"{folder}/clean-txns", f"{folder}/quarantine")
    clean = spark.read.schema(TXNS_SCHEMA).parquet(f"{folder}/clean-txns")
    cascade_delete(merchants, clean, tables.merchant_deletions, f"{folder}/merchants", f"{folder}/txns")
    merchants = spark.read.schema(MERCHANTS_SCHEMA).parquet(f"{folder}/merchants")
    txns = spark.read.schema(TXNS_SCHEMA).parquet(f"{folder}/txns")

    violations = _violations(tables, MERCHANT_BATCHES, f"{folder}/merchant-ledger").unionByName(
        _violations(tables, TXN_BATCHES, f"{folder}/txn-ledger")
    )
    published = publish_tables(
        {
            "merchants": merchants,
            "transactions": txns,
            **dashboard_reports(spark, merchants, txns),
            "batch_violations": violations,
            "quarantined_transactions": _every_copy(spark.read.parquet(f"{folder}/quarantine")),
        },
        database,
    )
    rows = [(name, count, f"{database}.{name}") for name, count in published.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, location string")
