"""Jobs that write tables: loading, generation, deletes, layout, constraint
enforcement, publication, the nightly refresh and the churn model.

Each takes a session and the folder of input tables. Outputs go to a new folder
under the cluster's shared checkpoint directory (``spark.checkpoint.dir``), and
publications to the catalog, never to the inputs; the returned DataFrame reports
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import SCHEMAS
from ..sources.tables import Tables
from ..sources.batches import DEFAULT_LOAD_TIME, MERCHANT_BATCHES, TXN_BATCHES
from . import churn_model, email_reports as mail, enforce, generate, maintenance, refresh, retry, volume_forecast
from .load import load_batches
from .storage import read_or_empty, work_dir, write_parquet
from .validate import BatchValidation

GENERATE_SEED = 42
DASHBOARD_DATABASE = "dashboard"
REFRESH_DATABASE = "payments"
LOAD_TARGET = "spark.tallyspark.load.target"


def loaded(spark: SparkSession, stored: DataFrame, target: str, name: str) -> DataFrame:
    """A stored table together with the rows that loads into ``target`` have added to it."""
    return stored.unionByName(read_or_empty(spark, f"{target}/{name}.parquet", SCHEMAS[name]))


def _load(spark: SparkSession, tables_dir: str, table: str, target: str | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    target = target or spark.conf.get(LOAD_TARGET, None) or work_dir(spark, f"load-{table}")
    merchants, txns = (loaded(spark, stored, target, name) for stored, name in ((t.merchants, "merchants"), (t.txns, "txns")))
    validation = BatchValidation(t.merchant_batches, t.txn_batches, merchants, txns, DEFAULT_LOAD_TIME)
    name = "txns" if table == TXN_BATCHES else "merchants"
    return load_batches(spark, table, validation, f"{target}/{name}.parquet", f"{target}/ledger/{table}")


def load_txn_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Loads the waiting transaction batches into ``<target>/txns.parquet``.

    ``target`` is by default the folder that the session's setting
    ``spark.tallyspark.load.target`` names, or else a new one. Batches loaded there
    before are not loaded again. ``loaded`` reads the stored table with them.
    """
    return _load(spark, tables_dir, TXN_BATCHES, target)


def load_merchant_batch(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Loads the waiting merchant batches into ``<target>/merchants.parquet``; see ``load_txn_batch``."""
    return _load(spark, tables_dir, MERCHANT_BATCHES, target)


def retry_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorts the lines of rejected batches; both kinds go to a new folder."""
    t = Tables(spark, tables_dir)
    return retry.retry_rejected_lines(BatchValidation(t.merchant_batches, t.txn_batches, t.merchants, t.txns, DEFAULT_LOAD_TIME), work_dir(spark, "retry"))


def generate_txns(spark: SparkSession, tables_dir: str, seed: int = GENERATE_SEED) -> DataFrame:
    """Generates transactions for the merchants table, writes them as a txns table and reads it back."""
    out = work_dir(spark, "generated-txns")
    rows = generate.generate_txns(Tables(spark, tables_dir).merchants, seed)
    write_parquet(rows, out)
    return spark.read.parquet(out)


def cascade_delete_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "after-deletes")
    return maintenance.cascade_delete(
        t.merchants, t.txns, t.merchant_deletions, f"{out}/merchants", f"{out}/txns"
    )


def layout_txns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "txns-by-month")
    return maintenance.layout_by_month(Tables(spark, tables_dir).txns, out)


def enforce_txn_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "enforced-txns")
    return enforce.enforce_txn_constraints(t.txns, t.merchants, f"{out}/txns", f"{out}/quarantine")


def publish_dashboard_tables(spark: SparkSession, tables_dir: str, database: str = DASHBOARD_DATABASE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.publish_dashboard(spark, t.merchants, t.txns, database)


def nightly_refresh(spark: SparkSession, tables_dir: str, database: str = REFRESH_DATABASE) -> DataFrame:
    return refresh.nightly_refresh(Tables(spark, tables_dir), database, work_dir(spark, "refresh"))


def churn_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churn_model.churn_propensity(t.merchants, t.txns)


def merchant_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return volume_forecast.merchant_volume_forecast(t.merchants, t.txns)


def email_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one message per channel, with the merchants that need attention, to a new folder."""
    t = Tables(spark, tables_dir)
    return mail.write_email_reports(spark, t.merchants, t.txns, work_dir(spark, "email"))
