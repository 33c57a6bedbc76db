"""Structured Streaming jobs fed by transaction files as they land.

Transactions can arrive weeks after they happened, and some carry no arrival
time at all, so no watermark may drop a row: the month and merchant
aggregates keep their (small) state without expiry and are updated by every
late row. Repeated deliveries of an id are removed by streaming
de-duplication, whose state holds every id seen; the RocksDB state store keeps
that state on local disk with checkpointed changelogs, so it can exceed memory.
All progress and state live in the checkpoint location, so a restarted query
resumes where it stopped without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import ensure_utc, month_start, ts_literal
from ..operators import revenue
from ..operators.summary import commission, txn_measures
from ..plans.storage import read_or_empty, write_parquet
from ..schema import TXN_BATCHES_SCHEMA, TXNS_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def txn_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Transactions landing as Parquet files under ``landing_dir``, oldest files first."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TXNS_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir)


def batch_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Transaction insert-batch lines landing as Parquet files; each file holds whole batches."""
    ensure_utc(spark)
    reader = spark.readStream.schema(TXN_BATCHES_SCHEMA).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir)


def monthly_type_totals_stream(txns: DataFrame, since=revenue.DEFAULT_SINCE) -> DataFrame:
    """Streaming per-month, per-type totals; late rows update their month, repeats count once."""
    rows = txns.where(F.col("transaction_date") >= ts_literal(since)).dropDuplicates(["id"])
    return rows.groupBy(month_start("transaction_date").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_volume"),
        F.sum(commission()).cast("decimal(24,5)").alias("commission_earned"),
    )


def _start_complete(df: DataFrame, checkpoint_dir: str, publish, trigger_once: bool) -> StreamingQuery:
    _use_rocksdb(df.sparkSession)
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    write_parquet(df.withColumn("epoch", F.lit(epoch_id).cast("bigint")), path, mode="append")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The result published by the latest increment (a replayed increment's copy counts once)."""
    published = spark.read.parquet(path)
    latest = published.agg(F.max("epoch")).scalar()
    return published.where(F.col("epoch") == latest).drop("epoch").distinct()


def start_monthly_type_totals(
    txns: DataFrame, checkpoint_dir: str, output_path: str, since=revenue.DEFAULT_SINCE, trigger_once: bool = False
) -> StreamingQuery:
    """Publishes the month-and-type totals of everything consumed so far after each increment.

    The totals are a few rows per month, so each increment appends them whole,
    tagged with the increment; ``read_latest`` returns the current totals.
    Nothing earlier is rewritten, so a reader never sees a half-written result.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _append_epoch(batch, output_path, epoch_id)

    return _start_complete(monthly_type_totals_stream(txns, since), checkpoint_dir, publish, trigger_once)


def start_monthly_revenue(
    txns: DataFrame, checkpoint_dir: str, output_path: str, since=revenue.DEFAULT_SINCE, trigger_once: bool = False
) -> StreamingQuery:
    """Republishes the monthly revenue report from the running month-and-type totals after each increment.

    Running totals stay exact and unrounded in the streaming state; each
    published report rounds them once. Reports are appended per increment;
    ``read_latest`` returns the current one.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        report = revenue.monthly_revenue_from_pivot(revenue.monthly_type_pivot(batch))
        _append_epoch(report, output_path, epoch_id)

    return _start_complete(monthly_type_totals_stream(txns, since), checkpoint_dir, publish, trigger_once)


def merchant_activity_stream(txns: DataFrame) -> DataFrame:
    """Streaming per-merchant counts, sums and last activity; repeats count once."""
    return txns.dropDuplicates(["id"]).groupBy("merchant_id").agg(*txn_measures())


ACTIVITY_COLUMNS = [
    "merchant_id",
    "total_transactions",
    "payment_count",
    "refund_count",
    "chargeback_count",
    "total_revenue",
    "total_refunds",
    "last_activity_date",
]


def start_merchant_activity(
    txns: DataFrame, checkpoint_dir: str, updates_path: str, trigger_once: bool = False
) -> StreamingQuery:
    """Appends each increment's changed merchants, tagged with the increment, to ``updates_path``.

    Only merchants touched by an increment are written; ``read_merchant_activity``
    takes each merchant's latest row. Rerunning an increment after a restart
    writes the same rows again, which the reader collapses.
    """
    _use_rocksdb(txns.sparkSession)
    zero = F.lit(0)
    state = merchant_activity_stream(txns).select(
        "merchant_id",
        "total_transactions",
        "payment_count",
        "refund_count",
        "chargeback_count",
        F.coalesce("payment_volume", zero).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce("refund_volume", zero).cast("decimal(22,2)").alias("total_refunds"),
        F.col("last_activity").alias("last_activity_date"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        _append_epoch(batch, updates_path, epoch_id)

    writer = (
        state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_merchant_activity(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest row of every merchant in the update log."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("merchant_id").agg(
        F.max_by(F.struct(*[c for c in ACTIVITY_COLUMNS if c != "merchant_id"]), "epoch").alias("_s")
    )
    return latest.select("merchant_id", "_s.*")


def start_batch_loader(
    spark: SparkSession,
    lines: DataFrame,
    merchants_path: str,
    target_txns_path: str,
    ledger_dir: str,
    checkpoint_dir: str,
    load_time,
    trigger_once: bool = False,
    stored_txns: DataFrame | None = None,
) -> StreamingQuery:
    """Validates and loads transaction insert batches as their files land.

    Each increment runs the same all-or-nothing load as the batch job against
    the current target table, so keys of batches accepted earlier count as
    stored keys, as do those of ``stored_txns``, rows kept outside the target.
    The load's ledger makes a replayed increment append nothing twice.
    """
    from ..plans.load import load_batches
    from ..plans.validate import BatchValidation
    from ..schema import MERCHANT_BATCHES_SCHEMA, MERCHANTS_SCHEMA
    from ..sources.batches import TXN_BATCHES
    from ..sources.tables import read_declared

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.checkpoint()
        merchants = read_declared(spark, merchants_path, MERCHANTS_SCHEMA)
        stored = read_or_empty(spark, target_txns_path, TXNS_SCHEMA)
        if stored_txns is not None:
            stored = stored.unionByName(stored_txns)
        no_merchant_lines = spark.createDataFrame([], MERCHANT_BATCHES_SCHEMA)
        validation = BatchValidation(no_merchant_lines, batch, merchants, stored, load_time)
        load_batches(spark, TXN_BATCHES, validation, target_txns_path, ledger_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Reference SQL (DuckDB, tables as views): the maintained per-merchant result once all rows are consumed.

MERCHANT_ACTIVITY_SQL = """
SELECT merchant_id, CAST(count(*) AS BIGINT) AS total_transactions,
  CAST(count(*) FILTER (WHERE transaction_type = 'payment') AS BIGINT) AS payment_count,
  CAST(count(*) FILTER (WHERE transaction_type = 'refund') AS BIGINT) AS refund_count,
  CAST(count(*) FILTER (WHERE transaction_type = 'chargeback') AS BIGINT) AS chargeback_count,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'payment'), 0) AS DECIMAL(22,2)) AS total_revenue,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS DECIMAL(22,2)) AS total_refunds,
  timezone('UTC', max(transaction_date)) AS last_activity_date
FROM (SELECT DISTINCT * FROM txns) t GROUP BY merchant_id
"""
