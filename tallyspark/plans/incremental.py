"""Incremental refresh of the dashboard: each run reads only the transactions that arrived since the one before.

What earlier runs took in is kept as totals: per merchant and type, and per month
and type. Counts, sums, first and last times can be merged, so the totals of the
new rows are added to them and the six reports follow from the result. A run thus
costs its new rows plus one pass over the merchants, whatever the history holds.

Totals can't tell whether a row is counted already, so the ids taken in are kept
too, in folders by month. Copies of a transaction are equal, its date included.
New rows are compared with the ids of their own months, and no others are read.

Reports, totals and the list of runs are published together. A run that fails before
that has changed nothing: its ids belong to no listed run and are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ensure_utc, month_label, ts_literal
from ..operators.summary import AMOUNT_SUM, COMMISSION_SUM, merchant_month_facts
from .maintenance import DASHBOARD_REPORTS, reports_from_totals
from .storage import publish_tables, published_versions, read_version

MERCHANT_TOTALS, MONTH_TOTALS, RUNS = "totals_by_merchant", "totals_by_month", "refresh_runs"
TAKEN_IDS = "taken_ids"


def arrival() -> Column:
    """When a row arrived: its storage time, or its own time if that is unknown."""
    return F.coalesce("created_at", "transaction_date")


def _arrived(compare) -> Column:
    """compare(arrival), in a form that Parquet can filter by."""
    return compare(F.col("created_at")) | (F.col("created_at").isNull() & compare(F.col("transaction_date")))


def _merged(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("amount").cast(AMOUNT_SUM).alias("amount"),
        F.sum("commission").cast(COMMISSION_SUM).alias("commission"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def _not_taken(spark: SparkSession, rows: DataFrame, runs: list[str], database: str) -> DataFrame:
    """rows whose id no listed run took in. Months and runs are few: one of each a month and a refresh."""
    months = [r.month for r in rows.select("month").distinct().collect()]
    taken = spark.table(f"`{database}`.`{TAKEN_IDS}`").where(F.col("run").isin(runs) & F.col("month").isin(months))
    return rows.join(taken.select("id"), "id", "left_anti")


def _changes(new: DataFrame, old: DataFrame | None) -> tuple[int, int]:
    """Rows gained and lost, counting repeats."""
    rows = new.select("*", F.lit(1).alias("_n"))
    if old is not None:
        rows = rows.unionByName(old.select("*", F.lit(-1).alias("_n")))
    change = rows.groupBy(*new.columns).agg(F.sum("_n").alias("_n"))
    found = change.agg(F.sum(F.greatest("_n", F.lit(0))).alias("gained"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("lost")).first()
    return found.gained or 0, found.lost or 0


def incremental_refresh(merchants: DataFrame, txns: DataFrame, database: str, until=None) -> DataFrame:
    """Takes in the transactions that arrived since the last run and publishes the six reports anew.

    ``until`` ends the run's arrivals (exclusive); without it, all rows are taken
    that ``txns`` has by now. The first run in a ``database`` takes in everything
    before ``until``. A row arrives at ``created_at``, or at ``transaction_date``
    without one. A transaction delivered again is counted once. Returns, per
    report, its rows and how many were added and removed since the last publication.
    """
    spark = txns.sparkSession
    ensure_utc(spark)
    before = published_versions(spark, database)
    done = spark.table(f"`{database}`.`{RUNS}`").collect() if RUNS in before else []
    arrived = txns
    if done:
        since = F.lit(max(r.until_micros for r in done))
        arrived = arrived.where(_arrived(lambda at: at >= F.timestamp_micros(since)))
    if until is not None:
        arrived = arrived.where(_arrived(lambda at: at < ts_literal(until)))
    rows = arrived.withColumn("month", month_label("transaction_date")).distinct()
    if done:
        rows = _not_taken(spark, rows, [r.run for r in done], database)
    rows = rows.checkpoint()

    run = f"r{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows.select("id", F.lit(run).alias("run"), "month").write.format("parquet").mode("append").partitionBy("run", "month").saveAsTable(f"`{database}`.`{TAKEN_IDS}`")
    by_merchant = by_month = merchant_month_facts(rows.drop("month")).checkpoint()
    if done:
        by_merchant = by_merchant.drop("month").unionByName(spark.table(f"`{database}`.`{MERCHANT_TOTALS}`"))
        by_month = by_month.drop("merchant_id").unionByName(spark.table(f"`{database}`.`{MONTH_TOTALS}`"))
    by_merchant = _merged(by_merchant, ["merchant_id", "transaction_type"]).checkpoint()
    by_month = _merged(by_month, ["month", "transaction_type"]).checkpoint()

    newest = rows.agg(F.unix_micros(F.max(arrival()))).first()[0]
    ends = [r.until_micros for r in done] + [x for x in (newest,) if x is not None]
    runs = [(r.run, r.until_micros) for r in done] + [(run, max(ends, default=0))]
    counts = publish_tables(
        {
            **reports_from_totals(spark, merchants, by_merchant, by_month),
            MERCHANT_TOTALS: by_merchant,
            MONTH_TOTALS: by_month,
            RUNS: spark.createDataFrame(runs, "run string, until_micros bigint"),
        },
        database,
    )
    now = published_versions(spark, database)
    changes = []
    for name in DASHBOARD_REPORTS:
        old = read_version(spark, database, before[name]) if name in before else None
        changes.append((name, counts[name], *_changes(read_version(spark, database, now[name]), old)))
    return spark.createDataFrame(changes, "report string, rows bigint, added_rows bigint, removed_rows bigint")
