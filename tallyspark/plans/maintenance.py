"""Table maintenance: cascading deletes, month layout and dashboard publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_timestamp, month_label, ts_literal
from ..operators import channels, cohorts, merchants as merchant_reports, revenue, risk
from ..operators.skew import join_few_keys
from ..operators.summary import merchant_month_facts, summary_from_facts
from ..schema import TXNS_SCHEMA
from .storage import publish_tables, write_parquet

DASHBOARD_REPORTS = [
    "monthly_revenue",
    "channel_performance",
    "monthly_churn",
    "top_merchants",
    "revenue_leakage",
    "net_revenue_scorecard",
]

TXN_COLUMNS = [f.name for f in TXNS_SCHEMA.fields]
MONTH_COLUMN = "month"


def cascade_delete(
    merchants: DataFrame,
    txns: DataFrame,
    deletions: DataFrame,
    merchants_out: str,
    txns_out: str,
) -> DataFrame:
    """Removes the requested merchants and all their transactions, writing both tables anew.

    Returns one row per distinct requested id: whether it existed and how many
    stored transaction rows (repeats included) were removed. The inputs are not
    touched. The requested ids are broadcast, or those of the heaviest merchants
    if there are too many, so a dominant merchant does not gather in one task.
    """
    requested = deletions.select("merchant_id").distinct().checkpoint()
    known = merchants.select(F.col("id").alias("merchant_id"), F.lit(True).alias("existed"))
    # Counting per merchant first combines map-side, so a dominant merchant
    # costs one row per task; only then are the requested ids picked out.
    removed_counts = (
        txns.groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("txns_removed"))
        .join(requested, "merchant_id", "left_semi")
    )
    report = (
        requested.join(known, "merchant_id", "left")
        .join(removed_counts, "merchant_id", "left")
        .select(
            "merchant_id",
            F.coalesce("existed", F.lit(False)).alias("existed"),
            F.coalesce("txns_removed", F.lit(0)).cast("bigint").alias("txns_removed"),
        )
    )
    write_parquet(
        merchants.join(requested.select(F.col("merchant_id").alias("id")), "id", "left_anti").select(merchants.columns),
        merchants_out,
    )
    write_parquet(
        join_few_keys(txns, requested, "merchant_id", "left_anti").select(*TXN_COLUMNS), txns_out
    )
    return report


def layout_by_month(txns: DataFrame, path: str, files_per_month_hint: int | None = None) -> DataFrame:
    """Rewrites ``txns`` under ``path`` with one folder per UTC month of ``transaction_date``.

    Rows are range-partitioned by transaction time (ties split by id, so even a
    single instant holding many rows spreads over tasks), so each task writes
    one contiguous stretch of time: a month is a few files, not one per task,
    and rows inside a file are sorted by time for min/max skipping. Returns
    ``month, rows`` counted from the written table.
    """
    spark = txns.sparkSession
    parts = files_per_month_hint or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (
        txns.select(*TXN_COLUMNS)
        .withColumn(MONTH_COLUMN, month_label("transaction_date"))
        .repartitionByRange(parts, "transaction_date", "id")
        .sortWithinPartitions(MONTH_COLUMN, "transaction_date")
    )
    write_parquet(laid, path, mode="errorifexists", partition_by=[MONTH_COLUMN])
    written = spark.read.parquet(path)
    return written.groupBy(MONTH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def read_month_layout(spark: SparkSession, path: str, since=None, until=None) -> DataFrame:
    """The month-partitioned table with exactly the txns columns.

    ``since`` and ``until`` (timestamps, inclusive bounds) select whole month
    folders before any file is opened, then filter the rows exactly, so a
    report over recent months reads only those months.
    """
    table = spark.read.parquet(path)
    if since is not None:
        start = as_timestamp(since)
        table = table.where((F.col(MONTH_COLUMN) >= F.lit(start.strftime("%Y-%m"))) & (F.col("transaction_date") >= ts_literal(since)))
    if until is not None:
        end = as_timestamp(until)
        table = table.where((F.col(MONTH_COLUMN) <= F.lit(end.strftime("%Y-%m"))) & (F.col("transaction_date") <= ts_literal(until)))
    return table.select(*TXN_COLUMNS)


def dashboard_reports(spark: SparkSession, merchants: DataFrame, txns: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard reports with their default parameters, from one pass over ``txns``.

    The transactions are de-duplicated and rolled up once to merchant × month ×
    type facts (checkpointed); every report is derived from those facts.
    """
    facts = merchant_month_facts(txns).checkpoint()
    return reports_from_totals(spark, merchants, facts, facts)


def reports_from_totals(spark: SparkSession, merchants: DataFrame, by_merchant: DataFrame, by_month: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard reports from totals per merchant and type and per month and type.

    Both have the measures of ``merchant_month_facts`` and may be split further.
    """
    summary = summary_from_facts(by_merchant).checkpoint()
    return {
        "monthly_revenue": revenue.monthly_revenue_from_pivot(revenue.monthly_pivot_from_facts(by_month)),
        "channel_performance": channels.channel_performance(merchants, None, summary),
        "monthly_churn": cohorts.monthly_churn(spark, merchants),
        "top_merchants": merchant_reports.top_merchants(merchants, None, summary=summary),
        "revenue_leakage": risk.revenue_leakage(merchants, None, summary=summary),
        "net_revenue_scorecard": revenue.net_revenue_from_facts(by_month),
    }


def publish_dashboard(spark: SparkSession, merchants: DataFrame, txns: DataFrame, database: str) -> DataFrame:
    """Computes the six reports and publishes each as ``database.<report>``; returns ``report, rows``.

    The transactions are read and de-duplicated once for all six reports. A
    failing report leaves the earlier publication of all six readable.
    """
    counts = publish_tables(dashboard_reports(spark, merchants, txns), database)
    return spark.createDataFrame(list(counts.items()), "report string, rows bigint")


# Reference SQL (DuckDB, tables as views) for the reports these jobs return.

CASCADE_DELETE_SQL = """
SELECT r.merchant_id, EXISTS (SELECT 1 FROM merchants m WHERE m.id = r.merchant_id) AS existed,
       CAST((SELECT count(*) FROM txns t WHERE t.merchant_id = r.merchant_id) AS BIGINT) AS txns_removed
FROM (SELECT DISTINCT merchant_id FROM merchant_deletions) r
"""

LAYOUT_BY_MONTH_SQL = """
SELECT strftime(timezone('UTC', transaction_date), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows
FROM txns GROUP BY 1
"""


def _dashboard_counts_sql() -> str:
    sql = {
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL,
        "channel_performance": channels.CHANNEL_PERFORMANCE_SQL,
        "monthly_churn": cohorts.MONTHLY_CHURN_SQL,
        "top_merchants": merchant_reports.TOP_MERCHANTS_SQL,
        "revenue_leakage": risk.REVENUE_LEAKAGE_SQL,
        "net_revenue_scorecard": revenue.NET_REVENUE_SCORECARD_SQL,
    }
    parts = [
        f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({sql[name]})" for name in DASHBOARD_REPORTS
    ]
    return "\nUNION ALL\n".join(parts)


PUBLISH_DASHBOARD_SQL = _dashboard_counts_sql()
