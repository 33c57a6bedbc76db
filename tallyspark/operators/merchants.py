"""Merchant-level reports: payment profiles, rankings, recency and enriched transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from ..functions.dates import as_date, month_start, utc_date
from ..functions.exact import ratio, round_half_up
from ..functions.sqltext import exact_ratio_sql
from ..schema import ACTIVE
from .dedupe import distinct_txns
from .ordering import global_positions
from .skew import HOT_LIMIT, join_splitting_hot_keys
from .summary import commission, merchant_txn_summary

VOLUME = DecimalType(22, 2)
COMMISSION = DecimalType(24, 5)
DEFAULT_AS_OF = "2026-04-30"


def _merchant_attrs(merchants: DataFrame, *cols: str) -> DataFrame:
    return merchants.select(F.col("id").alias("merchant_id"), *cols)


def merchant_payment_profile(merchants: DataFrame, txns: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Payment count, volume, exact commission, mean payment and first and last payment
    time of every Active merchant with at least one payment.

    ``summary`` may pass a precomputed per-merchant summary."""
    if summary is None:
        summary = merchant_txn_summary(txns, payments_only=True)
    per_merchant = summary.where(F.col("payment_count") > 0)
    active = _merchant_attrs(merchants, "name", "channel", "business_type", "signup_date", "status").where(
        F.col("status") == ACTIVE
    )
    return per_merchant.join(active, "merchant_id").select(
        "merchant_id",
        "name",
        "channel",
        "business_type",
        "signup_date",
        F.col("payment_count").alias("transaction_count"),
        F.col("payment_volume").cast(VOLUME).alias("total_volume"),
        F.col("payment_commission").cast(COMMISSION).alias("total_commission"),
        ratio("payment_volume", "payment_count", 2, precision=12).alias("avg_transaction_value"),
        F.col("first_payment").alias("first_transaction"),
        F.col("last_payment").alias("last_transaction"),
    )


def merchant_activity_profile(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Every merchant's transaction counts by type, payment and refund sums and last activity; 0 when none."""
    per_merchant = merchant_txn_summary(txns)
    zero = F.lit(0)
    joined = _merchant_attrs(merchants, "name", "channel", "status").join(per_merchant, "merchant_id", "left")
    return joined.select(
        "merchant_id",
        "name",
        "channel",
        "status",
        F.coalesce("total_transactions", zero).cast(LongType()).alias("total_transactions"),
        F.coalesce("payment_count", zero).cast(LongType()).alias("payment_count"),
        F.coalesce("refund_count", zero).cast(LongType()).alias("refund_count"),
        F.coalesce("chargeback_count", zero).cast(LongType()).alias("chargeback_count"),
        F.coalesce("payment_volume", zero).cast(VOLUME).alias("total_revenue"),
        F.coalesce("refund_volume", zero).cast(VOLUME).alias("total_refunds"),
        F.col("last_activity").alias("last_activity_date"),
    )


def _days_since(as_of, ts_col: str):
    return F.datediff(F.lit(as_date(as_of)), utc_date(ts_col)).cast(IntegerType())


def top_merchants(
    merchants: DataFrame, txns: DataFrame, k: int = 20, as_of=DEFAULT_AS_OF, summary: DataFrame | None = None
) -> DataFrame:
    """The ``k`` Active merchants with the largest payment volume (ties by id), with their
    cumulative share of all Active payment volume and days since their last payment.

    The cumulative share counts every merchant at or above a volume, ties
    included. Only the ``k`` largest distinct volumes can matter, so the running
    sum runs over at most ``k`` grouped rows; the population total is a scalar
    aggregate. The population (one row per merchant) is checkpointed once, so
    these passes read it instead of each recomputing it from the transactions.
    """
    pop = merchant_payment_profile(merchants, txns, summary).checkpoint()
    top = pop.orderBy(F.desc("total_volume"), F.asc("merchant_id")).limit(k)
    by_volume = (
        pop.groupBy("total_volume")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("total_volume"))
        .limit(k)
    )
    running = Window.orderBy(F.desc("total_volume")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = by_volume.select(
        "total_volume", F.sum(F.col("total_volume") * F.col("_n")).over(running).alias("_at_or_above")
    )
    total = pop.agg(F.sum("total_volume")).scalar()
    ranked = (
        top.join(cumulative, "total_volume")
        .withColumn(
            "revenue_rank",
            F.row_number().over(Window.orderBy(F.desc("total_volume"), F.asc("merchant_id"))).cast(LongType()),
        )
        .withColumn("_total", total)
    )
    return ranked.orderBy("revenue_rank").select(
        "revenue_rank",
        "name",
        "channel",
        "business_type",
        "transaction_count",
        round_half_up("total_volume", 2).alias("total_revenue"),
        round_half_up("total_commission", 2).alias("commission_generated"),
        "avg_transaction_value",
        ratio("_at_or_above", "_total", 1, scale=100, precision=10).alias("cumulative_revenue_pct"),
        _days_since(as_of, "last_transaction").alias("days_since_last_transaction"),
    )


def revenue_concentration_curve(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Rank and cumulative share of payment volume for every Active merchant with payments.

    Positions and running sums are computed by range partitions, never in one
    task. Tied volumes share the cumulative share: it is taken over distinct
    volumes and joined back, with the heaviest tie groups broadcast. The
    population is checkpointed once and every pass reads it.
    """
    pop = merchant_payment_profile(merchants, txns).select("merchant_id", "total_volume").checkpoint()
    ranked = global_positions(
        pop, [F.desc("total_volume"), F.asc("merchant_id")], position_col="revenue_rank"
    )
    by_volume = pop.groupBy("total_volume").agg(
        F.sum("total_volume").alias("_tied_volume"), F.count(F.lit(1)).alias("_tied")
    )
    cumulative = global_positions(
        by_volume, [F.desc("total_volume")], value="_tied_volume", running_col="_at_or_above"
    ).select("total_volume", "_at_or_above")
    total = pop.agg(F.sum("total_volume")).scalar()
    # The volumes shared by the most merchants are the heavy keys of the join back.
    heavy = by_volume.orderBy(F.desc("_tied"), F.desc("total_volume")).limit(HOT_LIMIT).select("total_volume")
    joined = join_splitting_hot_keys(ranked, cumulative, "total_volume", "inner", hot=heavy).withColumn(
        "_total", total
    )
    return joined.select(
        "merchant_id",
        "total_volume",
        "revenue_rank",
        ratio("_at_or_above", "_total", 1, scale=100, precision=10).alias("cumulative_revenue_pct"),
    )


def merchant_recency(merchants: DataFrame, txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every merchant's last payment time and days from its UTC date to ``as_of`` (negative if later)."""
    per_merchant = merchant_txn_summary(txns, payments_only=True).select("merchant_id", "last_payment")
    return (
        _merchant_attrs(merchants, "status")
        .join(per_merchant, "merchant_id", "left")
        .select("merchant_id", "status", "last_payment", _days_since(as_of, "last_payment").alias("days_since_last_payment"))
    )


def merchants_without_txns(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Merchants that no transaction names, of any type or date."""
    seen = txns.select("merchant_id").distinct()
    return (
        _merchant_attrs(merchants, "name", "status", "signup_date")
        .join(seen, "merchant_id", "left_anti")
    )


def top_merchants_by_channel(merchants: DataFrame, txns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest Active merchants by payment volume in each channel, with their channel share.

    The rank filter lets Spark keep only the top ``k`` per channel inside each
    task before the shuffle, so a large channel never sorts in one task.
    """
    pop = merchant_payment_profile(merchants, txns).select("merchant_id", "channel", "total_volume")
    w = Window.partitionBy("channel").orderBy(F.desc("total_volume"), F.asc("merchant_id"))
    top = pop.withColumn("channel_rank", F.row_number().over(w)).where(F.col("channel_rank") <= k)
    totals = pop.groupBy("channel").agg(F.sum("total_volume").alias("_channel_volume"))
    return top.join(totals, "channel").select(
        "channel",
        F.col("channel_rank").cast(LongType()).alias("channel_rank"),
        "merchant_id",
        "total_volume",
        ratio("total_volume", "_channel_volume", 1, scale=100, precision=10).alias("share_of_channel_pct"),
    )


def enrich_txns(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """Each transaction once, with its month, exact commission and its merchant's attributes.

    Transactions of unknown merchants keep NULL attributes. The join splits the
    heaviest merchants off into a broadcast join.
    """
    rows = distinct_txns(txns.drop("created_at"))
    attrs = _merchant_attrs(merchants, "channel", "business_type", "status")
    joined = join_splitting_hot_keys(rows, attrs, "merchant_id", "left")
    return joined.select(
        "id",
        "merchant_id",
        "transaction_date",
        month_start("transaction_date").alias("month"),
        "transaction_type",
        "amount",
        "commission_rate",
        commission().alias("commission"),
        "channel",
        "business_type",
        "status",
    )


# Reference SQL (DuckDB, tables as views) stating what each report returns.

_DISTINCT_TXNS = "(SELECT DISTINCT * FROM txns)"

MERCHANT_PAYMENT_PROFILE_SQL = f"""
WITH s AS (
  SELECT merchant_id, count(*) AS n, sum(amount) AS vol, sum(amount * commission_rate) AS com,
         min(transaction_date) AS first_t, max(transaction_date) AS last_t
  FROM {_DISTINCT_TXNS} t WHERE transaction_type = 'payment' GROUP BY merchant_id)
SELECT m.id AS merchant_id, m.name, m.channel, m.business_type, m.signup_date,
       CAST(s.n AS BIGINT) AS transaction_count, CAST(s.vol AS DECIMAL(22,2)) AS total_volume,
       CAST(s.com AS DECIMAL(24,5)) AS total_commission,
       {exact_ratio_sql('s.vol', 's.n', 2, 1, 2, 0, 12)} AS avg_transaction_value,
       timezone('UTC', s.first_t) AS first_transaction, timezone('UTC', s.last_t) AS last_transaction
FROM merchants m JOIN s ON s.merchant_id = m.id WHERE m.status = 'Active'
"""

MERCHANT_ACTIVITY_PROFILE_SQL = f"""
WITH s AS (
  SELECT merchant_id, count(*) AS n,
         count(*) FILTER (WHERE transaction_type = 'payment') AS p,
         count(*) FILTER (WHERE transaction_type = 'refund') AS r,
         count(*) FILTER (WHERE transaction_type = 'chargeback') AS c,
         sum(amount) FILTER (WHERE transaction_type = 'payment') AS pv,
         sum(amount) FILTER (WHERE transaction_type = 'refund') AS rv,
         max(transaction_date) AS last_t
  FROM {_DISTINCT_TXNS} t GROUP BY merchant_id)
SELECT m.id AS merchant_id, m.name, m.channel, m.status,
       CAST(coalesce(s.n, 0) AS BIGINT) AS total_transactions, CAST(coalesce(s.p, 0) AS BIGINT) AS payment_count,
       CAST(coalesce(s.r, 0) AS BIGINT) AS refund_count, CAST(coalesce(s.c, 0) AS BIGINT) AS chargeback_count,
       CAST(coalesce(s.pv, 0) AS DECIMAL(22,2)) AS total_revenue, CAST(coalesce(s.rv, 0) AS DECIMAL(22,2)) AS total_refunds,
       timezone('UTC', s.last_t) AS last_activity_date
FROM merchants m LEFT JOIN s ON s.merchant_id = m.id
"""

TOP_MERCHANTS_SQL = f"""
WITH p AS ({MERCHANT_PAYMENT_PROFILE_SQL}),
r AS (SELECT p.*, row_number() OVER (ORDER BY total_volume DESC, merchant_id) AS rn,
             sum(total_volume) OVER (ORDER BY total_volume DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(total_volume) OVER () AS tot
      FROM p)
SELECT CAST(rn AS BIGINT) AS revenue_rank, name, channel, business_type, transaction_count,
       CAST(total_volume AS DECIMAL(20,2)) AS total_revenue,
       CAST(round(total_commission, 2) AS DECIMAL(20,2)) AS commission_generated,
       avg_transaction_value,
       {exact_ratio_sql('cum', 'tot', 1, 100, 2, 2, 10)} AS cumulative_revenue_pct,
       CAST(datediff('day', CAST(timezone('UTC', last_transaction) AS DATE), DATE '2026-04-30') AS INTEGER)
         AS days_since_last_transaction
FROM r WHERE rn <= 20 ORDER BY rn
"""

REVENUE_CONCENTRATION_CURVE_SQL = f"""
WITH p AS ({MERCHANT_PAYMENT_PROFILE_SQL}),
r AS (SELECT merchant_id, total_volume, row_number() OVER (ORDER BY total_volume DESC, merchant_id) AS rn,
             sum(total_volume) OVER (ORDER BY total_volume DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(total_volume) OVER () AS tot
      FROM p)
SELECT merchant_id, total_volume, CAST(rn AS BIGINT) AS revenue_rank,
       {exact_ratio_sql('cum', 'tot', 1, 100, 2, 2, 10)} AS cumulative_revenue_pct
FROM r
"""

MERCHANT_RECENCY_SQL = """
WITH s AS (SELECT merchant_id, max(transaction_date) AS last_t FROM txns WHERE transaction_type = 'payment' GROUP BY 1)
SELECT m.id AS merchant_id, m.status, timezone('UTC', s.last_t) AS last_payment,
       CAST(datediff('day', CAST(timezone('UTC', s.last_t) AS DATE), DATE '2026-04-30') AS INTEGER) AS days_since_last_payment
FROM merchants m LEFT JOIN s ON s.merchant_id = m.id
"""

MERCHANTS_WITHOUT_TXNS_SQL = """
SELECT id AS merchant_id, name, status, signup_date FROM merchants m
WHERE NOT EXISTS (SELECT 1 FROM txns t WHERE t.merchant_id = m.id)
"""

TOP_MERCHANTS_BY_CHANNEL_SQL = f"""
WITH p AS ({MERCHANT_PAYMENT_PROFILE_SQL}),
r AS (SELECT channel, merchant_id, total_volume,
             row_number() OVER (PARTITION BY channel ORDER BY total_volume DESC, merchant_id) AS rk,
             sum(total_volume) OVER (PARTITION BY channel) AS ch
      FROM p)
SELECT channel, CAST(rk AS BIGINT) AS channel_rank, merchant_id, total_volume,
       {exact_ratio_sql('total_volume', 'ch', 1, 100, 2, 2, 10)} AS share_of_channel_pct
FROM r WHERE rk <= 5
"""

ENRICH_TXNS_SQL = """
SELECT t.id, t.merchant_id, timezone('UTC', t.transaction_date) AS transaction_date,
       CAST(date_trunc('month', timezone('UTC', t.transaction_date)) AS DATE) AS month,
       t.transaction_type, t.amount, t.commission_rate,
       CAST(t.amount * t.commission_rate AS DECIMAL(15,5)) AS commission,
       m.channel, m.business_type, m.status
FROM (SELECT DISTINCT * FROM txns) t LEFT JOIN merchants m ON t.merchant_id = m.id
"""
