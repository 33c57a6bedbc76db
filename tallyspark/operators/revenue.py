"""Revenue reports over calendar months and days.

None of these consult merchants, so transactions of unknown merchants count.
Each repeated transaction id counts once; the date filter is applied before the
de-duplication so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.dates import as_timestamp, month_label, month_start, ts_literal, utc_date
from ..functions.exact import ratio, round_half_up
from ..functions.sqltext import exact_ratio_sql
from ..schema import CHARGEBACK, PAYMENT, REFUND
from .dedupe import distinct_txns
from .summary import commission, count_if, is_type, sum_if

DEFAULT_SINCE = "2026-01-01 00:00:00"

_COLUMNS = ["transaction_date", "amount", "commission_rate", "transaction_type"]


def _since(txns: DataFrame, since) -> DataFrame:
    rows = txns.select("id", *_COLUMNS)
    if since is not None:
        rows = rows.where(F.col("transaction_date") >= ts_literal(since))
    return distinct_txns(rows)


def monthly_type_totals(txns: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Count, volume and exact commission per UTC month and transaction type (NULL type is a group)."""
    return (
        _since(txns, since)
        .groupBy(month_start("transaction_date").alias("month"), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast(DecimalType(22, 2)).alias("total_volume"),
            F.sum(commission()).cast(DecimalType(24, 5)).alias("commission_earned"),
        )
    )


def monthly_type_pivot(totals: DataFrame) -> DataFrame:
    """Volume and commission of payments, refunds and chargebacks per month, zero-filled.

    A month with only NULL-typed rows still has a row, of zeros.
    """
    def pick(kind: str, col: str, dtype: DecimalType):
        return F.coalesce(F.sum(F.when(is_type(kind), F.col(col))), F.lit(0)).cast(dtype)

    vol, com = DecimalType(22, 2), DecimalType(24, 5)
    return totals.groupBy("month").agg(
        pick(PAYMENT, "total_volume", vol).alias("gross_volume"),
        pick(REFUND, "total_volume", vol).alias("refund_volume"),
        pick(CHARGEBACK, "total_volume", vol).alias("chargeback_volume"),
        pick(PAYMENT, "commission_earned", com).alias("gross_commission"),
        pick(REFUND, "commission_earned", com).alias("lost_commission_refunds"),
        pick(CHARGEBACK, "commission_earned", com).alias("lost_commission_chargebacks"),
    )


def monthly_pivot(txns: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """The same six columns as ``monthly_type_pivot``, aggregated straight from the rows.

    One aggregation instead of two: the reports that need only the pivot skip
    the month-and-type step and its shuffle.
    """
    def pick(kind: str, value, dtype: DecimalType):
        return F.coalesce(F.sum(F.when(is_type(kind), value)), F.lit(0)).cast(dtype)

    vol, com = DecimalType(22, 2), DecimalType(24, 5)
    amount = F.col("amount")
    return _since(txns, since).groupBy(month_start("transaction_date").alias("month")).agg(
        pick(PAYMENT, amount, vol).alias("gross_volume"),
        pick(REFUND, amount, vol).alias("refund_volume"),
        pick(CHARGEBACK, amount, vol).alias("chargeback_volume"),
        pick(PAYMENT, commission(), com).alias("gross_commission"),
        pick(REFUND, commission(), com).alias("lost_commission_refunds"),
        pick(CHARGEBACK, commission(), com).alias("lost_commission_chargebacks"),
    )


def monthly_pivot_from_facts(facts: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """``monthly_pivot`` rolled up from ``merchant_month_facts``; ``since`` must start a month."""
    if since is not None:
        start = as_timestamp(since)
        if (start.day, start.hour, start.minute, start.second, start.microsecond) != (1, 0, 0, 0, 0):
            raise ValueError("monthly facts can only start at the first instant of a month")
        facts = facts.where(F.col("month") >= F.lit(start.date()))

    def pick(kind: str, col: str, dtype: DecimalType):
        return F.coalesce(F.sum(F.when(is_type(kind), F.col(col))), F.lit(0)).cast(dtype)

    vol, com = DecimalType(22, 2), DecimalType(24, 5)
    pivot = facts.groupBy("month").agg(
        pick(PAYMENT, "amount", vol).alias("gross_volume"),
        pick(REFUND, "amount", vol).alias("refund_volume"),
        pick(CHARGEBACK, "amount", vol).alias("chargeback_volume"),
        pick(PAYMENT, "commission", com).alias("gross_commission"),
        pick(REFUND, "commission", com).alias("lost_commission_refunds"),
        pick(CHARGEBACK, "commission", com).alias("lost_commission_chargebacks"),
    )
    return pivot


def net_revenue_from_facts(facts: DataFrame) -> DataFrame:
    """``net_revenue_scorecard`` rolled up from ``merchant_month_facts``."""
    signed = (
        F.when(is_type(PAYMENT), F.col("amount"))
        .when(is_type(REFUND), -F.col("amount"))
        .otherwise(F.lit(0))
    )
    return facts.agg(F.sum(signed).cast(DecimalType(22, 2)).alias("net_revenue"))


def monthly_revenue_from_pivot(pivot: DataFrame) -> DataFrame:
    net = F.col("gross_volume") - F.col("refund_volume") - F.col("chargeback_volume")
    net_commission = (
        F.col("gross_commission") - F.col("lost_commission_refunds") - F.col("lost_commission_chargebacks")
    )
    return pivot.orderBy("month").select(
        month_label("month").alias("month_label"),
        round_half_up("gross_volume", 2).alias("gross_revenue"),
        round_half_up("refund_volume", 2).alias("refunds"),
        round_half_up("chargeback_volume", 2).alias("chargebacks"),
        round_half_up(net, 2).alias("net_revenue"),
        round_half_up("gross_commission", 2).alias("gross_commission"),
        round_half_up(net_commission, 2).alias("net_commission"),
        ratio(net_commission, net, 2, scale=100, precision=12).alias("effective_commission_rate_pct"),
    )


def monthly_revenue(txns: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Gross and net revenue, commission and effective commission rate per month since ``since``.

    Net revenue subtracts refunds and chargebacks; every figure is rounded once
    from exact sums. Oldest month first.
    """
    return monthly_revenue_from_pivot(monthly_pivot(txns, since))


def net_revenue_scorecard(txns: DataFrame) -> DataFrame:
    """All-time payments minus refunds, one row; chargebacks are ignored. NULL on an empty table."""
    rows = distinct_txns(txns.select("id", "amount", "transaction_type"))
    signed = (
        F.when(is_type(PAYMENT), F.col("amount"))
        .when(is_type(REFUND), -F.col("amount"))
        .otherwise(F.lit(0))
    )
    return rows.agg(F.sum(signed).cast(DecimalType(22, 2)).alias("net_revenue"))


def monthly_revenue_growth(txns: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Month-over-month change of net revenue from ``since``'s month to the last month with rows.

    Months without rows count as 0. The month series is built from the data's
    last month inside the plan, so nothing is collected.
    """
    pivot = monthly_pivot(txns, since)
    net = (F.col("gross_volume") - F.col("refund_volume") - F.col("chargeback_volume")).cast(DecimalType(22, 2))
    monthly = pivot.select("month", net.alias("net"))
    first = month_start(ts_literal(since if since is not None else "1970-01-01"))
    last = monthly.agg(F.max("month").alias("_last"))
    spine = last.select(F.explode(F.sequence(first, F.col("_last"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = spine.join(monthly, "month", "left").select(
        "month", F.coalesce("net", F.lit(0).cast(DecimalType(22, 2))).alias("net_revenue")
    )
    w = Window.orderBy("month")
    prev = F.lag("net_revenue").over(w)
    change = (F.col("net_revenue") - prev).cast(DecimalType(22, 2))
    out = joined.select("month", "net_revenue", change.alias("change_amount"), prev.alias("_prev"))
    return out.orderBy("month").select(
        month_label("month").alias("month_label"),
        "net_revenue",
        "change_amount",
        ratio("change_amount", F.abs("_prev"), 2, scale=100, precision=14).alias("change_pct"),
    )


def daily_volume(txns: DataFrame) -> DataFrame:
    """Payments, payment volume and net revenue per UTC day that has any row."""
    rows = distinct_txns(txns.select("id", *_COLUMNS))
    pay, ref, chb = is_type(PAYMENT), is_type(REFUND), is_type(CHARGEBACK)
    zero = F.lit(0)
    signed = (
        F.when(pay, F.col("amount"))
        .when(ref | chb, -F.col("amount"))
        .otherwise(zero)
    )
    return rows.groupBy(utc_date("transaction_date").alias("day")).agg(
        count_if(pay).alias("payments"),
        F.coalesce(sum_if(pay, F.col("amount")), zero).cast(DecimalType(22, 2)).alias("payment_volume"),
        F.sum(signed).cast(DecimalType(22, 2)).alias("net_revenue"),
    )


def monthly_refund_chargeback_rates(txns: DataFrame) -> DataFrame:
    """Refund and chargeback counts and their rates against payments per UTC month."""
    rows = distinct_txns(txns.select("id", *_COLUMNS))
    pay, ref, chb = is_type(PAYMENT), is_type(REFUND), is_type(CHARGEBACK)
    counts = rows.groupBy(month_label("transaction_date").alias("month_label")).agg(
        count_if(pay).alias("payments"),
        count_if(ref).alias("refunds"),
        count_if(chb).alias("chargebacks"),
        sum_if(pay, F.col("amount")).alias("_pay_amt"),
        F.coalesce(sum_if(ref, F.col("amount")), F.lit(0)).alias("_ref_amt"),
    )
    has = F.col("payments") > 0
    return counts.select(
        "month_label",
        "payments",
        "refunds",
        "chargebacks",
        F.when(has, ratio("refunds", "payments", 2, scale=100, precision=12)).alias("refund_rate_pct"),
        F.when(has, ratio("chargebacks", "payments", 2, scale=100, precision=12)).alias("chargeback_rate_pct"),
        F.when(has, ratio("_ref_amt", "_pay_amt", 2, scale=100, precision=12)).alias("refund_volume_pct"),
    )


def merchant_monthly_activity(txns: DataFrame) -> DataFrame:
    """Counts, volumes by type and exact net commission per merchant and UTC month."""
    rows = distinct_txns(txns.select("id", "merchant_id", *_COLUMNS))
    pay, ref, chb = is_type(PAYMENT), is_type(REFUND), is_type(CHARGEBACK)
    zero = F.lit(0)
    signed_commission = F.when(pay, commission()).when(ref | chb, -commission()).otherwise(zero)
    vol = DecimalType(22, 2)
    return rows.groupBy("merchant_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(sum_if(pay, F.col("amount")), zero).cast(vol).alias("payment_volume"),
        F.coalesce(sum_if(ref, F.col("amount")), zero).cast(vol).alias("refund_volume"),
        F.coalesce(sum_if(chb, F.col("amount")), zero).cast(vol).alias("chargeback_volume"),
        F.sum(signed_commission).cast(DecimalType(24, 5)).alias("net_commission"),
    )




def merchant_payouts(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """What is owed to each known merchant per UTC month.

    Payout is payments minus refunds and chargebacks, minus the acquirer's net
    commission (payment commission less the commission of refunds and
    chargebacks), rounded once to cents. Built on the per-merchant monthly
    activity, so the merchants table only filters one row per merchant-month.
    """
    activity = merchant_monthly_activity(txns)
    known = activity.join(merchants.select(F.col("id").alias("merchant_id")), "merchant_id", "left_semi")
    gross = F.col("payment_volume") - F.col("refund_volume") - F.col("chargeback_volume")
    return known.select(
        "merchant_id",
        "month",
        "payment_volume",
        "refund_volume",
        "chargeback_volume",
        "net_commission",
        round_half_up(gross - F.col("net_commission"), 2, precision=22).alias("payout"),
    )

# Reference SQL (DuckDB, tables as views) stating what each report returns.

_DISTINCT_TXNS = "(SELECT DISTINCT * FROM txns)"
_UTC = "timezone('UTC', transaction_date)"
_MONTH = f"CAST(date_trunc('month', {_UTC}) AS DATE)"
_SINCE = "transaction_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00'"
_SIGNED = (
    "CASE WHEN transaction_type = 'payment' THEN amount WHEN transaction_type IN ('refund', 'chargeback') "
    "THEN -amount ELSE 0 END"
)

MONTHLY_TYPE_TOTALS_SQL = f"""
SELECT {_MONTH} AS month, transaction_type,
       CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_volume,
       CAST(sum(amount * commission_rate) AS DECIMAL(24,5)) AS commission_earned
FROM {_DISTINCT_TXNS} t WHERE {_SINCE}
GROUP BY 1, 2
"""

MONTHLY_TYPE_PIVOT_SQL = f"""
WITH tt AS ({MONTHLY_TYPE_TOTALS_SQL})
SELECT month,
  CAST(coalesce(sum(total_volume) FILTER (WHERE transaction_type = 'payment'), 0) AS DECIMAL(22,2)) AS gross_volume,
  CAST(coalesce(sum(total_volume) FILTER (WHERE transaction_type = 'refund'), 0) AS DECIMAL(22,2)) AS refund_volume,
  CAST(coalesce(sum(total_volume) FILTER (WHERE transaction_type = 'chargeback'), 0) AS DECIMAL(22,2)) AS chargeback_volume,
  CAST(coalesce(sum(commission_earned) FILTER (WHERE transaction_type = 'payment'), 0) AS DECIMAL(24,5)) AS gross_commission,
  CAST(coalesce(sum(commission_earned) FILTER (WHERE transaction_type = 'refund'), 0) AS DECIMAL(24,5)) AS lost_commission_refunds,
  CAST(coalesce(sum(commission_earned) FILTER (WHERE transaction_type = 'chargeback'), 0) AS DECIMAL(24,5)) AS lost_commission_chargebacks
FROM tt GROUP BY month
"""

MONTHLY_REVENUE_SQL = f"""
WITH p AS ({MONTHLY_TYPE_PIVOT_SQL}),
q AS (SELECT *, gross_volume - refund_volume - chargeback_volume AS net,
             gross_commission - lost_commission_refunds - lost_commission_chargebacks AS net_c FROM p)
SELECT strftime(month, '%Y-%m') AS month_label,
       CAST(gross_volume AS DECIMAL(20,2)) AS gross_revenue,
       CAST(refund_volume AS DECIMAL(20,2)) AS refunds,
       CAST(chargeback_volume AS DECIMAL(20,2)) AS chargebacks,
       CAST(net AS DECIMAL(20,2)) AS net_revenue,
       CAST(round(gross_commission, 2) AS DECIMAL(20,2)) AS gross_commission,
       CAST(round(net_c, 2) AS DECIMAL(20,2)) AS net_commission,
       {exact_ratio_sql('net_c', 'net', 2, 100, 5, 2, 12)} AS effective_commission_rate_pct
FROM q ORDER BY month
"""

NET_REVENUE_SCORECARD_SQL = f"""
SELECT CAST(sum(CASE WHEN transaction_type = 'payment' THEN amount
                     WHEN transaction_type = 'refund' THEN -amount ELSE 0 END) AS DECIMAL(22,2)) AS net_revenue
FROM {_DISTINCT_TXNS} t
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT {_MONTH} AS month, sum({_SIGNED}) AS net FROM {_DISTINCT_TXNS} t WHERE {_SINCE} GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-01', (SELECT CAST(max(month) AS TIMESTAMP) FROM m),
                                         INTERVAL 1 MONTH)) AS DATE) AS month),
j AS (SELECT s.month, coalesce(m.net, 0) AS net FROM s LEFT JOIN m ON s.month = m.month),
l AS (SELECT month, net, lag(net) OVER (ORDER BY month) AS prev FROM j)
SELECT strftime(month, '%Y-%m') AS month_label, CAST(net AS DECIMAL(22,2)) AS net_revenue,
       CAST(net - prev AS DECIMAL(22,2)) AS change_amount,
       {exact_ratio_sql('net - prev', 'abs(prev)', 2, 100, 2, 2, 14)} AS change_pct
FROM l ORDER BY month
"""

DAILY_VOLUME_SQL = f"""
SELECT CAST({_UTC} AS DATE) AS day,
       CAST(count(*) FILTER (WHERE transaction_type = 'payment') AS BIGINT) AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'payment'), 0) AS DECIMAL(22,2)) AS payment_volume,
       CAST(sum({_SIGNED}) AS DECIMAL(22,2)) AS net_revenue
FROM {_DISTINCT_TXNS} t GROUP BY 1
"""

MONTHLY_REFUND_CHARGEBACK_RATES_SQL = f"""
WITH c AS (
  SELECT strftime({_UTC}, '%Y-%m') AS month_label,
         CAST(count(*) FILTER (WHERE transaction_type = 'payment') AS BIGINT) AS payments,
         CAST(count(*) FILTER (WHERE transaction_type = 'refund') AS BIGINT) AS refunds,
         CAST(count(*) FILTER (WHERE transaction_type = 'chargeback') AS BIGINT) AS chargebacks,
         sum(amount) FILTER (WHERE transaction_type = 'payment') AS pay_amt,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS ref_amt
  FROM {_DISTINCT_TXNS} t GROUP BY 1)
SELECT month_label, payments, refunds, chargebacks,
       {exact_ratio_sql('refunds', 'payments', 2, 100, 0, 0, 12)} AS refund_rate_pct,
       {exact_ratio_sql('chargebacks', 'payments', 2, 100, 0, 0, 12)} AS chargeback_rate_pct,
       CASE WHEN payments > 0 THEN {exact_ratio_sql('ref_amt', 'pay_amt', 2, 100, 2, 2, 12)} END AS refund_volume_pct
FROM c
"""

MERCHANT_MONTHLY_ACTIVITY_SQL = f"""
SELECT merchant_id, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS transactions,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'payment'), 0) AS DECIMAL(22,2)) AS payment_volume,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'refund'), 0) AS DECIMAL(22,2)) AS refund_volume,
  CAST(coalesce(sum(amount) FILTER (WHERE transaction_type = 'chargeback'), 0) AS DECIMAL(22,2)) AS chargeback_volume,
  CAST(sum(CASE WHEN transaction_type = 'payment' THEN amount * commission_rate
                WHEN transaction_type IN ('refund', 'chargeback') THEN -amount * commission_rate ELSE 0 END)
       AS DECIMAL(24,5)) AS net_commission
FROM {_DISTINCT_TXNS} t GROUP BY 1, 2
"""

MERCHANT_PAYOUTS_SQL = f"""
SELECT a.merchant_id, a.month, a.payment_volume, a.refund_volume, a.chargeback_volume, a.net_commission,
       CAST(round(a.payment_volume - a.refund_volume - a.chargeback_volume - a.net_commission, 2) AS DECIMAL(22,2))
         AS payout
FROM ({MERCHANT_MONTHLY_ACTIVITY_SQL}) a WHERE a.merchant_id IN (SELECT id FROM merchants)
"""
