"""Account statements and what moves revenue: balances, refund delays, unusual payments, monthly movements.

None of these consult merchants, so transactions of unknown merchants count.
Each repeated transaction id counts once, and types match exact text. One
merchant may own a large share of all rows, so nothing orders a merchant's
transactions inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.dates import month_label, month_start, utc_date
from ..schema import CHARGEBACK, PAYMENT, REFUND
from .dedupe import distinct_txns
from .ordering import running_within
from .skew import HOT_LIMIT, join_splitting_hot_keys
from .summary import is_type

UNUSUAL_FACTOR = 10


def merchant_ledger(txns: DataFrame) -> DataFrame:
    """Every transaction with what it adds to the amount owed to its merchant, and the balance after it.

    A payment adds its amount less commission, a refund or chargeback takes that
    back, any other type adds nothing. A merchant's entries are numbered by
    transaction time, then id. Amounts are exact.
    """
    rows = distinct_txns(txns, ["merchant_id", "transaction_date", "transaction_type", "amount", "commission_rate"])
    owed = F.col("amount") - F.col("amount") * F.col("commission_rate")
    entry = F.when(is_type(PAYMENT), owed).when(is_type(REFUND) | is_type(CHARGEBACK), -owed).otherwise(F.lit(0))
    entries = rows.select("id", "merchant_id", "transaction_date", "transaction_type", entry.cast(DecimalType(15, 5)).alias("entry"))
    running = running_within(
        entries, ["merchant_id"], ["transaction_date", "id"], {"entry_no": F.lit(1), "balance": F.col("entry")}
    )
    return running.select(
        "id",
        "merchant_id",
        "transaction_date",
        "transaction_type",
        F.col("entry_no").cast("bigint").alias("entry_no"),
        "entry",
        F.col("balance").cast(DecimalType(24, 5)).alias("balance"),
    )


def refund_lag_days(txns: DataFrame) -> DataFrame:
    """Each refund with the latest earlier payment of the same merchant and amount, and the days between them.

    Refunds without such a payment are kept with nulls. At one instant refunds
    are ordered before payments, so that a payment counts as earlier only if it is.
    """
    rows = distinct_txns(txns, ["merchant_id", "amount", "transaction_date", "transaction_type"])
    columns = ["merchant_id", "amount", "transaction_date"]
    refunds = rows.where(is_type(REFUND)).select(*columns, F.lit(0).alias("later"), F.col("id").alias("refund_id"))
    payments = (
        txns.where(is_type(PAYMENT)).select(*columns).distinct().select(*columns, F.lit(1).alias("later"), F.lit(None).cast("string").alias("refund_id"))
    )
    paid = F.when(F.col("later") == 1, F.col("transaction_date"))
    matched = running_within(
        refunds.unionByName(payments), ["merchant_id", "amount"], ["transaction_date", "later", "refund_id"], latest={"payment_date": paid}
    )
    return matched.where("later = 0").select(
        "refund_id",
        "merchant_id",
        "amount",
        F.col("transaction_date").alias("refund_date"),
        "payment_date",
        F.datediff(utc_date("transaction_date"), utc_date("payment_date")).alias("lag_days"),
    )


def unusual_payments(txns: DataFrame, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """Payments of at least ``factor`` times their merchant's median payment, or at most a ``factor``-th of it.

    The median is exact: equal amounts of a merchant are counted first, and
    running counts over the sorted amounts find the middle one or two.
    """
    payments = distinct_txns(txns.where(is_type(PAYMENT) & (F.col("amount") > 0)), ["merchant_id", "transaction_date", "amount"])
    counts = payments.groupBy("merchant_id", "amount").agg(F.count(F.lit(1)).alias("times"))
    running = running_within(counts, ["merchant_id"], ["amount"], {"upto": F.col("times")})
    sizes = running.groupBy("merchant_id").agg(F.max("upto").alias("payments"))
    placed = join_splitting_hot_keys(running, sizes, "merchant_id")
    middle = [F.min(F.when(F.col("upto") * 2 >= F.col("payments") + more, F.col("amount"))) for more in (0, 1)]
    medians = (
        placed.groupBy("merchant_id")
        .agg(middle[0].alias("_low"), middle[1].alias("_high"), F.max("payments").alias("payments"))
        .where("payments > 1")
        .select("merchant_id", ((F.col("_low") + F.col("_high")) * F.lit("0.5").cast("decimal(2,1)")).cast(DecimalType(13, 3)).alias("median_amount"), "payments")
        .checkpoint()
    )
    heavy = medians.orderBy(F.desc("payments"), "merchant_id").limit(HOT_LIMIT).select("merchant_id")
    rows = join_splitting_hot_keys(payments, medians.drop("payments"), "merchant_id", hot=heavy)
    direction = F.when(F.col("amount") >= F.col("median_amount") * factor, "high").when(F.col("amount") * factor <= F.col("median_amount"), "low")
    return rows.select("id", "merchant_id", "transaction_date", "amount", "median_amount", direction.alias("direction")).where("direction IS NOT NULL")


def revenue_movements(txns: DataFrame) -> DataFrame:
    """Each month's change in payment volume by new, returning, growing, shrinking and lost merchants.

    Covers all months from the first to the last with a payment. Opening volume
    plus new, reactivated and expansion, less contraction and lost, is the closing volume.
    """
    volume = DecimalType(22, 2)
    paid = distinct_txns(txns.where(is_type(PAYMENT)), ["merchant_id", "transaction_date", "amount"])
    monthly = paid.groupBy("merchant_id", month_start("transaction_date").alias("month")).agg(F.sum("amount").cast(volume).alias("volume"))
    own = Window.partitionBy("merchant_id").orderBy("month")
    steps = monthly.select(
        "month",
        "volume",
        F.lag("month").over(own).alias("last_month"),
        F.lag("volume").over(own).alias("last_volume"),
        F.lead("month").over(own).alias("next_month"),
    )
    following = F.add_months("month", 1).alias("month")
    change = F.col("volume") - F.col("last_volume")
    kept_on = F.col("last_month") == F.add_months("month", -1)
    kind = F.when(F.col("last_month").isNull(), "new").when(~kept_on, "reactivated").when(change >= 0, "expansion").otherwise("contraction")
    arrived = steps.select("month", kind.alias("kind"), "volume", F.when(kept_on, F.abs(change)).otherwise(F.col("volume")).alias("moved"))
    lost = steps.where(F.col("next_month").isNull() | (F.col("next_month") > F.add_months("month", 1))).select(
        following, F.lit("lost").alias("kind"), F.lit(0).cast(volume).alias("volume"), F.col("volume").alias("moved")
    )
    kinds = ["new", "reactivated", "expansion", "contraction", "lost"]
    counted = ["new", "reactivated", "lost"]
    by_month = (
        arrived.unionByName(lost)
        .groupBy("month")
        .agg(
            F.sum("volume").alias("closing"),
            *[F.sum(F.when(F.col("kind") == k, F.col("moved"))).alias(k) for k in kinds],
            *[F.count(F.when(F.col("kind") == k, 1)).alias(f"{k}_merchants") for k in counted],
        )
    )
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    amount = lambda c: F.coalesce(c, F.lit(0)).cast(volume)
    # One row per calendar month, so this window is small however large txns is.
    opening = F.lag(amount("closing")).over(Window.orderBy("month"))
    return months.join(by_month, "month", "left").select(
        month_label("month").alias("month_label"),
        amount(opening).alias("opening_volume"),
        *[amount(k).alias(f"{k}_volume") for k in kinds],
        amount("closing").alias("closing_volume"),
        *[F.coalesce(f"{k}_merchants", F.lit(0)).alias(f"{k}_merchants") for k in counted],
    )


def revenue_restatements(txns: DataFrame) -> DataFrame:
    """Net revenue of each month by the month in which its transactions arrived, with the figure known by then.

    A transaction without an arrival time, or with one before it happened, counts as arrived in its own month.
    """
    rows = distinct_txns(txns, ["transaction_date", "created_at", "amount", "transaction_type"])
    own = month_label("transaction_date")
    net = F.when(is_type(PAYMENT), F.col("amount")).when(is_type(REFUND) | is_type(CHARGEBACK), -F.col("amount")).otherwise(F.lit(0))
    grouped = rows.groupBy(own.alias("month_label"), F.greatest(own, month_label("created_at")).alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(net).cast(DecimalType(22, 2)).alias("net_revenue_change")
    )
    known = F.sum("net_revenue_change").over(Window.partitionBy("month_label").orderBy("arrival_month"))
    return grouped.select("*", known.cast(DecimalType(22, 2)).alias("known_net_revenue"))


# Reference SQL (DuckDB, tables as views). Times come out as naive UTC.

MERCHANT_LEDGER_SQL = """
WITH t AS (
  SELECT DISTINCT id, merchant_id, transaction_date, transaction_type,
    CAST(CASE WHEN transaction_type = 'payment' THEN amount - amount * commission_rate
              WHEN transaction_type IN ('refund', 'chargeback') THEN amount * commission_rate - amount
              ELSE 0 END AS DECIMAL(15,5)) AS entry
  FROM txns)
SELECT id, merchant_id, timezone('UTC', transaction_date) AS transaction_date, transaction_type,
  row_number() OVER w AS entry_no, entry, CAST(sum(entry) OVER w AS DECIMAL(24,5)) AS balance
FROM t WINDOW w AS (PARTITION BY merchant_id ORDER BY transaction_date, id ROWS UNBOUNDED PRECEDING)
"""

REFUND_LAG_DAYS_SQL = """
WITH r AS (SELECT DISTINCT id, merchant_id, amount, transaction_date FROM txns WHERE transaction_type = 'refund'),
p AS (SELECT DISTINCT merchant_id, amount, transaction_date FROM txns WHERE transaction_type = 'payment')
SELECT r.id AS refund_id, r.merchant_id, r.amount, timezone('UTC', r.transaction_date) AS refund_date,
  timezone('UTC', p.transaction_date) AS payment_date,
  CAST(timezone('UTC', r.transaction_date) AS DATE) - CAST(timezone('UTC', p.transaction_date) AS DATE) AS lag_days
FROM r ASOF LEFT JOIN p
  ON r.merchant_id = p.merchant_id AND r.amount = p.amount AND r.transaction_date > p.transaction_date
"""

UNUSUAL_PAYMENTS_SQL = """
WITH p AS (
  SELECT DISTINCT id, merchant_id, transaction_date, amount FROM txns WHERE transaction_type = 'payment' AND amount > 0),
n AS (
  SELECT merchant_id, amount, row_number() OVER (PARTITION BY merchant_id ORDER BY amount) AS k,
    count(*) OVER (PARTITION BY merchant_id) AS n
  FROM p),
m AS (
  SELECT merchant_id, CAST((min(amount) + max(amount)) * 0.5 AS DECIMAL(13,3)) AS median_amount
  FROM n WHERE n > 1 AND k IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1)
SELECT id, merchant_id, timezone('UTC', transaction_date) AS transaction_date, amount, median_amount,
  CASE WHEN amount >= 10 * median_amount THEN 'high' ELSE 'low' END AS direction
FROM p JOIN m USING (merchant_id) WHERE amount >= 10 * median_amount OR 10 * amount <= median_amount
"""

REVENUE_MOVEMENTS_SQL = """
WITH v AS (
  SELECT merchant_id, date_trunc('month', timezone('UTC', transaction_date)) AS m, sum(amount) AS v
  FROM (SELECT DISTINCT id, merchant_id, transaction_date, amount FROM txns WHERE transaction_type = 'payment') GROUP BY 1, 2),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM v),
first AS (SELECT merchant_id, min(m) AS since FROM v GROUP BY 1),
grid AS (
  SELECT months.m, since, now.v AS now, past.v AS past
  FROM months CROSS JOIN first
  LEFT JOIN v AS now ON now.merchant_id = first.merchant_id AND now.m = months.m
  LEFT JOIN v AS past ON past.merchant_id = first.merchant_id AND past.m = months.m - INTERVAL 1 MONTH)
SELECT strftime(m, '%Y-%m') AS month_label,
  coalesce(sum(past), 0) AS opening_volume,
  coalesce(sum(now) FILTER (m = since), 0) AS new_volume,
  coalesce(sum(now) FILTER (m > since AND past IS NULL), 0) AS reactivated_volume,
  coalesce(sum(now - past) FILTER (now > past), 0) AS expansion_volume,
  coalesce(sum(past - now) FILTER (now < past), 0) AS contraction_volume,
  coalesce(sum(past) FILTER (now IS NULL), 0) AS lost_volume,
  coalesce(sum(now), 0) AS closing_volume,
  count(now) FILTER (m = since) AS new_merchants,
  count(now) FILTER (m > since AND past IS NULL) AS reactivated_merchants,
  count(past) FILTER (now IS NULL) AS lost_merchants
FROM grid GROUP BY m
"""

REVENUE_RESTATEMENTS_SQL = """
WITH t AS (
  SELECT strftime(timezone('UTC', transaction_date), '%Y-%m') AS month_label,
    strftime(timezone('UTC', greatest(transaction_date, coalesce(created_at, transaction_date))), '%Y-%m') AS arrival_month,
    CASE WHEN transaction_type = 'payment' THEN amount WHEN transaction_type IN ('refund', 'chargeback') THEN -amount ELSE 0 END AS net
  FROM (SELECT DISTINCT id, transaction_date, created_at, amount, transaction_type FROM txns)),
g AS (SELECT month_label, arrival_month, count(*) AS transactions, sum(net) AS net_revenue_change FROM t GROUP BY 1, 2)
SELECT *, sum(net_revenue_change) OVER (PARTITION BY month_label ORDER BY arrival_month) AS known_net_revenue FROM g
"""
